"""A cuckoo filter: approximate membership of 64-bit digests in about two bytes each, with deletion."""

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
MAX_KICKS = 250
EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two buckets, each computable from the other.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: bytes = bytes(64 * SLOTS_PER_BUCKET * 2)) -> None:
        self._slots = array("H", slots)
        self.n_buckets = len(self._slots) // SLOTS_PER_BUCKET

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        return self._find(*self._locate(digest)) is not None

    def add(self, digest: int) -> bool:
        """Insert a digest. Return False on overflow: an entry was lost, so rebuild the filter with ``resized``."""
        fingerprint, bucket = self._locate(digest)
        for kick in range(MAX_KICKS):
            slot = self._find(fingerprint, bucket, EMPTY_SLOT)
            if slot is not None:
                self._slots[slot] = fingerprint
                return True
            slot = bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other_bucket(fingerprint, bucket)
        return False

    def remove(self, digest: int) -> None:
        """Remove a previously added digest. Removing one that was never added may delete another's fingerprint."""
        slot = self._find(*self._locate(digest))
        if slot is None:
            raise KeyError(digest)
        self._slots[slot] = EMPTY_SLOT

    def resized(self, digests: Collection[int]) -> "CuckooFilter":
        """Build a filter at least twice as large from ``digests``, since fingerprints alone cannot be rehashed."""
        new_filter = CuckooFilter(bytes(2 * len(self._slots) * self._slots.itemsize))
        return (
            new_filter
            if all(map(new_filter.add, digests))
            else new_filter.resized(digests)
        )

    def _locate(self, digest: int) -> tuple[int, int]:
        return (digest >> 48 & 0xFFFF) or 1, (digest >> 24) % self.n_buckets

    def _other_bucket(self, fingerprint: int, bucket: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B1 >> 8) % self.n_buckets

    def _find(
        self, fingerprint: int, bucket: int, value: int | None = None
    ) -> int | None:
        """Return a slot holding ``value`` (default: the fingerprint) in either candidate bucket, or None."""
        target = fingerprint if value is None else value
        for candidate in (bucket, self._other_bucket(fingerprint, bucket)):
            start = candidate * SLOTS_PER_BUCKET
            if target in (slots := self._slots[start : start + SLOTS_PER_BUCKET]):
                return start + slots.index(target)
        return None
