"""Whitespace tokenization and shingle hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
)

HASH_BASE = 0x9E3779B97F4A7C15


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial rolling hash for each span of ``values``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        len(prefix_sums), pow(HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


class Words:
    """Texts tokenized on ASCII whitespace, stored as flattened token ``values`` with ``ids`` into ``vocabulary``."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty_mask = pc.binary_length(tokens.values).to_numpy() > 0
        self.values = tokens.values.filter(non_empty_mask)
        self.offsets = lengths_to_offsets(non_empty_mask)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)
        encoded = self.values.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def digests(self) -> np.ndarray:
        """Return the 128-bit digest of each token, split across two rows of 64-bit integers."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), "<u8"
        ).reshape(-1, 2)
        return vocab_digests.take(self.ids, axis=0).T

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` tokens that fits within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's ``width``-token shingles, and their offsets.

        A text shorter than ``width`` yields a single shingle of all its tokens. A text with no tokens yields none.
        """
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = expand_ranges(self.offsets[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        hashes = span_hashes(
            self.digests()[0],
            starts,
            starts + np.repeat(np.minimum(self.counts, width), shingle_counts),
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes, offsets_to_row_indices(offsets))
        return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
