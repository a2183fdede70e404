"""Per-shard suffix and longest common prefix (LCP) arrays, and merging of sorted runs across shards."""

import numpy as np

from quayside.llm.arrays import run_start_mask

# Two ranks and a position must fit in one 64-bit sort key.
POSITION_BITS = 21
POSITION_MASK = (1 << POSITION_BITS) - 1
INITIAL_PREFIX_BYTES = 5
LANE_LENGTH = 32


def _uint64_windows(data: np.ndarray, byte_order: str, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=1).astype(
        np.uint64
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading bytes. Each pass sorts only the groups that still have
    ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(data)
    if size >= POSITION_MASK:
        raise ValueError(f"a shard must be shorter than {POSITION_MASK} bytes")
    suffix_array = np.arange(size)
    slots = np.arange(size)
    rank = np.zeros(size + 1, np.uint64)
    suffixes = np.arange(size, dtype=np.uint64)
    keys = _uint64_windows(data, ">") >> (
        64 - 8 * INITIAL_PREFIX_BYTES
    ) << 3 | np.minimum(size - suffixes, INITIAL_PREFIX_BYTES)
    depth = INITIAL_PREFIX_BYTES
    while len(slots):
        keys = np.sort(keys << POSITION_BITS | suffixes.view(np.uint64))
        suffix_array[slots] = suffixes = (keys & POSITION_MASK).view(np.int64)
        is_group_start = run_start_mask(keys >> POSITION_BITS)
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        ).view(np.uint64)
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << POSITION_BITS | rank.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Uses Kasai's algorithm: in text order the LCP drops by at most one per position, so each comparison
    resumes from there. The scan is vectorised over many short lanes and compares eight bytes at a time.
    """
    size = len(data)
    words = _uint64_windows(data, "<", limit + 1)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    permuted_lcp = np.empty(size, np.int64)
    lane_lcp = np.zeros(size // LANE_LENGTH + 1, np.int64)
    for step in range(LANE_LENGTH):
        suffixes = np.arange(step, size, LANE_LENGTH)
        prev_suffixes = predecessors[step::LANE_LENGTH].copy()
        lane_lcp = np.maximum(lane_lcp[: len(suffixes)] - 1, 0)
        active_lanes = np.arange(len(suffixes))
        while len(active_lanes):
            lcp = lane_lcp[active_lanes]
            diff_bits = (
                words[suffixes[active_lanes] + lcp]
                ^ words[prev_suffixes[active_lanes] + lcp]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[active_lanes] = lcp = lcp + equal_bytes
            active_lanes = active_lanes[(equal_bytes == 8) & (lcp < limit)]
        permuted_lcp[step::LANE_LENGTH] = lane_lcp = np.minimum(
            lane_lcp, np.minimum(size - np.maximum(suffixes, prev_suffixes), limit)
        )
    return permuted_lcp[suffix_array]


def merge_runs(strings: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Recursively merge runs of indices, each sorted by its values in ``strings``, using binary search."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(strings, runs[: len(runs) // 2])
    right = merge_runs(strings, runs[len(runs) // 2 :])
    return np.insert(left, np.searchsorted(strings[left], strings[right]), right)
