"""Ragged arrays inside tasks: the values of all rows end to end, and ``offsets`` that say where each row starts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers or flags."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before it in any of the columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each value, the least one with the same group number."""
    least = np.full(groups.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(least, groups, values)
    return least[groups]


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the maximal ranges made by those of a row that overlap or touch. ``starts`` is sorted."""
    reach = np.maximum.accumulate(ends)
    opens = run_start_mask(rows)
    opens[1:] |= starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)], rows[opens]


def outside_ranges_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in none of the ranges, which are sorted and disjoint."""
    borders = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(borders) - 1) % 2 == 0, np.diff(borders))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls. The bytes are not copied."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary array with these bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The list array with these values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """The struct array with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """For each row, its ranges as ``start`` and ``end`` counted from the beginning of that row."""
    spans = to_structs(start=starts - offsets[rows], end=ends - offsets[rows])
    return to_lists(spans, np.searchsorted(rows, np.arange(len(offsets))))


def slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut rows into runs of at most ``limit`` bytes. A longer row is a run of its own."""
    return slices_by_size(to_bytes(texts)[1], limit)


def slices_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs of at most ``limit`` values. A longer row is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
