"""Exact byte-level substring deduplication using sharded suffix arrays.

A *window* is the shortest byte string that counts as a duplicate. Sharding by document would
require searching every shard against every other, so the corpus is partitioned by content instead:

1. A window's *anchor* is its minimizer, the minimum hash of its n-grams, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *passage*. A passage with a unique
   anchor contains no duplicates and is not shuffled.
2. The remaining passages are sorted by anchor and split into fixed-size shards, regardless of anchor
   skew. Suffix and longest common prefix (LCP) arrays identify equal windows within each shard.
3. Only a shard's first and last anchors can also occur in other shards. Their remaining windows
   are emitted as runs in suffix order, and the runs are merged by binary search.

Hashes are used only for routing. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.bundles import Bundle, Corpus, frequency_levels
from quayside.llm.documents import BATCH_BYTES, materialize_with_metrics
from quayside.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from quayside.llm.words import HASH_BASE

SHARD_BYTES = 512 << 10
# Number of windows per chunk when computing anchors, and the maximum number of windows in a passage.
STRIDE = 1 << 15
# This byte never occurs in valid UTF-8, so it prevents matches from crossing passage boundaries.
SEPARATOR = 0xFF

REPEAT_SCHEMA = "bundle bigint, offset bigint, length bigint"
BOUNDARY_WINDOW_SCHEMA = (
    "window binary, rank bigint, start bigint, shard string, place bigint"
)


def _find_anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor hash of each run of windows that share a minimizer position."""
    hashes, ngram_size = data.astype(np.uint64), 1
    while 2 * ngram_size <= length // 3:
        hashes = (
            hashes[:-ngram_size] * pow(HASH_BASE, ngram_size, 2**64)
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    hashes = arrays.splitmix64_mix(hashes)
    position_bits = (STRIDE + length).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    while step := min(n_covered, length - ngram_size + 1 - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
    # Minimum hashes skew towards small values. Rehash them to distribute evenly across buckets and shards.
    return run_starts, arrays.splitmix64_mix(
        hashes[minimizers[run_starts] % (1 << position_bits)]
    )


def _find_document_anchors(
    bundle: Bundle, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start, exclusive end and row index of each run of windows within a document."""
    data, offsets = arrays.to_bytes(bundle.texts)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, STRIDE):
        chunk_run_starts, chunk_anchors = _find_anchor_runs(
            data[start : start + STRIDE + length - 1], length
        )
        run_starts.append(start + chunk_run_starts)
        anchors.append(chunk_anchors)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    windows_end = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, windows_end]))
    boundaries = boundaries[arrays.run_start_mask(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = np.flatnonzero(boundaries[:-1] < windows_end[rows])
    starts = boundaries[in_bounds]
    return (
        anchors[np.searchsorted(run_starts, starts, "right") - 1],
        starts,
        boundaries[in_bounds + 1],
        rows[in_bounds],
    )


def _find_shared_passages(length: int, bundle: Bundle, tally: np.ndarray) -> dict:
    """Return the passages whose anchor occurs more than once in the corpus."""
    data, offsets = arrays.to_bytes(bundle.texts)
    anchors, starts, ends, rows = _find_document_anchors(bundle, length)
    is_passage_start = arrays.run_start_mask(anchors, rows, starts // STRIDE)
    is_shared = frequency_levels(anchors, tally) > 0
    ends = ends[np.roll(is_passage_start, -1) & is_shared]
    anchors, starts, rows = (
        column[is_passage_start & is_shared] for column in (anchors, starts, rows)
    )
    text = data.tobytes()
    passages = [
        text[start : end + length - 1]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "anchor": anchors.view(np.int64),
        "passage": pa.array(passages, pa.binary()),
        "rank": bundle.ranks[rows],
        "start": starts - offsets[rows],
        "bundle": np.full(len(starts), bundle.number),
        "offset": starts,
    }


def _corpus_order_key(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Build an integer sort key that orders rows by ``rank``, then by ``start``."""
    return (
        np.unique(rows["rank"].to_numpy(), return_inverse=True)[1] << 32
        | rows["start"].to_numpy()
    )


def _search_shard(length: int, shard: pa.RecordBatch) -> pa.Table:
    """Return a shard's duplicate ranges, followed by the boundary windows that may also occur in other shards."""
    anchor, rank, start, bundle, offset = (
        shard[name].to_numpy()
        for name in ("anchor", "rank", "start", "bundle", "offset")
    )
    order_keys = _corpus_order_key(shard)
    sizes = np.diff(arrays.to_bytes(shard["passage"])[1])
    # Later copies of a whole passage are exact duplicates, so exclude them to keep the suffix sort small.
    is_copy = order_keys > arrays.min_by_group(
        order_keys, shard["passage"].dictionary_encode().indices.to_numpy()
    )
    originals = np.flatnonzero(~is_copy)
    data, bounds = arrays.to_bytes(shard["passage"].take(originals))
    data = np.insert(data, bounds[1:], SEPARATOR)
    bounds = bounds + np.arange(len(bounds))

    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    inverse_suffix_array = np.empty_like(suffix_array)
    inverse_suffix_array[suffix_array] = np.arange(len(suffix_array))

    n_windows = sizes[originals] - length + 1
    rows = np.repeat(originals, n_windows)
    positions = arrays.expand_ranges(bounds[:-1], n_windows)
    window_offsets = positions - np.repeat(bounds[:-1], n_windows)
    suffix_ranks = inverse_suffix_array[positions]
    is_duplicate = order_keys[rows] + window_offsets > arrays.min_by_group(
        order_keys[rows] + window_offsets, group_ids[suffix_ranks]
    )

    is_run_start = arrays.run_start_mask(rows, is_duplicate)
    first_idx = np.flatnonzero(is_run_start & is_duplicate)
    last_idx = np.flatnonzero(np.roll(is_run_start, -1) & is_duplicate)
    boundary_idx = np.flatnonzero(
        ~is_duplicate & np.isin(anchor, anchor[[0, -1]])[rows]
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[
        positions[boundary_idx]
    ]
    results = [
        {
            "bundle": bundle[is_copy],
            "offset": offset[is_copy],
            "length": sizes[is_copy],
        },
        {
            "bundle": bundle[rows[first_idx]],
            "offset": offset[rows[first_idx]] + window_offsets[first_idx],
            "length": last_idx - first_idx + length,
        },
        {
            "bundle": bundle[rows[boundary_idx]],
            "offset": offset[rows[boundary_idx]] + window_offsets[boundary_idx],
            "length": np.full(len(boundary_idx), length),
            "window": arrays.from_bytes(
                windows.ravel(), np.arange(len(boundary_idx) + 1) * length
            ),
            "rank": rank[rows[boundary_idx]],
            "start": start[rows[boundary_idx]] + window_offsets[boundary_idx],
            "shard": pa.repeat(f"{bundle[0]}:{offset[0]}", len(boundary_idx)),
            "place": suffix_ranks[boundary_idx],
        },
    ]
    return pa.concat_tables(map(pa.table, results), promote_options="default")


def _merge_boundary_windows(windows: pa.Table) -> pa.Table:
    """Return the boundary windows that have an earlier occurrence in another shard."""
    windows = windows.sort_by([("shard", "ascending"), ("place", "ascending")])
    strings = arrays.to_bytes(windows["window"].combine_chunks())[0].view(
        f"S{windows['length'][0]}"
    )
    shard_ids = windows["shard"].combine_chunks().dictionary_encode().indices.to_numpy()
    merged = merge_runs(
        strings,
        np.split(
            np.arange(len(strings)),
            np.flatnonzero(arrays.run_start_mask(shard_ids))[1:],
        ),
    )
    order_keys = _corpus_order_key(windows)[merged]
    is_duplicate = order_keys > arrays.min_by_group(
        order_keys, np.cumsum(arrays.run_start_mask(strings[merged]))
    )
    return windows.select(["bundle", "offset", "length"]).take(merged[is_duplicate])


def _find_repeats(corpus: Corpus, length: int, shard_bytes: int) -> DataFrame:
    """Return byte ranges (``bundle``, ``offset``, ``length``) that together cover all duplicate windows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in arrays.slices_by_bytes(batch["passage"], shard_bytes):
                yield from _search_shard(length, batch[shard_slice]).to_batches()

    anchor_frequencies = corpus.tally(
        lambda bundle: (_find_document_anchors(bundle, length)[0], None)
    )
    schema = "anchor bigint, passage binary, rank bigint, start bigint, bundle bigint, offset bigint"
    passages = corpus.map(
        partial(_find_shared_passages, length), schema, anchor_frequencies
    ).withColumn("variant", F.hash("passage"))
    partitioned = passages.repartitionByRange("anchor", "variant", "bundle", "offset")
    results, metrics = materialize_with_metrics(
        partitioned.sortWithinPartitions("anchor", "variant").mapInArrow(
            search_partition, f"{REPEAT_SCHEMA}, {BOUNDARY_WINDOW_SCHEMA}"
        ),
        n_windows="count(window)",
    )
    n_buckets = 1 + metrics["n_windows"] * length // shard_bytes
    boundary_windows = results.filter("window IS NOT NULL").withColumn(
        "merge", F.pmod(F.xxhash64("window"), F.lit(n_buckets))
    )
    shard_duplicates = results.filter("window IS NULL").select(
        "bundle", "offset", "length"
    )
    return shard_duplicates.union(
        boundary_windows.groupBy("merge").applyInArrow(
            _merge_boundary_windows, REPEAT_SCHEMA
        )
    )


def _remove_byte_ranges(
    bundle: Bundle, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    data, offsets = arrays.to_bytes(bundle.texts)
    starts, ends, rows = arrays.merge_ranges(
        starts, starts + lengths, np.searchsorted(offsets, starts, "right") - 1
    )
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return {
        "doc_id": bundle.doc_ids,
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed": arrays.to_span_lists(starts, ends, rows, offsets),
        "kept": arrays.from_bytes(
            data[arrays.outside_ranges_mask(starts, ends, len(data))],
            offsets - cumulative_removed,
        ),
    }


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    bundle_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id``, or the same id and a smaller start offset.
    Matches never cross documents, may overlap, and are detected against the original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte
    ranges, and the ``kept`` bytes, which are binary because a removal can split a multi-byte character.
    Nothing is removed from null or short texts. Null ids are treated as a single id that sorts last, and
    duplicate rows each get the result a single copy would. A very long text gets its own bundle, and its
    passages are partitioned as usual. ``shard_bytes`` and ``bundle_bytes`` bound the work per step and
    do not affect the result.
    """
    if not 1 <= min_bytes <= STRIDE:
        raise ValueError(f"min_bytes must be between 1 and {STRIDE}")
    corpus = Corpus(docs, bundle_bytes)
    duplicate_ranges = (
        _find_repeats(corpus, min_bytes, shard_bytes)
        .groupBy("bundle")
        .agg(F.expr("sort_array(collect_list(struct(offset, length))) AS ranges"))
        .selectExpr("int(bundle)", "ranges.offset", "ranges.length")
    )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    return corpus.map(_remove_byte_ranges, schema, duplicate_ranges)
