"""Cross-document substring deduplication using an index of fixed-size word blocks.

A *window* is the shortest word sequence that counts as a duplicate.

1. Split each document into non-overlapping *blocks* of half a window, so that every window
   contains a full block. These blocks form the index.
2. Probe the index with a rolling hash at every word position of every document.
3. Extend both occurrences of each hit to a full window, for every split of the remaining words
   between left and right. An extension is a duplicate if an earlier document has the same words.
   All hits on a block are extended together, which avoids pairwise comparisons for frequent blocks.
4. Merge the duplicate extensions into maximal ranges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm import arrays
from quayside.llm.bundles import Bundle, Corpus, frequency_levels
from quayside.llm.documents import BATCH_BYTES
from quayside.llm.exchange import FingerprintQuery
from quayside.llm.words import Words, span_hashes

# The 128-bit digest of a window's words, and the rank of the bundle's earliest document containing them.
WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("rank", "<i8")])


@dataclass(frozen=True)
class _CandidateWindows:
    """Windows around a bundle's index hits, each with its start, row and index into ``distinct`` (``kinds``)."""

    starts: np.ndarray
    rows: np.ndarray
    kinds: np.ndarray
    distinct: np.ndarray


def _words_per_block(window: int) -> int:
    return (window + 1) // 2


def _probes_and_blocks(window: int, bundle: Bundle) -> tuple[np.ndarray, np.ndarray]:
    words = Words(bundle.texts)
    block_size = _words_per_block(window)
    starts = words.window_starts(block_size)
    probes = span_hashes(words.digests()[0], starts, starts + block_size)
    relative_starts = starts - np.repeat(words.offsets[:-1], words.counts)[starts]
    return probes, probes[relative_starts % block_size == 0]


def _extend_hits(
    window: int, words: Words, ranks: np.ndarray, tally: np.ndarray
) -> _CandidateWindows:
    block_size = _words_per_block(window)
    digests = words.digests()
    probe_starts = words.window_starts(block_size)
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[probe_starts] = (
        frequency_levels(
            span_hashes(digests[0], probe_starts, probe_starts + block_size), tally
        )
        > 0
    )

    cumulative_hits, starts = arrays.lengths_to_offsets(is_hit), words.window_starts(
        window
    )
    starts = starts[
        cumulative_hits[starts + window - block_size + 1] > cumulative_hits[starts]
    ]
    high, low = (span_hashes(half, starts, starts + window) for half in digests)
    order = np.argsort(high, kind="stable")
    starts, high, low = starts[order], high[order], low[order]
    rows = arrays.offsets_to_row_indices(words.offsets)[starts]
    is_group_start = arrays.run_start_mask(high, low)
    group_ids = np.cumsum(is_group_start) - 1

    distinct = np.empty(is_group_start.sum(), WINDOW_DTYPE)
    distinct["high"], distinct["low"] = high[is_group_start], low[is_group_start]
    distinct["rank"] = arrays.min_by_group(ranks[rows], group_ids)[is_group_start]
    return _CandidateWindows(starts, rows, group_ids, distinct)


def _emit_candidate_windows(
    window: int, bundle: Bundle, tally: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct = _extend_hits(window, Words(bundle.texts), bundle.ranks, tally).distinct
    return distinct["high"], distinct


def _has_earlier_occurrence(extensions: np.ndarray) -> np.ndarray:
    high, low = (
        pd.factorize(np.ascontiguousarray(extensions[half]))[0]
        for half in ("high", "low")
    )
    ranks = np.ascontiguousarray(extensions["rank"])
    return ranks > arrays.min_by_group(ranks, pd.factorize(high * len(high) + low)[0])


def _combine_earliest_occurrences(
    extensions: np.ndarray, firsts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    merged = extensions[firsts]
    merged["rank"] = np.minimum.reduceat(extensions["rank"], firsts)
    return merged, extensions["rank"] > np.repeat(
        merged["rank"], np.diff(firsts, append=len(extensions))
    )


EARLIER_OCCURRENCE_QUERY = FingerprintQuery(
    WINDOW_DTYPE,
    ("high", "low"),
    _has_earlier_occurrence,
    _combine_earliest_occurrences,
)


def _remove_duplicate_spans(
    window: int, bundle: Bundle, tally: np.ndarray, earlier_elsewhere: np.ndarray
) -> dict:
    words = Words(bundle.texts)
    candidates = _extend_hits(window, words, bundle.ranks, tally)
    is_duplicate = (earlier_elsewhere[candidates.kinds] > 0) | (
        bundle.ranks[candidates.rows] > candidates.distinct["rank"][candidates.kinds]
    )
    starts = np.sort(candidates.starts[is_duplicate])
    starts, ends, rows = arrays.merge_ranges(
        starts, starts + window, np.sort(candidates.rows[is_duplicate])
    )
    keep_mask = arrays.outside_ranges_mask(starts, ends, len(words.ids))
    kept_offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
    return {
        "doc_id": bundle.doc_ids,
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed": arrays.to_span_lists(starts, ends, rows, words.offsets),
        "kept": pc.binary_join(
            arrays.to_lists(words.values.filter(keep_mask), kept_offsets), " "
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, bundle_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 128-bit digest, without normalisation.
    Duplicates are detected against the original input, and repetition within a document is preserved.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` word
    ranges, and the ``kept`` words joined by single spaces. Null or empty texts have no words. Null
    ids are treated as a single id that sorts last. Rows with the same id, including duplicate rows, are
    not deduplicated against each other. A very long text gets its own bundle and is searched in full.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus(docs, bundle_bytes)
    hits = corpus.tally(partial(_probes_and_blocks, min_words))
    duplicate_flags = corpus.consult(
        partial(_emit_candidate_windows, min_words), EARLIER_OCCURRENCE_QUERY, hits
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, kept string"
    return corpus.map(
        partial(_remove_duplicate_spans, min_words), schema, hits, duplicate_flags
    )
