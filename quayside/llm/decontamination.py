"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its word shingles that appear in the document.
Jaccard similarity is unsuitable here because it approaches zero as the document grows.

Items are partitioned by size in powers of two, and each is sketched by its smallest shingle hashes.
A partition's upper size bound sets its sketch length: slightly more than the number of shingles a
matching item may be missing. Part of the sketch must then appear in the document, so there are no false
negatives. A document's sketch for a partition is all its hashes up to the largest in that partition's
sketches. Candidates with enough sketch hits are verified against the exact word shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.llm import arrays
from quayside.llm.documents import (
    select_id_and_text,
    settle,
    batched_text_udf,
    sanitize_text,
)
from quayside.llm.words import Words
from quayside.operators.joins import lookup_join
from quayside.operators.rows import union_by_name

# Limits how much of a benchmark is indexed and sent to the tasks at a time.
BLOCK_BYTES = 16 << 20
BYTES_PER_ITEM = 32
SPARE_HASHES = 3
MATCHES = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-alphanumeric characters with spaces, so that reformatted items still match."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")


def _exact_shingles(text: pa.Scalar, width: int) -> set[tuple[str, ...]]:
    words = text.as_py().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


@dataclass(frozen=True)
class _SizePartition:
    """An inverted index over sketches of similarly sized items, mapping each of ``hashes`` to its ``items``."""

    hashes: pd.Index
    items: np.ndarray
    offsets: np.ndarray
    fewest_shared: int

    def sketch_hits(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, candidate items and per-item hit counts for each document with a sketch hit."""
        meets_min_size = np.repeat(
            np.diff(offsets) >= self.fewest_shared, np.diff(offsets)
        )
        sketch_indices = np.flatnonzero(meets_min_size & (shingles <= self.hashes[-1]))
        hash_indices = self.hashes.get_indexer(shingles[sketch_indices])
        rows = np.searchsorted(offsets, sketch_indices[hash_indices >= 0], "right") - 1
        hash_indices = hash_indices[hash_indices >= 0]
        row_starts = np.flatnonzero(arrays.run_start_mask(rows))
        for row, hits in zip(rows[row_starts], np.split(hash_indices, row_starts[1:])):
            items = self.items[
                arrays.expand_ranges(
                    self.offsets[hits], self.offsets[hits + 1] - self.offsets[hits]
                )
            ]
            yield row, *np.unique(items, return_counts=True)


class ItemIndex:
    """The MinHash sketches of a block of benchmark items, partitioned by size."""

    def __init__(self, items: pa.Table, width: int, min_percent: int) -> None:
        self._width, self._percent = width, min_percent
        self._ids = items["item_id"].combine_chunks()
        self._texts = _normalise_texts(items["text"].combine_chunks())
        shingles, offsets = Words(self._texts).shingle_sets(width)
        sizes = np.diff(offsets)
        size_bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        max_missing = sizes * (100 - min_percent) // 100
        sketch_sizes = np.minimum(
            size_bounds * (100 - min_percent) // 100 + SPARE_HASHES, sizes
        )
        self._hits_needed = sketch_sizes - max_missing
        self._partitions = []
        for bound in np.unique(size_bounds[sizes > 0]):
            item_indices = np.flatnonzero((size_bounds == bound) & (sizes > 0))
            sketches = shingles[
                arrays.expand_ranges(offsets[item_indices], sketch_sizes[item_indices])
            ]
            hashes, counts = np.unique(sketches, return_counts=True)
            postings = np.repeat(item_indices, sketch_sizes[item_indices])[
                np.argsort(sketches)
            ]
            min_overlap = (sizes - max_missing)[item_indices].min()
            self._partitions.append(
                _SizePartition(
                    pd.Index(hashes),
                    postings,
                    arrays.lengths_to_offsets(counts),
                    min_overlap,
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items contained in each text."""
        texts = _normalise_texts(texts)
        shingle_sets = Words(texts).shingle_sets(self._width)
        candidates = {}
        for partition in self._partitions:
            for row, items, n_hits in partition.sketch_hits(*shingle_sets):
                candidates.setdefault(row, []).extend(
                    items[n_hits >= self._hits_needed[items]]
                )
        return pa.array(
            [
                self._verified(text, candidates.get(row))
                for row, text in enumerate(texts)
            ],
            MATCHES,
        )

    def _verified(
        self, text: pa.Scalar, candidates: list[int] | None
    ) -> list[tuple[int | None, float]]:
        if not candidates:
            return []
        doc_shingles = _exact_shingles(text, self._width)
        matches = []
        for item in candidates:
            item_shingles = _exact_shingles(self._texts[item], self._width)
            if 100 * (
                overlap := len(item_shingles & doc_shingles)
            ) >= self._percent * len(item_shingles):
                matches.append((self._ids[item].as_py(), overlap / len(item_shingles)))
        return matches


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of about ``block_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.selectExpr(
        f"coalesce(sum(octet_length(text) + {BYTES_PER_ITEM}L), 0)"
    ).first()[0]
    n_blocks = total_bytes // block_bytes + 1
    return [
        items_df.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
        for block in range(n_blocks)
    ]


def _find_matches(
    docs: DataFrame,
    passthrough_col: Column,
    blocks: list[DataFrame],
    width: int,
    min_percent: int,
) -> DataFrame:
    """Return ``passthrough_col`` and ``matches`` per row. Earlier blocks stage only their hits for the final pass."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )

    def build_matches_column(block: DataFrame) -> Column:
        index = ItemIndex(block.toArrow(), width, min_percent)
        return batched_text_udf(
            index.search, "array<struct<item_id bigint, containment double>>"
        )("text").alias("matches")

    *earlier_blocks, last_block = blocks
    if not earlier_blocks:
        return docs.select(passthrough_col, build_matches_column(last_block))
    # The digest distinguishes rows that share an id, and the id prevents skew from duplicate texts.
    row_key = F.concat_ws(" ", "doc_id", F.sha2(sanitize_text(), 256)).alias("row_key")
    block_results = (
        docs.select(row_key, build_matches_column(block)) for block in earlier_blocks
    )
    hits_df = union_by_name(
        settle(df.where("size(matches) > 0").distinct()) for df in block_results
    )
    hits_by_key_df = settle(
        hits_df.groupBy("row_key").agg(
            *alias_columns(earlier="flatten(collect_list(matches))")
        )
    )
    joined_df = lookup_join(
        docs.select(passthrough_col, row_key, build_matches_column(last_block)),
        hits_by_key_df,
        "row_key",
    )
    return joined_df.withColumn(
        "matches", F.expr("concat(nvl(earlier, array()), matches)")
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) with at least ``min_percent`` containment in each document.

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items``, the maximum ``containment`` (0
    if nothing matches), and all ``matches`` sorted by item id. Texts are neither shuffled nor copied. They are
    scanned once per ``block_bytes`` of benchmark data, and very long texts are searched in full.

    Case and punctuation are ignored. A text with fewer words than a shingle forms a single shingle, so
    such an item only matches a document with exactly those words. Null texts and texts with no words never match.
    Null and duplicate document ids pass through, duplicate items count once, and null item ids are reported.
    """
    matches_df = _find_matches(
        select_id_and_text(docs),
        F.col("doc_id"),
        _split_into_blocks(benchmark, block_bytes),
        shingle_words,
        min_percent,
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "sort_array(matches) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which ``find_benchmark_items`` finds a match, preserving all columns."""
    matches_df = _find_matches(
        docs,
        F.struct("*").alias("document"),
        _split_into_blocks(benchmark, block_bytes),
        shingle_words,
        min_percent,
    )
    return matches_df.where("size(matches) = 0").select("document.*")
