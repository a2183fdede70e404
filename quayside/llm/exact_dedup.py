"""Exact deduplication using a sharded text index with one cuckoo filter per shard.

Texts are sharded by a 64-bit digest. A miss in the shard's filter guarantees that a text is new.
A hit is verified against the texts stored under that digest, so neither false positives nor hash
collisions can merge different documents. On overflow, the filter is rebuilt at a larger size
from the stored digests. Duplicates are combined map-side and then streamed through
their shard, so a task holds only distinct texts regardless of the number of duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.llm.cuckoo import CuckooFilter
from quayside.llm.documents import (
    select_id_and_text,
    keep_selected_documents,
    map_batches,
    settle,
)
from quayside.operators.joins import lookup_join
from quayside.operators.rows import get_parallelism

SHARD_BYTES = 8 << 20
COMBINED_BYTES = 32 << 20
BYTES_PER_ENTRY = 300

# Shard row kinds, in the order they are applied: serialized filter, stored texts, inserts, deletes.
FILTER, STORED, INSERT, DELETE = range(4)
ROW = pa.struct(
    {
        "shard": pa.int64(),
        "kind": pa.int32(),
        "digest": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
SCHEMA = "shard bigint, kind int, digest bigint, text binary, keep_id bigint, group_size bigint"


class Shard:
    """One in-memory shard of the index. ``content`` maps each digest to a bucket of ``{text: (id, count)}``."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.content: dict[int, dict[bytes, tuple[int | None, int]]] = {}

    def insert(self, digest: int, text: bytes, doc_id: int | None, count: int) -> None:
        """Add ``count`` occurrences of a text, keeping the largest document id."""
        bucket = self._bucket(digest)
        if bucket is None:
            bucket = self.content[digest] = {}
            if not self.filter.add(digest):
                self.filter = self.filter.resized(self.content)
        keep_id, existing_count = bucket.get(text, (None, 0))
        if keep_id is None or (doc_id is not None and doc_id > keep_id):
            keep_id = doc_id
        bucket[text] = keep_id, existing_count + count

    def delete(self, digest: int, text: bytes) -> None:
        """Remove all occurrences of a text, if present."""
        bucket = self._bucket(digest)
        if bucket and bucket.pop(text, None) and not bucket:
            del self.content[digest]
            self.filter.remove(digest)

    def entries(self) -> Iterator[tuple[int, bytes, int | None, int]]:
        """Yield the digest, text, largest id and count of each stored text."""
        for digest, bucket in self.content.items():
            for text, group in bucket.items():
                yield digest, text, *group

    def _bucket(self, digest: int) -> dict | None:
        return self.content.get(digest) if digest in self.filter else None


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_id, rows in groupby(
        (row for batch in batches for row in _iter_rows(batch)), itemgetter(0)
    ):
        shard = Shard()
        for _, kind, digest, text, doc_id, count in rows:
            if kind == FILTER:
                shard.filter = CuckooFilter(text)
            elif kind == STORED:
                shard.content.setdefault(digest, {})[text] = doc_id, count
            elif kind == INSERT:
                shard.insert(digest, text, doc_id, count)
            else:
                shard.delete(digest, text)
        output_rows = [(shard_id, STORED, *entry) for entry in shard.entries()]
        output_rows.append((shard_id, FILTER, None, bytes(shard.filter), None, None))
        yield pa.RecordBatch.from_struct_array(pa.array(output_rows, ROW))


@dataclass(frozen=True)
class TextIndex:
    """An index of distinct texts. To resume in a later run, save ``rows`` as a table and reuse ``n_shards``."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int) -> "TextIndex":
        """Create an empty index. Use ``estimate_shard_count`` to choose ``n_shards``."""
        return cls(spark.createDataFrame([], SCHEMA).limit(0), n_shards)

    def insert(self, docs: DataFrame) -> "TextIndex":
        """Return a new index with these documents added."""
        return self._changed(docs, INSERT)

    def delete(self, docs: DataFrame) -> "TextIndex":
        """Return a new index without these documents' texts, so that later occurrences count as new."""
        return self._changed(docs, DELETE)

    def groups(self) -> DataFrame:
        """Return one row per indexed text: ``text_sha256``, ``keep_id`` (largest id) and ``group_size`` (row count)."""
        stored_df = self.rows.filter(F.col("kind") == STORED)
        return stored_df.select(
            F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``groups`` entry. ``group_size`` is null if the text is not in the index."""
        hashed_df = select_id_and_text(docs).select(
            "doc_id", F.sha2("text", 256).alias("text_sha256")
        )
        return lookup_join(hashed_df, settle(self.groups()), "text_sha256")

    def _changed(self, docs: DataFrame, kind: int) -> "TextIndex":
        n_shards = self.n_shards

        def combine_duplicates(batch: pa.RecordBatch) -> dict:
            combiner = Shard()
            for digest, text, doc_id in _iter_rows(batch):
                combiner.insert(digest, text, doc_id, 1)
            rows = pa.array(
                [(entry[0] % n_shards, kind, *entry) for entry in combiner.entries()],
                ROW,
            )
            return dict(zip(ROW.names, rows.flatten()))

        hashed_df = select_id_and_text(docs).selectExpr(
            "xxhash64(text) AS digest", "binary(text) AS text", "doc_id"
        )
        union_df = self.rows.unionByName(
            map_batches(hashed_df, combine_duplicates, SCHEMA, COMBINED_BYTES)
        ).select(ROW.names)
        sorted_df = union_df.repartition("shard").sortWithinPartitions("shard", "kind")
        return TextIndex(sorted_df.mapInArrow(_apply_changes, SCHEMA), n_shards)


def estimate_shard_count(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Estimate the shard count needed for about ``shard_bytes`` per shard, assuming all documents are distinct."""
    total_bytes = docs.selectExpr(
        f"coalesce(sum(coalesce(octet_length(text), 0) + {BYTES_PER_ENTRY}L), 0)"
    ).first()[0]
    return get_parallelism(docs) + total_bytes // shard_bytes


def exact_duplicates(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null and empty texts form one group, and very long texts are compared in full. Null ids rank
    lowest. Rows tied for the largest id, such as duplicate rows, are all counted and all marked ``kept``.
    """
    index = TextIndex.empty(
        docs.sparkSession, estimate_shard_count(docs, shard_bytes)
    ).insert(docs)
    return index.look_up(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        *alias_columns(kept="doc_id <=> keep_id"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (only one if tied) and preserving all columns."""
    index = TextIndex.empty(docs.sparkSession, estimate_shard_count(docs)).insert(docs)
    return keep_selected_documents(
        docs, settle(index.groups()).withColumnRenamed("keep_id", "doc_id")
    )
