"""Corpus-wide fingerprint matching that avoids shuffling fingerprint positions.

A corpus has roughly one fingerprint per word, so one Spark row per fingerprint, with its document
and position, would be several times larger than the text. Instead, documents are staged in *bundles*
of a few megabytes. Each bundle deduplicates its fingerprints and sends them through an
``Exchange`` whose bucket count scales with the corpus. It receives one byte per fingerprint and
recomputes the positions from its own text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import to_bytes
from quayside.llm.documents import (
    BATCH_BYTES,
    MAX_RANK,
    select_id_and_text,
    map_batches,
    settle,
    materialize_with_metrics,
)
from quayside.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    FingerprintQuery,
    group_round_robin,
)
from quayside.operators.rows import union_by_name, get_parallelism

BUNDLES_PER_BUCKET = 3
# tag: the 32 fingerprint bits not used for bucketing. count: occurrences in the bundle, with a flag in the top bit.
COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "u1")])
INDEXED_FLAG = 128
ROW_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


@dataclass(frozen=True)
class Bundle:
    """A batch of whole documents, deserialized within a task."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array

    @property
    def ranks(self) -> np.ndarray:
        """Document ids as sort keys, with null ids last."""
        return self.doc_ids.fill_null(MAX_RANK).to_numpy()


def _serialize_bundle(batch: pa.RecordBatch) -> dict:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return {
        "packed": [sink.getvalue().to_pybytes()],
        "n_bytes": [len(to_bytes(batch["text"])[0])],
    }


def _deserialize_bundle(bundle_id: pa.Scalar, payload: pa.Scalar) -> Bundle:
    reader = pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return Bundle(bundle_id.as_py(), *reader.read_next_batch().columns)


def _side_input_to_numpy(note: pa.ListScalar) -> np.ndarray:
    """Convert an integer list to a NumPy array, or a binary list to its concatenated bytes."""
    values = note.values if note.is_valid else pa.array([], note.type.value_type)
    return (
        values.to_numpy() if pa.types.is_integer(values.type) else to_bytes(values)[0]
    )


def _compute_bucket_frequency_levels(records: np.ndarray) -> np.ndarray:
    tag_codes = pd.factorize(np.ascontiguousarray(records["tag"]))[0]
    totals = np.bincount(tag_codes, records["count"] % INDEXED_FLAG)
    is_indexed = np.bincount(tag_codes, records["count"] >= INDEXED_FLAG) > 0
    return (np.ceil(np.log2(totals)) * is_indexed)[tag_codes]


def _combine_counts(
    records: np.ndarray, firsts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    merged = records[firsts]
    totals = np.add.reduceat(records["count"] % INDEXED_FLAG, firsts, dtype=np.int64)
    merged["count"] = np.minimum(totals, INDEXED_FLAG - 1) | np.maximum.reduceat(
        records["count"] & INDEXED_FLAG, firsts
    )
    return merged, np.zeros(len(records), np.uint8)


FREQUENCY_QUERY = FingerprintQuery(
    COUNT_DTYPE, ("tag",), _compute_bucket_frequency_levels, _combine_counts
)


class Corpus:
    """Documents staged in numbered bundles that are stable across task retries."""

    def __init__(self, docs: DataFrame, bundle_bytes: int = BATCH_BYTES) -> None:
        serialized_df = map_batches(
            select_id_and_text(docs),
            _serialize_bundle,
            "packed binary, n_bytes bigint",
            bundle_bytes,
        )
        numbered_df = serialized_df.selectExpr(
            "*", "spark_partition_id() AS split", f"{ROW_IN_PARTITION} AS place"
        )
        staged_df, metrics = materialize_with_metrics(
            numbered_df,
            n_bytes="nvl(sum(n_bytes), 0)",
            n_splits="nvl(max(split), 0) + 1",
            width="nvl(max(place), 0) + 1",
        )
        self._bundles = staged_df.selectExpr(
            f"int(split * {metrics['width']} + place) AS bundle", "packed"
        )
        self._n_numbers = metrics["n_splits"] * metrics["width"]
        self._n_buckets = get_parallelism(docs) + metrics["n_bytes"] // (
            BUNDLES_PER_BUCKET * bundle_bytes
        )

    def map(
        self, func: Callable[..., dict], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each bundle and return its output columns as a DataFrame.

        Each of ``side_inputs`` has at most one row per ``bundle``. Its other columns are arrays, which
        are passed to ``func`` as extra arguments and are empty for bundles with no matching row.
        """

        def process_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, payload, *side_values in zip(*batch.columns):
                    yield pa.record_batch(
                        func(
                            _deserialize_bundle(bundle_id, payload),
                            *map(_side_input_to_numpy, side_values),
                        )
                    )

        if not side_inputs:
            return self._bundles.mapInArrow(process_bundles, schema)
        input_dfs = [self._bundles]
        for index, side_df in enumerate(side_inputs):
            input_dfs.append(
                side_df.toDF(
                    "bundle", *(f"{name}_{index}" for name in side_df.columns[1:])
                )
            )
        union_df = union_by_name(input_dfs)
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name) for name in union_df.columns[1:]
        )
        return (
            group_round_robin(union_df, "bundle", self._n_numbers)
            .agg(*agg_exprs)
            .mapInArrow(process_bundles, schema)
        )

    def consult(
        self, build_records: Callable, query: FingerprintQuery, *side_inputs: DataFrame
    ) -> DataFrame:
        """Run ``query`` and return a side input with one response byte per record, in each bundle's record order.

        ``build_records`` is called like ``func`` in ``map``. It returns sorted 64-bit hashes and one record per hash.
        """
        exchange = Exchange(query, self._n_buckets)

        def build_packets(bundle: Bundle, *side_values: np.ndarray) -> dict:
            hashes, records = build_records(bundle, *side_values)
            return exchange.packets(bundle.number, hashes >> 32, records)

        replies_df = exchange.replies(
            self.map(build_packets, PACKET_SCHEMA, *side_inputs)
        )
        sorted_responses = F.expr(
            "sort_array(collect_list(struct(node, packed))).packed AS answers"
        )
        return settle(
            replies_df.groupBy(F.col("sender").alias("bundle")).agg(sorted_responses)
        )

    def tally(
        self, get_fingerprints: Callable[[Bundle], tuple[np.ndarray, np.ndarray | None]]
    ) -> DataFrame:
        """Return a side input of corpus-wide fingerprint frequencies, to be decoded with ``frequency_levels``.

        ``get_fingerprints`` returns all of a bundle's fingerprints and the *indexed* subset, or None
        if all are indexed. A fingerprint that no bundle indexes is treated as occurring once.
        """

        def build_count_records(bundle: Bundle) -> tuple[np.ndarray, np.ndarray]:
            hashes, indexed = get_fingerprints(bundle)
            distinct, counts = np.unique(hashes, return_counts=True)
            records = np.empty(len(distinct), COUNT_DTYPE)
            records["tag"], records["count"] = distinct, np.minimum(
                counts, INDEXED_FLAG - 1
            )
            records["count"][
                (
                    slice(None)
                    if indexed is None
                    else np.searchsorted(distinct, np.sort(indexed))
                )
            ] |= INDEXED_FLAG
            return distinct, records

        return self.consult(build_count_records, FREQUENCY_QUERY)


def frequency_levels(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the approximate log2 of the corpus-wide count for each of a bundle's fingerprints.

    Equal fingerprints have the same level in all bundles. Level 0 guarantees there is no second
    occurrence. In very rare cases, a higher level is caused by a tag collision.
    """
    return levels[np.unique(hashes, return_inverse=True)[1]]
