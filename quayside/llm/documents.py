"""Shared helpers for document DataFrames: text sanitization, batch mapping, staging and filtering."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import as_column
from quayside.llm.arrays import slices_by_bytes
from quayside.operators.rows import top_n_per_key
from quayside.staging import stage_with_metrics

BATCH_BYTES = 2 << 20
# Sort key for null ids, so they come last when documents are ordered by id.
MAX_RANK = 2**63 - 1
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, the full sanitized ``text`` and ``extra_cols``, to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF over a text column and any extra columns, calling ``func`` once per ``batch_bytes`` of text.

    Spark batches by row count, so the byte size of its batches varies with text length.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        chunks = slices_by_bytes(columns[0], batch_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` of ``text`` and return its output columns as a DataFrame."""

    def apply_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], batch_bytes):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(apply_in_batches, schema)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` like ``settle`` and compute the given aggregate metrics in the same pass."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stage_with_metrics(df, **metrics)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared staging directory and let Spark delete its shuffle files immediately.

    A multi-step job then only needs disk space for its largest step, rather than for all steps combined.
    """
    return materialize_with_metrics(df)[0]


def keep_selected_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per (``doc_id``, ``text_sha256``) in ``selected_df``, preserving all columns.

    Among rows with the same key, non-null text takes precedence. Remaining ties are broken arbitrarily.
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK)).alias("rank")
    keyed_df = docs.select(
        rank,
        F.sha2(sanitize_text(), 256).alias("text_sha256"),
        F.struct("*").alias("document"),
    )
    deduped_df = top_n_per_key(
        keyed_df,
        ["rank", "text_sha256"],
        [F.col("document.text").isNull()],
        1,
        "copy_no",
    )
    return deduped_df.join(
        selected_df.select(rank, "text_sha256"), ["rank", "text_sha256"], "semi"
    ).select("document.*")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
