"""Run manifests: one manifest per UTC date, with one row per gold table."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.text import format_utc_timestamp
from quayside.sources import sinks
from quayside.sources.schemas import to_ddl

MANIFEST_COLUMNS = {
    "output": "string",
    "rows": "bigint",
    "cols": "int",
    "uploaded_at": "string",
}


def to_utc(run_time: datetime) -> datetime:
    """Convert a run time to UTC. A naive datetime is assumed to be in UTC already."""
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def manifest_path(output_dir: str, run_date: date) -> str:
    """Return the manifest path for ``run_date``."""
    return storage.join_path(output_dir, "manifests", str(run_date))


def write_manifest(
    spark: SparkSession,
    output_dir: str,
    run_time: datetime,
    table_shapes: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Overwrite the manifest for the run's UTC date with the given row and column counts, and read it back."""
    run_time_utc = to_utc(run_time).replace(tzinfo=None)
    entries = ", ".join(
        f"'{name}', {n_rows}L, {n_cols}"
        for name, (n_rows, n_cols) in table_shapes.items()
    )
    manifest = spark.range(0, 1, numPartitions=1).select(
        F.expr(f"stack({len(table_shapes)}, {entries}) AS (output, rows, cols)"),
        format_utc_timestamp(f"TIMESTAMP_NTZ'{run_time_utc}'").alias("uploaded_at"),
    )
    return sinks.publish(manifest, manifest_path(output_dir, run_time_utc.date()))


def unpublish_manifest(spark: SparkSession, output_dir: str, run_date: date) -> None:
    """Unpublish the manifest for ``run_date``, because the tables it describes are about to change."""
    sinks.unpublish(spark, manifest_path(output_dir, run_date))


def read_manifests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published manifests for all dates under ``output_dir``, which may be a glob pattern."""
    data_dirs = [
        storage.join_path(table_path, *record["folders"])
        for table_path in sinks.list_published_tables(
            spark, storage.join_path(output_dir, "manifests", "*")
        )
        if (record := sinks.read_record(spark, table_path))
    ]
    return spark.read.schema(to_ddl(MANIFEST_COLUMNS)).parquet(*data_dirs)


def size_history(manifests: DataFrame) -> DataFrame:
    """Return each table's size per run date, with the change in row count since the previous run."""
    return manifests.selectExpr(
        "date(left(uploaded_at, 10)) AS run_date",
        "output",
        "rows",
        "cols",
        "rows - lag(rows) OVER (PARTITION BY output ORDER BY uploaded_at) AS rows_change",
    )
