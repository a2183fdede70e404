"""Atomic table writes, including on storage that does not support directory renames.

Table layout::

    version-<id>/rows/     Snappy Parquet, written once and never moved
    _records/<number>.json

The highest-numbered version record lists the table's data folders and records its inputs for later
runs. Publishing only adds that one small file, so a failure at any step leaves either the old or
the new version visible. Each table supports only one writer at a time.
"""

import logging
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.rows import union_by_name
from quayside.staging import create_scratch_folder, write_with_metrics

log = logging.getLogger(__name__)

RECORDS_DIR = "_records"
VersionRecord = dict[str, Any]


def _list_record_files(spark: SparkSession, table: str) -> list[str]:
    return storage.glob_paths(spark, storage.join_path(table, RECORDS_DIR, "*.json"))


def _add_record(spark: SparkSession, table: str, record: VersionRecord) -> None:
    latest_id = max(
        (
            int(file.rpartition("/")[2].removesuffix(".json"))
            for file in _list_record_files(spark, table)
        ),
        default=0,
    )
    storage.write_json(
        spark,
        storage.join_path(table, RECORDS_DIR, f"{latest_id + 1:010d}.json"),
        record,
    )


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]


def list_published_tables(spark: SparkSession, pattern: str) -> list[str]:
    """List the tables matching a glob pattern that have been published at least once, sorted by name."""
    return sorted(
        {
            file.rpartition(f"/{RECORDS_DIR}/")[0]
            for file in _list_record_files(spark, pattern)
        }
    )


def read_record(spark: SparkSession, table: str) -> VersionRecord | None:
    """Return the table's current version record, or None if it has no current version."""
    files = _list_record_files(spark, table)
    return (storage.read_json(spark, files[-1]) or None) if files else None


def write_record(spark: SparkSession, folder: str, **metadata: Any) -> VersionRecord:
    """Write and return a metadata-only record that ``read_record`` can load from ``folder``."""
    _add_record(spark, folder, metadata)
    return metadata


def read_version(spark: SparkSession, table: str, record: VersionRecord) -> DataFrame:
    """Read the version described by ``record``. It remains readable after the table is replaced."""
    version_dfs = [
        spark.read.schema(record["schema"])
        .option("basePath", storage.join_path(table, version, "rows"))
        .parquet(*(storage.join_path(table, folder) for folder in folders))
        for version, folders in groupby(sorted(record["folders"]), _parse_version)
    ]
    df = (
        union_by_name(version_dfs)
        if version_dfs
        else spark.read.schema(record["schema"]).parquet()
    )
    return df.selectExpr(*(f"`{name}`" for name in record["columns"]))


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read the current version of a table."""
    record = read_record(spark, table)
    if record is None:
        raise FileNotFoundError(f"no table is published at {table}")
    return read_version(spark, table, record)


def list_unused_versions(spark: SparkSession, table: str) -> list[str]:
    """List folders of superseded versions and abandoned drafts, which can be deleted once no job is using them."""
    active_versions = set(
        map(_parse_version, (read_record(spark, table) or {}).get("folders", ()))
    )
    version_folders = storage.glob_paths(spark, storage.join_path(table, "version-*"))
    return [
        folder
        for folder in version_folders
        if folder.rpartition("/")[2] not in active_versions
    ]


def unpublish(spark: SparkSession, table: str) -> None:
    """Clear the table's current version by appending an empty record."""
    if read_record(spark, table):
        _add_record(spark, table, {})


class DraftVersion:
    """An uncommitted version of ``table``. Writes ``df`` on creation, but is hidden from readers until published."""

    def __init__(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = df.sparkSession
        self.table = table
        self._version = storage.TemporaryFolder(self.spark, table, "version")
        self._rows = f"{self._version.location.rpartition('/')[2]}/rows"
        self._record = {
            "rows": write_with_metrics(
                df, storage.join_path(table, self._rows), partition_by, n="count(*)"
            )["n"],
            "cols": len(df.columns),
            "columns": df.columns,
            "schema": ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
            "folders": [self._rows],
        }

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the draft, by default using the session that wrote it."""
        return read_version(spark or self.spark, self.table, self._record)

    def publish(self, **metadata: Any) -> VersionRecord:
        """Commit the draft as the current version, log its row count, and return its record with ``metadata``."""
        self._version.keep()
        _add_record(self.spark, self.table, self._record | metadata)
        log.info("%s: wrote %d rows", self.table, self._record["rows"])
        return self._record | metadata

    def publish_partitions(
        self, column: str, values: Iterable[int], **metadata: Any
    ) -> VersionRecord:
        """Atomically overwrite only the ``column=<value>`` partitions. Those with no rows in the draft are cleared."""
        partitions = [f"{column}={value}" for value in values]
        current_folders = (read_record(self.spark, self.table) or {}).get("folders", ())
        unchanged_folders = [
            folder
            for folder in current_folders
            if folder.rpartition("/")[2] not in partitions
        ]
        draft_folders = [f"{self._rows}/{partition}" for partition in partitions]
        new_folders = [
            folder
            for folder in draft_folders
            if storage.exists(self.spark, storage.join_path(self.table, folder))
        ]
        return self.publish(
            folders=unchanged_folders + new_folders, rows=None, **metadata
        )

    def discard(self) -> None:
        """Delete a draft that will not be published."""
        self._version.remove()


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``table`` with ``df``, log the row count, and read back the published version."""
    return read_version(
        df.sparkSession, table, DraftVersion(df, table, partition_by).publish()
    )


def publish_with_quarantine(
    df: DataFrame, table: str, condition: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish the rows that meet ``accepted`` under ``outcome=accepted``, the rest under ``outcome=quarantine``.

    Both are written in one pass and replaced together, so they always add up to the input.
    """
    classified_df = df.withColumn(
        "outcome", F.expr(f"if({condition}, 'accepted', 'quarantine')")
    )
    return publish(classified_df, table, ["outcome", *partition_by])


def write_year_folders(landings_df: DataFrame, folder: str) -> None:
    """Write landing lines to a new folder in the source layout: one ``year=NNNN`` partition per ``file_year``."""
    write_with_metrics(
        landings_df.withColumnRenamed("file_year", "year"), folder, ["year"]
    )


def list_partition_values(spark: SparkSession, table: str) -> list[int]:
    """List the partition values of a table published with ``publish_partitions``, in ascending order."""
    return sorted(
        int(folder.rpartition("=")[2])
        for folder in (read_record(spark, table) or {}).get("folders", ())
    )


def read_partitions(table: str, like: DataFrame) -> DataFrame:
    """Read the current version, or return an empty DataFrame with the schema of ``like`` if none is published."""
    record = read_record(like.sparkSession, table)
    return read_version(like.sparkSession, table, record) if record else like.limit(0)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for table ``name`` under ``output_dir``, falling back to a scratch folder if that is unset."""
    return storage.join_path(output_dir or create_scratch_folder(spark, "output"), name)
