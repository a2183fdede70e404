"""Readers for each source file layout. All return DataFrames with the declared schema."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType, StructType

from quayside.functions.columns import alias_columns
from quayside.operators.rows import union_by_name
from quayside.session import run_concurrently
from quayside.sources import catalog
from quayside.sources.schemas import (
    SERIES_COLUMN,
    SOURCE_COLUMNS,
    SourceError,
    conform_to_schema,
)
from quayside.staging import stage

log = logging.getLogger(__name__)

# Spark error conditions for a file with no valid footer and for an empty folder.
NOT_PARQUET_ERRORS = ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


def read_table(
    spark: SparkSession, path: str, source: str, *, exact_types: bool = False
) -> DataFrame:
    """Read a source stored as a single Parquet table."""
    catalog.require_source(spark, path, source)
    return conform_to_schema(spark.read.parquet(path), source, exact_types=exact_types)


def date_from_file_name() -> Column:
    """Extract the date from each row's input file name, or null if the name has no date."""
    return F.regexp_extract(
        "_metadata.file_path", catalog.FILE_DATE_PATTERN, 1
    ).try_cast("date")


def _read_schema(spark: SparkSession, path: str) -> StructType:
    return (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(path)
        .schema
    )


def _scan_by_schema(
    spark: SparkSession, schemas: Mapping[str, StructType], **options: bool
) -> list[DataFrame]:
    """Group deliveries by schema and return one scan per group."""
    paths_by_schema = defaultdict(list)
    for path, schema in schemas.items():
        paths_by_schema[schema].append(path)
    return [
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def _conform_and_union(
    scans: Sequence[DataFrame], source: str, exact_types: bool, keep_extra: bool
) -> DataFrame:
    """Cast each scan separately, then union by name. Extra columns with incompatible types become strings."""
    declared_types = SOURCE_COLUMNS[source]
    series_column = SERIES_COLUMN[source]
    types_by_column = defaultdict(set)
    for field in (field for scan in scans for field in scan.schema):
        types_by_column[field.name.lower()] |= {field.dataType} - {NullType()}
    numeric_columns = {
        name
        for name, dtypes in types_by_column.items()
        if all(isinstance(dtype, NumericType) for dtype in dtypes)
    }
    conflicting_columns = {
        name for name, dtypes in types_by_column.items() if len(dtypes) > 1
    } - numeric_columns

    def conform_scan(scan: DataFrame) -> DataFrame:
        scan_columns = {name.lower(): name for name in scan.columns}
        updates = {
            name: F.lit(None).cast(declared_types[name])
            for name in (declared_types.keys() & types_by_column.keys())
            - scan_columns.keys()
        }
        updates |= {
            scan_columns[name]: F.col(f"`{name}`").cast("string")
            for name in (conflicting_columns & scan_columns.keys())
            - declared_types.keys()
        }
        stored_date = (
            F.col(series_column).cast("string").try_cast("date")
            if series_column in scan_columns
            else F.lit(None)
        )
        updates[series_column] = F.coalesce(date_from_file_name(), stored_date)
        return conform_to_schema(
            scan.withColumns(updates),
            source,
            exact_types=exact_types,
            keep_extra=keep_extra,
        )

    return union_by_name(map(conform_scan, scans))


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], source: str, *, exact_types: bool = False
) -> DataFrame:
    """Read dated files and union them by column name, filling columns missing from a file with nulls."""
    schemas = run_concurrently(
        spark, (partial(_read_schema, spark, path) for path in paths)
    )
    return _conform_and_union(
        _scan_by_schema(spark, dict(zip(paths, schemas))),
        source,
        exact_types,
        keep_extra=False,
    )


def read_each_delivery(
    spark: SparkSession, paths: Sequence[str], source: str
) -> DataFrame:
    """Read and union a small number of dated files, requiring all declared columns in each file."""
    return union_by_name(
        run_concurrently(
            spark, (partial(read_deliveries, spark, [path], source) for path in paths)
        )
    )


def require_deliveries(spark: SparkSession, folder: str, source: str) -> list[str]:
    """Return a source's delivery paths sorted by name, or raise ``SourceError`` if there are none."""
    paths = catalog.list_deliveries(spark, folder)
    if not paths:
        raise SourceError(f"source {source} is missing: no Parquet file in {folder}")
    return paths


def read_latest_snapshot(
    spark: SparkSession, folder: str, source: str = "fartoy"
) -> DataFrame:
    """Read the latest snapshot by file name, regardless of modification time."""
    latest_path = require_deliveries(spark, folder, source)[-1]
    log.info("%s: reading snapshot %s", source, latest_path)
    return read_deliveries(spark, [latest_path], source)


def read_year_folders(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] | None = None,
    *,
    exact_types: bool = False,
) -> DataFrame:
    """Read landings from the ``year=NNNN`` partitions for ``years`` (default: all), adding ``file_year``.

    Missing partitions are skipped, but at least one must exist. Each year is validated and
    cast separately, because column types can drift between years.
    """
    paths_by_year = catalog.year_folders(spark, folder)
    requested_years = sorted(paths_by_year if years is None else set(years))
    found_years = [year for year in requested_years if year in paths_by_year]
    if not found_years:
        raise SourceError(
            f"source fangstdata is missing: none of the years {requested_years} in {folder}"
        )
    log.info("fangstdata: found the years %s of %s", found_years, requested_years)

    def read_year(year: int) -> DataFrame:
        raw_df = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        ).parquet(paths_by_year[year])
        return conform_to_schema(
            raw_df.withColumn("file_year", F.lit(year)),
            "fangstdata",
            exact_types=exact_types,
        )

    return union_by_name(
        run_concurrently(spark, (partial(read_year, year) for year in found_years))
    )


def read_largest_files(
    spark: SparkSession, folder: str, count: int, source: str = "nsr"
) -> DataFrame:
    """Read and union the ``count`` largest deliveries by size in bytes."""
    require_deliveries(spark, folder, source)
    return read_each_delivery(
        spark, catalog.list_largest_deliveries(spark, folder, count), source
    )


def read_recent_files(
    spark: SparkSession, folder: str, count: int, source: str = "ledger"
) -> DataFrame:
    """Read the last ``count`` deliveries by name, keeping any extra columns.

    Unreadable deliveries are skipped without falling back to older ones.
    """
    recent_paths = require_deliveries(spark, folder, source)[-count:]
    return read_intact_deliveries(spark, recent_paths, source, keep_extra=True)


def read_intact_deliveries(
    spark: SparkSession,
    paths: Sequence[str],
    source: str,
    *,
    exact_types: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Like ``read_deliveries``, but log and skip an entire delivery if any part of it is corrupt.

    Spark's ``ignoreCorruptFiles`` alone would silently keep the rows read before the corruption. Instead,
    the files are decoded once into a staging table, whose row counts are checked against the Parquet footers.
    """
    path_schemas = zip(
        paths,
        run_concurrently(
            spark, (partial(_try_read_schema, spark, path) for path in paths)
        ),
    )
    schemas = {path: schema for path, schema in path_schemas if schema is not None}
    if not schemas:
        raise SourceError(f"source {source} has no readable file")
    # Truncate each part file's path to the delivery it belongs to.
    depth = f"{paths[0]}/".count(".parquet/")
    delivery_columns = alias_columns(
        _delivery=f"substring_index(_metadata.file_path || '/', '.parquet/', {depth}) || '.parquet'"
    )
    scans = [
        scan.select("*", *delivery_columns)
        for scan in _scan_by_schema(spark, schemas, ignoreCorruptFiles=True)
    ]
    staged_df = stage(_conform_and_union(scans, source, exact_types, keep_extra=True))

    expected_counts = dict(
        union_by_name(scan.select("_delivery") for scan in scans)
        .groupBy("_delivery")
        .count()
        .collect()
    )
    actual_counts = dict(staged_df.groupBy("_delivery").count().collect())
    corrupt_paths = [
        delivery
        for delivery, n_rows in expected_counts.items()
        if actual_counts.get(delivery) != n_rows
    ]
    for delivery in sorted([*(paths - schemas.keys()), *map(unquote, corrupt_paths)]):
        log.warning("%s: skipping unreadable file %s", source, delivery)
    if len(corrupt_paths) == len(schemas):
        raise SourceError(f"source {source} has no readable file")
    n_rows = sum(
        n_rows
        for delivery, n_rows in actual_counts.items()
        if delivery not in corrupt_paths
    )
    log.info(
        "%s: %d rows from %d of %d files",
        source,
        n_rows,
        len(schemas) - len(corrupt_paths),
        len(paths),
    )
    valid_df = staged_df.filter(~F.col("_delivery").isin(corrupt_paths)).drop(
        "_delivery"
    )
    return valid_df if keep_extra else valid_df.select(*SOURCE_COLUMNS[source])


def _try_read_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        return _read_schema(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        if not any(condition in str(error) for condition in NOT_PARQUET_ERRORS):
            raise
        return None
