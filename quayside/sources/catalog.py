"""Source file discovery based only on directory listings.

A *delivery* is an entry whose name ends in ``.parquet``: either a single file or a directory of
part files that is treated as one file.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.columns import alias_columns
from quayside.operators.rows import union_by_name, get_parallelism
from quayside.sources.schemas import SourceError

# Captures the last ISO date in a name. The regex behaves the same in Python and Spark.
FILE_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def require_source(spark: SparkSession, location: str, source: str) -> None:
    """Raise a ``SourceError`` naming the source if its location does not exist."""
    if not storage.exists(spark, location):
        raise SourceError(f"source {source} is missing: nothing at {location}")


def list_deliveries(spark: SparkSession, source_dir: str) -> list[str]:
    """Recursively list the deliveries under ``source_dir``, sorted by path. Hidden entries are skipped."""
    deliveries = []
    for entry in storage.glob_paths(spark, storage.join_path(source_dir, "[!_.]*")):
        if entry.endswith(".parquet"):
            deliveries.append(entry)
        elif storage.is_folder(spark, entry):
            deliveries += list_deliveries(spark, entry)
    return sorted(deliveries)


def parse_delivery_date(delivery: str) -> date | None:
    """Parse the date from a delivery's path, or return None if it has no date."""
    match = re.match(FILE_DATE_PATTERN, delivery)
    return date.fromisoformat(match[1]) if match else None


def year_folders(spark: SparkSession, source_dir: str) -> dict[int, str]:
    """Return the ``year=NNNN`` partition paths under ``source_dir`` that contain Parquet files, keyed by year."""
    candidates = storage.glob_paths(
        spark, storage.join_path(source_dir, "year=[0-9][0-9][0-9][0-9]")
    )
    return {
        int(path[-4:]): path
        for path in candidates
        if storage.glob_exists(spark, f"{path}/*.parquet")
    }


def list_data_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """List the path, length and modification time of every data file in ``locations`` without reading contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    # Coalesce because Spark would otherwise launch a task per large file, even though no content is read.
    return files.drop("content").coalesce(get_parallelism(files))


def delivery_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per delivery under ``source_dir``, with its relative path (``delivery``) and ``size_bytes``."""
    start = len(storage.qualify_path(spark, source_dir)) + 2
    delivery = F.regexp_extract(
        F.expr(f"substr(path, {start})"), r"^(.*?\.parquet)(/|$)", 1
    )
    return (
        list_data_files(spark, [source_dir])
        .groupBy(delivery.alias("delivery"))
        .agg(*alias_columns(size_bytes="sum(length)"))
        .filter("delivery != ''")
    )


def list_largest_deliveries(
    spark: SparkSession, source_dir: str, limit: int, as_of: date | None = None
) -> list[str]:
    """List the ``limit`` largest deliveries by bytes, excluding any dated after ``as_of``. Ties are broken by name."""
    sizes = delivery_sizes(spark, source_dir)
    if as_of:
        delivery_date = F.regexp_extract("delivery", FILE_DATE_PATTERN, 1).try_cast(
            "date"
        )
        sizes = sizes.filter(delivery_date.isNull() | (delivery_date <= as_of))
    largest = sizes.orderBy(F.desc("size_bytes"), "delivery").take(limit)
    return [storage.join_path(source_dir, row.delivery) for row in largest]


def file_catalog(spark: SparkSession, source_dirs: Mapping[str, str]) -> DataFrame:
    """Return one row per delivery in each source directory, with its size and its rank by name."""
    for source, path in source_dirs.items():
        require_source(spark, path, source)
    sizes = union_by_name(
        delivery_sizes(spark, path).withColumn("source", F.lit(name))
        for name, path in source_dirs.items()
    )
    return sizes.selectExpr(
        "source",
        "substring_index(delivery, '/', -1) AS file_name",
        "row_number() OVER (PARTITION BY source ORDER BY delivery) AS name_rank",
        "size_bytes",
    )


def fingerprints(
    spark: SparkSession, locations: Mapping[str, Sequence[str]]
) -> dict[str, dict[str, int]]:
    """Return each source's number of ``files``, total ``bytes``, and a ``digest`` that changes when any file does."""
    result = {source: {"files": 0, "bytes": 0, "digest": 0} for source in locations}
    listings = union_by_name(
        list_data_files(spark, paths).withColumn("source", F.lit(source))
        for source, paths in locations.items()
        if paths
    )
    summaries = listings.groupBy("source").agg(
        *alias_columns(
            files="count(*)",
            bytes="sum(length)",
            digest="bit_xor(xxhash64(path, length, modificationTime))",
        )
    )
    for row in summaries.collect():
        result[row.source] = {
            "files": row.files,
            "bytes": row.bytes,
            "digest": row.digest,
        }
    return result
