"""File selection for a series stored as one table, with a column identifying each row's source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns


def list_file_labels(df: DataFrame, file_column: str) -> list:
    """Collect the distinct file dates or years in ascending order. The list has at most one entry per calendar day."""
    return sorted(
        label for (label,) in df.select(file_column).dropna().distinct().collect()
    )


def latest_files(df: DataFrame, file_column: str, n_files: int) -> DataFrame:
    """Return rows from the latest ``n_files`` files. The cutoff is pushed down to the scan to skip older data."""
    files = df.selectExpr(f"{file_column} AS file")
    if n_files == 1:
        return df.filter(F.col(file_column) == files.agg(F.max("file")).scalar())
    cutoff = files.distinct().orderBy(F.desc("file")).limit(n_files).agg(F.min("file"))
    return df.filter(F.col(file_column) >= cutoff.scalar())


def largest_files(df: DataFrame, file_column: str, n_files: int) -> DataFrame:
    """Return rows from the ``n_files`` largest files by row count. Ties go to the earlier file."""
    top_files = largest_file_sizes(df, file_column, n_files).select(file_column)
    return df.join(F.broadcast(top_files), file_column, "semi").select(df.columns)


def largest_file_sizes(df: DataFrame, file_column: str, n_files: int) -> DataFrame:
    """Return the ``n_files`` largest files with their row counts in ``n_rows``, largest first."""
    row_counts = df.groupBy(file_column).agg(*alias_columns(n_rows="count(*)"))
    return row_counts.orderBy(F.desc("n_rows"), file_column).limit(n_files)


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``snapshot_date``, with ``snapshot_no``, ``previous_date`` and ``next_date``.

    The result has at most one row per calendar day regardless of snapshot size, so it is safe to broadcast.
    """
    dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .agg(*alias_columns(dates="sort_array(collect_list(snapshot_date))"))
    )
    return dates.selectExpr(
        "dates", "posexplode(dates) AS (snapshot_no, snapshot_date)"
    ).selectExpr(
        "snapshot_date",
        "snapshot_no",
        "get(dates, snapshot_no - 1) AS previous_date",
        "get(dates, snapshot_no + 1) AS next_date",
    )
