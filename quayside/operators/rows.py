"""Generic row-level DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism (one task per core) as a partition count for small but compute-heavy data.

    By default, Spark sizes partitions by bytes and would process such data in a single task.
    """
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cluster cores, to parallelize expensive per-row work.

    A scan that already has enough partitions is returned unchanged.
    """
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes
    at most ``n`` rows per partition. By default, this optimization applies for ``n`` up to 1000.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order, 1, "place_in_key").drop("place_in_key")


def flag_duplicates(
    df: DataFrame, flag_column: str, per_task: int = 100_000
) -> DataFrame:
    """Add ``flag_column``, which is false for one row in each set of identical rows and true for its duplicates.

    A window would sort all copies of a row in one task. Instead, copies are counted before the shuffle
    and re-expanded after it. Copies beyond ``per_task`` are distributed across the cluster in batches.
    """
    row_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS n_copies"))
    first_batches = row_counts.withColumn("lot_start", F.expr("1L"))
    overflow_batches = row_counts.filter(f"n_copies > {per_task}").withColumn(
        "lot_start",
        F.expr(f"explode(sequence({per_task + 1}L, n_copies, {per_task}L))"),
    )
    batches = first_batches.union(
        overflow_batches.repartition(get_parallelism(df), *overflow_batches.columns)
    )
    copy_no = F.expr(
        f"explode(sequence(lot_start, least(n_copies, lot_start + {per_task - 1})))"
    )
    return batches.withColumn("copy_no", copy_no).select(
        *df.columns, F.expr(f"copy_no > 1 AS {flag_column}")
    )
