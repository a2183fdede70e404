"""Exact ranks, running totals and percentiles for groups that are too large for one task.

Spark's window functions sort a whole group in one task, and its exact ``percentile`` holds the
group's values in one task's memory. This module splits each group into ordered buckets that are
processed in parallel. Only one summary row per bucket is combined at the group level.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import Expression, as_column, alias_columns
from quayside.operators.joins import lookup_join
from quayside.staging import stage, stage_with_metrics

BANDS_PER_LOG_UNIT = 256
SPLITS_PER_PASS = 1024
VALUES_PER_TASK = 2_000_000


def value_band(value_column: str) -> Column:
    """Return a log-scale band number that is non-decreasing in the value. A band spans about 0.4% at any magnitude."""
    return F.expr(
        f"floor(nanvl(signum({value_column}) * log1p(abs({value_column})), double('inf')) * {BANDS_PER_LOG_UNIT})"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    piece: Expression,
    order: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per group, up to and including the current row.

    Each column in ``sums`` adds ``running_<column>`` and the group's ``total_<column>``; each column
    in ``maxima`` adds ``running_<column>``. ``piece`` assigns rows to buckets within a group and must
    be non-decreasing along ``order``. Null keys form their own groups.
    """
    bucketed = df.withColumn(
        "piece", F.struct(*keys, as_column(piece).alias("piece_no"))
    )
    bucket_aggs = bucketed.groupBy("piece").agg(
        *alias_columns(
            **{name: f"sum({name})" for name in sums},
            **{name: f"max({name})" for name in maxima},
        )
    )
    group_window = Window.partitionBy(*(f"piece.{key}" for key in keys)).orderBy(
        "piece.piece_no"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_aggs = bucket_aggs.select(
        "piece",
        *(F.sum(name).over(preceding_window).alias(f"before_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
        *(
            F.max(name).over(preceding_window).alias(f"before_{name}")
            for name in maxima
        ),
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = bucketed.select(
        "*",
        *(F.sum(name).over(running_window).alias(f"within_{name}") for name in sums),
        *(F.max(name).over(running_window).alias(f"within_{name}") for name in maxima),
    )
    return local_aggs.join(prefix_aggs, "piece").selectExpr(
        *df.columns,
        *(
            f"coalesce(before_{name}, 0) + within_{name} AS running_{name}"
            for name in sums
        ),
        *(f"total_{name}" for name in sums),
        *(
            f"greatest(before_{name}, within_{name}) AS running_{name}"
            for name in maxima
        ),
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a zero-based global row index sorted by ``order``. The index is deterministic if ``order`` has no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stage(
        sorted_df.select(
            "*",
            *alias_columns(
                piece="spark_partition_id()", serial="monotonically_increasing_id()"
            ),
        )
    )
    offsets = staged.groupBy("piece").agg(
        *alias_columns(
            shift="sum(count(*)) OVER (ORDER BY piece) - count(*) - min(serial)"
        )
    )
    return lookup_join(staged, offsets, "piece").selectExpr(
        *df.columns, f"serial + shift AS {index_column}"
    )


def value_ranks(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return rank statistics with one row per group and distinct non-null value of ``value_column``.

    ``n_below``, ``n_equal`` and ``n_above`` count the rows with a smaller, equal and greater value,
    and sum to ``n_group``. Each task processes the distinct values of one ``value_band``. For counts
    and rounded amounts, that cardinality stays low regardless of group size.
    """
    value_counts = (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(*keys, value_column)
        .agg(*alias_columns(n="count(*)"))
    )
    return with_running_aggregates(
        value_counts, keys, value_band(value_column), [value_column], sums=["n"]
    ).selectExpr(
        *keys,
        value_column,
        "running_n - n AS n_below",
        "n AS n_equal",
        "total_n - running_n AS n_above",
        "total_n AS n_group",
    )


def percentile_from_ranks(value_column: str, fraction: float) -> Column:
    """Build an aggregate that computes a group's exact, linearly interpolated percentile from ``value_ranks`` output."""
    position = f"({fraction}D * (n_group - 1))"

    def value_at_rank(rank: str) -> str:
        return f"max(if({rank} >= n_below AND {rank} < n_below + n_equal, double({value_column}), NULL))"

    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return ``n_group`` and one exact percentile per named fraction for each group with a non-null value.

    A histogram, partially aggregated before the shuffle, identifies the bins that contain the target
    ranks. Only values in those bins are processed further. The bins are subdivided as long as any
    has more than ``values_per_task`` values that are not all equal. ``df`` is scanned once per pass,
    normally twice in total, so it should be materialized.
    """
    values = df.filter(f"{value_column} IS NOT NULL").select(
        *keys,
        *alias_columns(value=f"double({value_column})", band=value_band(value_column)),
    )
    has_target_rank = " OR ".join(
        f"(ceil({fraction}D * (n_group - 1)) >= n_below AND floor({fraction}D * (n_group - 1)) < n_below + n_equal)"
        for fraction in fractions.values()
    )
    bin_aggs = alias_columns(n_equal="count(*)", low="min(value)", high="max(value)")

    def count_preceding(*extra_keys: str) -> Column:
        running_window = (
            Window.partitionBy(*keys, *extra_keys)
            .orderBy("low")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("n_equal").over(running_window) - F.col("n_equal")

    def split_bins(bins: DataFrame, split_expr: str) -> DataFrame:
        bin_values = lookup_join(
            values, bins, [*keys, "band"], "inner", nulls_match=True
        ).filter("value BETWEEN low AND high")
        sub_bins = bin_values.groupBy(
            *keys, "band", "n_group", "n_below", *alias_columns(part=split_expr)
        ).agg(*bin_aggs)
        return (
            sub_bins.withColumn(
                "n_below", F.col("n_below") + count_preceding("n_below")
            )
            .filter(has_target_rank)
            .drop("part")
        )

    bins = (
        values.groupBy(*keys, "band")
        .agg(*bin_aggs)
        .withColumns(
            {
                "n_below": count_preceding(),
                "n_group": F.sum("n_equal").over(Window.partitionBy(*keys)),
            }
        )
        .filter(has_target_rank)
    )
    while True:
        bins, metrics = stage_with_metrics(
            bins, fullest="max(if(low < high, n_equal, 0))"
        )
        if (metrics["fullest"] or 0) <= values_per_task:
            break
        bins = split_bins(bins, f"width_bucket(value, low, high, {SPLITS_PER_PASS})")
    single_value_bins = split_bins(bins, "value") if metrics["fullest"] else bins
    percentiles = {
        name: percentile_from_ranks("low", fraction)
        for name, fraction in fractions.items()
    }
    return single_value_bins.groupBy(*keys).agg(
        *alias_columns(n_group="max(n_group)", **percentiles)
    )
