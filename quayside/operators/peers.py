"""Peer benchmarks for vessels with the same length group and gear."""

from pyspark.sql import Column, DataFrame

from quayside.functions.columns import alias_columns
from quayside.operators.catch import CATCH_KEY, filter_with_owner
from quayside.operators.joins import lookup_join
from quayside.operators.ranking import percentile_from_ranks, value_ranks
from quayside.staging import stage

PEER_GROUP = ["length_group", "primary_gear"]

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def filter_active_owned(catch: DataFrame, year: int | None = None) -> DataFrame:
    """Return vessel-years eligible as peers (with an owner and a positive catch), optionally limited to ``year``."""
    active = filter_with_owner(catch).filter("catch_tonnes > 0")
    return active if year is None else active.filter(f"year = {year}")


def ref_groups(catch: DataFrame, year: int) -> DataFrame:
    """Compute the row count, exact catch quartiles, and median value and landing days per peer group in ``year``."""
    unpivoted = filter_active_owned(catch, year).selectExpr(
        *PEER_GROUP,
        "stack(3, 'tonnes', catch_tonnes, 'knok', catch_value_knok, 'days', double(landing_days)) AS (measure, amount)",
    )
    ranks = value_ranks(unpivoted, [*PEER_GROUP, "measure"], "amount")

    def get_percentile(measure: str, fraction: float) -> Column:
        return percentile_from_ranks(
            f"if(measure = '{measure}', amount, NULL)", fraction
        )

    # All three measures are non-null here, so they have the same n_group.
    return ranks.groupBy("length_group", *alias_columns(gear_type="primary_gear")).agg(
        *alias_columns(
            ref_n_vessels="max(n_group)",
            ref_catch_p25=get_percentile("tonnes", 0.25),
            ref_catch_p50=get_percentile("tonnes", 0.5),
            ref_catch_p75=get_percentile("tonnes", 0.75),
            ref_value_p50=get_percentile("knok", 0.5),
            ref_landing_days_p50=get_percentile("days", 0.5),
        )
    )


def ref_groups_approx(catch: DataFrame) -> DataFrame:
    """Approximate the ``ref_groups`` benchmarks for every year in a single pass, using bounded-size quantile sketches."""
    quartiles = (
        f"percentile_approx(catch_tonnes, array(0.25D, 0.5D, 0.75D), {SKETCH_ACCURACY})"
    )
    return (
        filter_active_owned(catch)
        .groupBy("year", "length_group", *alias_columns(gear_type="primary_gear"))
        .agg(
            *alias_columns(
                ref_n_vessels="count(*)",
                ref_catch_p25=f"{quartiles}[0]",
                ref_catch_p50=f"{quartiles}[1]",
                ref_catch_p75=f"{quartiles}[2]",
                ref_value_p50=f"percentile_approx(catch_value_knok, 0.5D, {SKETCH_ACCURACY})",
                ref_landing_days_p50=f"percentile_approx(double(landing_days), 0.5D, {SKETCH_ACCURACY})",
            )
        )
    )


def peer_ranks(catch: DataFrame) -> DataFrame:
    """Compute each active, owned vessel-year's catch rank, percentile and ratio to the median within its peer group."""
    group_keys = ["year", *PEER_GROUP]
    peers = stage(
        filter_active_owned(catch).select(*CATCH_KEY, *PEER_GROUP, "catch_tonnes")
    )
    ranks = stage(value_ranks(peers, group_keys, "catch_tonnes"))
    medians = ranks.groupBy(*group_keys).agg(
        *alias_columns(median=percentile_from_ranks("catch_tonnes", 0.5))
    )
    rank_metrics = lookup_join(ranks, medians, group_keys, nulls_match=True).selectExpr(
        *group_keys,
        "catch_tonnes",
        "n_group AS n_peers",
        "n_above + 1 AS catch_rank",
        "n_below / greatest(n_group - 1, 1) AS catch_percentile",
        "catch_tonnes / median AS vs_median",
    )
    return lookup_join(
        peers, rank_metrics, [*group_keys, "catch_tonnes"], nulls_match=True
    )
