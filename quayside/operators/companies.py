"""Catch metrics aggregated by vessel owner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.aggregates import total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import safe_divide
from quayside.operators.catch import filter_with_owner
from quayside.operators.events import ANNOUNCEMENTS
from quayside.operators.joins import lookup_join
from quayside.operators.landings import CATCH_YEAR, filter_by_catch_years
from quayside.operators.ranking import value_ranks
from quayside.operators.rows import union_by_name

LARGEST_OWNERS = 10


def vessel_counts(register: DataFrame) -> DataFrame:
    """Count the vessels of each owner as ``n_vessels``."""
    return (
        filter_with_owner(register)
        .groupBy("orgnr")
        .agg(*alias_columns(n_vessels="count(*)"))
    )


def owners_by_landing_id(register: DataFrame) -> DataFrame:
    """Map each owned vessel to its owner, keyed by the string vessel id used in the landing notes."""
    return filter_with_owner(register).selectExpr(
        "string(vessel_id) AS fartoy_id", "orgnr"
    )


def company_year_panel(
    catch: DataFrame, financials: DataFrame, ais_stats: DataFrame
) -> DataFrame:
    """Aggregate catch by owner and year, then join financials and AIS days so they are not counted per vessel."""
    totals = (
        filter_with_owner(catch)
        .groupBy("orgnr", "year")
        .agg(
            *alias_columns(
                n_vessels="count(DISTINCT fartoy_id)",
                catch_tonnes="sum(catch_tonnes)",
                catch_value_knok="sum(catch_value_knok)",
            )
        )
    )
    return (
        totals.join(
            financials.select("orgnr", "year", "revenue_knok", "net_income_knok"),
            ["orgnr", "year"],
            "left",
        )
        .join(ais_stats.select("orgnr", "ais_days"), "orgnr", "left")
        .withColumns(
            {
                "catch_to_revenue": safe_divide("catch_value_knok", "revenue_knok"),
                "company_cpue": safe_divide("catch_tonnes", "ais_days"),
            }
        )
    )


def owner_concentration(catch: DataFrame) -> DataFrame:
    """Compute the top ten owners' share of catch value and the Herfindahl and Gini indices by year and length group.

    The pairwise Gini sum is derived from ranks: each value is added once for every smaller value
    and subtracted once for every greater one.
    """
    group_keys = ["year", "length_group"]
    positive_value_catch = filter_with_owner(catch).filter("catch_value_knok > 0")
    owner_totals = positive_value_catch.groupBy(*group_keys, "orgnr").agg(
        *alias_columns(knok="sum(catch_value_knok)")
    )
    return (
        value_ranks(owner_totals, group_keys, "knok")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                n_owners="sum(n_equal)",
                total_knok="sum(knok * n_equal)",
                largest=f"sum(knok * least(n_equal, greatest({LARGEST_OWNERS} - n_above, 0)))",
                squares="sum(knok * knok * n_equal)",
                differences="sum(knok * n_equal * (n_below - n_above))",
            )
        )
        .selectExpr(
            *group_keys,
            "n_owners",
            "total_knok",
            "largest / total_knok AS top10_share",
            "squares / (total_knok * total_knok) AS hhi",
            "differences / (n_owners * total_knok) AS gini",
        )
    )


def catch_around_announcements(
    ledger: DataFrame, landings: DataFrame, register: DataFrame, days: int
) -> DataFrame:
    """Compute an owner's catch weight and landing days in the ``days`` days before and after each announcement date.

    Catch and announcements are first aggregated to one row per owner and day. A range window over
    that timeline avoids a range join, and its size is bounded by the number of calendar days.
    """
    vessel_days = (
        landings.filter("rundvekt > 0 AND siste_fangstdato IS NOT NULL")
        .groupBy("fartoy_id", *alias_columns(day="siste_fangstdato"))
        .agg(*alias_columns(kg="sum(rundvekt)"))
    )
    owner_catch = vessel_days.join(owners_by_landing_id(register), "fartoy_id").select(
        "orgnr", "day", "kg"
    )
    announcements = ledger.filter(
        f"data_source = '{ANNOUNCEMENTS}' AND valid_time IS NOT NULL"
    ).selectExpr("orgnr", "date(valid_time) AS day", "true AS announced")
    owner_announcements = lookup_join(
        announcements.distinct(), vessel_counts(register), "orgnr", "semi"
    )
    timeline = (
        union_by_name([owner_catch, owner_announcements])
        .groupBy("orgnr", "day")
        .agg(*alias_columns(kg="sum(kg)", announced="max(announced)"))
    )

    owner_window = "PARTITION BY orgnr ORDER BY unix_date(day)"
    window_before = (
        f"OVER ({owner_window} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    )
    window_after = (
        f"OVER ({owner_window} RANGE BETWEEN 1 FOLLOWING AND {days} FOLLOWING)"
    )
    window_totals = timeline.selectExpr(
        "orgnr",
        "day AS announced_on",
        f"coalesce(sum(kg) {window_before}, 0) AS kg_before",
        f"coalesce(sum(kg) {window_after}, 0) AS kg_after",
        f"count(kg) {window_before} AS days_before",
        f"count(kg) {window_after} AS days_after",
        "announced",
    )
    return window_totals.filter("announced").drop("announced")


def catch_value_drivers(
    landings: DataFrame, register: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Decompose each owner's year-over-year change in catch value into additive components.

    For a species caught in both years, ``volume_nok`` is the weight change times the prior price and
    ``price_nok`` is the price change times the current weight. Other species count as ``gained_nok``
    or ``dropped_nok``.
    """
    valid_landings = filter_by_catch_years(landings, years[0], years[-1]).filter(
        "rundvekt > 0 AND fangstverdi > 0"
    )
    vessel_sales = valid_landings.groupBy(
        "fartoy_id", "art", *alias_columns(year=CATCH_YEAR)
    ).agg(*alias_columns(kg="sum(rundvekt)", nok="sum(fangstverdi)"))
    stack_years_expr = """stack(2,
        year, kg, nok, NULL, NULL,
        year + 1, NULL, NULL, kg, nok
    ) AS (year, kg, nok, old_kg, old_nok)"""
    species_totals = (
        lookup_join(vessel_sales, owners_by_landing_id(register), "fartoy_id", "inner")
        .selectExpr("orgnr", "art", stack_years_expr)
        .filter(f"year BETWEEN {years[0] + 1} AND {years[-1]}")
        .groupBy("orgnr", "year", "art")
        .agg(
            *alias_columns(
                kg="sum(kg)",
                nok="sum(nok)",
                old_kg="sum(old_kg)",
                old_nok="sum(old_nok)",
            )
        )
    )
    return species_totals.groupBy("orgnr", "year").agg(
        *alias_columns(
            prior_nok=total("old_nok"),
            volume_nok=total("(kg - old_kg) * (old_nok / old_kg)"),
            price_nok=total("(nok / kg - old_nok / old_kg) * kg"),
            gained_nok=total("if(old_nok IS NULL, nok, 0)"),
            dropped_nok=total("if(nok IS NULL, old_nok, 0)"),
            value_nok=total("nok"),
        )
    )
