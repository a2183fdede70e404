"""The three gold tables and the joins that build them.

All joins are left joins, and none deduplicates. A call sign with two transmitters, or a
company-year with two financial statements, therefore fans out into two rows;
``quality.find_duplicate_gold_keys`` reports the affected keys. Company-level metrics are repeated
for each of the company's vessels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import DEFAULTS, FocalBank, Settings
from quayside.functions.aggregates import rounded_mean, rounded_mean_of_tenths
from quayside.functions.columns import alias_columns
from quayside.functions.measures import (
    vessel_age_in_year,
    percent_change,
    safe_divide,
    round_half_away_from_zero,
)
from quayside.operators.accounts import AMOUNTS
from quayside.operators.ais import POSITION_COLUMNS
from quayside.operators.catch import filter_with_owner
from quayside.operators.events import LATEST_COLUMNS
from quayside.operators.joins import lookup_join, lookup_join_many
from quayside.operators.liens import with_segment_label
from quayside.operators.peers import PEER_GROUP

IDENTITY_COLUMNS = ["vessel_id", "orgnr", "vessel_name", "callsign"]
SPECIFICATION_COLUMNS = [
    "municipality_code",
    "length",
    "build_year",
    "rebuild_year",
    "engine_power_kw",
    "gt",
    "vessel_age",
]
CATCH_COLUMNS = [
    "length_group",
    "gear_types",
    "primary_gear",
    "catch_tonnes",
    "catch_value_knok",
    "landing_days",
    "n_species",
    "max_crew",
]
PRIOR_CATCH_COLUMNS = ["prior_catch", "prior_value", "prior_days"]
AIS_ACTIVITY_COLUMNS = [
    "ais_days",
    "n_positions",
    "positions_underway",
    "ais_first_seen",
    "ais_last_seen",
]
LAST_POSITION_COLUMNS = list(POSITION_COLUMNS.values())
LENDING_COLUMNS = [
    "bank_segment",
    "dnb_belop",
    "other_belop",
    "n_liens",
    "other_bank_names",
]
BENCHMARK_COLUMNS = [
    "ref_catch_p25",
    "ref_catch_p50",
    "ref_catch_p75",
    "ref_value_p50",
    "ref_landing_days_p50",
]
EVENT_COLUMNS = [
    *(column for name in LATEST_COLUMNS.values() for column in (name, f"{name}_ts")),
    "kunngj_count_60d",
]
CAPACITY_KEY = ["year", "length_group", "gear_type"]


def owner_facts(
    register: DataFrame, ais_stats: DataFrame, segments: DataFrame, bank: FocalBank
) -> DataFrame:
    """Return every owner in the register with its AIS activity and lending metrics.

    Pre-joining these narrow tables means the wide vessel rows are shuffled by company once instead
    of once per table.
    """
    lending = with_segment_label(segments, bank).select("orgnr", *LENDING_COLUMNS)
    return (
        filter_with_owner(register)
        .select("orgnr")
        .distinct()
        .join(ais_stats, "orgnr", "left")
        .join(lending, "orgnr", "left")
    )


def with_owner_facts(
    vessels: DataFrame, owners: DataFrame, events: DataFrame
) -> DataFrame:
    """Enrich vessels with their owner's ``owner_facts`` and latest events."""
    return lookup_join(vessels, owners.join(events, "orgnr", "left"), "orgnr")


def with_same_year_accounts(catch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each vessel-year to its owner's accounts for the same year."""
    return lookup_join_many(catch, accounts, ["orgnr", "year"])


def with_accounts_for_year(df: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Join each row to its company's accounts for ``year``."""
    return lookup_join_many(df, accounts.filter(f"year = {year}").drop("year"), "orgnr")


def vessel_profiles(register: DataFrame, age_year: int) -> DataFrame:
    """Rename register columns to match the portfolio schema and add vessel age."""
    renamed = register.withColumnsRenamed(
        {"name": "vessel_name", "radio_call_sign": "callsign", "tonnage_gt": "gt"}
    )
    return renamed.withColumn(
        "vessel_age", vessel_age_in_year(age_year, "build_year")
    ).select(*IDENTITY_COLUMNS, *SPECIFICATION_COLUMNS)


def with_prior_year_catch(
    catch: DataFrame, accounts: DataFrame, year: int
) -> DataFrame:
    """Join the catch rows for ``year`` that have an owner to all prior-year rows for the same vessel.

    The join key is the vessel id only, so prior-year rows match regardless of owner or call sign.
    """
    prior = with_accounts_for_year(
        catch.filter(f"year = {year - 1}"), accounts, year - 1
    ).selectExpr(
        "fartoy_id",
        "catch_tonnes AS prior_catch",
        "catch_value_knok AS prior_value",
        "landing_days AS prior_days",
        "net_income_knok AS prior_net_income_knok",
    )
    current = (
        filter_with_owner(catch)
        .filter(f"year = {year}")
        .select("fartoy_id", "orgnr", *CATCH_COLUMNS)
    )
    return lookup_join_many(current, prior, "fartoy_id")


def with_vessel_catch(vessels: DataFrame, catch: DataFrame) -> DataFrame:
    """Join vessels to catch rows on vessel id and owner."""
    keyed_vessels = vessels.withColumn("fartoy_id", F.expr("string(vessel_id)"))
    return lookup_join(keyed_vessels, catch, ["fartoy_id", "orgnr"]).drop("fartoy_id")


def catch_change_pct() -> Column:
    """Return the year-over-year percentage change in catch."""
    return round_half_away_from_zero(
        percent_change("catch_tonnes", "prior_catch"), 1
    ).alias("yoy_catch_pct")


def efficiency_ratios() -> list[Column]:
    """Return columns for tonnes per AIS day (``cpue``) and NOK per tonne."""
    return alias_columns(
        cpue=round_half_away_from_zero(safe_divide("catch_tonnes", "ais_days"), 1),
        nok_per_tonne=round_half_away_from_zero(
            safe_divide("catch_value_knok * 1000", "catch_tonnes"), 1
        ),
    )


def fleet_panel(
    catch: DataFrame, accounts: DataFrame, positions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Enrich ``catch_agg`` rows that have an owner with AIS activity, same-year accounts, position and bank segment."""
    panel = with_same_year_accounts(filter_with_owner(catch), accounts)
    panel = lookup_join_many(panel, positions.drop("mmsi"), "callsign")
    panel = lookup_join(panel, owners, "orgnr")
    return panel.selectExpr(
        *catch.columns,
        *AIS_ACTIVITY_COLUMNS,
        *AMOUNTS,
        *LAST_POSITION_COLUMNS,
        *LENDING_COLUMNS,
    )


def portfolio_vessel(
    register: DataFrame,
    catch: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    owners: DataFrame,
    benchmarks: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the denormalised report-year table of all registered vessels that have an owner.

    Prior-year metrics and benchmarks are joined through the report year's catch, so they are null
    for vessels with no catch that year. ``cpue`` divides the vessel's catch by company-level AIS days.
    """
    year = settings.report_year
    catch_metrics = with_prior_year_catch(catch, accounts, year)
    catch_metrics = lookup_join(
        catch_metrics,
        benchmarks.withColumnRenamed("gear_type", "primary_gear"),
        PEER_GROUP,
    )

    vessels = lookup_join_many(
        vessel_profiles(filter_with_owner(register), settings.age_year),
        positions,
        "callsign",
    )
    vessels = with_vessel_catch(
        with_accounts_for_year(vessels, accounts, year), catch_metrics
    )
    return with_owner_facts(vessels, owners, events).select(
        *IDENTITY_COLUMNS,
        "mmsi",
        *SPECIFICATION_COLUMNS,
        *CATCH_COLUMNS,
        *PRIOR_CATCH_COLUMNS,
        catch_change_pct(),
        *efficiency_ratios(),
        *AIS_ACTIVITY_COLUMNS,
        *LAST_POSITION_COLUMNS,
        *(amount for amount in AMOUNTS if amount != "costs_knok"),
        "prior_net_income_knok",
        *LENDING_COLUMNS,
        "ref_n_vessels",
        *alias_columns(
            **{name: round_half_away_from_zero(name) for name in BENCHMARK_COLUMNS}
        ),
        round_half_away_from_zero(
            safe_divide("catch_tonnes", "ref_catch_p50"), 2
        ).alias("vs_ref_catch_ratio"),
        *EVENT_COLUMNS,
    )


def sort_by_capacity_key(capacity: DataFrame) -> DataFrame:
    """Sort by year, length group and gear, with nulls last."""
    return capacity.orderBy(*(F.asc_nulls_last(key) for key in CAPACITY_KEY))


def capacity_utilization(panel: DataFrame) -> DataFrame:
    """Compute vessel counts and mean catch, effort and earnings, grouped and sorted by year, length group and gear.

    Means are taken over the rows of ``fleet_panel``, including duplicates. ``cpue_tonnes_per_das`` is
    the mean of each row's tonnes per day at sea.
    """
    grouped = filter_with_owner(panel).groupBy(
        "year", "length_group", *alias_columns(gear_type="primary_gear")
    )
    return sort_by_capacity_key(
        grouped.agg(
            *alias_columns(
                n_vessels="count(DISTINCT fartoy_id)",
                avg_catch_tonnes=rounded_mean_of_tenths("catch_tonnes"),
                avg_catch_value_knok=rounded_mean("catch_value_knok"),
                avg_landing_days=rounded_mean("landing_days"),
                avg_ais_das=rounded_mean("ais_days"),
                cpue_tonnes_per_das=rounded_mean(
                    safe_divide("catch_tonnes", "ais_days"), 2
                ),
                avg_revenue_knok=rounded_mean("revenue_knok"),
                avg_ebitda_knok=rounded_mean("ebitda_knok"),
                avg_net_income_knok=rounded_mean("net_income_knok"),
                avg_species_count=rounded_mean("n_species", 1),
                avg_crew=rounded_mean("max_crew", 1),
            )
        )
    )
