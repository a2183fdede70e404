"""Individual steps of the gold build, exposed as jobs for tracing a published metric back to its source rows.

They use the same operators and functions as the gold tables.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULT_RUN_TIME, DEFAULTS, Settings
from quayside.functions.aggregates import (
    any_flag,
    concat_distinct,
    rounded_mean,
    rounded_mean_of_tenths,
    sum_where,
)
from quayside.functions.columns import alias_columns
from quayside.functions.measures import (
    safe_divide,
    round_half_away_from_zero,
    to_thousands,
)
from quayside.functions.text import (
    parse_four_digit_year,
    orgnr_from_number,
    format_utc_timestamp,
)
from quayside.operators import ais, catch, events, gold, liens, peers, series
from quayside.operators.joins import lookup_join
from quayside.operators.ranking import exact_percentiles
from quayside.operators.rows import union_by_name
from quayside.plans.fleet import Fleet
from quayside.session import run_concurrently
from quayside.sources import manifests
from quayside.sources.inputs import Locations, Sources
from quayside.sources.schemas import SOURCE_COLUMNS
from quayside.sources.sinks import resolve_output_path, publish

# Inputs and outputs


def ais_activity(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the AIS statistics per company, with their declared columns."""
    return Sources(spark, locations).whole("ais_stats")


def current_register(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the register snapshot that a run would use."""
    return Sources(spark, locations).register


def landings_in_scope(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landing lines from the yearly files that a run would read."""
    return Sources(spark, locations, settings).landings


def recent_ledger_rows(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows from the ledger files that a run would read."""
    return Sources(spark, locations, settings).recent_events


def largest_report_files(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the largest static-report files by row count, in descending order."""
    return series.largest_file_sizes(
        Sources(spark, locations).whole("nsr"),
        "file_date",
        settings.static_report_files,
    )


def export_accounts(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the cleaned accounts as a standalone table."""
    return publish(
        Fleet(spark, locations, settings).finstat_clean,
        resolve_output_path(spark, output_dir, "finstat_clean"),
    )


def source_manifest(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write a dated manifest of source row and column counts, in the same format as the gold manifest."""
    sources = Sources(spark, locations)

    def get_size(name: str) -> tuple[int, int]:
        return sources.whole(name).count(), len(SOURCE_COLUMNS[name])

    sizes = dict(
        zip(
            SOURCE_COLUMNS,
            run_concurrently(
                spark, (partial(get_size, name) for name in SOURCE_COLUMNS)
            ),
        )
    )
    output_path = resolve_output_path(spark, output_dir, "sources")
    return manifests.write_manifest(spark, output_path, run_time, sizes)


# Row selection


def owned_vessels(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the registered vessels that have an owner and are therefore included in the portfolio."""
    return catch.filter_with_owner(Sources(spark, locations).register)


def counted_lines(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landing lines whose reported year is one of the configured catch years."""
    return catch.lines_in_years(
        Sources(spark, locations, settings).landings, settings.catch_years
    )


def peer_members(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the vessel-years used to compute the report year's benchmarks."""
    year = settings.report_year
    return peers.filter_active_owned(
        Fleet(spark, locations, settings).catch_volumes(year), year
    )


def tracked_events(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the ledger rows that reference a company and come from a tracked source."""
    return events.filter_tracked_events(Sources(spark, locations).whole("ledger"))


def newest_events(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ledger row of the latest event per company and source, including its source file."""
    return events.get_latest_per_source(
        events.filter_tracked_events(Sources(spark, locations, settings).recent_events)
    )


def classified_creditors(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each creditor role as the focal bank, another lender, or neither."""
    return liens.creditor_roles(
        Fleet(spark, locations).parsed_liens, settings.focal_bank
    )


def all_callsign_pairs(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the distinct MMSI and call sign pairs from all static-report files, not only the largest."""
    return ais.callsign_mmsi_pairs(Sources(spark, locations).whole("nsr"))


def call_sign_sightings(spark: SparkSession, locations: Locations) -> DataFrame:
    """Union all call sign occurrences in the register and the static reports, with each source's identifier."""
    sources = Sources(spark, locations)
    register_df = sources.whole("fartoy").selectExpr(
        "radio_call_sign AS callsign", "snapshot_date AS seen", "vessel_id"
    )
    return union_by_name(
        [register_df, sources.whole("nsr").withColumnRenamed("file_date", "seen")]
    )


# Value parsing and formatting


def document_amounts(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the document parse status, amount and role count for each lien row."""
    parsed_df = Fleet(spark, locations).parsed_liens
    return parsed_df.selectExpr(
        *liens.LIEN_ROW_KEY, "well_formed", "amount_nok", "array_size(roles) AS n_roles"
    )


def document_roles(spark: SparkSession, locations: Locations) -> DataFrame:
    """Explode each lien row into one row per role."""
    return liens.lien_roles(Fleet(spark, locations).parsed_liens).drop("amount_nok")


def stated_catch_years(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each raw vessel id and catch year from the landing notes alongside their parsed values."""
    landings_df = Sources(spark, locations).whole("fangstdata")
    raw_values_df = landings_df.groupBy("fartoy_id", "fangstar").agg(
        *alias_columns(n_lines="count(*)")
    )
    return raw_values_df.select(
        "*",
        *alias_columns(
            vessel_id="try_cast(fartoy_id AS bigint)",
            year=parse_four_digit_year("fangstar"),
        ),
    )


def padded_company_numbers(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each company number in the accounts alongside the padded string used as its join key."""
    company_numbers_df = (
        Sources(spark, locations)
        .whole("finstat")
        .groupBy("offentlignr")
        .agg(*alias_columns(n_rows="count(*)"))
    )
    return company_numbers_df.withColumn("orgnr", orgnr_from_number("offentlignr"))


def rounded_line_amounts(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each landing line's weight and value, both raw and with the units and rounding of the gold tables."""
    return (
        Sources(spark, locations)
        .whole("fangstdata")
        .select("fartoy_id", "siste_fangstdato", "rundvekt", "fangstverdi")
        .withColumns(
            {
                "tonnes": round_half_away_from_zero(to_thousands("rundvekt"), 1),
                "value_knok": round_half_away_from_zero(to_thousands("fangstverdi")),
            }
        )
    )


def live_positions(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the last known positions, using the column names of the gold tables."""
    return ais.live_positions(Sources(spark, locations).whole("ais_live"))


def position_stamps(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each MMSI's last-seen time in the manifest's timestamp and file name formats."""
    live_df = Sources(spark, locations).whole("ais_live")
    return live_df.select(
        "mmsi",
        *alias_columns(
            heard_at=format_utc_timestamp("captured_at"),
            heard_on="string(date(captured_at))",
        ),
    )


def vessel_specifications(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registered vessels with their dimensions and age."""
    return gold.vessel_profiles(Sources(spark, locations).register, settings.age_year)


def resolved_vessel_names(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landing note name, register name and resolved vessel name for each ``catch_agg`` row."""
    fleet = Fleet(spark, locations, settings)
    joined_df = lookup_join(
        fleet.vessel_years, catch.owners_by_call_sign(fleet.register), "callsign"
    )
    resolved_name = catch.preferred_name("note_name").alias("vessel_name")
    return joined_df.select(
        *catch.CATCH_KEY, "note_name", "register_name", resolved_name
    )


def company_segments(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's two lender flags and the bank segment derived from them."""
    segments_df = liens.with_segment_label(
        Fleet(spark, locations, settings).bank_segments, settings.focal_bank
    )
    return segments_df.select("orgnr", "is_dnb", "is_other_bank", "bank_segment")


# Joins and enrichment


def lines_with_owner(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the landing lines in the catch years to the register on call sign, giving one row per matching vessel."""
    sources = Sources(spark, locations, settings)
    landings_df = catch.lines_in_years(sources.landings, settings.catch_years)
    vessels_df = sources.register.selectExpr(
        "radio_call_sign AS callsign", "vessel_id", "orgnr", "name"
    )
    return lookup_join(
        landings_df.select(*catch.VESSEL_YEAR, "siste_fangstdato", "art", "rundvekt"),
        vessels_df,
        "callsign",
    )


def _get_vessel_identities(fleet: Fleet) -> DataFrame:
    return gold.vessel_profiles(fleet.register, fleet.settings.age_year).select(
        gold.IDENTITY_COLUMNS
    )


def vessels_with_company_facts(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich registered vessels with their owner's AIS activity, lenders and latest events."""
    fleet = Fleet(spark, locations, settings)
    return gold.with_owner_facts(
        _get_vessel_identities(fleet), fleet.owner_facts, fleet.latest_events
    )


def vessels_with_positions(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join registered vessels to their last known positions on call sign, giving one row per matching MMSI."""
    fleet = Fleet(spark, locations, settings)
    return lookup_join(_get_vessel_identities(fleet), fleet.positions, "callsign")


def vessels_with_catch(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join registered vessels to the report year's catch rows on vessel id and owner."""
    fleet = Fleet(spark, locations, settings)
    catch_df = fleet.catch_volumes(settings.report_year).select(
        "fartoy_id", "orgnr", "catch_tonnes", "catch_value_knok"
    )
    return gold.with_vessel_catch(_get_vessel_identities(fleet), catch_df)


def vessels_with_accounts(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join registered vessels to their owner's accounts for the report year."""
    fleet = Fleet(spark, locations, settings)
    return gold.with_accounts_for_year(
        _get_vessel_identities(fleet), fleet.finstat_clean, settings.report_year
    )


def catch_with_accounts(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each vessel-year's catch value to its owner's accounts for the same year."""
    fleet = Fleet(spark, locations, settings)
    catch_values_df = fleet.catch_volumes().select(*catch.CATCH_KEY, "catch_value_knok")
    return gold.with_same_year_accounts(catch_values_df, fleet.finstat_clean)


def catch_with_prior_year(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the report year's catch rows that have an owner to the same vessel's prior-year rows."""
    fleet = Fleet(spark, locations, settings)
    return gold.with_prior_year_catch(
        fleet.catch_agg, fleet.finstat_clean, settings.report_year
    )


def catch_growth(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the year-over-year percentage change in each vessel's catch for the report year."""
    comparison_df = catch_with_prior_year(spark, locations, settings)
    return comparison_df.select(
        "fartoy_id", "orgnr", "catch_tonnes", "prior_catch", gold.catch_change_pct()
    )


def _catch_with_effort(fleet: Fleet) -> DataFrame:
    return lookup_join(
        catch.filter_with_owner(fleet.catch_volumes()),
        fleet.sources.whole("ais_stats"),
        "orgnr",
    )


def catch_efficiency(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute tonnes per AIS day and kroner per tonne for each vessel-year with an owner."""
    return _catch_with_effort(Fleet(spark, locations, settings)).select(
        *catch.CATCH_KEY, *gold.efficiency_ratios()
    )


# Gold table aggregates at other granularities


def tonnes_by_species(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum catch tonnes by year and species for the configured catch years."""
    grouped = counted_lines(spark, locations, settings).groupBy(
        "year", *alias_columns(species="art")
    )
    return grouped.agg(
        *alias_columns(
            catch_tonnes=round_half_away_from_zero(to_thousands("sum(rundvekt)"), 1)
        )
    )


def gears_by_species(spark: SparkSession, locations: Locations) -> DataFrame:
    """List the distinct gear types used to catch each species."""
    species_gear_df = (
        Sources(spark, locations)
        .whole("fangstdata")
        .selectExpr("art AS species", "redskap_hovedgruppe AS gear")
    )
    return (
        species_gear_df.distinct()
        .groupBy("species")
        .agg(*alias_columns(gear_types=concat_distinct("gear", "/")))
    )


def greatest_reported_values(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the maximum reported name, length group, gear, crew and tonnage per vessel, year and call sign."""
    vessel_years_df = Fleet(spark, locations, settings).vessel_years
    return vessel_years_df.select(
        *catch.VESSEL_YEAR,
        "note_name",
        "length_group",
        "primary_gear",
        "max_crew",
        "gt",
    )


def days_and_species(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact distinct counts of landing days and species per vessel, year and call sign."""
    return Fleet(spark, locations, settings).vessel_years.select(
        *catch.VESSEL_YEAR, "landing_days", "n_species"
    )


def line_weight_quartiles(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute exact quartiles of landing line weight per gear."""
    landings_df = (
        Sources(spark, locations)
        .whole("fangstdata")
        .withColumnRenamed("redskap_hovedgruppe", "gear")
    )
    quartiles_df = exact_percentiles(
        landings_df,
        ["gear"],
        "rundvekt",
        {"kg_p25": 0.25, "kg_p50": 0.5, "kg_p75": 0.75},
    )
    return quartiles_df.withColumnRenamed("n_group", "n_lines")


def peer_group_sizes(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows in each peer group for every catch year."""
    members_df = peers.filter_active_owned(
        Fleet(spark, locations, settings).catch_volumes()
    )
    return members_df.groupBy("year", *peers.PEER_GROUP).agg(
        *alias_columns(n_peers="count(*)")
    )


def catch_in_capacity_order(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the vessel-years with an owner, sorted by the ``capacity_utilization`` grouping key."""
    catch_df = catch.filter_with_owner(
        Fleet(spark, locations, settings).catch_volumes()
    ).withColumnRenamed("primary_gear", "gear_type")
    return gold.sort_by_capacity_key(
        catch_df.select(
            *gold.CAPACITY_KEY, "fartoy_id", "orgnr", "callsign", "catch_tonnes"
        )
    )


def average_catch_by_year(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean catch, value and landing days per year, over vessel-years with an owner."""
    return (
        catch.filter_with_owner(Fleet(spark, locations, settings).catch_volumes())
        .groupBy("year")
        .agg(
            *alias_columns(
                avg_catch_tonnes=rounded_mean_of_tenths("catch_tonnes"),
                avg_catch_value_knok=rounded_mean("catch_value_knok"),
                avg_landing_days=rounded_mean("landing_days"),
            )
        )
    )


def catch_rate_by_gear(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean tonnes per AIS day for each gear, over vessel-years with an owner."""
    grouped = _catch_with_effort(Fleet(spark, locations, settings)).groupBy(
        "primary_gear"
    )
    return grouped.agg(
        *alias_columns(
            cpue_tonnes_per_das=rounded_mean(safe_divide("catch_tonnes", "ais_days"), 2)
        )
    )


def secured_by_snapshot(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the lien amounts of the focal bank and of other lenders per snapshot date."""
    grouped = classified_creditors(spark, locations, settings).groupBy("snapshot_date")
    return grouped.agg(
        *alias_columns(
            dnb_belop=sum_where("is_focal", "amount_nok"),
            other_belop=sum_where("is_other", "amount_nok"),
        )
    )


def lender_flags_by_document(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the focal bank and other lender flags for each document, aggregated across all snapshots."""
    grouped = classified_creditors(spark, locations, settings).groupBy("dokumentnummer")
    return grouped.agg(
        *alias_columns(is_dnb=any_flag("is_focal"), is_other_bank=any_flag("is_other"))
    )


def other_lenders_by_document(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct names of other lenders for each document, across all snapshots."""
    grouped = classified_creditors(spark, locations, settings).groupBy("dokumentnummer")
    return grouped.agg(
        *alias_columns(
            other_bank_names=concat_distinct("if(is_other, holder_name, NULL)", "; ")
        )
    )


def announcement_rows(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the announcement rows per company that ``kunngj_count_60d`` reduces to 0 or 1."""
    grouped = events.filter_tracked_events(
        Sources(spark, locations, settings).recent_events
    ).groupBy("orgnr")
    return grouped.agg(
        *alias_columns(n_rows=f"count_if(data_source = '{events.ANNOUNCEMENTS}')")
    )


def latest_events_ever(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute ``latest_events`` over the full ledger, including events older than the recent files."""
    return events.latest_events(Sources(spark, locations).whole("ledger")).drop(
        "kunngj_count_60d"
    )
