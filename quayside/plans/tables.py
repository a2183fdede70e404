"""Jobs that each build a single gold table or one of its upstream tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.operators import gold, peers
from quayside.plans.fleet import Fleet
from quayside.sources.inputs import Locations
from quayside.sources.sinks import resolve_output_path, publish
from quayside.staging import stage_with_metrics

log = logging.getLogger(__name__)


def catch_agg(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return yearly catch per vessel, attributed to its call sign's current holder, and log unparseable years."""
    fleet = Fleet(spark, locations, settings)
    fleet.report_unreadable_years()
    return fleet.catch_agg


def ref_groups(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return report-year benchmarks per length group and gear: catch quartiles, median value and landing days."""
    year = settings.report_year
    return peers.ref_groups(Fleet(spark, locations, settings).catch_volumes(year), year)


def finstat_clean(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company accounts in thousands of kroner, with company numbers normalized to match the other sources."""
    return Fleet(spark, locations, settings).finstat_clean


def bank_segments(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lienholders and secured amounts per company, and log unparseable documents and amounts."""
    fleet = Fleet(spark, locations, settings)
    fleet.report_unreadable_liens()
    return fleet.bank_segments


def latest_events(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's latest vessel, role, register and announcement event in the recent ledger files."""
    return Fleet(spark, locations, settings).latest_events


def callsign_mmsi_pairs(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the (call sign, MMSI) pairs in the largest static-report files, and log their count."""
    pairs, metrics = stage_with_metrics(
        Fleet(spark, locations, settings).callsign_mmsi_pairs, n="count(*)"
    )
    log.info("nsr: %d pairs of transmitter and call sign", metrics["n"])
    return pairs


def fleet_panel(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the gold table of owned vessel-years with activity, accounts, position and bank segment."""
    return publish(
        Fleet(spark, locations, settings).fleet_panel,
        resolve_output_path(spark, output_dir, "fleet_panel"),
    )


def portfolio_vessel(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the gold table of owned vessels with their catch, trend, peers, accounts, lenders and events."""
    fleet = Fleet(spark, locations, settings)
    year = settings.report_year
    fleet.catch_agg = fleet.catch_agg.filter(f"year IN ({year - 1}, {year})")
    fleet.keep(
        "catch_agg", "owner_facts", "positions", "latest_events", "finstat_clean"
    )
    return publish(
        fleet.portfolio_vessel,
        resolve_output_path(spark, output_dir, "portfolio_vessel"),
    )


def capacity_utilization(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the gold table of average catch, effort and earnings per year, length group and gear."""
    table_path = resolve_output_path(spark, output_dir, "capacity_utilization")
    return gold.sort_by_capacity_key(
        publish(Fleet(spark, locations, settings).capacity_utilization, table_path)
    )
