"""Jobs that analyze the register's history and the companies that own the vessels."""

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.operators import accounts, companies, events, networks, register
from quayside.plans.fleet import Fleet
from quayside.sources.inputs import Locations, Sources
from quayside.sources.sinks import resolve_output_path, publish


def register_changes(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Publish the register's change log of added, removed and updated vessels, partitioned by snapshot date."""
    changes = register.register_changes(Sources(spark, locations).whole("fartoy"))
    return publish(
        changes,
        resolve_output_path(spark, output_dir, "register_changes"),
        ["snapshot_date"],
    )


def owner_history(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Publish the ownership periods of every vessel."""
    periods = register.owner_history(Sources(spark, locations).whole("fartoy"))
    return publish(periods, resolve_output_path(spark, output_dir, "owner_history"))


def catch_by_owner_as_of(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return yearly catch attributed to the owner at the time of each landing, rather than the current owner."""
    sources = Sources(spark, locations)
    return register.catch_by_owner_as_of(
        sources.whole("fangstdata"), sources.whole("fartoy"), sources.register
    )


def catch_value_drivers(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each owner's yearly change in catch value into volume, price, and added or dropped species."""
    sources = Sources(spark, locations)
    return companies.catch_value_drivers(
        sources.whole("fangstdata"), sources.register, settings.catch_years
    )


def fleet_structure(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return fleet size, age and engine power per municipality and register snapshot."""
    return register.fleet_structure(Sources(spark, locations).whole("fartoy"))


def vessel_identity_clusters(spark: SparkSession, locations: Locations) -> DataFrame:
    """Cluster the vessel IDs, call signs and MMSIs that were ever linked, to detect shared identities."""
    sources = Sources(spark, locations)
    return networks.identity_clusters(sources.whole("fartoy"), sources.whole("nsr"))


def financial_trends(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one statement per company and year, with margin, equity ratio, growth and consecutive loss years."""
    return accounts.financial_trends(Fleet(spark, locations, settings).finstat_clean)


def company_year_panel(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each owner's yearly catch with its accounts and AIS days, without duplicating figures per vessel."""
    fleet = Fleet(spark, locations, settings)
    financials = accounts.key_figures(fleet.finstat_clean)
    return companies.company_year_panel(
        fleet.catch_volumes(), financials, fleet.sources.whole("ais_stats")
    )


def owner_concentration(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the concentration of catch value among owners, per year and length group."""
    return companies.owner_concentration(
        Fleet(spark, locations, settings).catch_volumes()
    )


def announcement_counts(
    spark: SparkSession, locations: Locations, days: int = 60
) -> DataFrame:
    """Count each company's announcements and other events in the last ``days`` calendar days."""
    return events.recent_event_counts(Sources(spark, locations).whole("ledger"), days)


def catch_around_announcements(
    spark: SparkSession, locations: Locations, days: int = 30
) -> DataFrame:
    """Summarize an owner's landings in the ``days`` days before and after each of its official announcements."""
    sources = Sources(spark, locations)
    ledger = sources.whole("ledger")
    landings = sources.whole("fangstdata")
    return companies.catch_around_announcements(
        ledger, landings, sources.register, days
    )
