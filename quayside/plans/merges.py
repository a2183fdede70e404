"""Incremental jobs that merge data delivered since the last run into a stored table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import DEFAULTS, Settings
from quayside.incremental.catch_years import CatchYears
from quayside.incremental.newest_events import LatestEvents
from quayside.incremental.vessel_master import VesselMaster
from quayside.sources.inputs import Locations, Sources
from quayside.sources.sinks import resolve_output_path


def register_upsert(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Upsert new register snapshots into the master table of all vessels ever registered."""
    master = VesselMaster(
        spark, resolve_output_path(spark, output_dir, "vessel_master")
    )
    master.catch_up(Sources(spark, locations).whole("fartoy"))
    return master.read()


def refresh_catch_years(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    file_years: Iterable[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge yearly landing files into the stored yearly catch table.

    Defaults to the files that have not been merged yet plus the latest one, which is still receiving rows.
    """
    sources = Sources(spark, locations, settings)
    table = CatchYears(
        spark,
        resolve_output_path(spark, output_dir, "catch_years"),
        sources.register,
        settings,
    )
    if file_years is None:
        closed_years = table.merged_files()[:-1]
        file_years = (year for year in settings.catch_years if year not in closed_years)
    table.merge(sources.landings.filter(F.col("file_year").isin(list(file_years))))
    return table.read()


def refresh_newest_events(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new ledger files into the stored table of the latest event per company and source."""
    table = LatestEvents(
        spark, resolve_output_path(spark, output_dir, "newest_events"), settings
    )
    table.catch_up(Sources(spark, locations, settings).recent_events)
    return table.read()
