"""Jobs that analyze catch, prices, peer groups and vessel positions."""

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.operators import ais, landings, peers, prices
from quayside.plans.fleet import Fleet
from quayside.sources.inputs import Locations, Sources
from quayside.sources.sinks import resolve_output_path, publish


def _read_all_landings(spark: SparkSession, locations: Locations) -> DataFrame:
    return Sources(spark, locations).whole("fangstdata")


def catch_cube(spark: SparkSession, locations: Locations) -> DataFrame:
    """Aggregate catch and vessel counts for every combination of year, length group and gear, with subtotals."""
    return landings.catch_cube(_read_all_landings(spark, locations))


def vessel_year_trends(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each vessel's catch year over year for all catch years, including those after it became inactive."""
    return landings.vessel_year_trends(
        _read_all_landings(spark, locations), settings.catch_years
    )


def vessel_catch_mix(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each vessel-year's main gear and species by weight, and its species concentration."""
    return landings.vessel_catch_mix(_read_all_landings(spark, locations))


def top_vessels_per_species(
    spark: SparkSession, locations: Locations, count: int = 10
) -> DataFrame:
    """Return the top ``count`` vessels by landed catch for each species and year."""
    return landings.top_vessels_per_species(_read_all_landings(spark, locations), count)


def rolling_catch(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute each vessel's year-to-date and rolling 30-day and 365-day catch for every landing day."""
    return landings.rolling_catch(_read_all_landings(spark, locations))


def idle_spells(
    spark: SparkSession, locations: Locations, longer_than_days: int = 180
) -> DataFrame:
    """Find each vessel's periods without landings that exceed ``longer_than_days``, including ongoing ones."""
    return landings.inactivity_periods(
        _read_all_landings(spark, locations), longer_than_days
    )


def fleet_cohort_retention(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute yearly vessel retention for cohorts defined by first active year."""
    return landings.cohort_retention(_read_all_landings(spark, locations))


def active_vessels_approx(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches per gear, and estimate active vessels and landing days per month and year from them."""
    sketches_df = landings.activity_sketches(_read_all_landings(spark, locations))
    return landings.activity_estimates(
        publish(
            sketches_df, resolve_output_path(spark, output_dir, "activity_sketches")
        )
    )


def peer_ranks(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each vessel-year that has an owner within its year, length group and gear."""
    return peers.peer_ranks(Fleet(spark, locations, settings).catch_volumes())


def ref_groups_approx(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate peer benchmarks for all catch years."""
    return peers.ref_groups_approx(Fleet(spark, locations, settings).catch_volumes())


def species_monthly_prices(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute monthly volume and price per species, with a year-over-year comparison."""
    return prices.species_monthly_prices(_read_all_landings(spark, locations))


def landing_price_outliers(
    spark: SparkSession, locations: Locations, factor: float = 3.0
) -> DataFrame:
    """Find landing lines priced over ``factor`` times above or below the reference for their species and month."""
    return prices.price_outliers(_read_all_landings(spark, locations), factor)


def price_quantiles_approx(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute approximate price quantiles per species and year."""
    return prices.price_bands(_read_all_landings(spark, locations))


def live_fleet_grid(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the registered fleet's last known positions into one-degree grid cells."""
    fleet = Fleet(spark, locations, settings)
    return ais.live_fleet_grid(fleet.register, fleet.positions)


def silent_active_vessels(
    spark: SparkSession,
    locations: Locations,
    days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find vessels with a landing in the last ``days`` days but no AIS position report since."""
    fleet = Fleet(spark, locations, settings)
    return ais.silent_active_vessels(
        fleet.register, fleet.sources.whole("fangstdata"), fleet.positions, days
    )
