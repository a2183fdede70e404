"""Jobs that fit a model to the sources and apply it."""

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.models import (
    anomalies,
    catch_index,
    forecast,
    frontier,
    loss_risk,
    pricing,
    species_mix,
)
from quayside.operators import accounts
from quayside.operators.landings import filter_by_catch_years
from quayside.plans.fleet import Fleet
from quayside.sources.inputs import Locations, Sources


def standardized_catch_index(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a yearly index of catch per landing day for each gear, adjusted for fleet composition."""
    return catch_index.standardized_catch_index(
        Sources(spark, locations).whole("fangstdata"), settings.catch_years
    )


def similar_vessels(
    spark: SparkSession,
    locations: Locations,
    count: int = 5,
    run_length: int = species_mix.VESSELS_PER_CHUNK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each vessel's ``count`` approximate nearest neighbors by species mix in the report year.

    A larger ``run_length`` (chunk size) improves recall at a proportional compute cost.
    """
    landings_df = filter_by_catch_years(
        Sources(spark, locations).whole("fangstdata"),
        settings.report_year,
        settings.report_year,
    )
    return species_mix.similar_vessels(
        species_mix.species_profiles(landings_df), count, run_length
    )


def fishing_pattern_clusters(
    spark: SparkSession, locations: Locations, n_patterns: int = 6
) -> DataFrame:
    """Cluster vessels into ``n_patterns`` fishing patterns by their species mix over all years."""
    profiles_df = species_mix.species_profiles(
        Sources(spark, locations).whole("fangstdata")
    )
    return species_mix.cluster_species_profiles(profiles_df, n_patterns)


def catch_value_imputation(spark: SparkSession, locations: Locations) -> DataFrame:
    """Impute missing landing line values, and include holdout lines for evaluating accuracy."""
    return pricing.impute_values(Sources(spark, locations).whole("fangstdata"))


def catch_forecast(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each active vessel's catch for the year after the report year."""
    return forecast.catch_forecast(
        Sources(spark, locations).whole("fangstdata"), settings.report_year
    )


def loss_risk_model(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each company's risk of a loss in the report year from earlier years' accounts."""
    trends_df = accounts.financial_trends(
        Fleet(spark, locations, settings).finstat_clean
    )
    return loss_risk.loss_risk(trends_df, settings.report_year)


def capacity_frontier(
    spark: SparkSession,
    locations: Locations,
    level: float = 0.9,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each vessel's catch with the capacity frontier for its length and engine power."""
    sources = Sources(spark, locations)
    return frontier.capacity_frontier(
        sources.whole("fangstdata"), sources.register, settings.report_year, level
    )


def vessel_anomaly_scores(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a multivariate anomaly score per registered vessel from its catch, AIS activity, size and accounts."""
    fleet = Fleet(spark, locations, settings)
    features_df = anomalies.build_vessel_features(
        register=fleet.register,
        landings=fleet.sources.whole("fangstdata"),
        ais_stats=fleet.sources.whole("ais_stats"),
        figures=fleet.report_year_figures,
        year=settings.report_year,
    )
    return anomalies.anomaly_scores(features_df)
