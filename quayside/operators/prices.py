"""Prices per kilogram, computed from landing lines that have both a weight and a value."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.landings import CATCH_YEAR
from quayside.operators.ranking import exact_percentiles
from quayside.staging import stage

LINE_COLUMNS = ["fartoy_id", "art", "siste_fangstdato", "rundvekt", "fangstverdi"]

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def with_unit_prices(landings: DataFrame) -> DataFrame:
    """Filter to lines with a species, catch date and positive weight and value, and add ``nok_per_kg`` and ``month_start``."""
    valid_lines = landings.where(
        "art IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0 AND fangstverdi > 0"
    )
    return valid_lines.selectExpr(
        "*",
        "try_divide(fangstverdi, rundvekt) AS nok_per_kg",
        "trunc(siste_fangstdato, 'month') AS month_start",
    )


def species_monthly_prices(landings: DataFrame) -> DataFrame:
    """Compute volume, weighted average price and year-over-year price ratio per species and month.

    Species names are normalised for case, surrounding spaces and Unicode composition. Spark has no built-in
    Unicode normalisation, so this runs in a pandas UDF after the lines are pre-aggregated by raw name.
    """

    @F.pandas_udf("string")
    def normalise_species(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.lower().str.normalize("NFC")

    per_raw_name = (
        with_unit_prices(landings)
        .where("trim(art) != ''")
        .groupBy("art", "month_start")
        .agg(*alias_columns(n="count(*)", kg="sum(rundvekt)", nok="sum(fangstverdi)"))
    )
    monthly_prices = per_raw_name.groupBy(
        normalise_species("art").alias("species"), "month_start"
    ).agg(
        *alias_columns(
            n_lines="sum(n)", total_kg="sum(kg)", nok_per_kg="sum(nok) / sum(kg)"
        )
    )
    month_index = "year(month_start) * 12 + month(month_start)"
    prior_year_window = f"OVER (PARTITION BY species ORDER BY {month_index} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    return monthly_prices.withColumn(
        "price_ratio_12m", F.expr(f"nok_per_kg / max(nok_per_kg) {prior_year_window}")
    )


def price_outliers(landings: DataFrame, factor: float) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the exact median for their species and month."""
    group_keys = ["art", "month_start"]
    lines = with_unit_prices(landings)
    medians = stage(
        exact_percentiles(lines, group_keys, "nok_per_kg", {"median_nok_per_kg": 0.5})
    )
    price = F.col("nok_per_kg")
    median = F.col("median_nok_per_kg")
    return (
        lookup_join(lines, medians, group_keys, "inner")
        .where((price > median * factor) | (price < median / factor))
        .select(*LINE_COLUMNS, price, median)
    )


def price_bands(landings: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th price percentiles per species and year, using a bounded-size quantile sketch."""
    percentiles = (
        f"percentile_approx(nok_per_kg, array(0.05D, 0.5D, 0.95D), {SKETCH_ACCURACY})"
    )
    return (
        with_unit_prices(landings)
        .groupBy(*alias_columns(species="art", year=CATCH_YEAR))
        .agg(
            *alias_columns(
                n_lines="count(*)",
                price_p05=f"{percentiles}[0]",
                price_p50=f"{percentiles}[1]",
                price_p95=f"{percentiles}[2]",
            )
        )
    )
