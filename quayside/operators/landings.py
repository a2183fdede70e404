"""Fishing activity reports computed directly from landing lines and their catch dates.

Each report first aggregates the lines to one row per vessel and day, year or species. Window
partitions are therefore bounded by the number of dates or species, not by a vessel's line count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import count_distinct_days, sum_where, total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import percent_change, to_thousands
from quayside.operators.rows import top_n_per_key

CATCH_YEAR = "year(siste_fangstdato)"

# Each HyperLogLog sketch has 2^14 buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14


def filter_by_catch_years(
    landings: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Filter lines to an inclusive range of catch years, using a date range to allow Parquet predicate pushdown."""
    return landings.filter(
        f"siste_fangstdato BETWEEN DATE'{first_year:04d}-01-01' AND DATE'{last_year:04d}-12-31'"
    )


def filter_dated_lines(landings: DataFrame) -> DataFrame:
    """Return lines with a non-null vessel ID and catch date."""
    return landings.filter("fartoy_id IS NOT NULL AND siste_fangstdato IS NOT NULL")


def weighed_lines(landings: DataFrame) -> DataFrame:
    """Return lines with a vessel ID, a catch date and a positive weight."""
    return filter_dated_lines(landings).filter("rundvekt > 0")


def catch_cube(landings: DataFrame) -> DataFrame:
    """Build a cube of line count, vessel count, tonnes and value by year, length group and gear.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: year (4), length group (2), gear (1).
    """
    per_vessel = landings.groupBy(
        "fartoy_id",
        *alias_columns(
            year=CATCH_YEAR, length_group="lengdegruppe", gear="redskap_hovedgruppe"
        ),
    ).agg(
        *alias_columns(
            n="count(*)",
            kg="sum(rundvekt)",
            nok=sum_where("fangstverdi > 0", "fangstverdi"),
        )
    )
    measures = {
        "n_lines": "sum(n)",
        "n_vessels": "count(DISTINCT fartoy_id)",
        "tonnes": to_thousands(total("kg")),
        "value_knok": to_thousands(total("nok")),
    }
    cube = per_vessel.cube("year", "length_group", "gear").agg(
        *alias_columns(rolled_up="int(grouping_id())", **measures)
    )
    return cube.select("rolled_up", "year", "length_group", "gear", *measures)


def vessel_year_trends(landings: DataFrame, years: range) -> DataFrame:
    """Compute year-over-year catch trends per vessel, from its first active year through the end of ``years``."""
    vessel_window = "PARTITION BY fartoy_id ORDER BY year"
    active_years = (
        weighed_lines(filter_by_catch_years(landings, years[0], years[-1]))
        .groupBy("fartoy_id", *alias_columns(year=CATCH_YEAR))
        .agg(
            *alias_columns(
                tonnes=to_thousands("sum(rundvekt)"),
                landing_days=count_distinct_days("siste_fangstdato"),
            )
        )
        .withColumn(
            "idle_years",
            F.expr(f"lead(year, 1, {years.stop}) OVER ({vessel_window}) - year - 1"),
        )
    )
    gap_filled_years = active_years.selectExpr(
        "*", "explode(sequence(0, idle_years)) AS later"
    ).selectExpr(
        "fartoy_id",
        "year + later AS year",
        "if(later = 0, tonnes, 0) AS tonnes",
        "if(later = 0, landing_days, 0) AS landing_days",
    )
    prior_tonnes = f"lag(tonnes) OVER ({vessel_window})"
    return gap_filled_years.select(
        "*",
        *alias_columns(
            prior_tonnes=prior_tonnes,
            yoy_catch_pct=percent_change("tonnes", prior_tonnes),
            mean_3y_tonnes=f"avg(tonnes) OVER ({vessel_window} ROWS 2 PRECEDING)",
        ),
    )


def vessel_catch_mix(landings: DataFrame) -> DataFrame:
    """Compute each vessel-year's top gear and species by weight, their shares, and species concentration (HHI)."""
    vessel_year_keys = ["fartoy_id", "year"]
    gear_species_totals = (
        weighed_lines(landings)
        .groupBy(
            "fartoy_id",
            *alias_columns(year=CATCH_YEAR, gear="redskap_hovedgruppe", species="art"),
        )
        .agg(*alias_columns(kg="sum(rundvekt)"))
    )
    marginal_totals = (
        gear_species_totals.repartition(*vessel_year_keys)
        .selectExpr(
            *vessel_year_keys,
            "kg",
            "stack(2, false, gear, true, species) AS (is_species, name)",
        )
        .groupBy(*vessel_year_keys, "is_species", "name")
        .agg(*alias_columns(kg="sum(kg)"))
    )
    weight_desc_key = "struct(-kg AS minus_kg, name)"
    return (
        marginal_totals.groupBy(*vessel_year_keys)
        .agg(
            *alias_columns(
                total_kg="sum(if(is_species, kg, 0))",
                gear=f"min(if(NOT is_species AND name IS NOT NULL, {weight_desc_key}, NULL))",
                species=f"min(if(is_species AND name IS NOT NULL, {weight_desc_key}, NULL))",
                squares="sum(if(is_species AND name IS NOT NULL, kg * kg, NULL))",
            )
        )
        .selectExpr(
            *vessel_year_keys,
            "total_kg",
            "gear.name AS main_gear",
            "-gear.minus_kg / total_kg AS main_gear_share",
            "species.name AS main_species",
            "-species.minus_kg / total_kg AS main_species_share",
            "squares / (total_kg * total_kg) AS species_hhi",
        )
    )


def top_vessels_per_species(landings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` vessels by landed weight per species and year, with their share of the fleet total."""
    group_keys = ["year", "species"]
    per_vessel = (
        weighed_lines(landings)
        .filter("art IS NOT NULL")
        .groupBy(*alias_columns(year=CATCH_YEAR, species="art"), "fartoy_id")
        .agg(*alias_columns(total_kg="sum(rundvekt)"))
    )
    top_vessels = top_n_per_key(
        per_vessel, group_keys, [F.desc("total_kg"), "fartoy_id"], top_n, "vessel_rank"
    )
    fleet_totals = per_vessel.groupBy(*group_keys).agg(
        *alias_columns(fleet_kg="sum(total_kg)")
    )
    return top_vessels.join(fleet_totals, group_keys).selectExpr(
        *group_keys,
        "vessel_rank",
        "fartoy_id",
        "total_kg",
        "total_kg / fleet_kg AS species_share",
    )


def rolling_catch(landings: DataFrame) -> DataFrame:
    """Compute daily, rolling 30-day, rolling 365-day and year-to-date catch per vessel and landing day."""
    daily_catch = (
        weighed_lines(landings)
        .groupBy("fartoy_id", *alias_columns(catch_date="siste_fangstdato"))
        .agg(*alias_columns(day_kg="sum(rundvekt)"))
    )
    return daily_catch.selectExpr(
        "*",
        "sum(day_kg) OVER (PARTITION BY fartoy_id ORDER BY catch_date RANGE 29 PRECEDING) AS kg_30d",
        "sum(day_kg) OVER (PARTITION BY fartoy_id ORDER BY catch_date RANGE 364 PRECEDING) AS kg_365d",
        "sum(day_kg) OVER (PARTITION BY fartoy_id, year(catch_date) ORDER BY catch_date) AS ytd_kg",
    )


def inactivity_periods(landings: DataFrame, threshold_days: int) -> DataFrame:
    """Find gaps longer than ``threshold_days`` between a vessel's landings.

    An ongoing gap is measured up to the latest catch date in the data.
    """
    max_catch_date = landings.agg(F.max("siste_fangstdato")).scalar()
    return (
        filter_dated_lines(landings)
        .selectExpr("fartoy_id", "siste_fangstdato AS last_landing")
        .distinct()
        .withColumn(
            "next_landing",
            F.expr(
                "lead(last_landing) OVER (PARTITION BY fartoy_id ORDER BY last_landing)"
            ),
        )
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_landing", max_catch_date), "last_landing"),
        )
        .filter(f"gap_days > {threshold_days}")
    )


def cohort_retention(landings: DataFrame) -> DataFrame:
    """Compute yearly vessel retention for cohorts defined by first landing year and length group in that year."""
    vessel_window = "OVER (PARTITION BY fartoy_id ORDER BY year)"
    active_years = (
        filter_dated_lines(landings)
        .selectExpr("fartoy_id", f"{CATCH_YEAR} AS year", "lengdegruppe")
        .distinct()
        .repartition("fartoy_id")
        .groupBy("fartoy_id", "year")
        .agg(*alias_columns(length_group="max(lengdegruppe)"))
        .selectExpr(
            f"first(year) {vessel_window} AS cohort_year",
            f"first(length_group) {vessel_window} AS length_group",
            "year",
            f"lag(year) {vessel_window} < year - 1 AS returned",
        )
    )
    cohort_counts = active_years.groupBy("cohort_year", "length_group", "year").agg(
        *alias_columns(n_active="count(*)", n_returned="count_if(returned)")
    )
    cohort_size = (
        "first(n_active) OVER (PARTITION BY cohort_year, length_group ORDER BY year)"
    )
    return cohort_counts.selectExpr(
        "cohort_year",
        "length_group",
        "year",
        f"{cohort_size} AS cohort_size",
        "n_active",
        "n_returned",
        f"n_active / {cohort_size} AS retention",
    )


def activity_sketches(landings: DataFrame) -> DataFrame:
    """Build line counts and mergeable HyperLogLog sketches of vessels and vessel landing days per gear and month."""
    group_keys = alias_columns(
        gear="redskap_hovedgruppe", year=CATCH_YEAR, month="month(siste_fangstdato)"
    )
    grouped_lines = filter_dated_lines(landings).groupBy(*group_keys)
    return grouped_lines.agg(
        *alias_columns(
            n_lines="count(*)",
            vessels=f"hll_sketch_agg(xxhash64(fartoy_id), {SKETCH_BITS})",
            landing_days=f"hll_sketch_agg(xxhash64(fartoy_id, siste_fangstdato), {SKETCH_BITS})",
        )
    )


def activity_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per gear and month from ``activity_sketches``. Yearly rollups have a null month."""
    periods = sketches.withColumn("month", F.expr("explode(array(month, NULL))"))
    return periods.groupBy("gear", "year", "month").agg(
        *alias_columns(
            n_lines="sum(n_lines)",
            approx_vessels="hll_sketch_estimate(hll_union_agg(vessels))",
            approx_landing_days="hll_sketch_estimate(hll_union_agg(landing_days))",
        )
    )
