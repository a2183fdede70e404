"""A standardized catch-rate index that controls for vessel fixed effects."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import count_distinct_days
from quayside.functions.columns import alias_columns
from quayside.operators.chunks import runs_in_tasks
from quayside.operators.landings import CATCH_YEAR, filter_by_catch_years, weighed_lines


@runs_in_tasks
def _solve_gear_year_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one gear's normal equations for the years connected to its first year, whose effect is fixed at zero."""
    diagonal = equations[equations["year"] == equations["other_year"]].sort_values(
        "year"
    )
    matrix = equations.pivot(index="year", columns="other_year", values="coefficient")
    connected_mask = np.linalg.matrix_power(matrix.notna().to_numpy(), len(matrix))[0]
    free_idx = np.flatnonzero(connected_mask)[1:]
    effects = np.where(connected_mask, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        matrix.fillna(0).iloc[free_idx, free_idx], diagonal["deviation"].iloc[free_idx]
    )
    return diagonal[["gear", "year", "n_vessels"]].assign(catch_index=np.exp(effects))


def standardized_catch_index(landings: DataFrame, years: range) -> DataFrame:
    """Compute vessel-adjusted catch per landing day by gear and year, relative to the gear's first year.

    The log catch rate is fitted by least squares with vessel and year fixed effects. Demeaning
    within each vessel eliminates the vessel effects exactly, leaving one normal equation per year.
    Spark aggregates the sums, so each gear's task receives at most ``len(years) ** 2`` rows.
    Years not connected to the first year through a chain of shared vessels have no index.
    """
    catch_rates = (
        weighed_lines(filter_by_catch_years(landings, years[0], years[-1]))
        .where("redskap_hovedgruppe IS NOT NULL")
        .groupBy(
            *alias_columns(gear="redskap_hovedgruppe", year=CATCH_YEAR), "fartoy_id"
        )
        .agg(
            *alias_columns(
                log_rate=F.ln(
                    F.sum("rundvekt") / count_distinct_days("siste_fangstdato")
                )
            )
        )
    )
    vessel_rates = catch_rates.groupBy("gear", "fartoy_id").agg(
        *alias_columns(
            seen="collect_list(struct(year, log_rate))", mean="avg(log_rate)"
        )
    )
    equations = (
        vessel_rates.selectExpr("gear", "mean", "seen.year AS years", "inline(seen)")
        .selectExpr("*", "explode(years) AS other_year")
        .groupBy("gear", "year", "other_year")
        .agg(
            *alias_columns(
                n_vessels="count(*)",
                coefficient="sum(double(year = other_year) - 1 / size(years))",
                deviation="sum(log_rate - mean)",
            )
        )
    )
    schema = "gear string, year int, n_vessels bigint, catch_index double"
    return equations.groupBy("gear").applyInPandas(_solve_gear_year_effects, schema)
