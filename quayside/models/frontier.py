"""Catch capacity frontier by vessel size, estimated with quantile regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.models.linear import fit_least_squares, linear_form
from quayside.operators.landings import filter_by_catch_years, weighed_lines
from quayside.staging import stage

FEATURES = ["1", "ln(length)", "ln(engine_power_kw)"]
RIDGE = 1e-3
# The pinball loss is smoothed for residuals up to about this size, so that it is twice differentiable.
SMOOTHING = 0.01
MIN_CURVATURE = 1e-3
STEP_SIZES = [0.0, *(2.0**-exponent for exponent in range(20))]
TOLERANCE = 1e-7
MAX_ITERATIONS = 200


def _residual_expr(coefficients: np.ndarray) -> str:
    return f"(ln(tonnes) - {linear_form(coefficients, FEATURES)})"


def _line_search_losses(
    vessels: DataFrame, coefficients: np.ndarray, direction: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the total loss at each of ``STEP_SIZES`` along ``direction``."""
    residual = (
        f"{_residual_expr(coefficients)} - step * {linear_form(direction, FEATURES)}"
    )
    loss = f"greatest({quantile}D * e, ({quantile}D - 1) * e) + {SMOOTHING}D * log1p(exp(-abs(e) / {SMOOTHING}D))"
    step_residuals = vessels.withColumn("step", F.explode(F.lit(STEP_SIZES))).select(
        "step", *alias_columns(e=residual)
    )
    loss_by_step = dict(
        step_residuals.groupBy("step").agg(F.sum(F.expr(loss))).collect()
    )
    return np.array([loss_by_step.get(step, 0.0) for step in STEP_SIZES])


def _fit_quantile_regression(vessels: DataFrame, quantile: float) -> np.ndarray:
    """Fit with Newton's method, starting from the least-squares solution, until the loss stops improving."""
    coefficients = fit_least_squares(vessels, FEATURES, "ln(tonnes)", RIDGE)
    for _ in range(MAX_ITERATIONS):
        with_sign = vessels.select(
            "*",
            *alias_columns(
                side=f"tanh({_residual_expr(coefficients)} / {2 * SMOOTHING}D)"
            ),
        )
        curvature = f"((1 - side * side) / {4 * SMOOTHING}D + {MIN_CURVATURE}D)"
        direction = fit_least_squares(
            with_sign,
            FEATURES,
            f"({quantile}D + (side - 1) / 2) / {curvature}",
            RIDGE,
            curvature,
        )
        losses = _line_search_losses(vessels, coefficients, direction, quantile)
        coefficients = coefficients + STEP_SIZES[losses.argmin()] * direction
        if losses.min() >= losses[0] * (1 - TOLERANCE):
            return coefficients
    raise ArithmeticError(
        f"the capacity frontier did not converge in {MAX_ITERATIONS} steps"
    )


def capacity_frontier(
    landings: DataFrame, register: DataFrame, year: int, quantile: float
) -> DataFrame:
    """Compare each vessel's tonnes in ``year`` with the predicted ``quantile`` for its length and engine power.

    A quantile regression of log catch on log length and log power is fitted to convergence.
    The intercept is then adjusted so that a fraction ``quantile`` of vessels lies on or below the frontier.
    """
    lines = weighed_lines(filter_by_catch_years(landings, year, year))
    catch_totals = lines.groupBy("fartoy_id").agg(
        *alias_columns(tonnes=to_thousands("sum(rundvekt)"))
    )
    vessel_specs = register.filter("length > 0 AND engine_power_kw > 0").withColumn(
        "fartoy_id", F.expr("string(vessel_id)")
    )
    vessels = stage(
        vessel_specs.join(catch_totals, "fartoy_id").select(
            "vessel_id", "length", "engine_power_kw", "tonnes"
        )
    )

    coefficients = _fit_quantile_regression(vessels, quantile)
    offset = (
        vessels.agg(
            F.percentile_approx(F.expr(_residual_expr(coefficients)), quantile)
        ).first()[0]
        or 0.0
    )
    with_capacity = vessels.withColumn(
        "capacity_tonnes", F.exp(F.expr(linear_form(coefficients, FEATURES)) + offset)
    )
    return with_capacity.withColumn("utilization", F.expr("tonnes / capacity_tonnes"))
