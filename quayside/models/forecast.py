"""Forecasting each vessel's catch for the coming year."""

from pyspark.sql import DataFrame

from quayside.functions.aggregates import count_distinct_days
from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.models.linear import fit_least_squares, linear_form
from quayside.operators.landings import CATCH_YEAR, filter_by_catch_years, weighed_lines
from quayside.staging import stage

BY_YEAR = "PARTITION BY fartoy_id ORDER BY year"
EARLIER_YEARS = f"OVER ({BY_YEAR} RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING)"
NEXT_YEAR = f"OVER ({BY_YEAR} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"

# Per-vessel features available at year end.
FEATURES = {
    "constant": "1D",
    "log_tonnes": "log1p(tonnes)",
    "below_usual": f"coalesce(avg(log1p(tonnes)) {EARLIER_YEARS} - log1p(tonnes), 0)",
    "is_new": f"double(count(*) {EARLIER_YEARS} = 0)",
    "few_landings": "1 / sqrt(landing_days)",
    "quiet_at_start": "first_day / 365",
    "quiet_at_end": "1 - last_day / 365",
}
RIDGE = 3.0


def catch_forecast(landings: DataFrame, year: int) -> DataFrame:
    """Forecast next year's tonnes for each vessel active in ``year``, alongside the actuals for both years.

    A ridge regression is trained on the change in log catch over all earlier pairs of consecutive years,
    treating a vessel that stops fishing as zero tonnes. No data after ``year`` leaks into the forecast.
    With little history the coefficients shrink to zero, giving a naive no-change forecast.
    """
    yearly_totals = (
        weighed_lines(filter_by_catch_years(landings, 1, year + 1))
        .groupBy("fartoy_id", *alias_columns(year=CATCH_YEAR))
        .agg(
            *alias_columns(
                tonnes=to_thousands("sum(rundvekt)"),
                landing_days=count_distinct_days("siste_fangstdato"),
                first_day="dayofyear(min(siste_fangstdato))",
                last_day="dayofyear(max(siste_fangstdato))",
            )
        )
    )
    target = f"coalesce(max(tonnes) {NEXT_YEAR}, 0)"
    history = stage(
        yearly_totals.select(
            "fartoy_id",
            "year",
            "tonnes",
            *alias_columns(next_tonnes=target, **FEATURES),
        )
    )
    features = list(FEATURES)
    coefficients = fit_least_squares(
        history.filter(f"year < {year}"),
        features,
        "log1p(next_tonnes) - log_tonnes",
        RIDGE,
    )
    return history.filter(f"year = {year}").selectExpr(
        "fartoy_id",
        f"tonnes AS tonnes_{year}",
        f"next_tonnes AS tonnes_{year + 1}",
        f"greatest(expm1(log_tonnes + {linear_form(coefficients, features)}), 0) AS forecast_tonnes",
    )
