"""Predicting the probability that a company makes a loss next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.models.linear import linear_form
from quayside.staging import stage_with_metrics


def _clip_ratio(ratio_expr: str, limit: float) -> str:
    """Clip a ratio to ``[-limit, limit]`` so that a tiny denominator cannot dominate the fit. Nulls become 0."""
    return f"least(greatest(coalesce({ratio_expr}, 0), -{limit}D), {limit}D)"


FEATURES = [
    _clip_ratio("operating_margin", 0.5),
    _clip_ratio("try_divide(net_income_knok, abs(revenue_knok))", 0.5),
    _clip_ratio("try_divide(net_income_knok, abs(total_assets_knok))", 0.5),
    _clip_ratio("equity_ratio", 1.0),
    _clip_ratio("revenue_ratio - 1", 1.0),
    "log1p(greatest(revenue_knok, 0))",
    "double(loss_years > 0)",
    "double(loss_years > 1)",
    "double(operating_margin IS NULL)",
    "double(equity_ratio IS NULL)",
]
REGULARIZATION = 0.01


def loss_risk(trends: DataFrame, year: int) -> DataFrame:
    """Return the loss probability and actual outcome in ``year`` for each company with prior-year accounts.

    A logistic regression is trained on pairs of consecutive years ending before ``year``, so no data
    from that year leaks into the score. If the training set does not contain both classes, every
    company gets its Laplace-smoothed loss rate.
    """
    next_year_window = "OVER (PARTITION BY orgnr ORDER BY year RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    train_filter = f"year < {year - 1} AND made_loss IS NOT NULL"
    examples, metrics = stage_with_metrics(
        trends.selectExpr(
            "orgnr",
            "year",
            f"max(net_income_knok) {next_year_window} < 0 AS made_loss",
            f"array({', '.join(FEATURES)}) AS x",
        ),
        n=f"count_if({train_filter})",
        losses=f"count_if({train_filter} AND made_loss)",
    )
    if 0 < metrics["losses"] < metrics["n"]:
        train_set = examples.filter(train_filter).select(
            *alias_columns(
                features=array_to_vector(F.col("x")), label="double(made_loss)"
            )
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(train_set)
        terms = ["1", *(f"x[{i}]" for i in range(len(FEATURES)))]
        probability = F.expr(
            f"1 / (1 + exp(-{linear_form([model.intercept, *model.coefficients], terms)}))"
        )
    else:
        probability = F.lit((metrics["losses"] + 1) / (metrics["n"] + 2))
    return examples.filter(f"year = {year - 1}").select(
        "orgnr", "made_loss", probability.alias("loss_probability")
    )
