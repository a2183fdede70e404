"""Imputation of missing catch values on landing lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.prices import LINE_COLUMNS
from quayside.staging import stage, stage_with_metrics

# Priced lines after this day of the month are held out to evaluate the predictions.
LAST_TRAINING_DAY = 24

# Log-price effects in fitting order, as (grouping keys, prior weight). The prior weight is the
# line count at which the effect is shrunk by half.
EFFECTS = [
    (("art",), 0.1),
    (("year",), 1.0),
    (("art", "month"), 3.0),
    (("art", "gear"), 3.0),
    (("art", "year"), 3.0),
]
CELL = ["art", "gear", "year", "month"]

PRICE_STEPS_PER_LOG_UNIT = 200


def _labelled_lines(landings: DataFrame) -> DataFrame:
    return landings.filter(
        "art IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0"
    ).selectExpr(
        *LINE_COLUMNS,
        "coalesce(redskap_hovedgruppe, '') AS gear",
        "year(siste_fangstdato) AS year",
        "month(siste_fangstdato) AS month",
        f"""CASE WHEN coalesce(fangstverdi, 0) = 0 THEN 'missing'
                 WHEN fangstverdi > 0 THEN if(day(siste_fangstdato) <= {LAST_TRAINING_DAY}, 'training', 'test')
            END AS line_kind""",
    )


def impute_values(landings: DataFrame) -> DataFrame:
    """Compute ``predicted_nok`` for lines without a value (``missing``) and for held-out lines (``test``).

    The log price per kilo is modelled as additive species, year, species-month, species-gear and
    species-year effects. Training lines are aggregated in one pass to a median per ``CELL`` group, which
    is robust to prices entered 10x or 100x too high. Prices are bucketed into 0.5% bins to bound the
    size of each group's histogram. The effects are then fitted sequentially on the medians, each to the
    residuals of the previous ones. Categories not seen in training get an effect of zero.
    """
    lines = _labelled_lines(landings)
    price_bin = f"rint(ln(fangstverdi / rundvekt) * {PRICE_STEPS_PER_LOG_UNIT})"
    histogram = (
        lines.filter("line_kind = 'training'")
        .groupBy(*CELL, *alias_columns(step=price_bin))
        .count()
    )
    medians = histogram.groupBy(*CELL).agg(
        *alias_columns(
            n="sum(count)",
            log_price=f"percentile(step, 0.5D, count) / {PRICE_STEPS_PER_LOG_UNIT}",
        )
    )
    medians, metrics = stage_with_metrics(
        medians, log_price="try_divide(sum(n * log_price), sum(n))"
    )
    intercept = F.lit(metrics["log_price"] or 0.0)

    fitted = medians.withColumn("residual", F.col("log_price") - intercept)
    for i, (keys, prior_weight) in enumerate(EFFECTS):
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        effect = F.expr(
            f"sum(n * residual) {window} / (sum(n) {window} + {prior_weight}D)"
        )
        fitted = fitted.withColumn(f"effect_{i}", effect)
        fitted = fitted.withColumn("residual", F.expr(f"residual - effect_{i}"))
    fitted = stage(fitted)

    scored = lines.filter("line_kind IN ('test', 'missing')")
    log_price = intercept
    for i, (keys, _) in enumerate(EFFECTS):
        effects = fitted.groupBy(*keys).agg(F.max(f"effect_{i}").alias(f"effect_{i}"))
        scored = lookup_join(scored, effects, keys)
        log_price += F.expr(f"coalesce(effect_{i}, 0)")
    return scored.select(
        *LINE_COLUMNS,
        "line_kind",
        (F.col("rundvekt") * F.exp(log_price)).alias("predicted_nok"),
    )
