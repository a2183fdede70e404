"""Anomaly detection across vessel catch, activity, size and financials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import count_distinct_days, sum_where
from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.operators.joins import lookup_join
from quayside.operators.landings import filter_by_catch_years, weighed_lines
from quayside.staging import stage, stage_with_metrics

# Each check is a (target, predictor) pair of columns.
CHECKS = {
    "catch_for_length": ("tonnes", "length"),
    "power_for_length": ("engine_power_kw", "length"),
    "value_for_catch": ("value_knok", "tonnes"),
    "ais_days_for_landing_days": ("ais_days", "owner_landing_days"),
    "revenue_for_catch_value": ("revenue_knok", "owner_value_knok"),
    "assets_for_revenue": ("total_assets_knok", "revenue_knok"),
}

# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349
MIN_SPREAD = 0.05
REVIEW_THRESHOLD = 4.0


def build_vessel_features(
    register: DataFrame,
    landings: DataFrame,
    ais_stats: DataFrame,
    figures: DataFrame,
    year: int,
) -> DataFrame:
    """Return one row per registered vessel with the features used by the anomaly checks.

    AIS days and financials are company-level, so they are compared with the owner's total catch
    value and the maximum landing days across its vessels.
    """
    catch_totals = (
        weighed_lines(filter_by_catch_years(landings, year, year))
        .groupBy("fartoy_id")
        .agg(
            *alias_columns(
                tonnes=to_thousands("sum(rundvekt)"),
                value_knok=to_thousands(sum_where("fangstverdi > 0", "fangstverdi")),
                landing_days=count_distinct_days("siste_fangstdato"),
            )
        )
    )
    vessel_specs = register.selectExpr(
        "vessel_id",
        "orgnr",
        "length",
        "engine_power_kw",
        "string(vessel_id) AS fartoy_id",
    )
    # The register uses 0 as a sentinel for missing measurements.
    vessel_specs = vessel_specs.replace(0.0, None, ["length", "engine_power_kw"])
    vessels = stage(
        vessel_specs.join(catch_totals, "fartoy_id", "left").drop("fartoy_id")
    )
    owner_features = (
        vessels.groupBy("orgnr")
        .agg(
            *alias_columns(
                owner_value_knok="sum(value_knok)",
                owner_landing_days="max(landing_days)",
            )
        )
        .join(ais_stats.select("orgnr", "ais_days"), "orgnr", "left")
        .join(
            figures.select("orgnr", "revenue_knok", "total_assets_knok"),
            "orgnr",
            "left",
        )
    )
    return lookup_join(vessels, owner_features, "orgnr")


def anomaly_scores(vessels: DataFrame) -> DataFrame:
    """Score each row of ``build_vessel_features`` by its largest absolute robust z-score.

    Each check is a log-log regression of one feature on another. Its ``z_`` column is the vessel's
    residual standardized by the median and IQR, which are robust to outliers, and is null if either
    feature is missing. ``anomaly_score`` is the largest absolute z-score, ``main_reason`` names the
    check that produced it, and ``needs_review`` flags scores of 4 and above.
    """
    log_exprs = {
        name: [f"if({column} >= 0, log1p({column}), NULL)" for column in pair]
        for name, pair in CHECKS.items()
    }
    vessels, slopes = stage_with_metrics(
        vessels, **{name: f"regr_slope({y}, {x})" for name, (y, x) in log_exprs.items()}
    )
    residuals = {
        name: F.expr(f"{y} - {slopes[name] or 0.0!r}D * {x}")
        for name, (y, x) in log_exprs.items()
    }
    quartile_aggs = [
        F.percentile_approx(residual, [0.25, 0.5, 0.75])
        for residual in residuals.values()
    ]
    quartiles = vessels.agg(*quartile_aggs).first()

    z_scores = {}
    for (name, residual), check_quartiles in zip(residuals.items(), quartiles):
        q1, median, q3 = check_quartiles or (0.0, 0.0, 0.0)
        z_scores[f"z_{name}"] = (residual - median) / max(
            (q3 - q1) / NORMAL_IQR, MIN_SPREAD
        )
    score_structs = ", ".join(
        f"struct(abs(z_{name}) AS score, if(z_{name} > 0, 'high_{name}', 'low_{name}') AS reason)"
        for name in CHECKS
    )
    return (
        vessels.withColumns(z_scores)
        .withColumn("worst", F.expr(f"greatest({score_structs})"))
        .selectExpr(
            "vessel_id",
            "orgnr",
            "coalesce(worst.score, 0) AS anomaly_score",
            "if(worst.score IS NULL, NULL, worst.reason) AS main_reason",
            f"coalesce(worst.score, 0) >= {REVIEW_THRESHOLD}D AS needs_review",
            f"{' + '.join(f'int({name} IS NOT NULL)' for name in z_scores)} AS n_checks",
            *z_scores,
            *(name for name in vessels.columns if name not in ("vessel_id", "orgnr")),
        )
    )
