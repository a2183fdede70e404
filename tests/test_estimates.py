"""Tests of approximate aggregates against exact results, and of models against brute force or held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.models import (
    anomalies,
    catch_index,
    forecast,
    loss_risk,
    pricing,
    species_mix,
)
from quayside.plans import estimates, fishing, owners
from quayside.plans.sql import build_statement
from quayside.sources.inputs import Sources
from tests.builders import make_source_df, values
from tests.comparison import assert_same_rows, connect_duckdb

VALID_WEIGHT_FILTER = (
    "fartoy_id IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0"
)
VALID_PRICE_FILTER = "art IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0 AND fangstverdi > 0"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "awkward"])
def folder(request, large_dir, awkward_dir) -> str:
    return large_dir if request.param == "large" else awkward_dir


def within_ranks(
    estimate: float, sample: list[float], fraction: float, slack: float
) -> bool:
    sorted_sample, n = sorted(sample), len(sample)
    min_rank = max(math.floor((fraction - slack) * n), 1)
    max_rank = min(math.ceil((fraction + slack) * n) + 1, n)
    return sorted_sample[min_rank - 1] <= estimate <= sorted_sample[max_rank - 1]


def pivot_species_weights(source_dir: str, condition: str = "true") -> pd.DataFrame:
    landings_sql = f"fangstdata WHERE fartoy_id IS NOT NULL AND art IS NOT NULL AND rundvekt > 0 AND {condition}"
    weights = (
        connect_duckdb(source_dir)
        .sql(
            f"SELECT fartoy_id, art, sum(rundvekt) AS kg FROM {landings_sql} GROUP BY ALL"
        )
        .df()
    )
    return weights.pivot(index="fartoy_id", columns="art", values="kg").fillna(0)


def test_approximate_benchmarks_are_within_one_percent_rank_error(spark, folder):
    groups = connect_duckdb(folder).sql(
        f"""
        SELECT year, length_group, primary_gear, list(catch_tonnes), list(catch_value_knok), list(landing_days)
        FROM ({build_statement("catch_agg")}) WHERE orgnr IS NOT NULL AND catch_tonnes > 0 GROUP BY ALL"""
    )
    actual = {
        row[:3]: row[3:] for row in fishing.ref_groups_approx(spark, folder).collect()
    }
    for *key, tonnes, knok, days in groups.fetchall():
        n, *quantiles = actual.pop(tuple(key))
        assert n == len(tonnes)
        assert all(
            map(
                within_ranks,
                quantiles,
                [tonnes] * 3 + [knok, days],
                [0.25, 0.5, 0.75, 0.5, 0.5],
                [0.01] * 5,
            )
        )
    assert not actual


def test_price_quantiles_are_within_half_percent_rank_error(spark, folder):
    prices_sql = f"""
        SELECT art, year(siste_fangstdato), list(fangstverdi / rundvekt) FROM fangstdata WHERE {VALID_PRICE_FILTER} GROUP BY ALL"""
    actual = {
        row[:2]: row[2:]
        for row in fishing.price_quantiles_approx(spark, folder).collect()
    }
    for *key, prices in connect_duckdb(folder).sql(prices_sql).fetchall():
        n, *quantiles = actual.pop(tuple(key))
        assert n == len(prices)
        assert all(
            within_ranks(quantile, prices, p, 0.005)
            for quantile, p in zip(quantiles, (0.05, 0.5, 0.95))
        )
    assert not actual


def test_activity_estimates_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT gear, year, month, count(*), count(DISTINCT fartoy_id), count(DISTINCT (fartoy_id, siste_fangstdato))
        FROM (SELECT *, redskap_hovedgruppe AS gear, year(siste_fangstdato) AS year, month(siste_fangstdato) AS month
              FROM fangstdata WHERE fartoy_id IS NOT NULL AND siste_fangstdato IS NOT NULL)
        GROUP BY gear, year, ROLLUP (month)""")
    actual = {
        row[:3]: row[3:]
        for row in fishing.active_vessels_approx(spark, folder).collect()
    }
    for *key, n_lines, n_vessels, n_days in exact_counts.fetchall():
        assert actual.pop(tuple(key)) == (
            n_lines,
            pytest.approx(n_vessels, 0.05, 2),
            pytest.approx(n_days, 0.05, 2),
        )
    assert not actual


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_catch_index_matches_least_squares_solution(
    spark, data_root, awkward_dir, data
):
    source_dir = awkward_dir if data == "awkward" else str(data_root / "sf0.01")
    rates = connect_duckdb(source_dir).sql(
        f"""
        SELECT redskap_hovedgruppe AS gear, fartoy_id, year(siste_fangstdato) AS year,
            ln(sum(rundvekt) / count(DISTINCT siste_fangstdato)) AS rate
        FROM fangstdata WHERE {VALID_WEIGHT_FILTER} AND gear IS NOT NULL AND year BETWEEN 2020 AND 2025 GROUP BY ALL"""
    )
    expected = []
    for gear, gear_rates in rates.df().groupby("gear"):
        year_dummies = pd.get_dummies(gear_rates["year"])
        effects = np.linalg.lstsq(
            np.hstack([year_dummies, pd.get_dummies(gear_rates["fartoy_id"])]).astype(
                float
            ),
            gear_rates["rate"],
        )[0]
        expected += [
            (gear, year, int(year_dummies[year].sum()), math.exp(e - effects[0]))
            for year, e in zip(year_dummies, effects)
        ]
    assert_same_rows(
        estimates.standardized_catch_index(spark, source_dir).collect(), expected
    )


def test_catch_index_is_null_for_years_disconnected_from_base_year(spark):
    catches = [
        ("a", 2020, 10),
        ("a", 2022, 20),
        ("b", 2022, 500),
        ("b", 2025, 1500),
        ("c", 2021, 7),
        ("c", 2023, 9),
    ]
    lines = [
        {"fartoy_id": v, "siste_fangstdato": date(year, 1, 1), "rundvekt": kg}
        for v, year, kg in catches
    ]
    landings = make_source_df(
        spark,
        "fangstdata",
        *lines,
        lines[0] | {"redskap_hovedgruppe": "Not"},
        redskap_hovedgruppe="Garn",
    )
    index_df = catch_index.standardized_catch_index(landings, range(2020, 2026)).select(
        "gear", "year", "catch_index"
    )
    expected_by_year = {2020: 1.0, 2021: None, 2022: 2.0, 2023: None, 2025: 6.0}
    assert_same_rows(
        index_df.collect(),
        [("Not", 2020, 1.0), *(("Garn", *entry) for entry in expected_by_year.items())],
    )


def test_similar_vessels_are_close_to_exact_nearest_neighbours(spark, folder):
    weights = pivot_species_weights(folder, "year(siste_fangstdato) = 2024")
    unit_vectors = weights.to_numpy() / np.linalg.norm(weights, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    actual = estimates.similar_vessels(spark, folder).toPandas()
    assert (
        len(actual.drop_duplicates(["fartoy_id", "peer_id"]))
        == len(actual)
        == 5 * len(weights)
    )
    vessel_idx = weights.index.get_indexer(actual["fartoy_id"])
    peer_idx = weights.index.get_indexer(actual["peer_id"])
    assert actual["similarity"].to_numpy() == pytest.approx(
        similarities[vessel_idx, peer_idx], abs=1e-9
    )
    best_similarities = -np.sort(-similarities, axis=1)[
        vessel_idx, actual["peer_rank"] - 1
    ]
    assert (actual["similarity"] >= best_similarities - 0.01).mean() >= 0.97


def test_peers_do_not_depend_on_partitioning(spark, large_dir, configure):
    def compute_peers(n_partitions: int) -> list[tuple]:
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        return values(estimates.similar_vessels(spark, large_dir, run_length=40))

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(compute_peers(2), compute_peers(11))


@pytest.mark.parametrize("n_vessels", [1, 3])
def test_small_fleet_returns_all_other_vessels_as_peers(spark, n_vessels):
    lines = [
        {"fartoy_id": str(n), "art": f"S{n}", "rundvekt": 1.0} for n in range(n_vessels)
    ]
    profiles = species_mix.species_profiles(make_source_df(spark, "fangstdata", *lines))
    assert values(species_mix.similar_vessels(profiles, 5), "similarity") == [
        (0.0,)
    ] * n_vessels * (n_vessels - 1)
    assert (
        values(species_mix.cluster_species_profiles(profiles, 6), "squared_distance")
        == [(0.0,)] * n_vessels
    )


def test_fishing_pattern_clusters_are_compact_and_stable(spark, large_dir):
    weights = pivot_species_weights(large_dir)
    shares = weights.div(weights.sum(axis=1), axis=0)
    assignments = (
        estimates.fishing_pattern_clusters(spark, large_dir)
        .toPandas()
        .set_index("fartoy_id")
        .loc[shares.index]
    )
    assert sorted(assignments["cluster_no"].unique()) == list(range(6))
    centroids = shares.groupby(assignments["cluster_no"]).mean().to_numpy()
    distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    expected_distances = distances[range(len(assignments)), assignments["cluster_no"]]
    assert assignments["squared_distance"].to_numpy() == pytest.approx(
        expected_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == assignments["cluster_no"]).mean() >= 0.95
    assert (
        assignments["squared_distance"].sum()
        <= 0.55 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_separates_disjoint_fleets_with_many_species(spark):
    rng = np.random.default_rng(1)
    lines = [
        {
            "fartoy_id": f"{fleet}-{vessel}",
            "art": f"{fleet}-{species}",
            "rundvekt": rng.uniform(1, 3),
        }
        for fleet in range(6)
        for vessel in range(20)
        for species in range(64)
    ]
    assignments = species_mix.cluster_species_profiles(
        species_mix.species_profiles(make_source_df(spark, "fangstdata", *lines)), 6
    )
    fleet_cluster_pairs = {
        (row.fartoy_id[0], row.cluster_no) for row in assignments.collect()
    }
    assert (
        len(fleet_cluster_pairs)
        == len({cluster for _, cluster in fleet_cluster_pairs})
        == 6
    )


def test_centroid_distances_are_exact_on_edge_case_data(spark, awkward_dir):
    weights = pivot_species_weights(awkward_dir)
    shares = weights.div(weights.sum(axis=1), axis=0)
    profiles = species_mix.species_profiles(
        Sources(spark, awkward_dir).whole("fangstdata")
    )
    assignments = (
        species_mix.cluster_species_profiles(profiles, 4)
        .toPandas()
        .set_index("fartoy_id")
        .loc[shares.index]
    )
    expected_distances = (
        (shares - shares.groupby(assignments["cluster_no"]).transform("mean"))
        .pow(2)
        .sum(axis=1)
    )
    assert assignments["squared_distance"].to_numpy() == pytest.approx(
        expected_distances.to_numpy(), abs=1e-9
    )
    assert assignments["total_kg"].to_numpy() == pytest.approx(
        weights.sum(axis=1).to_numpy()
    )


def test_imputation_beats_median_price_baseline_on_held_out_lines(spark, large_dir):
    training_sql = (
        f"fangstdata WHERE {VALID_PRICE_FILTER} AND day(siste_fangstdato) <= 24"
    )
    medians = connect_duckdb(large_dir).sql(
        f"SELECT art, median(fangstverdi / rundvekt) FROM {training_sql} GROUP BY ALL"
    )
    held_out = (
        estimates.catch_value_imputation(spark, large_dir)
        .where("line_kind = 'test'")
        .toPandas()
    )
    baseline = held_out["rundvekt"] * held_out["art"].map(dict(medians.fetchall()))

    def median_relative_error(predictions: pd.Series) -> float:
        return (predictions / held_out["fangstverdi"] - 1).abs().median()

    assert median_relative_error(
        held_out["predicted_nok"]
    ) <= 0.5 * median_relative_error(baseline)


def test_imputation_covers_edge_cases_and_ignores_held_out_values(spark, awkward_dir):
    landings = Sources(spark, awkward_dir).whole("fangstdata")
    inflated_landings = landings.withColumn(
        "fangstverdi", F.expr("fangstverdi * if(day(siste_fangstdato) > 24, 50, 1)")
    )
    predictions = values(pricing.impute_values(landings).drop("fangstverdi"))
    assert_same_rows(
        predictions,
        values(pricing.impute_values(inflated_landings).drop("fangstverdi")),
    )
    prediction_filter = "coalesce(fangstverdi, 0) = 0 OR (fangstverdi > 0 AND day(siste_fangstdato) > 24)"
    valid_landings = landings.dropna(subset=["art", "siste_fangstdato"]).where(
        "rundvekt > 0"
    )
    assert len(predictions) == valid_landings.where(prediction_filter).count()
    assert all(0 < row[-1] < math.inf for row in predictions)


def test_forecast_beats_previous_year_baseline(spark, large_dir):
    log_tonnes = np.log1p(
        estimates.catch_forecast(spark, large_dir).drop("fartoy_id").toPandas()
    )
    mean_squared_errors = (
        log_tonnes.sub(log_tonnes["tonnes_2025"], axis=0).pow(2).mean()
    )
    assert (
        mean_squared_errors["forecast_tonnes"]
        < 0.95 * mean_squared_errors["tonnes_2024"]
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    landings = Sources(spark, awkward_dir).whole("fangstdata")
    with_future = forecast.catch_forecast(landings, 2024)
    without_future = forecast.catch_forecast(
        landings.where("year(siste_fangstdato) <= 2024"), 2024
    )
    assert_same_rows(
        with_future.drop("tonnes_2025").collect(),
        without_future.drop("tonnes_2025").collect(),
    )
    observed_tonnes = connect_duckdb(awkward_dir).sql(f"""
        SELECT fartoy_id, sum(if(year = 2024, rundvekt, 0)) / 1000 AS now, sum(if(year = 2025, rundvekt, 0)) / 1000
        FROM ({build_statement("weighed_lines")}) GROUP BY ALL HAVING now > 0""")
    assert_same_rows(
        with_future.where("forecast_tonnes >= 0").drop("forecast_tonnes").collect(),
        observed_tonnes.fetchall(),
    )


def test_loss_risk_meets_auc_and_calibration_thresholds_on_held_out_year(
    spark, large_dir
):
    scored = (
        estimates.loss_risk_model(spark, large_dir)
        .where("made_loss IS NOT NULL")
        .toPandas()
    )
    made_loss = scored["made_loss"].to_numpy(bool)
    probability = scored["loss_probability"]
    auc = (probability.rank()[made_loss].mean() - (made_loss.sum() + 1) / 2) / (
        ~made_loss
    ).sum()
    assert auc >= 0.7
    assert abs(probability.mean() - made_loss.mean()) <= 0.05


def test_loss_risk_does_not_leak_future_data_and_handles_missing_history(
    spark, awkward_dir
):
    trends = owners.financial_trends(spark, awkward_dir)
    past_trends = trends.where("year < 2024")
    scores = [
        values(loss_risk.loss_risk(df, 2024).drop("made_loss"))
        for df in (trends, past_trends)
    ]
    assert_same_rows(*scores)
    assert len(scores[0]) == trends.where("year = 2023").count() and all(
        0 < probability < 1 for _, probability in scores[0]
    )
    assert set(
        values(
            loss_risk.loss_risk(trends.where("year = 2023"), 2024), "loss_probability"
        )
    ) == {(0.5,)}


def test_capacity_frontier_fits_90th_percentile_and_beats_constant_baseline(
    spark, large_dir
):
    scored = estimates.capacity_frontier(spark, large_dir).toPandas()

    def pinball_loss(residuals: pd.Series) -> float:
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    log_tonnes = np.log(scored["tonnes"])
    assert 0.88 <= (scored["utilization"] <= 1).mean() <= 0.92
    assert pinball_loss(np.log(scored["utilization"])) <= 0.75 * pinball_loss(
        log_tonnes - log_tonnes.quantile(0.9)
    )
    assert (
        scored.groupby(["length", "engine_power_kw"])["capacity_tonnes"].nunique().max()
        == 1
    )

    residuals = np.log(scored["utilization"])
    log_features = np.log(scored[["length", "engine_power_kw"]])
    for perturbation in np.random.default_rng(0).normal(0, 0.05, (200, 2)):
        perturbed = residuals - log_features @ perturbation
        assert pinball_loss(perturbed - perturbed.quantile(0.9)) >= pinball_loss(
            residuals
        ) * (1 - 1e-4)


def test_injected_anomaly_is_flagged_with_reason(spark):
    rng = np.random.default_rng(2)
    length = rng.uniform(8, 40, 300)
    feature_columns = {name for pair in anomalies.CHECKS.values() for name in pair} - {
        "length"
    }
    fleet = pd.DataFrame(
        {
            name: length**2 * rng.lognormal(0, 0.2, 300)
            for name in sorted(feature_columns)
        }
    )
    fleet = fleet.assign(length=length, vessel_id=range(300), orgnr="1")
    fleet.loc[7, "engine_power_kw"] *= 50
    vessel_without_features = spark.sql("SELECT 999L AS vessel_id")
    vessels = spark.createDataFrame(fleet).unionByName(
        vessel_without_features, allowMissingColumns=True
    )
    scored = anomalies.anomaly_scores(vessels)
    assert values(scored.where("needs_review"), "vessel_id", "main_reason") == [
        (7, "high_power_for_length")
    ]
    assert values(
        scored.where("vessel_id = 999"), "anomaly_score", "main_reason", "n_checks"
    ) == [(0.0, None, 0)]


def test_every_registered_vessel_gets_one_finite_anomaly_score(spark, folder):
    scored = estimates.vessel_anomaly_scores(spark, folder).where(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    assert values(scored, "vessel_id") == values(
        Sources(spark, folder).register, "vessel_id"
    )
