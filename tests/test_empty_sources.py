"""Tests that empty sources produce empty results, including in model-fitting, iterative and multi-pass jobs."""

import pytest

from quayside.cli import REPORTS
from quayside.plans import audits, daily, estimates
from quayside.sources.schemas import SOURCE_COLUMNS
from tests.builders import make_arrow_table, values, write_parquet_file

MODEL_REPORTS = [
    name for name, job in REPORTS.items() if job.__module__ == estimates.__name__
]
MULTI_PASS_JOBS = [
    "landing_price_outliers",
    "vessel_identity_clusters",
    "distress_distance",
    "refresh_catch_years",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for source in SOURCE_COLUMNS:
        write_parquet_file(
            source_dir / f"{source}.parquet", make_arrow_table(source, [])
        )
    return str(source_dir)


@pytest.mark.parametrize("name", MODEL_REPORTS + MULTI_PASS_JOBS)
def test_report_on_empty_sources_is_empty(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []


def test_daily_run_publishes_empty_tables(spark, empty_dir):
    assert values(daily.daily_gold_run(spark, empty_dir), "rows", "cols") == [
        (0, 14),
        (0, 36),
        (0, 64),
    ]


def test_audits_still_list_every_column_and_link(spark, empty_dir):
    n_columns = sum(map(len, SOURCE_COLUMNS.values()))
    assert [
        row[2:] for row in audits.source_column_profile(spark, empty_dir).collect()
    ] == [(0,) * 4] * n_columns
    assert [
        row[1:] for row in audits.source_link_coverage(spark, empty_dir).collect()
    ] == [(0,) * 5] * 7
