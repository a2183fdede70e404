"""Test that each report with a reference SQL query matches that query's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.cli import REPORTS
from quayside.plans.sql import FOLDER, build_statement
from tests.comparison import assert_matches_sql, connect_duckdb

REPORTS_WITH_SQL = [name for name in REPORTS if (FOLDER / f"{name}.sql").exists()]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because each uses only one core."""
    source_dirs = {"sample": str(data_root / "sf0.001"), "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            REPORTS[name](spark, source_dirs[data]),
            build_statement(name),
            source_dirs[data],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    ("name", "n_keys"),
    [
        ("capacity_utilization", 3),
        ("catch_in_capacity_order", 3),
        ("largest_report_files", 2),
    ],
)
def test_report_sort_order_matches_reference_sql(spark, awkward_dir, name, n_keys):
    expected = connect_duckdb(awkward_dir).sql(build_statement(name)).fetchall()
    assert [row[:n_keys] for row in REPORTS[name](spark, awkward_dir).collect()] == [
        row[:n_keys] for row in expected
    ]


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        assert [
            name
            for name in REPORTS_WITH_SQL
            if not connection.sql(build_statement(name)).fetchall()
        ] == []
