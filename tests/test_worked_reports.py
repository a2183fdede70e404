"""End-to-end report tests on a small synthetic fleet, using hand-calculated expected values.

Company A owns vessels 1 and 2, and has just bought vessel 2 from company B. B owns vessel 3, which
shares vessel 2's call sign. Vessel 4 has no owner, vessel 5 was deregistered, and C's vessel 6 is new.
"""

from datetime import date, datetime, timedelta

import pytest

from quayside.cli import REPORTS
from quayside.config import DNB
from quayside.sources.schemas import SOURCE_COLUMNS
from tests.builders import make_arrow_table, make_lien_document, write_parquet_file
from tests.comparison import assert_same_rows

A, B, C = "000000001", "000000002", "000000003"
FOCAL = (DNB.ids[0], "Focal Bank")
OTHER = ("700000001", "Fjærå Bank")
FIRST, TODAY = date(2023, 1, 1), date(2026, 2, 28)
DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


SOURCES = {
    "fartoy": [
        *rows("vessel_id orgnr", (1, A), (2, B), (3, B), (5, B), snapshot_date=FIRST),
        *rows(
            "vessel_id orgnr radio_call_sign",
            *[(1, A, "LA"), (2, A, "LB"), (3, B, "LB"), (4, None, "LC"), (6, C, None)],
            snapshot_date=TODAY,
        ),
    ],
    "fangstdata": rows(
        "fartoy_id radiokallesignal_seddel fangstar siste_fangstdato art rundvekt fangstverdi",
        ("1", "LA", "2023", date(2023, 1, 10), "Sei", 1000, 20_000),
        ("1", "LA", "2023", date(2023, 12, 12), "Torsk", 2000, 80_000),
        ("1", "LA", "2024", date(2024, 1, 10), "Torsk", 1000, 30_000),
        ("2", "LB", "2024", date(2024, 5, 1), "Hyse", 3000, 9000),
        ("4", "LC", "2024", date(2024, 5, 1), "Hyse", 500, 0),
        ("9", "XX", "2024", date(2024, 5, 1), "Hyse", 250, 0),
        file_year=2024,
    ),
    "losore": rows(
        "orgnr dokumentnummer snapshot_date full_json",
        (A, "D1", None, make_lien_document(600, FOCAL)),
        (B, "D2", DECEMBER, make_lien_document(100, OTHER)),
        (B, "D2", TODAY, make_lien_document(300, OTHER, (None, " FJÆRA\u030a BANK"))),
    ),
    "finstat": rows(
        "offentlignr regnskapsar regnskapstypekode arsresultat sumek",
        (1, 2024, "R", -5, 10),
    ),
    "nsr": rows(
        "mmsino callsign",
        (11, "LA"),
        (12, "LA"),
        (13, "LB"),
        (14, "LC"),
        (14, "LC"),
        file_date=TODAY,
    ),
    "ais_live": rows(
        "mmsi latitude longitude sog nav_status captured_at",
        (11, 70.0, 20.0, 9.0, 0, datetime(2026, 1, 1)),
        (12, 60.2, -0.5, 4.0, 7, datetime(2026, 2, 1)),
        (13, 60.9, -0.1, 102.3, 0, datetime(2026, 2, 1)),
        (14, 91.0, 181.0, 1.0, 7, datetime(2026, 2, 1)),
    ),
    "ledger": rows(
        "file_date",
        *[(TODAY - timedelta(7),)] * 50,
        (TODAY,),
        orgnr=A,
        data_source="kunngjoring",
    ),
}

EXPECTED = {
    "catch_by_owner_as_of": [
        (A, 2023, 2, 1, 3.0, 0.0),
        (A, 2024, 1, 1, 1.0, 0.0),
        (B, 2024, 1, 1, 3.0, 3.0),
        (None, 2024, 2, 2, 0.75, 0.0),
    ],
    "catch_reconciliation": [
        (2023, 2, 3.0, 0.0, 0.0, 3.0, 0.0),
        (2024, 4, 4.75, 0.25, 0.5, 4.0, 3.0),
    ],
    "catch_value_drivers": [
        (A, 2023, 0.0, 0.0, 0.0, 100_000.0, 0.0, 100_000.0),
        (A, 2024, 100_000.0, -40_000.0, -10_000.0, 9000.0, 20_000.0, 39_000.0),
        (A, 2025, 39_000.0, 0.0, 0.0, 0.0, 39_000.0, 0.0),
    ],
    "peer_ranks": [
        ("1", A, 2023, "LA", None, None, 3.0, 1, 1, 0.0, 1.0),
        ("1", A, 2024, "LA", None, None, 1.0, 3, 3, 0.0, 1 / 3),
        ("2", A, 2024, "LB", None, None, 3.0, 3, 1, 0.5, 1.0),
        ("2", B, 2024, "LB", None, None, 3.0, 3, 1, 0.5, 1.0),
    ],
    "rolling_catch": [
        ("1", date(2023, 1, 10), 1000.0, 1000.0, 1000.0, 1000.0),
        ("1", date(2023, 12, 12), 2000.0, 2000.0, 3000.0, 3000.0),
        ("1", date(2024, 1, 10), 1000.0, 3000.0, 3000.0, 1000.0),
        *(
            (vessel_id, date(2024, 5, 1), kg, kg, kg, kg)
            for vessel_id, kg in [("2", 3000.0), ("4", 500.0), ("9", 250.0)]
        ),
    ],
    "live_fleet_grid": [(60, -1, 3, 2, 1, 4.0)],
    "portfolio_daily_changes": [
        (2, "changed", B, A, None, "DNB only", None, 600),
        (3, "changed", B, B, None, "Other bank", None, 0),
        (5, "removed", B, None, None, None, None, None),
        (6, "added", None, C, None, None, None, None),
    ],
    "creditor_market_share": [
        (FOCAL[0], 1, 1, 2, 600.0, 4 / 6, 1),
        (OTHER[0], 1, 1, 1, 150.0, 1 / 6, 1),
        (None, 1, 1, 1, 150.0, 1 / 6, 1),
    ],
    "credit_watchlist": [(A, 600, True, True, False, True, 3)],
    "creditor_resolution": [
        (*FOCAL, 1, "id", *FOCAL, "focal", "focal"),
        (*OTHER, 2, "id", *OTHER, "other", "other"),
        (None, " FJÆRA\u030a BANK", 1, "name", *OTHER, "neither", "other"),
    ],
    "lending_book_rollforward": [
        (DECEMBER, FOCAL[0], 1, 0.0, 600.0, 0.0, 0.0, 0.0, 600.0),
        (JANUARY, FOCAL[0], 1, 600.0, 0.0, 0.0, 0.0, 0.0, 600.0),
        (FEBRUARY, FOCAL[0], 1, 600.0, 0.0, 0.0, 0.0, 0.0, 600.0),
        (DECEMBER, OTHER[0], 1, 0.0, 100.0, 0.0, 0.0, 0.0, 100.0),
        (JANUARY, OTHER[0], 1, 100.0, 0.0, 0.0, 0.0, 0.0, 100.0),
        (FEBRUARY, OTHER[0], 1, 100.0, 0.0, 0.0, 50.0, 0.0, 150.0),
        (FEBRUARY, None, 1, 0.0, 150.0, 0.0, 0.0, 0.0, 150.0),
    ],
    "ledger_file_health": [
        (TODAY - timedelta(7), 50, None, "ok"),
        *(
            (TODAY - timedelta(days_back), 0, None, "missing")
            for days_back in range(1, 7)
        ),
        (TODAY, 1, 50.0, "small"),
    ],
    "source_intake_report": [
        ("fartoy", 1, "2026-02-28", "2026-02-28", 5, False, None),
        ("fangstdata", 1, "2024", "2024", 6, False, None),
        ("ais_stats", 1, None, None, 0, True, None),
        ("ais_live", 1, None, None, 4, False, None),
        ("nsr", 1, "2026-02-28", "2026-02-28", 5, False, 4),
        ("losore", 1, None, None, 3, False, None),
        ("finstat", 1, None, None, 1, False, None),
        ("ledger", 2, "2026-02-21", "2026-02-28", 51, False, None),
    ],
}


@pytest.fixture(scope="module")
def tiny_fleet(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    for source in SOURCE_COLUMNS:
        write_parquet_file(
            data_dir / f"{source}.parquet",
            make_arrow_table(source, SOURCES.get(source, [])),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tiny_fleet, name):
    assert_same_rows(REPORTS[name](spark, tiny_fleet).collect(), EXPECTED[name])
