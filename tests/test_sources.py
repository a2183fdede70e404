"""Tests for reading source data from its input directories."""

import logging
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.sources import catalog, readers
from quayside.sources.inputs import Sources
from quayside.sources.schemas import SOURCE_COLUMNS, SourceError
from tests.builders import make_arrow_table, values, write_parquet_file

DAYS = [date(2026, 1, 1) + timedelta(n) for n in range(8)]


def create_event_table(summary: str, n_rows: int = 1) -> pa.Table:
    return make_arrow_table(
        "ledger", [{"orgnr": str(n), "summary": summary} for n in range(n_rows)]
    ).drop(["file_date"])


def test_latest_snapshot_is_selected_by_filename(spark, tmp_path):
    for day in reversed(DAYS[:3]):
        write_parquet_file(
            tmp_path / f"{day}.parquet",
            make_arrow_table("fartoy", [{"vessel_id": day.day}]).drop(
                ["snapshot_date"]
            ),
        )
    (tmp_path / "notes.txt").write_text("not a snapshot")
    register_df = readers.read_latest_snapshot(spark, str(tmp_path))
    assert values(register_df, "vessel_id", "snapshot_date") == [(3, DAYS[2])]
    assert dict(register_df.dtypes) == SOURCE_COLUMNS["fartoy"]


def test_errors_identify_missing_sources_and_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="fartoy is missing"):
        readers.read_latest_snapshot(spark, str(tmp_path))
    with pytest.raises(SourceError, match="finstat is missing"):
        Sources(spark, str(tmp_path)).whole("finstat")
    with pytest.raises(SourceError, match="losore is missing"):
        Sources(spark, {}).whole("losore")
    write_parquet_file(
        tmp_path / "2026-01-01.parquet",
        make_arrow_table("fartoy", [{"vessel_id": 1}]).drop(["length"]),
    )
    with pytest.raises(SourceError, match="fartoy lacks the column.* length"):
        readers.read_latest_snapshot(spark, str(tmp_path))


def test_columns_are_matched_case_insensitively_and_cast(spark, tmp_path):
    source_table = pa.table(
        {
            "MMSINO": [257000001.0],
            "CallSign": [987654321.0],
            "file_date": ["2026-01-01"],
            "other": [1],
        }
    )
    path = write_parquet_file(tmp_path / "nsr.parquet", source_table)
    assert values(readers.read_table(spark, path, "nsr")) == [
        (257000001, "987654321", DAYS[0])
    ]
    with pytest.raises(SourceError, match="mmsino is double, not bigint"):
        readers.read_table(spark, path, "nsr", exact_types=True)


def test_read_year_folders_skips_missing_and_unrequested_partitions(
    spark, tmp_path, caplog
):
    landing_table = make_arrow_table("fangstdata", [{"fangstar": "1999"}]).drop(
        ["file_year"]
    )
    for name in ("year=2020/part-0", "year=2020/part-1", "year=2023/part-0"):
        write_parquet_file(tmp_path / f"{name}.parquet", landing_table)
    (tmp_path / "year=2021").mkdir()
    (tmp_path / "year=2019").mkdir()
    (tmp_path / "year=2019/part-0.parquet").write_bytes(
        b"made-up bytes that would fail if they were read"
    )
    with caplog.at_level(logging.INFO, "quayside"):
        landings_df = readers.read_year_folders(spark, str(tmp_path), range(2020, 2026))
    assert values(landings_df, "file_year", "fangstar") == [
        (2020, "1999"),
        (2020, "1999"),
        (2023, "1999"),
    ]
    assert "found the years [2020, 2023]" in caplog.text
    with pytest.raises(SourceError, match="fangstdata is missing"):
        readers.read_year_folders(spark, str(tmp_path), [2021, 2022])


def test_read_largest_files_selects_by_byte_size_and_validates_each_schema(
    spark, tmp_path
):
    row_counts = dict(zip(DAYS, [500, 10, 3000, 1000]))
    for day, n_rows in row_counts.items():
        write_parquet_file(
            tmp_path / f"{day}.parquet",
            pa.table({"mmsino": range(n_rows), "callsign": ["LA1"] * n_rows}),
        )
    reports_df = readers.read_largest_files(spark, str(tmp_path), 2)
    assert values(reports_df.groupBy("file_date").count()) == [
        (DAYS[2], 3000),
        (DAYS[3], 1000),
    ]

    write_parquet_file(
        tmp_path / f"{DAYS[4]}.parquet", pa.table({"mmsino": range(2000)})
    )
    with pytest.raises(SourceError, match="callsign"):
        readers.read_largest_files(spark, str(tmp_path), 2)


def test_read_recent_files_unions_by_name_and_skips_unreadable_without_fallback(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "daily files"
    write_parquet_file(input_dir / f"{DAYS[0]}.parquet", create_event_table("too old"))
    write_parquet_file(
        input_dir / f"{DAYS[1]}.parquet" / "part-0.parquet",
        create_event_table("empty piece", 0),
    )
    write_parquet_file(
        input_dir / f"{DAYS[1]}.parquet" / "part-1.parquet",
        create_event_table("in pieces"),
    )
    (input_dir / f"{DAYS[2]}.parquet").write_bytes(
        b"made-up bytes that stand for a damaged file"
    )
    (input_dir / f"{DAYS[3]}.parquet").touch()
    write_parquet_file(
        input_dir / f"{DAYS[4]}.parquet", create_event_table("").drop(["summary"])
    )
    write_parquet_file(
        input_dir / f"{DAYS[5]}.parquet",
        create_event_table("wider").append_column("origin", [["v2"]]),
    )
    with caplog.at_level(logging.INFO, "quayside"):
        recent_df = readers.read_recent_files(spark, str(input_dir), 5)
    assert values(recent_df, "file_date", "summary", "origin") == [
        (DAYS[1], "in pieces", None),
        (DAYS[4], None, None),
        (DAYS[5], "wider", "v2"),
    ]
    assert "3 rows from 3 of 5 files" in caplog.text


def test_column_types_are_reconciled_across_files(spark, tmp_path):
    column_overrides = [
        {"summary": ["plain"], "count": [1], "code": [7]},
        {"summary": [None], "valid_time": [None], "count": [2.5], "code": ["x"]},
        {"summary": [12], "count": [None]},
    ]
    for day, columns in zip(DAYS, column_overrides):
        base_table = create_event_table("")
        write_parquet_file(
            tmp_path / f"{day}.parquet",
            pa.table(dict(zip(base_table.column_names, base_table.columns)) | columns),
        )
    recent_df = readers.read_recent_files(spark, str(tmp_path), 60)
    assert dict(recent_df.dtypes) == SOURCE_COLUMNS["ledger"] | {
        "count": "double",
        "code": "string",
    }
    assert values(recent_df, "file_date", "summary", "count", "code") == [
        (DAYS[0], "plain", 1.0, "7"),
        (DAYS[1], None, 2.5, "x"),
        (DAYS[2], "12", None, None),
    ]


def test_partially_corrupt_file_is_skipped_entirely(spark, tmp_path):
    write_parquet_file(tmp_path / f"{DAYS[0]}.parquet", create_event_table("sound"))
    corrupt_file = tmp_path / f"{DAYS[1]}.parquet"
    pq.write_table(
        create_event_table("damaged", 20_000), corrupt_file, row_group_size=10_000
    )
    # Simulate corruption by overwriting the start of the second row group, leaving the footer intact.
    offset = (
        pq.read_metadata(corrupt_file).row_group(1).column(0).dictionary_page_offset
    )
    content = bytearray(corrupt_file.read_bytes())
    content[offset : offset + 200] = random.Random(1).randbytes(200)
    corrupt_file.write_bytes(content)
    assert values(readers.read_recent_files(spark, str(tmp_path), 60), "summary") == [
        ("sound",)
    ]
    with pytest.raises(SourceError, match="no readable file"):
        readers.read_recent_files(spark, str(tmp_path), 1)


def test_catalog_lists_parquet_entries_in_name_order(spark, tmp_path):
    part_files = [
        Path(
            write_parquet_file(
                tmp_path / "b.parquet" / f"part-{n}.parquet", create_event_table("x")
            )
        )
        for n in range(2)
    ]
    nested_file = Path(
        write_parquet_file(tmp_path / "archive" / "c.parquet", create_event_table("x"))
    )
    (tmp_path / "a.parquet.txt").write_text("not listed")
    assert values(catalog.file_catalog(spark, {"ledger": str(tmp_path)})) == [
        (
            "ledger",
            "b.parquet",
            2,
            sum(part_file.stat().st_size for part_file in part_files),
        ),
        ("ledger", "c.parquet", 1, nested_file.stat().st_size),
    ]
    assert [
        Path(path).name for path in catalog.list_deliveries(spark, str(tmp_path))
    ] == ["c.parquet", "b.parquet"]


def test_as_of_date_excludes_later_files(spark, tmp_path):
    for day in DAYS[1:4]:
        write_parquet_file(tmp_path / f"{day}.parquet", create_event_table(str(day)))
    locations = {"ledger": str(tmp_path)}
    assert values(
        Sources(spark, locations, as_of=DAYS[2]).recent_events, "file_date"
    ) == [(DAYS[1],), (DAYS[2],)]
    assert Sources(spark, locations, as_of=DAYS[0]).recent_events.count() == 0
