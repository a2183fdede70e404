"""Test the command-line interface."""

from pathlib import Path

import pytest

from quayside.cli import REPORTS, STREAMS, main
from quayside.sources.sinks import read_published
from tests.builders import make_arrow_table, values, write_parquet_file


def test_every_report_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(len(line.split()) > 3 for line in lines)


def test_every_report_and_stream_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in [*REPORTS, *STREAMS] if f"`{name}`" not in jobs_doc] == []


def test_report_applies_options_and_writes_output(spark, awkward_dir, tmp_path):
    options = [
        "--sources",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--accounts-years",
        "2019-2020",
    ]
    main(["report", "finstat_clean", *options])
    output_df = read_published(spark, str(tmp_path / "reports/finstat_clean"))
    assert set(values(output_df, "year")) == {(2019,), (2020,)}


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "in/2026-01-02.parquet",
        make_arrow_table("ledger", [{"orgnr": "1", "summary": "made-up event"}]),
    )
    main(
        [
            "stream",
            "ledger_ingest",
            "--inbox",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "made-up event" in capsys.readouterr().out


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["daily", "--sources", str(tmp_path), "--output", str(tmp_path / "gold")])
    assert exc_info.value.code == 1
    assert "source fartoy is missing" in capsys.readouterr().err
