"""End-to-end tests of the daily run: reruns, restarts, source changes and backfills."""

import logging
import os
import re
import shutil
from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from quayside.operators import liens
from quayside.operators.quality import observe_input_metrics
from quayside.plans.daily import GOLD_TABLES, DailyRun, daily_gold_run, gold_backfill
from quayside.plans.sql import build_statement
from quayside.sources import sinks
from quayside.sources.inputs import ARRIVAL_COLUMN, Sources, build_source_locations
from quayside.sources.schemas import SERIES_COLUMN, SOURCE_COLUMNS, SourceError
from tests.builders import (
    make_arrow_table,
    get_file_mtimes,
    make_lien_document,
    values,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, connect_duckdb

RUN_TIME = datetime(2026, 2, 28, 8)


def assert_gold_tables(spark, output_dir: Path, source_dir: str) -> None:
    for name in GOLD_TABLES:
        assert_matches_sql(
            sinks.read_published(spark, str(output_dir / name)),
            build_statement(name),
            source_dir,
        )


def stage_partitioned_sources(
    source_dir: str, root: Path, source_names: list[str]
) -> dict[str, str]:
    """Write the named sources under root, partitioned by date or year, and return all source locations."""
    locations = build_source_locations(source_dir)
    for source in source_names:
        table = pq.read_table(locations[source])
        partition_col = SERIES_COLUMN[source]
        for value in table[partition_col].unique().to_pylist():
            relative_path = (
                f"year={value}/part-0.parquet"
                if source == "fangstdata"
                else f"{value}.parquet"
            )
            write_parquet_file(
                root / source / relative_path,
                table.filter(pc.field(partition_col) == value).drop([partition_col]),
            )
        locations[source] = str(root / source)
    return locations


def test_run_publishes_gold_tables_and_rerun_adds_no_duplicates(
    spark, awkward_dir, tmp_path
):
    assert_matches_sql(
        daily_gold_run(spark, awkward_dir, str(tmp_path)),
        build_statement("daily_gold_run"),
        awkward_dir,
    )
    assert (
        sinks.read_record(spark, str(tmp_path / "intermediate/vessel_years"))[
            "lines_with_unreadable_year"
        ]
        > 0
    )
    assert (
        sinks.read_record(spark, str(tmp_path / "intermediate/bank_segments"))[
            "malformed_documents"
        ]
        > 0
    )

    rerun = DailyRun(
        spark, awkward_dir, str(tmp_path), RUN_TIME.replace(hour=15), rebuild=True
    )
    assert values(rerun.run(), "uploaded_at") == [("2026-02-28T15:00:00Z",)] * 3
    assert rerun.rebuilt >= set(GOLD_TABLES)
    assert [path.name for path in tmp_path.glob("manifests/*")] == ["2026-02-28"]
    assert_gold_tables(spark, tmp_path, awkward_dir)

    (folder,) = sinks.read_record(spark, str(tmp_path / "capacity_utilization"))[
        "folders"
    ]
    part_files = sorted(tmp_path.glob(f"capacity_utilization/{folder}/*.parquet"))
    sort_keys = [
        list(row.values())[:3]
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(
        sort_keys, key=lambda key: [(value is None, value) for value in key]
    )


def test_restart_completes_interrupted_run(spark, awkward_dir, tmp_path):
    def interrupt_at_portfolio(name, draft):
        if name == "portfolio_vessel":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        DailyRun(
            spark,
            awkward_dir,
            str(tmp_path),
            RUN_TIME,
            before_publish=interrupt_at_portfolio,
        ).run()
    assert [
        name for name in GOLD_TABLES if sinks.read_record(spark, str(tmp_path / name))
    ] == ["fleet_panel"]
    assert not (tmp_path / "manifests").exists()

    panel_mtimes = get_file_mtimes(tmp_path / "fleet_panel")
    manifest = DailyRun(spark, awkward_dir, str(tmp_path), RUN_TIME).run()
    assert [
        sinks.read_record(spark, str(tmp_path / name))["attempt"]
        for name in GOLD_TABLES
    ] == [1, 2, 2]
    assert get_file_mtimes(tmp_path / "fleet_panel") == panel_mtimes
    assert_matches_sql(manifest, build_statement("daily_gold_run"), awkward_dir)
    assert_gold_tables(spark, tmp_path, awkward_dir)


def test_rebuilds_only_tables_with_changed_source_partitions(
    spark, awkward_dir, tmp_path
):
    locations = stage_partitioned_sources(
        awkward_dir, tmp_path, ["fartoy", "fangstdata", "ledger"]
    )
    output_dir = tmp_path / "gold"
    latest_file = tmp_path / "ledger/2026-02-28.parquet"
    withheld_file = latest_file.rename(tmp_path / "held_back")

    def run_and_get_rebuilt_tables() -> set[str]:
        run = DailyRun(spark, locations, str(output_dir), RUN_TIME)
        run.run()
        return run.rebuilt

    assert run_and_get_rebuilt_tables() >= set(GOLD_TABLES)
    panel_mtimes = get_file_mtimes(output_dir / "fleet_panel")
    withheld_file.rename(latest_file)
    assert run_and_get_rebuilt_tables() == {"latest_events", "portfolio_vessel"}
    write_parquet_file(
        tmp_path / "fangstdata/year=2026/part-1.parquet",
        make_arrow_table("fangstdata", [{"fangstar": "2025"}]),
    )
    assert run_and_get_rebuilt_tables() == set()
    assert get_file_mtimes(output_dir / "fleet_panel") == panel_mtimes
    assert_gold_tables(spark, output_dir, awkward_dir)


def corrupt_data_pages(file: Path) -> None:
    """Corrupt a Parquet test file so that reading rows fails, preserving its footer, size and timestamps."""
    content = file.read_bytes()
    original_stat = file.stat()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    file.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - 4 - footer_size)
        + content[-footer_size:]
    )
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_new_landings_do_not_rescan_other_year_partitions(spark, awkward_dir, tmp_path):
    locations = stage_partitioned_sources(awkward_dir, tmp_path, ["fangstdata"])
    output_dir = tmp_path / "gold"
    latest_file = tmp_path / "fangstdata/year=2025/part-0.parquet"
    full_partition = pq.ParquetFile(latest_file).read()
    write_parquet_file(latest_file, full_partition[:10])
    DailyRun(spark, locations, str(output_dir), RUN_TIME).run()
    for file in tmp_path.glob("fangstdata/*/*.parquet"):
        corrupt_data_pages(file)
    write_parquet_file(latest_file, full_partition)
    run = DailyRun(spark, locations, str(output_dir), RUN_TIME)
    run.run()
    assert_gold_tables(spark, output_dir, awkward_dir)
    assert run.records["vessel_years"]["lines"] == len(
        connect_duckdb(awkward_dir).sql(build_statement("landings_in_scope"))
    )


def test_run_logs_input_metrics_and_tolerates_ledger_schema_drift(
    spark, awkward_dir, tmp_path, caplog
):
    event = {
        "orgnr": ["000000001"],
        "data_source": ["roller"],
        "valid_time": [datetime(2026, 1, 1)],
    }
    for day, drifted_columns in enumerate(
        [{"summary": [None], "extra": [1]}, {"summary": ["text"], "extra": [1.5]}], 1
    ):
        write_parquet_file(
            tmp_path / f"ledger/2026-01-0{day}.parquet",
            pa.table(event | drifted_columns),
        )
    locations = build_source_locations(awkward_dir) | {
        "ledger": str(tmp_path / "ledger"),
        "ais_live": write_parquet_file(
            tmp_path / "ais_live.parquet", make_arrow_table("ais_live", [])
        ),
    }
    with caplog.at_level(logging.INFO, "quayside"):
        DailyRun(spark, locations, str(tmp_path / "gold"), RUN_TIME).run()
    assert all(re.search(rf" {source}: \d+ rows", caplog.text) for source in locations)
    assert re.search(r"fartoy: \d+ rows, dated 2026-02-28", caplog.text)
    assert "ledger: 2 rows, dated 2026-01-01 to 2026-01-02" in caplog.text
    assert (
        "quayside.plans.daily",
        logging.WARNING,
        "ais_live: 0 rows",
    ) in caplog.record_tuples


def capture_row_count_logs(caplog, job: Callable[[], object]) -> list[tuple[int, str]]:
    """Run a job, suppressing InterruptedError, and return (level, message) for each source row count it logs."""
    caplog.clear()
    with caplog.at_level(logging.INFO, "quayside"), suppress(InterruptedError):
        job()
    return sorted(
        (level, message)
        for _, level, message in caplog.record_tuples
        if re.match(r"\w+: \d+ rows", message)
    )


def test_restart_logs_same_input_metrics_without_rescanning_sources(
    spark, awkward_dir, tmp_path, caplog
):
    source_dir = Path(shutil.copytree(awkward_dir, tmp_path / "sources"))
    output_dir = tmp_path / "gold"

    def interrupt_at_portfolio(name, draft):
        if name == "portfolio_vessel":
            raise InterruptedError

    make_run = partial(DailyRun, spark, str(source_dir), str(output_dir), RUN_TIME)
    first_run_logs = capture_row_count_logs(
        caplog, make_run(before_publish=interrupt_at_portfolio).run
    )
    orphaned_files = get_file_mtimes(output_dir / "capacity_utilization")
    for source in SOURCE_COLUMNS:
        corrupt_data_pages(source_dir / f"{source}.parquet")
    assert capture_row_count_logs(caplog, make_run().run) == first_run_logs
    assert len(first_run_logs) == len(SOURCE_COLUMNS) and not orphaned_files
    assert_gold_tables(spark, output_dir, awkward_dir)


def test_recounts_only_changed_sources(spark, awkward_dir, tmp_path, caplog):
    source_dir = Path(shutil.copytree(awkward_dir, tmp_path / "sources"))
    write_parquet_file(
        source_dir / "ais_live.parquet", make_arrow_table("ais_live", [])
    )
    make_run = partial(
        DailyRun, spark, str(source_dir), str(tmp_path / "gold"), RUN_TIME
    )
    unchanged_logs = [
        entry
        for entry in capture_row_count_logs(caplog, make_run().run)
        if not entry[1].startswith("ledger")
    ]
    assert (logging.WARNING, "ais_live: 0 rows") in unchanged_logs

    corrupt_data_pages(source_dir / "nsr.parquet")
    write_parquet_file(
        source_dir / "ledger.parquet",
        make_arrow_table("ledger", [{"file_date": date(2026, 1, 1)}] * 2),
    )
    ledger_log = (logging.INFO, "ledger: 2 rows, dated 2026-01-01")
    assert capture_row_count_logs(caplog, make_run().run) == sorted(
        [*unchanged_logs, ledger_log]
    )


def test_backfill_counts_series_sources_during_table_builds(
    spark, awkward_dir, tmp_path, caplog, monkeypatch
):
    day = date(2026, 2, 27)
    counted_separately = []
    original_intake = Sources.intake
    # These rows yield no call sign/MMSI pair but are still included in the row count.
    nsr_path = write_parquet_file(
        tmp_path / "nsr.parquet", make_arrow_table("nsr", [{"file_date": day}] * 3)
    )
    locations = build_source_locations(awkward_dir) | {"nsr": nsr_path}
    fartoy_metrics, ledger_metrics = (
        Sources(spark, locations, as_of=day)
        .intake(["fartoy", "ledger"])
        .orderBy("source")
        .collect()
    )
    monkeypatch.setattr(
        Sources,
        "intake",
        lambda self, names: counted_separately.extend(names)
        or original_intake(self, names),
    )

    logs = capture_row_count_logs(
        caplog, partial(gold_backfill, spark, locations, str(tmp_path / "gold"), [day])
    )
    assert {message for _, message in logs} >= {
        f"fartoy: {fartoy_metrics.n_rows} rows, dated {fartoy_metrics.last_file}",
        f"ledger: {ledger_metrics.n_rows} rows, dated {ledger_metrics.first_file} to {ledger_metrics.last_file}",
        f"nsr: 3 rows, dated {day}",
    }
    assert sorted(counted_separately) == [
        "ais_live",
        "ais_stats",
        "finstat",
        "losore",
        "nsr",
    ]


def test_row_count_from_recomputed_tasks_is_flagged_inexact(spark):
    series_df = (
        spark.range(100, numPartitions=4)
        .selectExpr("date'2026-01-01' AS file_date", "id")
        .filter("id >= 30")
    )
    hash_observation = Observation()
    range_observation = Observation()
    observe_input_metrics(series_df, "file_date", hash_observation).repartition(
        2, "id"
    ).collect()
    # Spark runs the tasks upstream of this shuffle an extra time to sample the range partition boundaries.
    observe_input_metrics(series_df, "file_date", range_observation).repartitionByRange(
        2, "id"
    ).collect()
    assert hash_observation.get == {
        "n_rows": 70,
        "first_file": "2026-01-01",
        "last_file": "2026-01-01",
        "is_exact": True,
    }
    assert (
        range_observation.get["n_rows"] > 70 and not range_observation.get["is_exact"]
    )


def test_backfill_uses_only_data_available_as_of_each_date(
    spark, awkward_dir, tmp_path
):
    days = [date(2024, 3, 1), date(2026, 2, 27)]
    history = gold_backfill(spark, awkward_dir, str(tmp_path / "gold"), reversed(days))
    expected, previous_counts = [], {}
    for day in days:
        snapshot_dir = Path(shutil.copytree(awkward_dir, tmp_path / str(day)))
        for source, column in ARRIVAL_COLUMN.items():
            path = snapshot_dir / f"{source}.parquet"
            arrival_date = pc.field(column)
            write_parquet_file(
                path,
                pq.read_table(path).filter(
                    arrival_date.is_null() | (arrival_date <= day)
                ),
            )
        assert_gold_tables(spark, tmp_path / "gold" / str(day), str(snapshot_dir))
        for name, n_rows, n_cols, _ in (
            connect_duckdb(str(snapshot_dir))
            .sql(build_statement("daily_gold_run"))
            .fetchall()
        ):
            expected.append(
                (
                    day,
                    name,
                    n_rows,
                    n_cols,
                    n_rows - previous_counts[name] if name in previous_counts else None,
                )
            )
            previous_counts[name] = n_rows
    assert values(history) == sorted(expected)


def test_backfill_cleans_accounts_and_parses_liens_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    days = [date(2024, 3, 1), date(2025, 3, 1), date(2026, 3, 1)]
    output_dir = tmp_path / "gold"
    # Synthetic liens, one deliberately malformed. The amounts identify which rows each backfill date includes.
    lien = {"orgnr": "000000001", "dokumentnummer": "1"}
    amounts = [
        (None, 1),
        (days[1], 10),
        (days[1], 10),
        (date(2025, 3, 2), 100),
        (date(2026, 3, 2), 1000),
    ]
    rows = [
        lien
        | {"snapshot_date": day, "full_json": make_lien_document(nok, ("2", "Bank"))}
        for day, nok in amounts
    ]
    rows += [lien | {"snapshot_date": days[1], "full_json": "{"}, {}]
    locations = build_source_locations(awkward_dir)
    locations["losore"] = write_parquet_file(
        tmp_path / "losore.parquet", make_arrow_table("losore", rows)
    )
    monkeypatch.setattr(liens, "parse_liens", Mock(wraps=liens.parse_liens))

    gold_backfill(spark, locations, str(output_dir), days)
    for day, secured_amount, n_malformed in zip(days, [1, 21, 121], [1, 2, 2]):
        segments_path = str(output_dir / f"{day}/intermediate/bank_segments")
        assert values(sinks.read_published(spark, segments_path), "other_belop") == [
            (secured_amount,)
        ]
        assert (
            sinks.read_record(spark, segments_path)["malformed_documents"]
            == n_malformed
        )

    mtimes_before = get_file_mtimes(output_dir / str(days[0])) | get_file_mtimes(
        output_dir / "intermediate"
    )
    assert (
        len(gold_backfill(spark, locations, str(output_dir), days[1:]).collect()) == 9
    )
    assert (
        get_file_mtimes(output_dir / str(days[0]))
        | get_file_mtimes(output_dir / "intermediate")
        == mtimes_before
    )
    assert liens.parse_liens.call_count == 1
    assert len(list(output_dir.rglob("finstat_clean/version-*"))) == 1
    assert len(list(output_dir.rglob("_intake/finstat/_records/*.json"))) == 1


def test_missing_source_fails_before_any_output_is_written(
    spark, awkward_dir, tmp_path
):
    locations = build_source_locations(awkward_dir) | {
        "ais_live": str(tmp_path / "absent.parquet")
    }
    with pytest.raises(SourceError, match="ais_live is missing"):
        DailyRun(spark, locations, str(tmp_path / "gold"), RUN_TIME).run()
    assert not (tmp_path / "gold").exists()


def test_missing_column_fails_before_any_table_is_built(spark, awkward_dir, tmp_path):
    incomplete_path = write_parquet_file(
        tmp_path / "ais_stats.parquet",
        make_arrow_table("ais_stats", []).drop(["ais_days"]),
    )
    locations = build_source_locations(awkward_dir) | {"ais_stats": incomplete_path}
    with pytest.raises(SourceError, match="ais_stats lacks the column.* ais_days"):
        DailyRun(spark, locations, str(tmp_path / "gold"), RUN_TIME).run()
    assert not get_file_mtimes(tmp_path / "gold")
