"""Tests that incrementally merged tables match a full rebuild."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quayside.config import Settings
from quayside.incremental.catch_years import CatchYears
from quayside.incremental.newest_events import LatestEvents
from quayside.incremental.vessel_master import VesselMaster
from quayside.plans import merges
from quayside.plans.sql import build_statement
from quayside.sources.inputs import Sources
from quayside.sources.sinks import DraftVersion
from tests.awkward_data import LEDGER_FILE_DATES, SNAPSHOT_DATES
from tests.builders import get_file_mtimes, make_source_df, values
from tests.comparison import assert_matches_sql


def test_merged_year_files_match_full_rebuild(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    landings = sources.whole("fangstdata")
    table = CatchYears(spark, str(tmp_path), sources.register)
    table.merge(landings.filter("file_year != 2025"))
    (unchanged_partition,) = tmp_path.glob("catch_agg/*/rows/year=2023")
    partition_mtimes = get_file_mtimes(unchanged_partition)
    assert table.merge(landings.filter("file_year = 2025")) == [2021, 2024, 2025]
    assert (
        list(tmp_path.glob("catch_agg/*/rows/year=2023")) == [unchanged_partition]
        and get_file_mtimes(unchanged_partition) == partition_mtimes
    )
    assert_matches_sql(
        table.read().drop("last_file_year"), build_statement("catch_agg"), awkward_dir
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert table.merge(landings.filter("file_year = 2025")) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_corrected_year_file_replaces_previous_version(spark, tmp_path):
    def make_landings(file_year, *rows):
        defaults = {
            "fangstar": "2024",
            "siste_fangstdato": date(2024, 12, 30),
            "art": "Sei",
            "rundvekt": 40.0,
        }
        return make_source_df(
            spark, "fangstdata", *rows, **defaults, file_year=file_year
        )

    table = CatchYears(spark, str(tmp_path), make_source_df(spark, "fartoy"))
    columns = ["year", "catch_tonnes", "landing_days", "n_species", "last_file_year"]
    table.merge(make_landings(2024, {}))
    table.merge(make_landings(2025, {}, {"fangstar": "2025"}))
    assert values(table.read(), *columns) == [
        (2024, 0.1, 1, 1, 2025),
        (2025, 0.0, 1, 1, 2025),
    ]
    table.merge(make_landings(2025, {"art": "Torsk"}))
    assert values(table.read(), *columns) == [(2024, 0.1, 1, 2, 2025)]


def test_register_change_updates_owners_for_all_years(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    previous_register = sources.register.withColumn("orgnr", F.lit("999999999"))
    CatchYears(spark, str(tmp_path), previous_register).merge(sources.landings)
    table = CatchYears(spark, str(tmp_path), sources.register)
    table.merge(sources.landings.filter("file_year = 2025"))
    assert_matches_sql(
        table.read().drop("last_file_year"), build_statement("catch_agg"), awkward_dir
    )


def test_change_detection_ignores_repartitioning_of_float_weights(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        {"rundvekt": rng.random() * 1000, "fangstverdi": rng.random()}
        for _ in range(500)
    ]
    landings = make_source_df(
        spark, "fangstdata", *rows, fangstar="2024", file_year=2024
    )
    table = CatchYears(spark, str(tmp_path), make_source_df(spark, "fartoy"))
    assert table.merge(landings.coalesce(1)) == [2024]
    assert table.merge(landings.repartition(4, "rundvekt")) == []
    assert table.merge(landings.withColumn("rundvekt", F.expr("rundvekt + 1e-9"))) == [
        2024
    ]


def test_retry_after_partially_published_merge_loses_no_data(
    spark, tmp_path, monkeypatch
):
    def make_landings(file_year, fartoy_id):
        return make_source_df(
            spark,
            "fangstdata",
            {},
            fangstar="2024",
            file_year=file_year,
            fartoy_id=fartoy_id,
        )

    def publish_and_interrupt(
        *args, original_publish=DraftVersion.publish_partitions, **kwargs
    ):
        original_publish(*args, **kwargs)
        raise InterruptedError

    table = CatchYears(spark, str(tmp_path), make_source_df(spark, "fartoy"))
    table.merge(make_landings(2024, "early"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DraftVersion, "publish_partitions", publish_and_interrupt)
        table.merge(make_landings(2025, "late"))
    table.merge(make_landings(2025, "late"))
    assert values(table.read(), "fartoy_id") == [("early",), ("late",)]
    assert table.merged_files() == [2024, 2025]


def test_expired_latest_event_is_replaced_or_its_key_is_dropped(spark, tmp_path):
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    ledger = make_source_df(
        spark,
        "ledger",
        {
            "orgnr": "1",
            "summary": "expires",
            "valid_time": datetime(2026, 1, 1),
            "file_date": days[0],
        },
        {
            "orgnr": "1",
            "summary": "late",
            "valid_time": datetime(2025, 6, 1),
            "file_date": days[1],
        },
        {"orgnr": "2", "summary": "alone", "file_date": days[0]},
        {"orgnr": "3", "summary": "new", "file_date": days[2]},
        data_source="roller",
    )
    table = LatestEvents(spark, str(tmp_path), Settings(ledger_files=2))
    assert table.merge(ledger, days[:1]) and table.merge(ledger, days[1:2])
    assert values(table.read(), "orgnr", "summary") == [
        ("1", "expires"),
        ("2", "alone"),
    ]
    assert table.merge(ledger, days[2:])
    assert values(table.read(), "orgnr", "summary") == [("1", "late"), ("3", "new")]
    assert table.merged_files() == days[1:]
    assert not any(table.merge(ledger, [day]) for day in days)


def test_daily_merges_match_full_rebuild_from_recent_files(
    spark, awkward_dir, tmp_path
):
    ledger = Sources(spark, awkward_dir).whole("ledger")
    table = LatestEvents(spark, str(tmp_path))
    table.merge(ledger, LEDGER_FILE_DATES[4:])
    for day in reversed(LEDGER_FILE_DATES[:4]):
        table.merge(ledger, [day])
    assert_matches_sql(table.read(), build_statement("newest_events"), awkward_dir)


def test_vessel_master_resumes_from_last_snapshot(spark, awkward_dir, tmp_path):
    snapshots = Sources(spark, awkward_dir).whole("fartoy")
    VesselMaster(spark, str(tmp_path)).catch_up(
        snapshots.filter(F.col("snapshot_date") < SNAPSHOT_DATES[3])
    )
    restarted = VesselMaster(spark, str(tmp_path))
    assert restarted.catch_up(snapshots) == SNAPSHOT_DATES[3:]
    assert restarted.catch_up(snapshots) == []
    assert_matches_sql(
        restarted.read(), build_statement("register_upsert"), awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (merges.refresh_catch_years, "catch_agg"),
        (merges.refresh_newest_events, "newest_events"),
    ],
)
def test_refresh_without_new_data_writes_nothing(
    spark, awkward_dir, tmp_path, job, expected
):
    job(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)).drop("last_file_year"),
        build_statement(expected),
        awkward_dir,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
