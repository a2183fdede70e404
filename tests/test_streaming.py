"""Compare each streaming job, after a failure and restart, with a brute-force batch implementation."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.sources.inputs import Sources
from quayside.streaming.base import StreamJob, read_stream
from quayside.streaming.catch import CatchTotals
from quayside.streaming.events import BorrowerAlerts, LatestEvents, LedgerIngest
from quayside.streaming.patterns import (
    EventBursts,
    EventWindows,
    RoleChangeAnnouncements,
)
from quayside.streaming.vicinity import EventProximityFilter
from tests.builders import make_arrow_table, values, write_parquet_file
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def ledger(awkward_dir) -> list[dict]:
    return pq.read_table(Path(awkward_dir, "ledger.parquet")).to_pylist()


def event_of(row: dict) -> tuple:
    return row["orgnr"], row["data_source"], row["summary"], row["valid_time"]


def run_with_failure_before_commit(
    job: StreamJob, input_dir: Path, source: str, rows: list[dict]
) -> list:
    """Stream three files, failing after the second batch is written but before Spark commits it, then restart."""
    batch_size = -(-len(rows) // 3)
    for file_index in range(3):
        write_parquet_file(
            input_dir / f"{file_index}.parquet",
            make_arrow_table(
                source, rows[file_index * batch_size : (file_index + 1) * batch_size]
            ),
        )
        os.utime(input_dir / f"{file_index}.parquet", (file_index, file_index))
    original_process = job.process

    def fail_after_second_batch(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    job.process = fail_after_second_batch
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(read_stream(job.spark, str(input_dir), source, files_per_batch=1))
    job.process = original_process
    job.catch_up(read_stream(job.spark, str(input_dir), source, files_per_batch=1))
    return job.result().collect()


@pytest.mark.parametrize("newest_first", [False, True])
def test_ingest_deduplicates_events(spark, tmp_path, ledger, newest_first):
    sorted_rows = sorted(ledger, key=lambda row: row["file_date"])
    job = LedgerIngest(spark, str(tmp_path / "job"))
    first_seen = {
        event_of(row): row["file_date"]
        for row in reversed(sorted_rows)
        if row["orgnr"] is not None
    }
    actual = run_with_failure_before_commit(
        job,
        tmp_path / "inbox",
        "ledger",
        sorted_rows[::-1] if newest_first else sorted_rows,
    )
    assert_same_rows(actual, [(*event, day) for event, day in first_seen.items()])
    assert_same_rows(
        job.quarantine.read().collect(),
        [list(row.values()) for row in ledger if row["orgnr"] is None],
    )


def test_latest_events_are_not_overwritten_by_older_events(spark, tmp_path, ledger):
    events_by_key = defaultdict(list)
    for orgnr, source, summary, time in map(event_of, ledger):
        if orgnr is not None and source in (
            "fiskeridir_vessel",
            "roller",
            "enheter",
            "kunngjoring",
            "doffin",
        ):
            events_by_key[orgnr, source].append((time, summary))
    expected = []
    for key, events in events_by_key.items():
        time, summary = max(
            events, key=lambda event: [(value is not None, value) for value in event]
        )
        expected.append((*key, summary, time, len(events)))
    job = LatestEvents(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "ledger", ledger),
        expected,
    )


def test_sliding_windows_count_rows_and_distinct_companies(spark, tmp_path, ledger):
    windows, n_quarantined = defaultdict(list), 0
    for row in ledger:
        if (
            row["valid_time"]
            and 0 <= (row["file_date"] - row["valid_time"].date()).days <= 60
        ):
            for days_back in range(7):
                windows[
                    row["valid_time"].date() - timedelta(days_back), row["data_source"]
                ].append(row["orgnr"])
        else:
            n_quarantined += 1
    job = EventWindows(spark, str(tmp_path / "job"))
    expected = [
        (*key, len(companies), len(set(companies) - {None}))
        for key, companies in windows.items()
    ]
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "ledger", ledger),
        expected,
    )
    assert job.quarantine.read().count() == n_quarantined


def bursts_in(ledger: list[dict]) -> list[tuple]:
    valid_events = {
        event for event in map(event_of, ledger) if event[0] is not None and event[3]
    }
    bursts = []
    for orgnr, source, _, time in sorted(
        valid_events, key=lambda event: (event[0], event[3])
    ):
        if (
            not bursts
            or bursts[-1][0] != orgnr
            or time - bursts[-1][1][-1] >= timedelta(hours=72)
        ):
            bursts.append((orgnr, [], set()))
        bursts[-1][1].append(time)
        bursts[-1][2].add(source)
    return [
        (orgnr, times[0], times[-1], len(times), len(sources - {None}))
        for orgnr, times, sources in bursts
        if len(times) >= 3
    ]


def matches_in(ledger: list[dict]) -> list[tuple]:
    distinct_events = {
        (orgnr, source, time)
        for orgnr, source, _, time in map(event_of, ledger)
        if orgnr is not None and time
    }
    matches = []
    for orgnr, source, announced_at in distinct_events:
        window_start = announced_at - timedelta(hours=336)
        role_change_times = [
            time
            for *key, time in distinct_events
            if key == [orgnr, "roller"] and window_start <= time <= announced_at
        ]
        if source == "kunngjoring" and role_change_times:
            matches.append(
                (orgnr, announced_at, max(role_change_times), len(role_change_times))
            )
    return matches


def test_late_events_extend_and_merge_bursts(spark, tmp_path, ledger):
    job = EventBursts(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "ledger", ledger),
        bursts_in(ledger),
    )


def test_announcements_match_role_changes_regardless_of_arrival_order(
    spark, tmp_path, ledger
):
    job = RoleChangeAnnouncements(spark, str(tmp_path / "job"))
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "ledger", ledger),
        matches_in(ledger),
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(EventBursts, bursts_in), (RoleChangeAnnouncements, matches_in)],
)
def test_candidate_history_rows_per_batch_stay_bounded(
    spark, tmp_path, monkeypatch, configure, kind, expected
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(1)
    ledger = []
    candidate_counts = []
    for file_index in range(20):
        day_offsets = [60 * file_index + rng.uniform(0, 10) for _ in range(40)] + [
            rng.uniform(0, 60 * file_index),
            -30 * file_index,
        ]
        rows = [
            {
                "orgnr": str(rng.randrange(10)),
                "data_source": rng.choice(["roller", "kunngjoring"]),
                "summary": None,
                "valid_time": datetime(2022, 1, 1) + timedelta(day_offset),
            }
            for day_offset in day_offsets
        ]
        ledger += rows
        path = write_parquet_file(
            tmp_path / f"inbox/{file_index}.parquet",
            make_arrow_table("ledger", rows + ledger[::20]),
        )
        os.utime(path, (file_index, file_index))
    job = kind(spark, str(tmp_path / "job"))
    history_table = job.bursts if kind is EventBursts else job.moments

    def record_candidate_count(*args, may_reach=EventProximityFilter.may_reach):
        candidate_counts.append(history_table.read().filter(may_reach(*args)).count())
        return may_reach(*args)

    monkeypatch.setattr(EventProximityFilter, "may_reach", record_candidate_count)
    job.catch_up(
        read_stream(spark, str(tmp_path / "inbox"), "ledger", files_per_batch=1)
    )
    assert_same_rows(job.result().collect(), expected(ledger))
    assert (
        len(candidate_counts) == 20
        and max(candidate_counts) < history_table.read().count() / 10
    )


def test_proximity_filter_prunes_history_and_keeps_plan_small_for_large_batch(spark):
    events_df = spark.range(5000).selectExpr(
        "string(id) AS orgnr", "timestamp_ntz'2025-06-01' AS valid_time"
    )
    intervals_df = events_df.selectExpr(
        "*",
        "stack(3, 'before', -3, -3, 'around', -30, 30, 'far', 90, 90) AS (kind, first_day, last_day)",
    ).selectExpr(
        "orgnr",
        "kind",
        "valid_time + make_dt_interval(first_day) AS first_time",
        "valid_time + make_dt_interval(last_day) AS last_time",
    )
    candidates_df = intervals_df.filter(
        EventProximityFilter(events_df, 72).may_reach("first_time", "last_time")
    )
    counts_by_kind = Counter(row.kind for row in candidates_df.collect())
    assert (
        counts_by_kind["before"] == counts_by_kind["around"] == 5000
        and counts_by_kind["far"] < 50
    )
    assert len(candidates_df._jdf.queryExecution().toString()) < 20_000


def test_watchlist_alerts_are_emitted_once_per_event(spark, tmp_path, ledger):
    watchlist_df = spark.sql(
        "VALUES ('000000001', 500L, 2L) AS watched(orgnr, dnb_belop, n_vessels)"
    )
    events = {
        event_of(row)
        for row in ledger
        if row["data_source"] in ("kunngjoring", "fiskeridir_vessel")
    }
    job = BorrowerAlerts(spark, str(tmp_path / "job"), watchlist_df)
    expected = [(*event, 500, 2) for event in events if event[0] == "000000001"]
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "ledger", ledger),
        expected,
    )


def test_catch_totals_count_each_landing_once_per_vessel(spark, tmp_path, awkward_dir):
    register_df = Sources(spark, awkward_dir).register
    vessels = register_df.collect()
    landings = pq.read_table(Path(awkward_dir, "fangstdata.parquet")).to_pylist()
    totals = defaultdict(Counter)
    for landing in landings:
        call_sign, catch_date = (
            landing["radiokallesignal_seddel"],
            landing["siste_fangstdato"],
        )
        owners = [
            vessel.orgnr
            for vessel in vessels
            if call_sign is not None and vessel.radio_call_sign == call_sign
        ]
        for owner in owners or [None]:
            totals[owner, catch_date and catch_date.replace(day=1)].update(
                n=1,
                kg=landing["rundvekt"] or 0,
                nok=max(landing["fangstverdi"] or 0, 0),
            )
    expected = [
        (*key, sums["n"], sums["kg"] / 1000, sums["nok"] / 1000)
        for key, sums in totals.items()
    ]
    job = CatchTotals(spark, str(tmp_path / "job"), register_df)
    assert_same_rows(
        run_with_failure_before_commit(job, tmp_path / "inbox", "fangstdata", landings),
        expected,
    )


def test_missing_file_date_is_derived_from_filename(spark, tmp_path):
    event_table = make_arrow_table(
        "ledger", [{"orgnr": "1", "valid_time": datetime(2026, 1, 1)}]
    ).drop(["file_date"])
    write_parquet_file(tmp_path / "inbox/2026-01-02.parquet", event_table)
    (tmp_path / "inbox/notes.txt").write_text("not a delivery")
    job = LedgerIngest(spark, str(tmp_path / "job"))
    job.catch_up(read_stream(spark, str(tmp_path / "inbox"), "ledger"))
    assert values(job.result(), "first_file_date") == [(date(2026, 1, 2),)]
