"""Event-time streaming jobs: sliding windows, burst sessionization and sequence matching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.events import ANNOUNCEMENTS, EVENT_KEY, ROLE_CHANGES
from quayside.operators.ranking import with_running_aggregates
from quayside.operators.rows import union_by_name
from quayside.session import run_concurrently
from quayside.sources.batch_tables import AppendTable, KeyedTable
from quayside.sources.schemas import SOURCE_COLUMNS
from quayside.streaming.base import StreamJob
from quayside.streaming.vicinity import EventProximityFilter

ACTIVITY_COLUMNS = {
    "day": "date",
    "data_source": "string",
    "orgnr": "string",
    "n_rows": "bigint",
}
WINDOW_COLUMNS = {
    "window_start": "date",
    "data_source": "string",
    "n_rows": "bigint",
    "n_companies": "bigint",
}
BURST_COLUMNS = {
    "orgnr": "string",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "n_events": "bigint",
    "sources": "array<string>",
}
EVENT_TIME_COLUMNS = {
    "orgnr": "string",
    "data_source": "string",
    "valid_time": "timestamp_ntz",
}
MATCH_COLUMNS = {
    "orgnr": "string",
    "announced_at": "timestamp_ntz",
    "role_changed_at": "timestamp_ntz",
    "n_role_times": "bigint",
}


class EventWindows(StreamJob):
    """Counts rows and distinct companies per source in sliding windows of ``days`` days, starting every midnight.

    A row is quarantined if its event date is null, after its file date, or more than ``lateness_days``
    before its file date. Unlike a watermark, this rule is independent of micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, days: int = 7, lateness_days: int = 60
    ) -> None:
        super().__init__(spark, job_dir)
        self.days = days
        self.in_time = f"(datediff(file_date, date(valid_time)) BETWEEN 0 AND {lateness_days}) IS TRUE"
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), SOURCE_COLUMNS["ledger"]
        )
        self.activity = AppendTable(
            spark, self.path("daily_activity"), ACTIVITY_COLUMNS
        )
        self.windows = KeyedTable(
            spark, self.path("windows"), WINDOW_COLUMNS, ["window_start", "data_source"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(self.in_time)
        quarantined_df = batch_df.filter(f"NOT ({self.in_time})")
        writes = [
            partial(self._count, batch_id, valid_df),
            partial(self.quarantine.append, batch_id, quarantined_df),
        ]
        run_concurrently(self.spark, writes)

    def _count(self, batch_id: int, events_df: DataFrame) -> None:
        daily_df = events_df.groupBy(
            *alias_columns(day="date(valid_time)"), "data_source", "orgnr"
        ).agg(*alias_columns(n_rows="count(*)"))
        self.activity.append(batch_id, daily_df)

        # Recompute only the windows that end on or after the earliest day in this batch.
        min_window_start = (
            self.activity.read_batch(batch_id)
            .agg(F.date_sub(F.min("day"), self.days - 1))
            .scalar()
        )
        counts_df = (
            self.activity.read(before=batch_id + 1)
            .filter(F.col("day") >= min_window_start)
            .withColumn(
                "window_start", F.expr(f"explode(sequence(day - {self.days - 1}, day))")
            )
            .filter(F.col("window_start") >= min_window_start)
            .groupBy("window_start", "data_source")
            .agg(
                *alias_columns(
                    n_rows="sum(n_rows)", n_companies="count(DISTINCT orgnr)"
                )
            )
        )
        self.windows.merge(batch_id, counts_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class EventBursts(StreamJob):
    """Detects bursts: per-company sessions of at least ``min_events`` events with gaps under ``gap_hours``.

    Shorter sessions are stored too, since a late event can extend one or merge two. Each batch merges
    its new events with nearby stored sessions instead of reprocessing the full event history.
    """

    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        gap_hours: int = 72,
        min_events: int = 3,
    ) -> None:
        super().__init__(spark, job_dir)
        self.gap_hours = gap_hours
        self.min_events = min_events
        self.bursts = KeyedTable(
            spark, self.path("bursts"), BURST_COLUMNS, ["orgnr", "first_time"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("orgnr IS NOT NULL AND valid_time IS NOT NULL")
            .select(EVENT_KEY)
            .distinct()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Events in the same clock hour always share a burst, so even a hot key pre-aggregates to a few rows per hour.
        hourly_df = batch_df.groupBy(
            "orgnr", "data_source", F.expr("date(valid_time)"), F.hour("valid_time")
        ).agg(
            *alias_columns(
                first_time="min(valid_time)",
                last_time="max(valid_time)",
                n_events="count(*)",
            )
        )
        new_df = hourly_df.withColumn(
            "sources", F.expr("array_compact(array(data_source))")
        ).select(*BURST_COLUMNS)
        with EventProximityFilter(batch_df, self.gap_hours) as proximity_filter:
            stored_df = self.bursts.read(
                before=batch_id,
                where=proximity_filter.may_reach("first_time", "last_time"),
            )
            self.bursts.merge(
                batch_id,
                self._changes(
                    union_by_name(
                        [new_df, stored_df.withColumn("is_stored", F.lit(True))]
                    )
                ),
            )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Merge nearby intervals. Return upserts for bursts with new events and deletes for superseded bursts."""
        window_spec = "PARTITION BY orgnr ORDER BY first_time, last_time"
        prev_max_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        merged_df = (
            intervals_df.withColumn(
                "starts",
                F.expr(
                    f"if(first_time < {prev_max_end} + INTERVAL {self.gap_hours} HOURS, 0, 1)"
                ),
            )
            .withColumn("burst", F.expr(f"sum(starts) OVER ({window_spec})"))
            .groupBy("orgnr", "burst")
            .agg(
                *alias_columns(
                    start="min(first_time)",
                    last_time="max(last_time)",
                    n_events="sum(n_events)",
                    sources="array_distinct(flatten(collect_set(sources)))",
                    stored_starts="collect_list(if(is_stored, first_time, NULL))",
                    n_spans="count(*)",
                )
            )
        )
        return (
            merged_df.filter("n_spans > size(stored_starts)")
            .withColumn(
                "first_time",
                F.expr("explode(array_union(stored_starts, array(start)))"),
            )
            .withColumn("is_deleted", F.expr("first_time != start"))
            .select(*BURST_COLUMNS, "is_deleted")
        )

    def result(self) -> DataFrame:
        bursts_df = self.bursts.read().filter(f"n_events >= {self.min_events}")
        return bursts_df.withColumn("n_sources", F.expr("bigint(size(sources))")).drop(
            "sources"
        )


def announcements_after_role_changes(
    events_df: DataFrame, new_events_df: DataFrame, hours: int
) -> DataFrame:
    """Return announcements that have both a role change and a new event in the preceding ``hours``.

    ``events_df`` must be deduplicated. Each role change increments a counter and decrements it on
    expiry, so an announcement's count is a running sum. This sweep-line approach never materializes
    event pairs, even for hot keys.
    """

    def to_counter_deltas(df: DataFrame, counter_col: str) -> DataFrame:
        expires_at = f"valid_time + INTERVAL {hours} HOURS"
        return df.selectExpr(
            "orgnr",
            f"stack(2, valid_time, 1, 1L, {expires_at}, 3, -1L) AS (moment, turn, {counter_col})",
        )

    role_deltas_df = to_counter_deltas(
        events_df.filter(f"data_source = '{ROLE_CHANGES}'"), "step"
    )
    role_deltas_df = role_deltas_df.withColumn(
        "changed_at", F.expr("if(step = 1, moment, NULL)")
    )
    announcements_df = events_df.filter(f"data_source = '{ANNOUNCEMENTS}'").selectExpr(
        "orgnr", "valid_time AS moment", "2 AS turn"
    )
    running_totals_df = with_running_aggregates(
        union_by_name(
            [role_deltas_df, announcements_df, to_counter_deltas(new_events_df, "news")]
        ).fillna(0, ["step", "news"]),
        keys=["orgnr"],
        piece="unix_date(date(moment)) * 24L + hour(moment)",
        order=["moment", "turn"],
        sums=["step", "news"],
        maxima=["changed_at"],
    )
    return running_totals_df.filter(
        "turn = 2 AND running_step > 0 AND running_news > 0"
    ).selectExpr(
        "orgnr",
        "moment AS announced_at",
        "running_changed_at AS role_changed_at",
        "running_step AS n_role_times",
    )


class RoleChangeAnnouncements(StreamJob):
    """Matches announcements to the company's role changes in the preceding ``hours``, regardless of arrival order."""

    keeps_state = True

    def __init__(self, spark: SparkSession, job_dir: str, hours: int = 336) -> None:
        super().__init__(spark, job_dir)
        self.hours = hours
        self.moments = AppendTable(spark, self.path("moments"), EVENT_TIME_COLUMNS)
        self.matches = KeyedTable(
            spark, self.path("matches"), MATCH_COLUMNS, ["orgnr", "announced_at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(
            F.col("data_source").isin(ROLE_CHANGES, ANNOUNCEMENTS)
        )
        return (
            events_df.filter("orgnr IS NOT NULL AND valid_time IS NOT NULL")
            .select(*EVENT_TIME_COLUMNS)
            .distinct()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.moments.append(batch_id, batch_df)

        # A new event affects announcements up to ``hours`` later, each of which has a lookback of ``hours``.
        with EventProximityFilter(batch_df, self.hours) as proximity_filter:
            nearby_df = self.moments.read(before=batch_id + 1).filter(
                proximity_filter.may_reach("valid_time", "valid_time")
            )
            self.matches.merge(
                batch_id,
                announcements_after_role_changes(nearby_df, batch_df, self.hours),
            )

    def result(self) -> DataFrame:
        return self.matches.read()
