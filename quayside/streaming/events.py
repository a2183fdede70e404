"""Streaming jobs for ledger event ingestion, latest-event tracking and alerting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.events import (
    ANNOUNCEMENTS,
    COMPANY_SOURCE_KEY,
    EVENT_KEY,
    VESSEL_EVENTS,
    filter_tracked_events,
)
from quayside.operators.joins import lookup_join
from quayside.session import run_concurrently
from quayside.sources.batch_tables import AppendTable, KeyedTable
from quayside.sources.schemas import SOURCE_COLUMNS
from quayside.staging import stage
from quayside.streaming.base import StreamJob

EVENT_COLUMNS = {name: SOURCE_COLUMNS["ledger"][name] for name in EVENT_KEY}
ALERT_COLUMNS = EVENT_COLUMNS | {"dnb_belop": "bigint", "n_vessels": "bigint"}


class LedgerIngest(StreamJob):
    """Deduplicates and stores ledger events, and quarantines rows with a null ``orgnr``.

    The state store tracks each event's ``first_file_date``, so a late-arriving older file corrects it.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = KeyedTable(
            spark,
            self.path("events"),
            EVENT_COLUMNS | {"first_file_date": "date"},
            EVENT_KEY,
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), SOURCE_COLUMNS["ledger"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = (
            stream_df.filter("orgnr IS NOT NULL")
            .groupBy(*EVENT_KEY)
            .agg(*alias_columns(file_date="min(file_date)"))
        )
        return events_df.unionByName(stream_df.filter("orgnr IS NULL"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.filter("orgnr IS NOT NULL").withColumnRenamed(
            "file_date", "first_file_date"
        )
        invalid_df = batch_df.filter("orgnr IS NULL")
        writes = [
            partial(self.events.merge, batch_id, events_df),
            partial(self.quarantine.append, batch_id, invalid_df),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.events.read()


class LatestEvents(StreamJob):
    """Maintains the latest event and row count per company and tracked source. State never expires.

    The state store holds one row per key, and each batch emits only the keys it updated.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = KeyedTable(
            spark,
            self.path("latest"),
            EVENT_COLUMNS | {"n_rows": "bigint"},
            COMPANY_SOURCE_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_events = filter_tracked_events(stream_df).groupBy(*COMPANY_SOURCE_KEY)
        return grouped_events.agg(
            *alias_columns(newest="max(struct(valid_time, summary))", n_rows="count(*)")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.merge(
            batch_id, batch_df.select(*COMPANY_SOURCE_KEY, "newest.*", "n_rows")
        )

    def result(self) -> DataFrame:
        return self.latest.read()


class BorrowerAlerts(StreamJob):
    """Emits one alert per distinct announcement or vessel event for a company on the watchlist.

    ``watchlist_df`` is the result of ``lending.focal_borrowers``. It is snapshotted at job creation.
    """

    keeps_state = True

    def __init__(
        self, spark: SparkSession, folder: str, watchlist_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.watched = stage(watchlist_df)
        self.alerts = AppendTable(spark, self.path("alerts"), ALERT_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(F.col("data_source").isin(ANNOUNCEMENTS, VESSEL_EVENTS))
            .select(EVENT_KEY)
            .distinct()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            batch_id, lookup_join(batch_df, self.watched, "orgnr", "inner")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
