"""The latest event per company and source, updated incrementally as daily ledger files arrive and expire."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.functions.columns import alias_columns
from quayside.operators.events import (
    COMPANY_SOURCE_KEY,
    get_latest_per_source,
    filter_tracked_events,
)
from quayside.operators.joins import lookup_join
from quayside.operators.rows import union_by_name
from quayside.operators.series import list_file_labels
from quayside.sources.batch_tables import KeyedTable
from quayside.sources.schemas import SOURCE_COLUMNS


class LatestEvents:
    """The latest ledger row per company and tracked source within the last ``settings.ledger_files`` files."""

    def __init__(
        self, spark: SparkSession, table_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = KeyedTable(
            spark, table_dir, SOURCE_COLUMNS["ledger"], COMPANY_SOURCE_KEY
        )
        self.n_files = settings.ledger_files

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    def merged_files(self) -> list[date]:
        """Return the file dates that the table currently covers, oldest first."""
        metadata = self.table.last_record()
        return (
            [date.fromisoformat(day) for day in metadata["files"]] if metadata else []
        )

    def catch_up(self, ledger: DataFrame) -> bool:
        """Merge all new files in ``ledger`` and return whether there were any."""
        return self.merge(ledger, list_file_labels(ledger, "file_date"))

    def merge(self, ledger: DataFrame, file_dates: Iterable[date]) -> bool:
        """Merge the given ``ledger`` files as one batch and return whether any were merged.

        Files that are already merged or older than the lookback window are skipped. Previously merged
        files are rescanned only for keys whose latest event has just expired.
        """
        merged_dates = self.merged_files()
        window_dates = sorted({*merged_dates, *file_dates})[-self.n_files :]
        if window_dates == merged_dates:
            return False

        def get_events(days: Iterable[date]) -> DataFrame:
            date_literals = ", ".join(f"DATE'{day}'" for day in days)
            return filter_tracked_events(ledger).filter(
                f"file_date IN ({date_literals})" if date_literals else "false"
            )

        new_df = get_events(day for day in window_dates if day not in merged_dates)
        batch_id = len(self.table.batches())
        metadata = {"files": [str(day) for day in window_dates]}
        if not merged_dates:
            self.table.rewrite(batch_id, get_latest_per_source(new_df), metadata)
            return True

        stored_df = self.read().selectExpr(
            "*", "true AS is_stored", f"file_date < DATE'{window_dates[0]}' AS expired"
        )
        expired_keys_df = stored_df.filter("expired").select(COMPANY_SOURCE_KEY)
        fallback_df = lookup_join(
            get_events(day for day in window_dates if day in merged_dates),
            expired_keys_df,
            COMPANY_SOURCE_KEY,
            "semi",
        )
        event = "struct(valid_time, summary, file_date)"
        changes_df = (
            union_by_name([stored_df, new_df, fallback_df])
            .groupBy(*COMPANY_SOURCE_KEY)
            .agg(
                *alias_columns(
                    old=f"max(if(is_stored, {event}, NULL))",
                    new=f"max(if(expired, NULL, {event}))",
                )
            )
            .filter("new IS DISTINCT FROM old")
            .selectExpr(*COMPANY_SOURCE_KEY, "new.*", "new IS NULL AS is_deleted")
        )
        self.table.merge(batch_id, changes_df, metadata)
        return True
