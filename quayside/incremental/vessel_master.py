"""A master table of every vessel that has ever appeared in the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.register import ATTRIBUTE_COLUMNS
from quayside.operators.series import list_file_labels
from quayside.sources.batch_tables import KeyedTable
from quayside.sources.schemas import SOURCE_COLUMNS

MASTER_COLUMNS = {
    name: SOURCE_COLUMNS["fartoy"][name] for name in ("vessel_id", *ATTRIBUTE_COLUMNS)
} | {
    "first_seen": "date",
    "last_seen": "date",
    "is_active": "boolean",
}


class VesselMaster:
    """One row per vessel with its last known attributes. Deregistered vessels are kept and marked inactive."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = KeyedTable(spark, table_dir, MASTER_COLUMNS, ["vessel_id"])

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    def last_merged(self) -> date | None:
        """Return the date of the last merged snapshot, if any."""
        batches = self.table.batches()
        return date.fromordinal(batches[-1].number) if batches else None

    def merge(self, snapshot: DataFrame, snapshot_date: date) -> bool:
        """Upsert a snapshot. Skip it and return ``False`` if it or a later snapshot has already been merged."""
        last_merged_date = self.last_merged()
        if last_merged_date and snapshot_date <= last_merged_date:
            return False
        source_df = snapshot.selectExpr(
            "vessel_id",
            f"struct({', '.join(ATTRIBUTE_COLUMNS)}) AS listed",
            f"DATE'{snapshot_date}' AS seen",
        )
        joined_df = self.read().join(source_df, "vessel_id", "full")
        # Each snapshot updates last_seen for nearly every vessel, so rewrite the whole table.
        self.table.rewrite(
            snapshot_date.toordinal(),
            joined_df.selectExpr(
                "vessel_id",
                *(
                    f"if(listed IS NULL, {name}, listed.{name}) AS {name}"
                    for name in ATTRIBUTE_COLUMNS
                ),
                "coalesce(first_seen, seen) AS first_seen",
                "coalesce(seen, last_seen) AS last_seen",
                "listed IS NOT NULL AS is_active",
            ),
        )
        return True

    def catch_up(self, snapshots: DataFrame) -> list[date]:
        """Merge all snapshots newer than the last merged one, oldest first, and return their dates."""
        snapshot_dates = list_file_labels(snapshots, "snapshot_date")
        return [
            day
            for day in snapshot_dates
            if self.merge(snapshots.filter(F.col("snapshot_date") == day), day)
        ]
