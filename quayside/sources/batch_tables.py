"""Parquet tables written in numbered batches, for streams and incremental merges.

Each batch has its own directory and is published like any other table. Writes are idempotent per
batch ID, so a restarted job can replay its last batch without duplicating rows.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.joins import lookup_join
from quayside.operators.rows import first_per_key, union_by_name
from quayside.sources import sinks
from quayside.sources.schemas import Columns, to_ddl, empty_table


class Batch(NamedTuple):
    """A committed batch. A ``full`` batch is a complete snapshot, so readers can skip earlier batches."""

    number: int
    full: bool
    folder: str
    record: sinks.VersionRecord


class _BatchTable:
    def __init__(
        self, spark: SparkSession, folder: str, stored_columns: Columns
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._stored_columns = stored_columns
        # Committed batches are immutable, so their version records are cached after the first read.
        self._known: dict[str, Batch] = {}

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        return self._finished("*")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether batch ``batch_id`` has been committed."""
        return bool(self._finished(f"{batch_id:012d}"))

    def last_record(self) -> dict[str, Any] | None:
        """Return the commit metadata of the latest batch, or None if there are no batches."""
        batches = self.batches()
        return batches[-1].record if batches else None

    def _finished(self, id_pattern: str) -> list[Batch]:
        paths = sinks.list_published_tables(
            self.spark, storage.join_path(self.folder, f"batch-{id_pattern}-*")
        )
        for path in paths - self._known.keys():
            (_, batch_id, batch_type), record = path.rsplit("-", 2), sinks.read_record(
                self.spark, path
            )
            self._known[path] = Batch(
                int(batch_id),
                batch_type == "full",
                storage.join_path(path, *record["folders"]),
                record,
            )
        return [self._known[path] for path in paths]

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            return empty_table(self.spark, self._stored_columns)
        return self.spark.read.schema(to_ddl(self._stored_columns)).parquet(
            *(batch.folder for batch in batches)
        )

    def _commit(
        self, batch_id: int, df: DataFrame, full: bool, note: dict[str, Any] | None
    ) -> None:
        if self.has_batch(batch_id):
            return
        batch_dir = storage.join_path(
            self.folder, f"batch-{batch_id:012d}-{'full' if full else 'part'}"
        )
        typed_df = df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self._stored_columns.items()
            )
        )
        sinks.DraftVersion(typed_df, batch_dir).publish(**note or {})


class AppendTable(_BatchTable):
    """An append-only table written in batches."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""
        self._commit(batch_id, df, full=False, note=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID lower than ``before``."""
        return self._scan(
            [
                batch
                for batch in self.batches()
                if before is None or batch.number < before
            ]
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan(self._finished(f"{batch_id:012d}"))


class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key, in which each batch upserts and deletes rows.

    A batch stores only its changes, so write cost scales with the changes rather than the table size. The table
    is compacted into a full snapshot once there are ``rewrite_every`` batches and the stored row count has doubled.
    Compaction cost is therefore bounded by the changes that triggered it, however long the history. Key comparison
    is null-safe. Batch IDs must be increasing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        keys: Sequence[str],
        rewrite_every: int = 16,
    ) -> None:
        super().__init__(
            spark, folder, {**columns, "batch_no": "bigint", "is_deleted": "boolean"}
        )
        self.keys = list(keys)
        self.rewrite_every = rewrite_every

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read the table's current state, or its state before batch ``before``.

        Two filters apply before row versions are deduplicated. ``matching`` holds a subset of the key
        columns and filters the rows with a semi join. ``where`` is pushed down to the scan;
        if it is true for one version of a row, it must be true for all later versions.
        """
        batches = self._since_rewrite(before)
        versions = self._scan(batches).filter(where)
        if matching is not None:
            versions = lookup_join(
                versions, matching, matching.columns, "semi", nulls_match=True
            )
        return self._current(versions, len(batches)).drop("batch_no", "is_deleted")

    def merge(
        self, batch_id: int, changes: DataFrame, note: dict[str, Any] | None = None
    ) -> None:
        """Merge ``changes`` (at most one row per key) as batch ``batch_id``, unless it is already committed.

        Rows are upserted by key. A row with ``is_deleted`` set to true deletes the stored row instead.
        """
        is_deleted = (
            F.col("is_deleted") if "is_deleted" in changes.columns else F.lit(False)
        )
        batch_df = changes.withColumns(
            {"batch_no": F.lit(batch_id), "is_deleted": is_deleted}
        )
        prior_batches = self._since_rewrite(batch_id)
        row_counts = [batch.record["rows"] for batch in prior_batches]
        should_compact = (
            len(row_counts) >= self.rewrite_every
            and sum(row_counts) >= 2 * row_counts[0]
        )
        if should_compact:
            batch_df = self._current(
                union_by_name([self._scan(prior_batches), batch_df]),
                len(prior_batches) + 1,
            )
        self._commit(batch_id, batch_df, should_compact, note)

    def rewrite(
        self, batch_id: int, df: DataFrame, note: dict[str, Any] | None = None
    ) -> None:
        """Write ``df`` as a full snapshot in batch ``batch_id``. Use for changes that affect most of the table."""
        self._commit(
            batch_id,
            df.withColumns({"batch_no": F.lit(batch_id), "is_deleted": F.lit(False)}),
            True,
            note,
        )

    def _since_rewrite(self, before: int | None) -> list[Batch]:
        batches = [
            batch for batch in self.batches() if before is None or batch.number < before
        ]
        start = max(
            (index for index, batch in enumerate(batches) if batch.full), default=0
        )
        return batches[start:]

    def _current(self, versions: DataFrame, n_batches: int) -> DataFrame:
        latest_df = (
            first_per_key(versions, self.keys, [F.desc("batch_no")])
            if n_batches > 1
            else versions
        )
        return latest_df.filter("NOT is_deleted")
