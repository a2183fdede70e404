"""The yearly catch table, updated incrementally as yearly landings files arrive."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.config import DEFAULTS, Settings
from quayside.operators import catch
from quayside.operators.joins import lookup_join
from quayside.operators.rows import union_by_name
from quayside.operators.series import list_file_labels
from quayside.sources import sinks
from quayside.sources.schemas import SOURCE_COLUMNS, empty_table
from quayside.staging import stage_with_metrics

log = logging.getLogger(__name__)

# Sums of doubles depend on row order, so partial aggregates are compared by an exact digest of the amounts instead.
INEXACT_SUMS = ("kg", "nok")
AMOUNTS_DIGEST = (
    "sum(cast(xxhash64(rundvekt, rundvekt IS NULL, fangstverdi) AS decimal(20, 0)))"
)


class YearPartialAggregates:
    """Mergeable partial aggregates for each yearly file, persisted to avoid rescanning its landings."""

    def __init__(
        self, spark: SparkSession, base_dir: str, years: Sequence[int]
    ) -> None:
        self.spark = spark
        self.years = years
        self.table = storage.join_path(base_dir, "cells")
        self._species_file = storage.join_path(base_dir, "species.json")

    def read(self) -> DataFrame:
        """Read the stored partial aggregates."""
        return sinks.read_partitions(
            self.table,
            self._condense(empty_table(self.spark, SOURCE_COLUMNS["fangstdata"])),
        )

    def draft(self, batch_df: DataFrame) -> sinks.DraftVersion:
        """Stage the partial aggregates of complete yearly files for publishing, partitioned by ``file_year``."""
        return sinks.DraftVersion(
            self._condense(batch_df, self._coded_species(batch_df)),
            self.table,
            ["file_year"],
        )

    def _condense(
        self, landings: DataFrame, bitset_species: Column | None = None
    ) -> DataFrame:
        lines = catch.lines_in_years(landings, self.years)
        return catch.partially_aggregate_landings(
            lines, bitset_species, n_lines="count(*)", amounts_digest=AMOUNTS_DIGEST
        )

    def _coded_species(self, batch_df: DataFrame) -> Column:
        """Return the bitset-encoded species, which are chosen from the first batch and reused for all later ones."""
        metadata = storage.read_json(self.spark, self._species_file)
        if metadata is None:
            metadata = catch.common_species(batch_df).first().asDict()
            storage.write_json(self.spark, self._species_file, metadata)
        return F.lit(metadata["species"]).cast("array<string>")


class CatchYears:
    """The ``catch_agg`` table with ``last_file_year``, partitioned by catch year.

    Distinct counts and rounded sums cannot be updated from the table itself, so rows are recomputed
    from ``YearPartialAggregates``. Each write records a hash of the call sign to owner mapping. If the
    mapping in ``register`` differs, the next merge reattributes all stored partial aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        register: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.register = register
        self.years = settings.catch_years
        self.table = storage.join_path(base_dir, "catch_agg")
        self.cells = YearPartialAggregates(spark, base_dir, self.years)

    def read(self) -> DataFrame:
        """Read the stored table."""
        return sinks.read_partitions(self.table, like=self._rows(self.cells.read()))

    def merged_files(self) -> list[int]:
        """Return the file years merged into the table, oldest first."""
        return sinks.list_partition_values(self.spark, self.cells.table)

    def merge(self, landings: DataFrame) -> list[int]:
        """Merge complete files for one or more ``file_year`` values and return the catch years that changed.

        A redelivered file replaces its previous version, so the merge is idempotent and a correction
        changes only the affected rows. Partial aggregates are published last, so retrying an
        interrupted merge detects the same changes and completes it.
        """
        batch_df = landings.filter(
            f"file_year BETWEEN {self.years[0]} AND {self.years[-1]}"
        )
        file_years = list_file_labels(batch_df, "file_year")
        draft = self.cells.draft(batch_df)
        stored_df = self.cells.read()
        in_batch = F.col("file_year").isin(file_years)

        owners_hash = (
            catch.owners_by_call_sign(self.register)
            .selectExpr("bit_xor(xxhash64(to_json(struct(*))))")
            .first()[0]
        )
        owners_unchanged = (sinks.read_record(self.spark, self.table) or {}).get(
            "holders"
        ) == owners_hash
        reusable_years = (
            sinks.list_partition_values(self.spark, self.table)
            if owners_unchanged
            else []
        )
        years, merged_df = self._upsert(
            draft.read(),
            stored_df.filter(in_batch),
            stored_df.filter(~in_batch),
            reusable_years,
        )
        log.info("year files %s change the catch years %s", file_years, years)
        if years:
            sinks.DraftVersion(merged_df, self.table, ["year"]).publish_partitions(
                "year", years, holders=owners_hash
            )
            draft.publish_partitions("file_year", file_years)
        else:
            draft.discard()
        return years

    def _upsert(
        self,
        new_df: DataFrame,
        replaced_df: DataFrame,
        retained_df: DataFrame,
        reusable_years: list[int],
    ) -> tuple[list[int], DataFrame]:
        """Return the catch years that change when ``new_df`` replaces ``replaced_df``, and all rows for those years.

        A year with no reusable stored rows, because it is new or the register has changed, is fully rebuilt.
        """
        partials_df = new_df.union(retained_df)
        is_stored = F.col("year").isin(reusable_years)
        comparison_df = new_df.union(replaced_df).filter(is_stored).drop(*INEXACT_SUMS)
        diff_df = (
            comparison_df.groupBy(*comparison_df.columns).count().filter("count = 1")
        )
        missing_years_df = (
            partials_df.union(replaced_df).filter(~is_stored).select("year").distinct()
        )
        affected_keys_df, metrics = stage_with_metrics(
            union_by_name([diff_df.select(catch.VESSEL_YEAR), missing_years_df]),
            years="collect_set(year)",
        )
        years = sorted(metrics["years"])

        def join_affected_keys(df: DataFrame, how: str) -> DataFrame:
            changed_years_df = df.filter(is_stored & F.col("year").isin(years))
            return lookup_join(
                changed_years_df,
                affected_keys_df,
                catch.VESSEL_YEAR,
                how,
                nulls_match=True,
            )

        rebuilt_df = self._rows(
            partials_df.filter(~is_stored).union(
                join_affected_keys(partials_df, "semi")
            )
        )
        return years, union_by_name(
            [
                rebuilt_df,
                join_affected_keys(
                    sinks.read_partitions(self.table, like=rebuilt_df), "anti"
                ),
            ]
        )

    def _rows(self, partials_df: DataFrame) -> DataFrame:
        return catch.attribute_catch_to_owners(
            catch.merge_partial_aggregates(partials_df), self.register, "last_file_year"
        )
