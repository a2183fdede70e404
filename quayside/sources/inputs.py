"""A single interface to the eight sources, independent of their storage layout."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.config import DEFAULTS, Settings
from quayside.functions.columns import alias_columns
from quayside.operators import series
from quayside.operators.rows import union_by_name
from quayside.session import run_concurrently
from quayside.sources import catalog, readers
from quayside.sources.schemas import (
    SERIES_COLUMN,
    SOURCE_COLUMNS,
    SourceError,
    empty_table,
)

Locations = str | Mapping[str, str]

# The arrival date column, for the sources that have one.
ARRIVAL_COLUMN = {
    "fartoy": "snapshot_date",
    "losore": "snapshot_date",
    "nsr": "file_date",
    "ledger": "file_date",
}
# Maps each file series to the ``Sources`` property that reads its selected files.
SELECTION_BY_SOURCE = {
    "fartoy": "register",
    "fangstdata": "landings",
    "nsr": "static_reports",
    "ledger": "recent_events",
}


def build_source_locations(base_dir: str) -> dict[str, str]:
    """Map each source to its ``<source>.parquet`` path under ``base_dir``."""
    return {
        source: storage.join_path(base_dir, f"{source}.parquet")
        for source in SOURCE_COLUMNS
    }


class Sources:
    """Lazy access to each source, either in full or as the subset used to build the gold tables.

    The register, landings, static reports and ledger are file series. Each may be a single table
    with a column identifying each row's source file, or a directory of raw deliveries: ``year=NNNN``
    partitions for the landings, one file per day for the others.

    Args:
        locations: a location per source, or one directory containing ``<source>.parquet`` for each.
        as_of: if given, data that arrived after this date is excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        settings: Settings = DEFAULTS,
        as_of: date | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.as_of = as_of
        self._locations = (
            dict(locations)
            if isinstance(locations, Mapping)
            else build_source_locations(locations)
        )
        self._whole: dict[str, DataFrame] = {}
        self._selected: dict[str, list[str]] = {}

    def whole(self, source: str) -> DataFrame:
        """Return all rows of a source, reusing the DataFrame across calls."""
        if source not in self._whole:
            self._whole[source] = self.read(source)
        return self._whole[source]

    def read(self, source: str, *, exact_types: bool = False) -> DataFrame:
        """Read all rows of a source from a fresh file listing. With ``exact_types``, a type mismatch is an error."""
        location = self._location(source)
        if not self._is_delivery_folder(source):
            df = readers.read_table(
                self.spark, location, source, exact_types=exact_types
            )
        elif source == "fangstdata":
            df = readers.read_year_folders(
                self.spark, location, exact_types=exact_types
            )
        else:
            reader = (
                readers.read_intact_deliveries
                if source == "ledger"
                else readers.read_deliveries
            )
            paths = readers.require_deliveries(self.spark, location, source)
            df = reader(self.spark, paths, source, exact_types=exact_types)
        if self.as_of and source in ARRIVAL_COLUMN:
            arrival_date = F.col(ARRIVAL_COLUMN[source])
            return df.filter(arrival_date.isNull() | (arrival_date <= self.as_of))
        return df

    @cached_property
    def register(self) -> DataFrame:
        """The latest snapshot of the vessel register."""
        if self._is_delivery_folder("fartoy"):
            return self._read_selected("fartoy", readers.read_deliveries)
        return series.latest_files(self.whole("fartoy"), "snapshot_date", 1)

    @cached_property
    def landings(self) -> DataFrame:
        """The landing lines whose file year is within the configured catch years."""
        years = self.settings.catch_years
        if self._is_delivery_folder("fangstdata"):
            return self.year_folders(years)
        return self.whole("fangstdata").filter(
            f"file_year BETWEEN {years[0]} AND {years[-1]}"
        )

    def year_folders(self, years: Iterable[int]) -> DataFrame:
        """Read the landing lines from the given year partitions. No other partition is opened."""
        return readers.read_year_folders(
            self.spark, self._location("fangstdata"), years
        )

    @cached_property
    def static_reports(self) -> DataFrame:
        """The largest static-report files: by bytes for a delivery directory, by row count for a single table."""
        if self._is_delivery_folder("nsr"):
            return self._read_selected("nsr", readers.read_each_delivery)
        return series.largest_files(
            self.whole("nsr"), "file_date", self.settings.static_report_files
        )

    @cached_property
    def recent_events(self) -> DataFrame:
        """The events in the latest ledger files."""
        if self._is_delivery_folder("ledger"):
            return self._read_selected("ledger", readers.read_intact_deliveries)
        return series.latest_files(
            self.whole("ledger"), "file_date", self.settings.ledger_files
        )

    def chosen(self, source: str) -> DataFrame:
        """Return the subset of a source used to build the gold tables."""
        return (
            getattr(self, SELECTION_BY_SOURCE[source])
            if source in SELECTION_BY_SOURCE
            else self.whole(source)
        )

    def check(self) -> None:
        """Open every input of the gold tables, so that a run fails fast on a missing source or column."""
        run_concurrently(
            self.spark, (partial(self.chosen, source) for source in SOURCE_COLUMNS)
        )

    def intake(self, sources: Iterable[str] = SOURCE_COLUMNS) -> DataFrame:
        """Summarize the selected files per ``source``: file count, first and last file, and raw row count."""

        def count_rows_per_file(source: str) -> DataFrame:
            if source not in SERIES_COLUMN:
                return self.chosen(source).selectExpr(
                    "string(NULL) AS file", "count(*) AS count"
                )
            return (
                self.chosen(source)
                .groupBy(SERIES_COLUMN[source])
                .count()
                .toDF("file", "count")
            )

        agg_exprs = alias_columns(
            n_files="count(*)",
            first_file="string(min(file))",
            last_file="string(max(file))",
            n_rows="nvl(sum(count), 0)",
        )
        return union_by_name(
            count_rows_per_file(source).select(
                F.lit(source).alias("source"), *agg_exprs
            )
            for source in sources
        )

    def year_fingerprints(self) -> dict[str, dict]:
        """Return the size and digest of each selected year partition of the landings; empty for a single table."""
        if not self._is_delivery_folder("fangstdata"):
            return {}
        paths_by_year = {
            path.rpartition("=")[2]: [path]
            for path in self._selected_paths("fangstdata")
        }
        return catalog.fingerprints(self.spark, paths_by_year)

    def fingerprints(self) -> dict[str, dict]:
        """Return the size and digest of the gold tables' input files per source, plus any cutoff date."""
        stats_by_source = catalog.fingerprints(
            self.spark,
            {source: self._selected_paths(source) for source in SOURCE_COLUMNS},
        )
        cutoff = {"as_of": str(self.as_of)} if self.as_of else {}
        return {
            source: stats | cutoff if source in ARRIVAL_COLUMN else stats
            for source, stats in stats_by_source.items()
        }

    def _location(self, source: str) -> str:
        if source not in self._locations:
            raise SourceError(f"source {source} is missing: no location was given")
        return str(self._locations[source]).rstrip("/")

    def _is_delivery_folder(self, source: str) -> bool:
        location = self._location(source)
        if source not in SERIES_COLUMN or location.endswith(".parquet"):
            return False
        if source == "fangstdata":
            return storage.glob_exists(self.spark, f"{location}/year=*")
        return not storage.glob_exists(
            self.spark, f"{location}/{{part-*,{SERIES_COLUMN[source]}=*}}"
        )

    def _selected_paths(self, source: str) -> list[str]:
        if source not in self._selected:
            self._selected[source] = self._select_paths(source)
        return self._selected[source]

    def _select_paths(self, source: str) -> list[str]:
        location = self._location(source)
        catalog.require_source(self.spark, location, source)
        if not self._is_delivery_folder(source):
            return [location]
        if source == "fangstdata":
            year_dirs = catalog.year_folders(self.spark, location)
            return [
                year_dirs[year]
                for year in self.settings.catch_years
                if year in year_dirs
            ]
        deliveries = readers.require_deliveries(self.spark, location, source)
        if source == "nsr":
            return catalog.list_largest_deliveries(
                self.spark, location, self.settings.static_report_files, self.as_of
            )
        if self.as_of:
            deliveries = [
                path
                for path in deliveries
                if (catalog.parse_delivery_date(path) or self.as_of) <= self.as_of
            ]
        return (
            deliveries[-1:]
            if source == "fartoy"
            else deliveries[-self.settings.ledger_files :]
        )

    def _read_selected(
        self, source: str, reader: Callable[..., DataFrame]
    ) -> DataFrame:
        paths = self._selected_paths(source)
        return (
            reader(self.spark, paths, source)
            if paths
            else empty_table(self.spark, SOURCE_COLUMNS[source])
        )
