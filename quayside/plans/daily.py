"""Daily pipeline that builds three gold tables and a manifest from the eight sources.

Output directory layout::

    fleet_panel/  portfolio_vessel/  capacity_utilization/
    manifests/<date>/
    intermediate/<table>/
    _attempts/<date>/<number>.json
    _intake/<source>/

Every table records its lineage (source files, settings and library version) and is reused while
that lineage is unchanged. This makes runs both resumable after a failure and incremental.
The same check applies to each year partition of the landings, so new landings do not trigger a scan of old ones,
and to the logged row counts, so a source is recounted only when it has changed.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from quayside import __version__, storage
from quayside.config import DEFAULT_RUN_TIME, DEFAULTS, Settings
from quayside.incremental.catch_years import YearPartialAggregates
from quayside.operators.catch import merge_partial_aggregates
from quayside.operators.quality import observe_input_metrics
from quayside.operators.rows import union_by_name
from quayside.operators.series import list_file_labels
from quayside.plans.fleet import Fleet
from quayside.session import run_concurrently
from quayside.sources import manifests, sinks
from quayside.sources.inputs import (
    ARRIVAL_COLUMN,
    SELECTION_BY_SOURCE,
    Locations,
    Sources,
)
from quayside.sources.schemas import SERIES_COLUMN, SOURCE_COLUMNS
from quayside.staging import create_scratch_folder

log = logging.getLogger(__name__)

# Materialized tables and their source dependencies.
PANEL_SOURCES = (
    "fartoy",
    "fangstdata",
    "ais_stats",
    "ais_live",
    "nsr",
    "losore",
    "finstat",
)
INTERMEDIATE_TABLES = {
    "vessel_years": ("fangstdata",),
    "register": ("fartoy",),
    "bank_segments": ("losore",),
    "callsign_mmsi_pairs": ("nsr",),
    "finstat_clean": ("finstat",),
    "latest_events": ("ledger",),
    "catch_agg": ("fangstdata", "fartoy"),
    "owner_facts": ("fartoy", "ais_stats", "losore"),
    "positions": ("nsr", "ais_live"),
    "ref_groups": ("fangstdata", "fartoy"),
}
GOLD_TABLES = {
    "fleet_panel": PANEL_SOURCES,
    "portfolio_vessel": (*PANEL_SOURCES, "ledger"),
    "capacity_utilization": PANEL_SOURCES,
}

# Tables within a stage are built concurrently and depend only on earlier stages. Gold tables are in separate
# stages so that a failure in one does not discard the unpublished draft of another.
BUILD_STAGES = [
    [
        "vessel_years",
        "register",
        "bank_segments",
        "callsign_mmsi_pairs",
        "finstat_clean",
        "latest_events",
    ],
    ["catch_agg", "owner_facts", "positions"],
    ["fleet_panel", "ref_groups"],
    ["portfolio_vessel"],
    ["capacity_utilization"],
]

# Landings need no separate count: their row count is stored in the ``vessel_years`` metadata record.
COUNTED_SOURCES = [source for source in SOURCE_COLUMNS if source != "fangstdata"]
# These tables scan all selected files of a series, so its row count is collected during the build.
SERIES_SOURCE_BY_TABLE = {
    "register": "fartoy",
    "callsign_mmsi_pairs": "nsr",
    "latest_events": "ledger",
}

# Sources without an arrival date, and tables built only from them, are identical for every backfill date.
UNDATED_SOURCES = [source for source in COUNTED_SOURCES if source not in ARRIVAL_COLUMN]
UNDATED_TABLES = [
    name
    for name, sources in INTERMEDIATE_TABLES.items()
    if ARRIVAL_COLUMN.keys().isdisjoint(sources)
]

SCHEDULED_TIME = time(8, 0, tzinfo=UTC)


class DailyRun:
    """A single attempt to refresh the tables in an output directory.

    Args:
        run_time: manifest timestamp, whose UTC date also names the manifest. Naive datetimes are treated as UTC.
        as_of: exclude data that arrived after this date.
        rebuild: rebuild every table, even if its sources have not changed.
        before_publish: callback that receives a gold table's name and its completed draft. If it raises, the run
            aborts and readers still see the previous version, so it can serve as a data quality gate.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        output_dir: str,
        run_time: datetime,
        settings: Settings = DEFAULTS,
        *,
        as_of: date | None = None,
        rebuild: bool = False,
        before_publish: Callable[[str, DataFrame], None] | None = None,
    ) -> None:
        self.spark = spark
        self.fleet = Fleet(spark, locations, settings, as_of)
        self.output_dir = output_dir
        self.run_time = manifests.to_utc(run_time)
        self.rebuild = rebuild
        self.before_publish = before_publish
        self.tables = {
            name: storage.join_path(output_dir, "intermediate", name)
            for name in INTERMEDIATE_TABLES
        }
        self.tables |= {
            name: storage.join_path(output_dir, name) for name in GOLD_TABLES
        }
        self.intakes = {
            source: storage.join_path(output_dir, "_intake", source)
            for source in COUNTED_SOURCES
        }
        self.records: dict[str, dict] = {}
        self.rebuilt: set[str] = set()
        self._fingerprints: dict[str, dict] = {}
        self._counts: dict[str, dict] = {}
        self._later_liens: DataFrame | None = None
        self._attempt = 0

    def run(self) -> DataFrame:
        """Build missing or stale tables, then write the manifest and return it as read back from storage."""
        self._inspect()
        for source, fingerprint in self._fingerprints.items():
            log.info(
                "%s: %d bytes in %d file(s)",
                source,
                fingerprint["bytes"],
                fingerprint["files"],
            )
        self._attempt = self._note_attempt()
        if all(map(self._is_current, GOLD_TABLES)):
            log.info("no source has changed")
        else:
            # Gold tables read only intermediate tables, so no source needs to be opened if those are up to date.
            if not all(map(self._is_current, INTERMEDIATE_TABLES)):
                self.fleet.sources.check()
            self._provide_all()
        sizes = {
            name: (self.records[name]["rows"], self.records[name]["cols"])
            for name in GOLD_TABLES
        }
        return manifests.write_manifest(
            self.spark, self.output_dir, self.run_time, sizes
        )

    def prepare(self, earlier_runs: list["DailyRun"], shared_dir: str) -> None:
        """Precompute the work shared with ``earlier_runs``, which read the same sources as of earlier dates.

        Undated tables and row counts are written to ``shared_dir``. This run's liens are a superset of
        the earlier runs' liens, so they are parsed once and reused.
        """
        for run in (*earlier_runs, self):
            run.tables |= {
                name: storage.join_path(shared_dir, "intermediate", name)
                for name in UNDATED_TABLES
            }
            run.intakes |= {
                source: storage.join_path(shared_dir, "_intake", source)
                for source in UNDATED_SOURCES
            }
        self._inspect()
        self._count(UNDATED_SOURCES)
        self._provide([*UNDATED_TABLES, "bank_segments"])
        if "bank_segments" in self.rebuilt:
            for run in earlier_runs:
                run._later_liens = self.fleet.parsed_liens

    def _inspect(self) -> None:
        self._fingerprints = self.fleet.sources.fingerprints()
        stored_records = {
            name: sinks.read_record(self.spark, table_path)
            for name, table_path in self.tables.items()
        }
        self.records = {
            name: record
            for name, record in stored_records.items()
            if record and not self.rebuild
        }
        counts = {
            source: sinks.read_record(self.spark, folder)
            for source, folder in self.intakes.items()
        }
        self._counts = {
            source: record
            for source, record in counts.items()
            if record and not self.rebuild
        }

    def _built_from(self, name: str) -> dict:
        return self._origin(*(INTERMEDIATE_TABLES | GOLD_TABLES)[name])

    def _origin(self, *sources: str) -> dict:
        fingerprints = {source: self._fingerprints[source] for source in sources}
        return {
            "version": __version__,
            "settings": repr(self.fleet.settings),
            **fingerprints,
        }

    def _is_current(self, name: str) -> bool:
        return self.records.get(name, {}).get("built_from") == self._built_from(name)

    def _report_intake(self) -> None:
        self._count(COUNTED_SOURCES)
        for source in COUNTED_SOURCES:
            metrics = self._counts[source]
            date_range = " to ".join(
                dict.fromkeys(
                    filter(None, (metrics["first_file"], metrics["last_file"]))
                )
            )
            _log_row_count(
                source, metrics["n_rows"], f", dated {date_range}" if date_range else ""
            )
        _log_row_count("fangstdata", self.records["vessel_years"]["lines"])

    def _count(self, sources: Iterable[str]) -> None:
        """Refresh the row count and selected file range of each source that changed since it was last counted."""
        stale = [
            source
            for source in sources
            if self._counts.get(source, {}).get("built_from") != self._origin(source)
        ]
        if stale:
            for row in self.fleet.sources.intake(stale).collect():
                self._record_count(row.source, row.asDict())

    def _record_count(self, source: str, metrics: dict) -> None:
        folder = self.intakes[source]
        fields = {name: metrics[name] for name in ("n_rows", "first_file", "last_file")}
        self._counts[source] = sinks.write_record(
            self.spark, folder, built_from=self._origin(source), **fields
        )

    def _observe(self, source: str) -> Observation:
        """Attach an observation so the next job that scans the series' selected files also collects input metrics."""
        sources = self.fleet.sources
        observation = Observation()
        setattr(
            sources,
            SELECTION_BY_SOURCE[source],
            observe_input_metrics(
                sources.chosen(source), SERIES_COLUMN[source], observation
            ),
        )
        return observation

    def _provide_all(self) -> None:
        for stage in BUILD_STAGES:
            self._provide(stage)
            if "vessel_years" in stage:
                self._report_intake()

    def _provide(self, table_names: list[str]) -> None:
        """Refresh the given tables if stale and load them for downstream use. Gold tables are published in order."""
        stale = [name for name in table_names if not self._is_current(name)]
        drafts = run_concurrently(
            self.spark, (partial(self._build, name) for name in stale)
        )
        for name, draft in zip(stale, drafts):
            if name in GOLD_TABLES:
                if self.before_publish:
                    self.before_publish(name, draft.read())
                manifests.unpublish_manifest(
                    self.spark, self.output_dir, self.run_time.date()
                )
                self._publish(name, draft)
        for name in table_names:
            setattr(
                self.fleet,
                name,
                sinks.read_version(self.spark, self.tables[name], self.records[name]),
            )

    def _build(self, name: str) -> sinks.DraftVersion:
        """Write a table's draft. Intermediate tables are published immediately so they survive a failure elsewhere."""
        quality_metrics = (
            self.fleet.report_unreadable_liens(self._later_liens)
            if name == "bank_segments"
            else {}
        )
        if name == "vessel_years":
            fingerprints = self.fleet.sources.year_fingerprints()
            quality_metrics = (
                self._condense_changed_years(fingerprints)
                if fingerprints
                else self.fleet.report_unreadable_years()
            )
        observation = (
            self._observe(SERIES_SOURCE_BY_TABLE[name])
            if name in SERIES_SOURCE_BY_TABLE
            else None
        )
        draft = sinks.DraftVersion(getattr(self.fleet, name), self.tables[name])
        if name in INTERMEDIATE_TABLES:
            self._publish(name, draft, **quality_metrics)
        # Spark drops the observation from a plan that turns out empty. In that case the source is counted separately.
        if observation and self.records[name]["rows"] and observation.get["is_exact"]:
            self._record_count(SERIES_SOURCE_BY_TABLE[name], observation.get)
        return draft

    def _condense_changed_years(self, fingerprints: dict[str, dict]) -> dict[str, int]:
        """Derive ``vessel_years`` from stored partial aggregates, recomputing changed years. Return the line counts."""
        aggregates = YearPartialAggregates(
            self.spark,
            f"{self.tables['vessel_years']}_by_file",
            self.fleet.settings.catch_years,
        )
        stored_records = (sinks.read_record(self.spark, aggregates.table) or {}).get(
            "files", {}
        )
        lineage = {
            year: self._built_from("vessel_years") | {"fangstdata": fingerprint}
            for year, fingerprint in fingerprints.items()
        }
        year_records = {
            year: record
            for year, record in stored_records.items()
            if record["built_from"] == lineage.get(year)
        }
        changed_years = [
            year for year in lineage if self.rebuild or year not in year_records
        ]

        year_dfs = [
            self.fleet.sources.year_folders([int(year)]) for year in changed_years
        ]
        aggregate_task = partial(
            aggregates.draft,
            union_by_name(year_dfs or [self.fleet.sources.landings.limit(0)]),
        )
        count_tasks = (
            partial(self.fleet.report_unreadable_years, year_df) for year_df in year_dfs
        )
        draft, *counts = run_concurrently(self.spark, [aggregate_task, *count_tasks])
        year_records |= {
            year: {"built_from": lineage[year], "counts": year_counts}
            for year, year_counts in zip(changed_years, counts)
        }
        draft.publish_partitions(
            "file_year",
            [*changed_years, *(stored_records.keys() - lineage.keys())],
            files=year_records,
        )

        self.fleet.vessel_years = merge_partial_aggregates(aggregates.read())
        totals = Counter()
        for record in year_records.values():
            totals.update(record["counts"])
        return totals

    def _publish(
        self, name: str, draft: sinks.DraftVersion, **quality_metrics: int
    ) -> None:
        self.records[name] = draft.publish(
            attempt=self._attempt, built_from=self._built_from(name), **quality_metrics
        )
        self.rebuilt.add(name)

    def _note_attempt(self) -> int:
        folder = storage.join_path(
            self.output_dir, "_attempts", str(self.run_time.date())
        )
        attempt = len(storage.glob_paths(self.spark, f"{folder}/*.json")) + 1
        storage.write_json(
            self.spark,
            f"{folder}/{attempt}.json",
            {"run_time": self.run_time.isoformat()},
        )
        return attempt


def _log_row_count(source: str, n_rows: int, suffix: str = "") -> None:
    log.log(
        logging.INFO if n_rows else logging.WARNING,
        "%s: %d rows%s",
        source,
        n_rows,
        suffix,
    )


def daily_gold_run(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the three gold tables and return the run's manifest."""
    return DailyRun(
        spark,
        locations,
        output_dir or create_scratch_folder(spark, "gold"),
        run_time,
        settings,
    ).run()


def gold_backfill(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    run_dates: Iterable[date] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the gold tables as of past dates and return their size history for all dates in the directory.

    ``run_dates`` defaults to the last three register snapshot dates. Each run writes to
    ``<output_dir>/<date>`` and reads only data that had arrived by that date. Landings and accounts have no
    arrival date, so their tables are built once and shared across dates. Liens are also parsed only once.
    """
    root = output_dir or create_scratch_folder(spark, "backfill")
    if run_dates is None:
        run_dates = list_file_labels(
            Sources(spark, locations).whole("fartoy"), "snapshot_date"
        )[-3:]
    runs = []
    for run_date in sorted(set(run_dates)):
        run_time = datetime.combine(run_date, SCHEDULED_TIME)
        runs.append(
            DailyRun(
                spark,
                locations,
                storage.join_path(root, str(run_date)),
                run_time,
                settings,
                as_of=run_date,
            )
        )
    if runs:
        runs[-1].prepare(runs[:-1], root)
    run_concurrently(spark, (run.run for run in runs), at_once=3)
    return manifests.size_history(
        manifests.read_manifests(spark, storage.join_path(root, "*"))
    )
