"""Lineage of the derived tables: their dependencies on the sources and on each other."""

import logging
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import DEFAULTS, Settings
from quayside.operators import accounts, ais, catch, events, gold, lending, liens, peers
from quayside.operators.rows import repartition_small_scan
from quayside.operators.series import list_file_labels
from quayside.session import run_concurrently
from quayside.sources.inputs import Locations, Sources
from quayside.staging import stage

log = logging.getLogger(__name__)


class Fleet:
    """Tables shared by several jobs. Each query plan is built lazily on first access.

    Assigning a materialized copy to a property makes all plans built afterwards read from that copy.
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
        self.sources = Sources(spark, locations, settings, as_of)
        self._coded_species: Column | None = None

    @cached_property
    def register(self) -> DataFrame:
        """The latest snapshot of the vessel register."""
        return self.sources.register

    @cached_property
    def vessel_years(self) -> DataFrame:
        """Catch per vessel, year and call sign, before the join with the register."""
        return catch.vessel_years(
            self.sources.landings, self.settings.catch_years, self._coded_species
        )

    @cached_property
    def catch_agg(self) -> DataFrame:
        """Catch per vessel, owner, year and call sign."""
        return catch.attribute_catch_to_owners(self.vessel_years, self.register)

    def catch_volumes(self, *years: int) -> DataFrame:
        """Return ``catch_agg`` without names and species, for all catch years or only the given ones."""
        selected_years = [
            year for year in self.settings.catch_years if not years or year in years
        ]
        return catch.catch_volumes(self.sources.landings, self.register, selected_years)

    @cached_property
    def ref_groups(self) -> DataFrame:
        """Peer benchmarks for the report year."""
        return peers.ref_groups(self.catch_agg, self.settings.report_year)

    @cached_property
    def finstat_clean(self) -> DataFrame:
        """Company accounts in thousands of kroner, not deduplicated."""
        return accounts.finstat_clean(
            self.sources.whole("finstat"), self.settings.accounts_years
        )

    @cached_property
    def report_year_figures(self) -> DataFrame:
        """One financial statement per company for the report year."""
        return accounts.key_figures(
            self.finstat_clean.filter(f"year = {self.settings.report_year}")
        ).drop("year")

    def report_year_earnings(self, **group_exprs: str) -> DataFrame:
        """Return each owner's catch value in the report year, grouped by the named expressions."""
        return lending.owner_earnings(
            self.sources.whole("fangstdata"),
            self.register,
            self.settings.report_year,
            **group_exprs,
        )

    @cached_property
    def lien_rows(self) -> DataFrame:
        """Raw lien rows. Parsing is expensive, so even a single input file is partitioned across all cores."""
        return repartition_small_scan(self.sources.whole("losore"))

    @cached_property
    def parsed_liens(self) -> DataFrame:
        """The lien rows with their documents parsed."""
        return liens.parse_liens(self.lien_rows).drop("full_json")

    @cached_property
    def bank_segments(self) -> DataFrame:
        """Lenders and secured amounts per company."""
        return liens.bank_segments(self.parsed_liens, self.settings.focal_bank)

    @cached_property
    def current_liens(self) -> DataFrame:
        """Each lien document's current amount, allocated across its debtors and creditors."""
        return liens.current_liens(self.lien_rows, self.settings.focal_bank)

    @cached_property
    def latest_events(self) -> DataFrame:
        """The latest events per company in the recent ledger files."""
        return events.latest_events(self.sources.recent_events)

    @cached_property
    def callsign_mmsi_pairs(self) -> DataFrame:
        """The bridge table mapping call signs to MMSIs."""
        return ais.callsign_mmsi_pairs(self.sources.static_reports)

    @cached_property
    def positions(self) -> DataFrame:
        """MMSIs and their last known positions by call sign."""
        return ais.positions_by_call_sign(
            self.callsign_mmsi_pairs, self.sources.whole("ais_live")
        )

    @cached_property
    def owner_facts(self) -> DataFrame:
        """AIS activity and lending per vessel owner."""
        ais_stats = self.sources.whole("ais_stats")
        return gold.owner_facts(
            self.register, ais_stats, self.bank_segments, self.settings.focal_bank
        )

    @cached_property
    def fleet_panel(self) -> DataFrame:
        """The gold table of vessel-years."""
        return gold.fleet_panel(
            self.catch_agg, self.finstat_clean, self.positions, self.owner_facts
        )

    @cached_property
    def portfolio_vessel(self) -> DataFrame:
        """The gold table of vessels."""
        return gold.portfolio_vessel(
            register=self.register,
            catch=self.catch_agg,
            accounts=self.finstat_clean,
            positions=self.positions,
            owners=self.owner_facts,
            benchmarks=self.ref_groups,
            events=self.latest_events,
            settings=self.settings,
        )

    @cached_property
    def capacity_utilization(self) -> DataFrame:
        """The gold table of peer groups."""
        return gold.capacity_utilization(self.fleet_panel)

    def keep(self, *table_names: str) -> None:
        """Materialize the named tables concurrently in the scratch directory, for reuse by later plans."""

        def materialize(name: str) -> None:
            setattr(self, name, stage(getattr(self, name)))

        run_concurrently(
            self.spark, (partial(materialize, name) for name in table_names)
        )

    def report_unreadable_years(
        self, landings: DataFrame | None = None
    ) -> dict[str, int]:
        """Count the landing ``lines`` (all by default) and log how many are excluded for lacking a valid catch year.

        The same scan collects the frequent species, which avoids an extra scan in ``vessel_years``.
        """
        profile = catch.profile_landings(
            self.sources.landings if landings is None else landings
        ).first()
        self._coded_species = F.lit(profile.species).cast("array<string>")
        return {
            "lines": profile.lines,
            **_log_validation_errors(
                "fangstdata", {"lines_with_unreadable_year": profile.without_year}
            ),
        }

    def report_unreadable_liens(
        self, later_liens: DataFrame | None = None
    ) -> dict[str, int]:
        """Count and log the documents and amounts that fail to parse, materializing the parsed rows for reuse.

        ``later_liens`` is the materialized ``parsed_liens`` of the same source as of a later date. If given,
        the undated rows and the snapshots visible to this instance are read from it instead of being parsed again.
        """
        if later_liens is None:
            self.keep("parsed_liens")
        else:
            snapshot_day = F.unix_date("snapshot_date")
            visible_days = list_file_labels(
                self.sources.whole("losore").select(snapshot_day.alias("day")), "day"
            )
            self.parsed_liens = later_liens.filter(
                snapshot_day.isNull() | snapshot_day.isin(visible_days)
            )
        return _log_validation_errors(
            "losore", liens.count_parse_failures(self.parsed_liens).first().asDict()
        )


def _log_validation_errors(source: str, error_counts: dict[str, int]) -> dict[str, int]:
    if any(error_counts.values()):
        log.warning(
            "%s: %s",
            source,
            ", ".join(
                f"{n} {error.replace('_', ' ')}" for error, n in error_counts.items()
            ),
        )
    return error_counts
