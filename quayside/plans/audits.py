"""Data quality jobs for the sources, the joins between them, and the gold tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import DEFAULTS, Settings
from quayside.operators import accounts, events, liens, linkage, quality
from quayside.plans.fleet import Fleet
from quayside.session import run_concurrently
from quayside.sources.inputs import Locations, Sources
from quayside.sources.schemas import SOURCE_COLUMNS
from quayside.sources.sinks import resolve_output_path, publish_with_quarantine


def source_column_profile(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return row, null, blank and distinct counts for every source column. Fails on a schema mismatch."""
    sources = Sources(spark, locations)
    tables = run_concurrently(
        spark,
        (partial(sources.read, name, exact_types=True) for name in SOURCE_COLUMNS),
    )
    return quality.profile_columns(dict(zip(SOURCE_COLUMNS, tables)))


def source_intake_report(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the files and rows the daily run ingests from each source, flagging empty deliveries."""
    fleet = Fleet(spark, locations, settings)
    n_pairs = F.when(
        F.col("source") == "nsr", fleet.callsign_mmsi_pairs.agg(F.count("*")).scalar()
    )
    return fleet.sources.intake().withColumns(
        {"is_empty": F.col("n_rows") == 0, "n_pairs": n_pairs}
    )


def validate_landings_job(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Write landing lines as accepted or quarantined, partitioned by file year, and return totals per status."""
    validated = quality.validate_landings(Sources(spark, locations).whole("fangstdata"))
    output_path = resolve_output_path(spark, output_dir, "screened_landings")
    return quality.status_totals(
        publish_with_quarantine(validated, output_path, "status = 'ok'", ["file_year"])
    )


def lien_validation(
    spark: SparkSession,
    locations: Locations,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write lien rows as accepted or quarantined, and return the quarantined rows with their rejection reason."""
    validated = liens.validate_liens(
        Fleet(spark, locations).lien_rows, settings.focal_bank
    )
    published = publish_with_quarantine(
        validated,
        resolve_output_path(spark, output_dir, "screened_liens"),
        "reason IS NULL",
    )
    return published.filter("outcome = 'quarantine'").select(
        *liens.LIEN_ROW_KEY, "reason"
    )


def accounts_validation(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-years with duplicate, conflicting or arithmetically inconsistent accounts."""
    return accounts.find_invalid_accounts(
        Fleet(spark, locations, settings).finstat_clean
    )


def ledger_lateness(spark: SparkSession, locations: Locations) -> DataFrame:
    """Report arrival delays and redelivery frequency per event source."""
    return events.event_arrival_delays(Sources(spark, locations).whole("ledger"))


def ledger_file_health(
    spark: SparkSession, locations: Locations, factor: float = 2.0
) -> DataFrame:
    """Report daily ledger file status, flagging files that are missing or ``factor`` times larger or smaller than usual."""
    return events.daily_file_status(Sources(spark, locations).whole("ledger"), factor)


def callsign_conflicts(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return call signs shared by multiple vessels or MMSIs, which cause join fan-out in catch and gold rows."""
    fleet = Fleet(spark, locations, settings)
    return linkage.callsign_conflicts(fleet.register, fleet.callsign_mmsi_pairs)


def source_link_coverage(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows with a missing join key or zero, one or multiple matches, for each join the gold tables rely on."""
    fleet = Fleet(spark, locations, settings)
    sources = fleet.sources
    pairs = fleet.callsign_mmsi_pairs
    callsigns = sources.register.select("radio_call_sign")
    owners = sources.register.select("orgnr")
    return linkage.link_coverage(
        {
            "landing_register": (
                sources.whole("fangstdata").select("radiokallesignal_seddel"),
                callsigns,
            ),
            "register_mmsi": (callsigns, pairs.select("callsign")),
            "mmsi_live": (
                pairs.select("mmsino"),
                sources.whole("ais_live").select("mmsi"),
            ),
            "owner_ais": (owners, sources.whole("ais_stats").select("orgnr")),
            "owner_accounts": (
                owners,
                fleet.finstat_clean.filter(f"year = {settings.report_year}").select(
                    "orgnr"
                ),
            ),
            "owner_liens": (owners, fleet.bank_segments.select("orgnr")),
            "owner_events": (owners, fleet.latest_events.select("orgnr")),
        }
    )


def gold_key_audit(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate keys in ``fleet_panel`` and ``portfolio_vessel``."""
    fleet = Fleet(spark, locations, settings)
    fleet.keep("catch_agg", "positions", "finstat_clean", "register")
    return quality.find_duplicate_gold_keys(fleet.fleet_panel, fleet.portfolio_vessel)


def catch_reconciliation(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile landed weight with the weight attributed to owners, reporting dropped and double-counted amounts."""
    sources = Sources(spark, locations, settings)
    return linkage.catch_reconciliation(
        sources.landings, sources.register, settings.catch_years
    )


def unmatched_landing_recovery(spark: SparkSession, locations: Locations) -> DataFrame:
    """Resolve the vessel and owner, where possible, for landings whose call sign is not in the register."""
    sources = Sources(spark, locations)
    return linkage.recover_unmatched_landings(
        sources.whole("fangstdata"), sources.register, sources.whole("fartoy")
    )


def vessel_name_matches(
    spark: SparkSession, locations: Locations, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match landings without a vessel ID to the registered vessel with the closest name."""
    sources = Sources(spark, locations)
    return linkage.match_vessel_names(
        sources.whole("fangstdata"), sources.register, max_distance
    )
