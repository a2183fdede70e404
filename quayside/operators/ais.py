"""Mapping call signs to AIS positions via MMSI (the transmitter ID)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.rows import first_per_key

# AIS codes: the navigational status "engaged in fishing", and the speed sentinel for "not available".
STATUS_FISHING = 7
UNKNOWN_SPEED = 102.3

# Maps the last-known-position columns to their names in the gold tables.
POSITION_COLUMNS = {
    "latitude": "live_lat",
    "longitude": "live_lon",
    "sog": "live_sog",
    "nav_status": "live_nav_status",
    "captured_at": "live_captured_at",
}


def callsign_mmsi_pairs(static_reports: DataFrame) -> DataFrame:
    """Return the distinct (MMSI, call sign) pairs. The relationship is many-to-many."""
    return (
        static_reports.filter("callsign IS NOT NULL")
        .select("mmsino", "callsign")
        .distinct()
    )


def live_positions(ais_live: DataFrame) -> DataFrame:
    """Rename the last-known-position columns to match the gold schema."""
    return ais_live.withColumnsRenamed(POSITION_COLUMNS)


def positions_by_call_sign(pairs: DataFrame, ais_live: DataFrame) -> DataFrame:
    """Return one row per call sign and ``mmsi``, with its last known position if available."""
    return lookup_join(
        pairs.withColumnRenamed("mmsino", "mmsi"), live_positions(ais_live), "mmsi"
    )


def live_fleet_grid(register: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate registered vessels into one-degree grid cells using the latest valid position per call sign."""
    valid_positions = positions.filter(
        "live_lat BETWEEN -90 AND 90 AND live_lon BETWEEN -180 AND 180 AND live_captured_at IS NOT NULL"
    )
    latest_positions = first_per_key(
        valid_positions, ["callsign"], [F.desc("live_captured_at"), "mmsi"]
    )
    return (
        lookup_join(
            register.selectExpr("radio_call_sign AS callsign", "orgnr"),
            latest_positions,
            "callsign",
            "inner",
        )
        .groupBy(
            *alias_columns(
                lat_cell="int(floor(live_lat))", lon_cell="int(floor(live_lon))"
            )
        )
        .agg(
            *alias_columns(
                n_vessels="count(*)",
                n_owners="count(DISTINCT orgnr)",
                n_fishing=f"count_if(live_nav_status = {STATUS_FISHING})",
                mean_sog=f"avg(if(live_sog >= 0 AND live_sog < {UNKNOWN_SPEED}D, live_sog, NULL))",
            )
        )
    )


def silent_active_vessels(
    register: DataFrame, landings: DataFrame, positions: DataFrame, lookback_days: int
) -> DataFrame:
    """Return vessels with a landing in the ``lookback_days`` up to the register snapshot and no AIS position since."""
    snapshot_date = register.agg(F.max("snapshot_date")).scalar()
    start_date = register.agg(
        F.date_sub(F.max("snapshot_date"), lookback_days - 1)
    ).scalar()
    latest_landings = (
        landings.filter(F.col("siste_fangstdato").between(start_date, snapshot_date))
        .groupBy("fartoy_id")
        .agg(*alias_columns(last_landing="max(siste_fangstdato)"))
    )
    ais_activity = positions.groupBy("callsign").agg(
        *alias_columns(n_mmsi="count(mmsi)", last_heard="max(live_captured_at)")
    )
    vessels = register.selectExpr(
        "vessel_id",
        "orgnr",
        "string(vessel_id) AS fartoy_id",
        "radio_call_sign AS callsign",
    )
    return (
        lookup_join(
            vessels.join(latest_landings, "fartoy_id"), ais_activity, "callsign"
        )
        .filter("last_heard IS NULL OR date(last_heard) < last_landing")
        .selectExpr(
            "vessel_id",
            "orgnr",
            "last_landing",
            "coalesce(n_mmsi, 0) AS n_mmsi",
            "last_heard",
        )
    )
