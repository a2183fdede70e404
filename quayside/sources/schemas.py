"""Declared schemas for the eight sources. Every reader conforms its output to these names and types."""

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Columns = dict[str, str]

SOURCE_COLUMNS: dict[str, Columns] = {
    # Vessel register: one row per vessel and snapshot.
    "fartoy": {
        "vessel_id": "bigint",
        "orgnr": "string",
        "name": "string",
        "radio_call_sign": "string",
        "municipality_code": "string",
        "length": "double",
        "build_year": "int",
        "rebuild_year": "int",
        "engine_power_kw": "double",
        "tonnage_gt": "double",
        "snapshot_date": "date",
    },
    # Landing notes: one row per line item.
    "fangstdata": {
        "fartoy_id": "string",
        "fangstar": "string",
        "radiokallesignal_seddel": "string",
        "fartoynavn": "string",
        "lengdegruppe": "string",
        "redskap_hovedgruppe": "string",
        "rundvekt": "double",
        "fangstverdi": "double",
        "siste_fangstdato": "date",
        "art": "string",
        "besetning": "int",
        "bruttotonnasje_annen": "double",
        "file_year": "int",
    },
    # AIS activity: one row per company.
    "ais_stats": {
        "orgnr": "string",
        "ais_days": "bigint",
        "n_positions": "bigint",
        "positions_underway": "bigint",
        "ais_first_seen": "timestamp_ntz",
        "ais_last_seen": "timestamp_ntz",
    },
    # Last known positions: one row per transmitter.
    "ais_live": {
        "mmsi": "bigint",
        "latitude": "double",
        "longitude": "double",
        "sog": "double",
        "nav_status": "int",
        "captured_at": "timestamp_ntz",
    },
    # AIS static reports, which map transmitters to call signs: one row per report.
    "nsr": {"mmsino": "bigint", "callsign": "string", "file_date": "date"},
    # Liens on movable property: one row per debtor and document snapshot.
    "losore": {
        "orgnr": "string",
        "dokumentnummer": "string",
        "full_json": "string",
        "snapshot_date": "date",
    },
    # Annual accounts: one row per company, year and statement type.
    "finstat": {
        "offentlignr": "double",
        "regnskapsar": "int",
        "regnskapstypekode": "string",
        "totaleinntekter": "double",
        "sumdriftskostnader": "double",
        "driftsresultat": "double",
        "arsresultat": "double",
        "sumeiendeler": "double",
        "sumek": "double",
        "lonnskostnad": "double",
    },
    # Corporate events: one row per delivery of an event.
    "ledger": {
        "orgnr": "string",
        "data_source": "string",
        "summary": "string",
        "valid_time": "timestamp_ntz",
        "file_date": "date",
    },
}

# For sources delivered as a series of files, the column that identifies each row's input file.
SERIES_COLUMN = {
    "fartoy": "snapshot_date",
    "fangstdata": "file_year",
    "nsr": "file_date",
    "ledger": "file_date",
}


class SourceError(Exception):
    """Raised when a source is missing or does not match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame with the given columns that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
        .limit(0)
    )


def conform_to_schema(
    df: DataFrame, source: str, *, exact_types: bool = False, keep_extra: bool = False
) -> DataFrame:
    """Conform ``df`` to the declared schema of ``source``, matching column names case-insensitively.

    Missing columns raise ``SourceError``. Mismatched types are cast, or also raise if ``exact_types``
    is set. Undeclared columns are dropped unless ``keep_extra`` is set.
    """
    declared_types = SOURCE_COLUMNS[source]
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_columns = [name for name in declared_types if name not in actual_types]
    if missing_columns:
        raise SourceError(
            f"source {source} lacks the column(s) {', '.join(missing_columns)}"
        )
    type_mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in declared_types.items()
        if actual_types[name] != dtype
    ]
    if type_mismatches and exact_types:
        raise SourceError(f"source {source}: {'; '.join(type_mismatches)}")
    if type_mismatches:
        log.warning(
            "source %s is cast to its declared types: %s",
            source,
            "; ".join(type_mismatches),
        )
    actual_fields = set(df.dtypes)
    columns = [
        (
            name
            if (name, dtype) in actual_fields
            else _build_cast_expr(name, actual_types[name], dtype)
        )
        for name, dtype in declared_types.items()
    ]
    extra_columns = [
        f"`{name}`"
        for name in df.columns
        if keep_extra and name.lower() not in declared_types
    ]
    return df.selectExpr(*columns, *extra_columns)


def _build_cast_expr(name: str, actual_type: str, declared_type: str) -> str:
    # An ID stored as a floating-point number must become '987654321' rather than '9.87654321E8'.
    is_numeric_id = declared_type == "string" and actual_type in ("float", "double")
    expr = f"cast({name} AS bigint)" if is_numeric_id else name
    # All-null columns are often stored as int, which cannot be cast directly to date or timestamp_ntz.
    if actual_type == "int" and declared_type in ("date", "timestamp_ntz"):
        expr = f"string({name})"
    return f"cast({expr} AS {declared_type}) AS {name}"
