"""Vessel register history, derived from its snapshots.

A vessel has at most one row per snapshot, so per-vessel windows are bounded by the number of snapshot dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config import FocalBank
from quayside.functions.aggregates import total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.operators.catch import filter_with_owner
from quayside.operators.joins import lookup_join
from quayside.operators.liens import (
    creditor_roles,
    summarise_creditors,
    with_segment_label,
)
from quayside.operators.series import snapshot_calendar
from quayside.sources.schemas import SOURCE_COLUMNS

ATTRIBUTE_COLUMNS = [
    name
    for name in SOURCE_COLUMNS["fartoy"]
    if name not in ("vessel_id", "snapshot_date")
]
VESSEL_WINDOW = "OVER (PARTITION BY vessel_id ORDER BY snapshot_date)"


def _with_calendar(snapshots: DataFrame) -> DataFrame:
    return snapshots.join(F.broadcast(snapshot_calendar(snapshots)), "snapshot_date")


def register_changes(snapshots: DataFrame) -> DataFrame:
    """Return the vessels added, removed or changed between consecutive snapshots."""
    with_previous = _with_calendar(snapshots).selectExpr(
        "*",
        f"lag(struct({', '.join(ATTRIBUTE_COLUMNS)})) {VESSEL_WINDOW} AS old",
        f"previous_date IS DISTINCT FROM lag(snapshot_date) {VESSEL_WINDOW} AS arrives",
        f"next_date IS DISTINCT FROM lead(snapshot_date) {VESSEL_WINDOW} AS leaves",
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> {name}, NULL, '{name}')"
        for name in sorted(ATTRIBUTE_COLUMNS)
    )
    changes = with_previous.withColumn(
        "differing", F.expr(f"concat_ws(',', {diff_exprs})")
    ).selectExpr(
        "vessel_id",
        """stack(3,
            arrives, snapshot_date, 'added', NULL, NULL, orgnr,
            leaves, next_date, 'removed', NULL, orgnr, NULL,
            old IS NOT NULL AND NOT arrives AND differing != '', snapshot_date, 'changed', differing, old.orgnr, orgnr
        ) AS (applies, snapshot_date, change_type, changed_columns, old_orgnr, new_orgnr)""",
    )
    return changes.filter("applies").drop("applies")


def owner_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per vessel and run of consecutive same-owner snapshots. ``valid_to`` is exclusive."""
    is_same_period = f"lag(snapshot_date) {VESSEL_WINDOW} = previous_date AND lag(orgnr) {VESSEL_WINDOW} <=> orgnr"
    return (
        _with_calendar(snapshots)
        .withColumn("starts", F.expr(f"if({is_same_period}, 0, 1)"))
        .withColumn("period", F.expr(f"sum(starts) {VESSEL_WINDOW}"))
        .groupBy("vessel_id", "orgnr", "period")
        .agg(
            *alias_columns(
                valid_from="min(snapshot_date)",
                valid_to="max_by(next_date, snapshot_date)",
                n_snapshots="count(*)",
            )
        )
        .drop("period")
    )


def with_snapshot_as_of(
    df: DataFrame, date_column: str, snapshots: DataFrame
) -> DataFrame:
    """Add the ``snapshot_date`` in effect as of ``date_column``, or null before the first snapshot.

    The as-of join is implemented as an equi-join to a daily calendar, which is small enough to broadcast.
    """
    daily_calendar = snapshot_calendar(snapshots).selectExpr(
        "snapshot_date",
        "explode(sequence(snapshot_date, coalesce(next_date - 1, snapshot_date))) AS calendar_day",
    )
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    clamped_date = F.when(F.col(date_column) > latest_date, latest_date).otherwise(
        F.col(date_column)
    )
    with_join_key = df.withColumn("calendar_day", clamped_date)
    return with_join_key.join(F.broadcast(daily_calendar), "calendar_day", "left").drop(
        "calendar_day"
    )


def catch_by_owner_as_of(
    landings: DataFrame, snapshots: DataFrame, register: DataFrame
) -> DataFrame:
    """Aggregate catch by calendar year and owner as of the catch date, with a subtotal for vessels no longer owned."""
    landings_as_of = with_snapshot_as_of(
        landings.filter("siste_fangstdato IS NOT NULL"), "siste_fangstdato", snapshots
    )
    per_vessel = landings_as_of.groupBy(
        "fartoy_id", "snapshot_date", *alias_columns(year="year(siste_fangstdato)")
    ).agg(*alias_columns(n="count(*)", kg="sum(rundvekt)"))
    owners = snapshots.join(
        register.selectExpr("vessel_id", "orgnr AS owner_today"), "vessel_id", "left"
    ).selectExpr(
        "string(vessel_id) AS fartoy_id",
        "snapshot_date",
        "orgnr",
        "orgnr IS NOT NULL AND orgnr IS DISTINCT FROM owner_today AS transferred",
    )
    return (
        per_vessel.join(owners, ["fartoy_id", "snapshot_date"], "left")
        .groupBy("orgnr", "year")
        .agg(
            *alias_columns(
                n_lines="sum(n)",
                n_vessels="count(DISTINCT fartoy_id)",
                tonnes=to_thousands(total("kg")),
                since_transferred_tonnes=to_thousands(total("if(transferred, kg, 0)")),
            )
        )
    )


def fleet_structure(snapshots: DataFrame) -> DataFrame:
    """Return fleet size, power, tonnage and median age per snapshot and municipality.

    Ages are whole years, so the median aggregate stores one count per age instead of one value per vessel.
    """
    age_expr = "if(build_year BETWEEN 1 AND year(snapshot_date), year(snapshot_date) - build_year, NULL)"
    group_keys = ["snapshot_date", "municipality_code"]
    per_owner = snapshots.groupBy(
        *group_keys, "orgnr", *alias_columns(age=age_expr)
    ).agg(
        *alias_columns(
            n="count(*)",
            power="sum(engine_power_kw)",
            gt="sum(tonnage_gt)",
            rebuilt="count(rebuild_year)",
        )
    )
    is_first_owner_row = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)}, orgnr ORDER BY age) = 1"
    )
    return (
        per_owner.withColumn("first_of_owner", is_first_owner_row)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                n_vessels="sum(n)",
                n_owners="count_if(first_of_owner AND orgnr IS NOT NULL)",
                total_power_kw="sum(power)",
                total_gt="sum(gt)",
                median_age="percentile(age, 0.5D, n)",
                n_rebuilt="sum(rebuilt)",
            )
        )
    )


def portfolio_changes(
    snapshots: DataFrame, liens: DataFrame, bank: FocalBank
) -> DataFrame:
    """Diff the last two snapshots for owned vessels that were added, removed, or changed owner, segment or secured amount.

    Each snapshot uses the liens fetched as of its date. The lien documents are parsed once for both.
    """
    latest_calendar_row = snapshot_calendar(snapshots).filter("next_date IS NULL")
    new_date, old_date = (
        latest_calendar_row.agg(F.max(name)).scalar()
        for name in ("snapshot_date", "previous_date")
    )
    snapshot_date = F.col("snapshot_date")

    roles = creditor_roles(filter_with_owner(liens), bank).withColumn(
        "is_new", F.expr("explode(array(false, true))")
    )
    roles_as_of = roles.filter(
        snapshot_date.isNull()
        | (snapshot_date <= F.when(F.col("is_new"), new_date).otherwise(old_date))
    )
    lending = with_segment_label(
        summarise_creditors(roles_as_of, ["orgnr", "is_new"]), bank
    )

    vessels = filter_with_owner(snapshots).filter(
        snapshot_date >= F.coalesce(old_date, new_date)
    )
    state_expr = "struct(orgnr, bank_segment, dnb_belop)"
    return (
        lookup_join(
            vessels.withColumn("is_new", snapshot_date == new_date),
            lending,
            ["orgnr", "is_new"],
        )
        .groupBy("vessel_id")
        .agg(
            *alias_columns(
                old=f"max(if(is_new, NULL, {state_expr}))",
                new=f"max(if(is_new, {state_expr}, NULL))",
            )
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "vessel_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.orgnr AS old_orgnr",
            "new.orgnr AS new_orgnr",
            "old.bank_segment AS old_segment",
            "new.bank_segment AS new_segment",
            "old.dnb_belop AS old_dnb_belop",
            "new.dnb_belop AS new_dnb_belop",
        )
    )
