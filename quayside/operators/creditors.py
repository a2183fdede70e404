"""Lenders behind the creditor roles: who they are, and how their books develop."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import FocalBank
from quayside.functions.columns import alias_columns
from quayside.functions.liens import CREDITOR_GROUP, is_focal, is_other_lender
from quayside.operators.joins import lookup_join
from quayside.operators.liens import lien_roles, parse_liens
from quayside.operators.rows import first_per_key
from quayside.staging import stage

MOVEMENTS = {
    "added_nok": "if(before IS NULL, now, 0)",
    "removed_nok": "if(now IS NULL, before, 0)",
    "raised_nok": "if(now > before, now - before, 0)",
    "lowered_nok": "if(now < before, before - now, 0)",
}


def _normalise_name(name: str) -> Column:
    """A name without outer spaces, in lower case and Unicode form NFC; null if nothing is left."""

    @F.pandas_udf("string")
    def normalised(names: pd.Series) -> pd.Series:
        return (
            names.str.strip(" ")
            .str.lower()
            .str.normalize("NFC")
            .mask(lambda left: left == "")
        )

    return normalised(name)


def _classify_lender(holder_id: str, holder_name: str, bank: FocalBank) -> Column:
    focal = is_focal(holder_id, holder_name, bank)
    other = is_other_lender(holder_id, holder_name, bank)
    return F.when(focal, "focal").when(other, "other").otherwise("neither")


def resolve_creditors(liens: DataFrame, bank: FocalBank) -> DataFrame:
    """Every pair of number and name that a creditor was given, with the lender that it stands for.

    A role without a number gets one if all numbered roles of a like name agree on it. A lender's
    name is its most frequent spelling. ``stated_class`` and ``resolved_class`` show what that does
    to the bank segments.
    """
    roles = lien_roles(liens).where(f"role_group = '{CREDITOR_GROUP}'")
    spellings = roles.groupBy("holder_id", "holder_name").agg(
        *alias_columns(n_roles="count(*)")
    )
    spellings = stage(spellings.withColumn("like_name", _normalise_name("holder_name")))
    complete = spellings.dropna(subset=["holder_id", "like_name"])
    numbers = complete.groupBy("like_name").agg(
        *alias_columns(least_id="min(holder_id)", greatest_id="max(holder_id)")
    )
    names = first_per_key(complete, ["holder_id"], [F.desc("n_roles"), "holder_name"])

    method = """CASE WHEN holder_id IS NOT NULL THEN 'id' WHEN least_id = greatest_id THEN 'name'
                     WHEN least_id < greatest_id THEN 'ambiguous' ELSE 'unknown' END"""
    identified = lookup_join(spellings, numbers, "like_name").select(
        "holder_id",
        "holder_name",
        "n_roles",
        *alias_columns(
            method=method,
            creditor_id="coalesce(holder_id, if(least_id = greatest_id, least_id, NULL))",
        ),
    )
    resolved = lookup_join(
        identified,
        names.selectExpr("holder_id AS creditor_id", "holder_name AS usual"),
        "creditor_id",
    )
    return resolved.selectExpr(
        *identified.columns, "coalesce(usual, holder_name) AS creditor_name"
    ).withColumns(
        {
            "stated_class": _classify_lender("holder_id", "holder_name", bank),
            "resolved_class": _classify_lender("creditor_id", "creditor_name", bank),
        }
    )


def _holding_changes(losore: DataFrame) -> DataFrame:
    """For each month in which a document gets a new version: what each creditor held ``before``, and holds ``now``."""
    month = F.trunc(
        F.coalesce("snapshot_date", losore.agg(F.min("snapshot_date")).scalar()),
        "month",
    )
    rows = (
        losore.where("dokumentnummer IS NOT NULL")
        .withColumn("seen", month)
        .dropna(subset=["seen"])
    )
    first_debtor = (
        rows.where("orgnr IS NOT NULL")
        .groupBy("dokumentnummer")
        .agg(*alias_columns(since="min(seen)"))
    )
    creditors = f"filter(roles, role -> role.rollegruppetype = '{CREDITOR_GROUP}').rolleinnehaver.organisasjonsnummer"

    def newest(versions: DataFrame, period: str, *order: str) -> DataFrame:
        return first_per_key(
            versions, ["dokumentnummer", period], [F.desc(name) for name in order]
        )

    # Holdings are decimals, so that a running total returns to exactly what it was when one is removed.
    versions = newest(
        parse_liens(rows).where("well_formed"), "seen", "snapshot_date", "full_json"
    ).selectExpr(
        "dokumentnummer",
        "seen",
        f"nvl(array_distinct({creditors}), array()) AS ids",
        "cast(try_divide(nvl(amount_nok, 0), size(ids)) AS decimal(30, 11)) AS holding",
    )
    in_force = lookup_join(versions, first_debtor, "dokumentnummer", "inner")
    in_force = newest(
        in_force.withColumn("month_start", F.greatest("seen", "since")),
        "month_start",
        "seen",
    )
    earlier = "OVER (PARTITION BY dokumentnummer ORDER BY month_start)"
    replaced = alias_columns(
        old_ids=f"nvl(lag(ids) {earlier}, array())",
        old_holding=f"lag(holding) {earlier}",
    )
    return (
        in_force.select("*", *replaced)
        .withColumn("creditor_id", F.expr("explode(array_union(old_ids, ids))"))
        .selectExpr(
            "month_start",
            "creditor_id",
            "if(exists(old_ids, id -> id <=> creditor_id), old_holding, NULL) AS before",
            "if(exists(ids, id -> id <=> creditor_id), holding, NULL) AS now",
        )
    )


def book_rollforward(losore: DataFrame) -> DataFrame:
    """Each creditor's secured lending at every month's end, and the movements from its opening balance.

    A month's book is ``current_liens`` as of that month, with undated rows known from the start and
    each amount split equally among its creditors. Only changes are computed per document. Balances
    are their running totals per creditor, so no document is repeated for every month.
    """
    changes = (
        _holding_changes(losore)
        .groupBy("creditor_id", "month_start")
        .agg(
            *alias_columns(
                lien_change="count(now) - count(before)",
                net="sum(nvl(now, 0) - nvl(before, 0))",
            ),
            *alias_columns(
                **{name: f"double(sum({amount}))" for name, amount in MOVEMENTS.items()}
            ),
        )
    )
    so_far = "OVER (PARTITION BY creditor_id ORDER BY month_start)"
    until = F.coalesce(
        F.expr(f"lead(month_start) {so_far} - 1"),
        losore.agg(F.max("snapshot_date")).scalar(),
    )
    totals = alias_columns(
        n_liens=f"sum(lien_change) {so_far}", closing=f"sum(net) {so_far}"
    )
    balances = changes.select("*", *totals, until.alias("until"))
    months = balances.selectExpr(
        "*",
        "posexplode(sequence(month_start, until, INTERVAL 1 MONTH)) AS (age, month)",
    )
    return months.where("age = 0 OR n_liens > 0").selectExpr(
        "month AS month_start",
        "creditor_id",
        "n_liens",
        "if(age = 0, double(closing - net), double(closing)) AS opening_nok",
        *(f"if(age = 0, {name}, 0) AS {name}" for name in MOVEMENTS),
        "double(closing) AS closing_nok",
    )
