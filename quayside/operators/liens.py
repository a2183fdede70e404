"""Parse and validate lien documents, and extract their roles, creditors and secured amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import FocalBank
from quayside.functions.aggregates import any_flag, concat_distinct, sum_where
from quayside.functions.columns import alias_columns
from quayside.functions.liens import (
    CREDITOR_GROUP,
    extract_lien_document,
    is_focal,
    is_other_lender,
    parse_with_marker,
    segment_label,
    parse_whole_kroner,
)
from quayside.operators.joins import lookup_join
from quayside.operators.rows import first_per_key
from quayside.staging import stage

LIEN_ROW_KEY = ["orgnr", "dokumentnummer", "snapshot_date"]


def parse_liens(losore: DataFrame) -> DataFrame:
    """Parse each lien's JSON document, adding ``well_formed``, ``amount_text``, ``amount_nok`` and ``roles``.

    If a claim lists several amounts, the first is the secured amount. For duplicate JSON keys, the last
    value is used. Spark only accepts duplicate keys with a session config, which this function enables.
    """
    losore.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Wrap each step in a generator (explode) so it is evaluated once. As a plain column, it would be
    # re-evaluated in every filter that Spark pushes down to the scan.
    parsed = losore.select(
        "*", F.explode(F.array(parse_with_marker("full_json"))).alias("parsed")
    )
    parsed = parsed.select(
        "*", F.explode(F.array(extract_lien_document("parsed"))).alias("document")
    )
    amount = "get(document.krav.belop, 0).belop"
    return parsed.select(
        *losore.columns,
        *alias_columns(
            well_formed="document IS NOT NULL",
            amount_text=amount,
            amount_nok=parse_whole_kroner(amount),
            roles="document.roller",
        ),
    )


def count_parse_failures(liens: DataFrame) -> DataFrame:
    """Return one row counting malformed documents and unparseable or missing amounts in ``parse_liens`` output."""
    return liens.agg(
        *alias_columns(
            malformed_documents="count_if(NOT well_formed)",
            unreadable_amounts="count_if(amount_text IS NOT NULL AND amount_nok IS NULL)",
            absent_amounts="count_if(well_formed AND amount_text IS NULL)",
        )
    )


def _is_creditor(role: Column) -> Column:
    return role["rollegruppetype"] == CREDITOR_GROUP


def _get_holder_id_and_name(role: Column) -> tuple[Column, Column]:
    holder = role["rolleinnehaver"]
    return holder["organisasjonsnummer"], holder["navn"]


def lien_roles(liens: DataFrame) -> DataFrame:
    """Explode parsed liens into one row per role, with a 1-based ``role_no`` and the document's amount."""
    return liens.selectExpr(
        *LIEN_ROW_KEY, "amount_nok", "posexplode(roles) AS (place, role)"
    ).selectExpr(
        *LIEN_ROW_KEY,
        "place + 1 AS role_no",
        "role.rollegruppetype AS role_group",
        "role.rolleinnehaver.organisasjonsnummer AS holder_id",
        "role.rolleinnehaver.navn AS holder_name",
        "amount_nok",
    )


def creditor_roles(liens: DataFrame, bank: FocalBank) -> DataFrame:
    """Filter ``lien_roles`` to creditors and add the ``is_focal`` and ``is_other`` flags.

    Both flags are false if a creditor's ID or name is missing and the remaining field does not
    identify it as the focal bank.
    """
    return (
        lien_roles(liens)
        .filter(f"role_group = '{CREDITOR_GROUP}'")
        .withColumns(
            {
                "is_focal": is_focal("holder_id", "holder_name", bank),
                "is_other": is_other_lender("holder_id", "holder_name", bank),
            }
        )
    )


def summarise_creditors(roles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``creditor_roles`` by ``keys`` into the metrics used by ``bank_segments``."""
    return roles.groupBy(*keys).agg(
        *alias_columns(
            is_dnb=any_flag("is_focal"),
            is_other_bank=any_flag("is_other"),
            dnb_belop=sum_where("is_focal", "amount_nok"),
            other_belop=sum_where("is_other", "amount_nok"),
            n_liens="count(DISTINCT dokumentnummer)",
            other_bank_names=concat_distinct("if(is_other, holder_name, NULL)", "; "),
        )
    )


def bank_segments(liens: DataFrame, bank: FocalBank) -> DataFrame:
    """Flag and sum the liens held by the focal bank and by other lenders for each company with a creditor.

    Amounts are counted once per creditor role and document snapshot, so the sums overstate
    the debt. Use ``current_liens`` to avoid double counting.
    """
    return summarise_creditors(
        creditor_roles(liens.filter("orgnr IS NOT NULL"), bank), ["orgnr"]
    )


def with_segment_label(segments: DataFrame, bank: FocalBank) -> DataFrame:
    """Add a ``bank_segment`` label derived from the ``is_dnb`` and ``is_other_bank`` flags."""
    return segments.withColumn(
        "bank_segment", segment_label("is_dnb", "is_other_bank", bank)
    )


def validate_liens(losore: DataFrame, bank: FocalBank) -> DataFrame:
    """Add a ``reason`` column with each lien row's first failed validation check, or null if the row is valid."""
    creditors = F.filter("roles", _is_creditor)

    def is_unclassified(role: Column) -> Column:
        holder_id, holder_name = _get_holder_id_and_name(role)
        return ~is_focal(holder_id, holder_name, bank) & ~is_other_lender(
            holder_id, holder_name, bank
        )

    reason = (
        F.when(F.isnull("orgnr"), "no_orgnr")
        .when(F.isnull("dokumentnummer"), "no_document")
        .when(~F.col("well_formed"), "bad_json")
        .when(F.isnull("roles") | (F.array_size(creditors) == 0), "no_creditor")
        .when(F.isnull("amount_nok"), "no_amount")
        .when(F.exists(creditors, is_unclassified), "unclassified_creditor")
    )
    return parse_liens(losore).select(*losore.columns, reason.alias("reason"))


def current_liens(losore: DataFrame, bank: FocalBank) -> DataFrame:
    """Return one row per document, debtor and creditor, with the amount allocated equally as ``share_nok``.

    The amount and creditors come from the document's latest well-formed snapshot. Its ``n_debtors`` debtors
    are all the companies it was ever filed under. Creditors with a null ID are treated as a single creditor.
    """
    documents = losore.filter("dokumentnummer IS NOT NULL")
    valid_snapshots = parse_liens(documents.drop("orgnr")).filter("well_formed")
    latest_snapshots = first_per_key(
        valid_snapshots,
        ["dokumentnummer"],
        [F.desc("snapshot_date"), F.desc("full_json")],
    )
    creditors = F.filter("roles", _is_creditor)
    claims = latest_snapshots.select(
        "dokumentnummer",
        "amount_nok",
        *alias_columns(
            creditor_ids=F.array_distinct(_get_holder_id_and_name(creditors)[0]),
            focal_ids=_get_holder_id_and_name(
                F.filter(
                    creditors,
                    lambda role: is_focal(*_get_holder_id_and_name(role), bank),
                )
            )[0],
        ),
    )
    debtors = (
        documents.filter("orgnr IS NOT NULL")
        .select("dokumentnummer", "orgnr")
        .distinct()
    )
    claims_with_counts = claims.join(
        debtors.groupBy("dokumentnummer").agg(*alias_columns(n_debtors="count(*)")),
        "dokumentnummer",
    )
    per_creditor = claims_with_counts.selectExpr(
        "*", "explode(creditor_ids) AS creditor_id"
    ).selectExpr(
        "dokumentnummer",
        "creditor_id",
        "exists(focal_ids, id -> id <=> creditor_id) AS is_focal",
        "amount_nok",
        "amount_nok / (n_debtors * size(creditor_ids)) AS share_nok",
        "n_debtors",
    )
    return lookup_join(debtors, per_creditor, "dokumentnummer", "inner")


def lender_switches(liens: DataFrame) -> DataFrame:
    """Detect creditors added to (``won``) or removed from (``lost``) a document between consecutive snapshots.

    Both windows run over a single document's snapshot dates, so each partition has at most one row per day.
    """
    creditor_snapshots = stage(
        lien_roles(
            liens.filter("dokumentnummer IS NOT NULL AND snapshot_date IS NOT NULL")
        )
        .filter(f"role_group = '{CREDITOR_GROUP}' AND holder_id IS NOT NULL")
        .selectExpr(
            "dokumentnummer", "snapshot_date AS seen", "holder_id AS creditor_id"
        )
        .distinct()
    )
    document_window = "OVER (PARTITION BY dokumentnummer ORDER BY seen)"
    creditor_window = "OVER (PARTITION BY dokumentnummer, creditor_id ORDER BY seen)"
    document_dates = (
        creditor_snapshots.select("dokumentnummer", "seen")
        .distinct()
        .selectExpr(
            "*",
            f"lag(seen) {document_window} AS before",
            f"lead(seen) {document_window} AS after",
        )
    )
    creditor_dates = creditor_snapshots.selectExpr(
        "*",
        f"lag(seen) {creditor_window} AS held_before",
        f"lead(seen) {creditor_window} AS held_after",
    )
    transitions = lookup_join(
        creditor_dates, document_dates, ["dokumentnummer", "seen"]
    ).selectExpr(
        "dokumentnummer",
        "creditor_id",
        """stack(2,
            'won', seen, before, before IS DISTINCT FROM held_before,
            'lost', after, seen, after IS DISTINCT FROM held_after
        ) AS (direction, snapshot_date, previous_date, moved)""",
    )
    return transitions.filter("moved").select(
        "dokumentnummer", "snapshot_date", "creditor_id", "previous_date", "direction"
    )
