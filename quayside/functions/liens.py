"""Expressions for parsing lien documents and classifying creditors as the focal bank or other lenders."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.config import FocalBank
from quayside.functions.columns import Expression, as_column
from quayside.functions.text import contains_ignore_case

# The register's role group code for lien holders.
CREDITOR_GROUP = "rollegruppe.rett"

# Schema of the lien document fields in use. Leaf fields are strings, so they also accept numbers.
DOCUMENT_TYPE = """struct<
    krav: struct<belop: array<struct<belop: string>>>,
    roller: array<struct<
        rollegruppetype: string,
        rolleinnehaver: struct<navn: string, organisasjonsnummer: string>>>>"""

# Random sentinel that no document can contain, accidentally or deliberately.
END_MARKER = uuid.uuid4().hex


def parse_with_marker(json_text: Expression) -> Column:
    """Wrap the text and ``END_MARKER`` in a JSON array and parse it as a variant. Return null on failure.

    Spark's parser stops after the first value and would accept trailing content. The marker is
    the array's second element only if the text is exactly one well-formed value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), as_column(json_text), F.lit(f',"{END_MARKER}"]'))
    )


def extract_lien_document(variant_col: str) -> Column:
    """Extract the lien document from ``parse_with_marker`` output; null unless the text was a single JSON object.

    A field that does not match the schema becomes null without affecting the other fields.
    """
    is_single_value = F.try_variant_get(variant_col, "$[1]", "string") == END_MARKER
    return F.when(
        is_single_value, F.try_variant_get(variant_col, "$[0]", DOCUMENT_TYPE)
    )


def parse_whole_kroner(amount: Expression) -> Column:
    """Parse a numeric string as whole kroner, rounding half away from zero. Return null for invalid input."""
    return as_column(amount).try_cast("decimal(38, 0)").try_cast("bigint")


def is_focal(holder_id: Expression, holder_name: Expression, bank: FocalBank) -> Column:
    """Check whether a creditor matches the focal bank by company number or name. Never returns null."""
    is_match = as_column(holder_id).isin(*bank.ids) | contains_ignore_case(
        holder_name, bank.name_pattern
    )
    return F.coalesce(is_match, F.lit(False))


def is_other_lender(
    holder_id: Expression, holder_name: Expression, bank: FocalBank
) -> Column:
    """Check whether a creditor has both a company number and a name, and neither matches the focal bank."""
    is_identified = (
        as_column(holder_id).isNotNull() & as_column(holder_name).isNotNull()
    )
    return is_identified & ~is_focal(holder_id, holder_name, bank)


def segment_label(
    has_focal: Expression, has_other: Expression, bank: FocalBank
) -> Column:
    """Map a company's two 0/1 flags to its bank segment label, or null if either flag is null."""
    # Labels for (has_focal, has_other) = (0, 0), (0, 1), (1, 0) and (1, 1).
    labels = [
        "No bank lien",
        "Other bank",
        f"{bank.label} only",
        f"{bank.label} + other",
    ]
    return F.get(F.lit(labels), as_column(has_focal) * 2 + as_column(has_other))
