"""Expressions that normalize identifiers and other strings for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import Expression, as_column

ORGNR_WIDTH = 9


def orgnr_from_number(number: Expression) -> Column:
    """Format a numeric company number as a nine-character string, zero-padded or truncated as needed."""
    return F.lpad(
        F.rint(as_column(number)).try_cast("decimal(38, 0)").cast("string"),
        ORGNR_WIDTH,
        "0",
    )


def parse_four_digit_year(text: Expression) -> Column:
    """Parse a four-digit year, allowing surrounding spaces. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[0-9]{4} *\z"), text.try_cast("int"))


def contains_ignore_case(text: Expression, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case. Return null if ``text`` is null."""
    escaped = substring.replace("\\E", "\\E\\\\E\\Q")
    return as_column(text).rlike(f"(?iu)\\Q{escaped}\\E")


def trimmed_upper(text: Expression) -> Column:
    """Trim spaces and convert to uppercase, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(as_column(text))), F.lit(""))


def clean_call_sign(call_sign: Expression) -> Column:
    """Keep only a call sign's ASCII letters and digits, in uppercase. Return null if there are none."""
    alphanumeric = F.regexp_replace(as_column(call_sign), "[^A-Za-z0-9]", "")
    return F.nullif(
        F.translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase),
        F.lit(""),
    )


def format_utc_timestamp(timestamp: Expression) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601 with second precision, regardless of the session time zone."""
    truncated = F.substring(
        as_column(timestamp).cast("string"), 1, len("2000-01-01 00:00:00")
    )
    return F.concat(F.translate(truncated, " ", "T"), F.lit("Z"))
