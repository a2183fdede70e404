"""Expressions for rounding, unit conversion and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import Expression, as_column


def round_half_away_from_zero(value: Expression, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimal places, with ties away from zero.

    Rounding uses the binary value, so 1.005, which is stored just below the midpoint, rounds to 1.0.
    Spark's built-in ``round`` uses the decimal representation and would return 1.01.
    """
    if digits == 0:
        return F.round(as_column(value))
    scale = float(10**digits)
    return F.round(as_column(value) * scale) / scale


def to_thousands(value: Expression) -> Column:
    """Convert kilograms to tonnes, or kroner to thousands of kroner."""
    return as_column(value) / 1000.0


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def percent_change(current: Expression, prior: Expression) -> Column:
    """Return the percentage change from ``prior``, or null if ``prior`` is not positive."""
    return safe_divide((as_column(current) - as_column(prior)) * 100.0, prior)


def vessel_age_in_year(year: int, build_year: Expression) -> Column:
    """Return a vessel's age in ``year``. Rebuilds do not reset the age."""
    return F.lit(year) - as_column(build_year)
