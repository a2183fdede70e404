"""Aggregate expressions shared by several tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import Expression, as_column
from quayside.functions.measures import round_half_away_from_zero

BITS_PER_WORD = 64
WORDS_PER_YEAR = 6


def total(value: Expression) -> Column:
    """Sum doubles, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0.0))


def sum_where(condition: Expression, value: Expression) -> Column:
    """Sum ``value``, counting non-matching rows as 0. The result is null only if every row contributes null."""
    return F.sum(F.when(as_column(condition), as_column(value)).otherwise(0))


def any_flag(condition: Expression) -> Column:
    """Return 1 if any row meets the condition, else 0."""
    return F.max(F.when(as_column(condition), 1).otherwise(0))


def bitset_aggregates(index_expr: str, n_words: int) -> list[str]:
    """Build SQL aggregates that collect the integers in ``index_expr`` into a bitset of 64-bit words.

    The words can be merged with ``bit_or`` and counted with ``bit_count``. Negative, null and
    out-of-range values are ignored.
    """
    bit_mask = f"shiftleft(1L, ({index_expr}) & 63)"
    return [
        f"bit_or(if(shiftright({index_expr}, 6) = {word}, {bit_mask}, 0L))"
        for word in range(n_words)
    ]


def count_distinct_days(date_expr: str) -> Column:
    """Return the exact count of distinct dates in a group. The dates must fall within one calendar year.

    Uses a bitset to avoid the extra shuffle that ``count(DISTINCT ...)`` requires.
    """
    counts = (
        f"bit_count({word})"
        for word in bitset_aggregates(f"dayofyear({date_expr})", WORDS_PER_YEAR)
    )
    return F.expr(f"bigint({' + '.join(counts)})")


def concat_distinct(value: Expression, separator: str) -> Column:
    """Concatenate the distinct strings in code point order, or return null if there are none."""
    values = F.sort_array(F.collect_set(as_column(value)))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def rounded_mean(value: Expression, digits: int = 0) -> Column:
    """Return the rounded mean of the non-null values."""
    return round_half_away_from_zero(F.avg(as_column(value)), digits)


def rounded_mean_of_tenths(value: Expression) -> Column:
    """Average values that have one decimal place and round the result to one decimal place.

    Such a mean is often an exact rounding tie. Summing whole tenths avoids floating-point error,
    so the result does not depend on row order.
    """
    return rounded_mean(F.rint(as_column(value) * 10.0)) / 10.0
