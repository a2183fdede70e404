"""Fuzzy join on edit distance that avoids a cross join.

Each string is expanded into signatures (blocking keys) such that two strings within the threshold
always share one. Edit distance is computed only for the candidate pairs that match on a signature.

* Short strings use deletion variants: two strings within distance d become equal after at most d
  deletions from each. The number of variants grows as length to the power d.
* Long strings are split into d + 1 segments: d edits leave at least one intact, and it appears in
  the other string shifted by at most d positions. Long segments are selective and few in number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join

MAX_SHORT_TEXT_LENGTH = 32


def _deletion_signatures(df: DataFrame, text_col: str, max_distance: int) -> DataFrame:
    variants = df.selectExpr(text_col, f"{text_col} AS variant", "1 AS cut")
    for _ in range(max_distance):
        # Delete from left to right. A position past the end leaves the string unchanged.
        deletions = variants.selectExpr(
            text_col, "variant", "explode(sequence(cut, length(variant) + 1)) AS cut"
        )
        variants = deletions.selectExpr(
            text_col,
            "left(variant, cut - 1) || substr(variant, cut + 1) AS variant",
            "cut",
        )
    return variants.selectExpr(text_col, "xxhash64(variant) AS signature")


def _segment_signatures(
    df: DataFrame, text_col: str, max_distance: int, slack: int
) -> DataFrame:
    """Generate segment signatures, allowing a match's length and offsets to differ by up to ``slack``."""
    n_segments = max_distance + 1
    start = f"int(segment * width div {n_segments})"
    end = f"int((segment + 1) * width div {n_segments})"
    segment_expr = f"substr({text_col}, {start} + shift + 1, {end} - {start})"
    return (
        df.selectExpr(
            text_col,
            f"explode(sequence(length({text_col}) - {slack}, length({text_col}) + {slack})) AS width",
        )
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS segment")
        .selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS shift")
        .selectExpr(text_col, f"xxhash64(width, segment, {segment_expr}) AS signature")
    )


def edit_distance_join(
    queries: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return all query-candidate pairs within ``max_distance`` edits, with their ``distance``.

    Each input must have a single string column, and the column names must differ. The result may
    contain duplicate pairs.
    """
    (query_col,), (candidate_col,) = queries.columns, candidates.columns
    short_queries = queries.filter(f"length({query_col}) <= {MAX_SHORT_TEXT_LENGTH}")
    long_queries = queries.filter(f"length({query_col}) > {MAX_SHORT_TEXT_LENGTH}")
    short_candidates = candidates.filter(
        f"length({candidate_col}) <= {MAX_SHORT_TEXT_LENGTH + max_distance}"
    )
    long_candidates = candidates.filter(
        f"length({candidate_col}) > {MAX_SHORT_TEXT_LENGTH - max_distance}"
    )
    query_signatures = _deletion_signatures(
        short_queries, query_col, max_distance
    ).union(_segment_signatures(long_queries, query_col, max_distance, slack=0))
    candidate_signatures = _deletion_signatures(
        short_candidates, candidate_col, max_distance
    ).union(
        _segment_signatures(
            long_candidates, candidate_col, max_distance, slack=max_distance
        )
    )
    # Force a sort-merge join: Spark estimates one signature per input row and could wrongly broadcast them.
    return (
        lookup_join(
            candidate_signatures, query_signatures.hint("merge"), "signature", "inner"
        )
        .select(
            query_col,
            candidate_col,
            F.levenshtein(query_col, candidate_col, max_distance).alias("distance"),
        )
        .filter("distance >= 0")
    )
