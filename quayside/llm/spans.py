"""Redaction and reporting of detected text spans. Offsets are in code points and end-exclusive."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """A range of text labelled with a ``kind``."""

    kind: str
    start: int
    end: int


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def span_report(
    scan_results: DataFrame, base_kinds: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Flatten ``spans`` into ``base`` span counts per kind, a digest of the base spans, and a string of all spans."""

    def serialize(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans = "filter(spans, span -> span.base)"
    counts = [
        f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in base_kinds
    ]
    digest = f"sha2({serialize(base_spans)}, 256) AS base_sha256"
    return scan_results.select(
        "doc_id",
        *map(F.expr, [*counts, digest, f"{serialize('spans')} AS spans", *extra_exprs]),
    )
