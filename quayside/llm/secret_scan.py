"""Secret scanning that uses corpus-wide ownership counts to distinguish live credentials from examples.

A key copied from documentation appears under many unrelated owners, whereas a leaked key is limited
to one or two, however many of their repositories contain it. Candidates are therefore counted by
distinct repositories and owners. Only their digests leave the scanning task, so no secret is shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import as_column, alias_columns
from quayside.llm.documents import select_id_and_text, settle, batched_text_udf
from quayside.operators.joins import lookup_join

BASE_KINDS = ("assign", "access", "hex")


class Rule(NamedTuple):
    """A regex detection rule.

    The reported span is the full match. The secret value is the ``value`` group if the pattern has
    one, otherwise the full match, and must be at least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    min_length: int = 1


RULES = [
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Token prefixes documented by vendors.
    Rule(
        "vendor",
        r"\b(?:gh[opsru]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|sk-|AIza|hf_|npm_)[\w-]{16,}",
    ),
    Rule("jwt", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url", r"://[\w.%+-]{1,64}:(?P<value>[^\s/@:]{6,128})@"),
    Rule("bearer", r"\b[Bb]earer (?P<value>[\w.+/=-]{16,})"),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[\w+/=\s]+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("random", r"[A-Za-z0-9+/]{32,}={0,2}"),
]
PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|password|xxxx|123456|abcdef"
)
CANDIDATES = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_sha256": pa.string(),
            "looks_live": pa.bool_(),
        }
    )
)


def is_likely_secret(value: str) -> bool:
    """Return whether a value has both letters and digits, high entropy, and no placeholder keyword."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_letters_and_digits
        and entropy >= min(3.0, 0.75 * math.log2(len(value)))
        and not PLACEHOLDER.search(value)
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Return all base-rule matches, plus other matches whose value is not fully covered by earlier rules."""
    candidates = [[] for _ in range(len(texts))]
    coverage_by_row = {}
    for kind, pattern, min_length in RULES:
        # Prefilter with Arrow's regex matcher, which is much faster but does not return match positions.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            text = texts[row].as_py()
            coverage = coverage_by_row.setdefault(row, bytearray(len(text)))
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastgroup or 0)
                if end - start >= min_length and (
                    kind in BASE_KINDS or 0 in coverage[start:end]
                ):
                    value, coverage[start:end] = text[start:end], b"\x01" * (
                        end - start
                    )
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    candidates[row].append(
                        (kind, *match.span(), digest, is_likely_secret(value))
                    )
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in candidates], CANDIDATES
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value. Each step is partially aggregated before its shuffle."""
    repositories = candidates.select("value_sha256", "owner", "repository").distinct()
    counts_by_owner = repositories.groupBy("value_sha256", "owner").agg(
        *alias_columns(n_repositories="count(*)")
    )
    return counts_by_owner.groupBy("value_sha256").agg(
        *alias_columns(n_repositories="sum(n_repositories)", n_owners="count(*)")
    )


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id`` and ``spans``, ordered by start and then rule order.

    Each span has ``kind``, ``start``, ``end``, ``base``, ``value_sha256``, ``n_repositories``, ``n_owners`` and
    ``verdict``. The verdict is ``example`` for a value with at least ``min_owners`` owners and ``min_repositories``
    repositories, and otherwise ``live`` or ``placeholder`` according to ``is_likely_secret``. Spans of the
    base kinds are always included. Other kinds are included only if they are live.

    Null owners count as a single owner, and an owner's null repositories as a single repository.
    Duplicate rows each get their own spans without inflating the counts, and null ids pass through.
    Null or empty texts have no spans. Very long texts are scanned in full.
    """
    ownership_cols = alias_columns(
        owner=as_column(owner).cast("string"),
        repository=as_column(repository).cast("string"),
    )
    scan_udf = batched_text_udf(
        _find_candidates,
        "array<struct<kind string, start bigint, end bigint, value_sha256 string, looks_live boolean>>",
    )
    scan_cols = alias_columns(
        candidates=scan_udf("text"), row=F.monotonically_increasing_id()
    )
    scanned = settle(
        select_id_and_text(docs, *ownership_cols).select(
            "doc_id", "owner", "repository", *scan_cols
        )
    )

    candidates = scanned.selectExpr(
        "row", "owner", "repository", "posexplode(candidates) AS (place, candidate)"
    )
    candidates = candidates.select("row", "owner", "repository", "place", "candidate.*")
    verdict = (
        F.when(
            (F.col("n_owners") >= min_owners)
            & (F.col("n_repositories") >= min_repositories),
            "example",
        )
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = lookup_join(
        candidates, _count_repositories_and_owners(candidates), "value_sha256"
    ).select("*", *alias_columns(base=F.col("kind").isin(*BASE_KINDS), verdict=verdict))
    span_expr = "struct(kind, start, end, base, value_sha256, n_repositories, n_owners, verdict) AS span"
    spans = (
        classified.filter("base OR verdict = 'live'")
        .groupBy("row")
        .agg(
            *alias_columns(
                spans=f"sort_array(collect_list(struct(place, {span_expr}))).span"
            )
        )
    )
    return scanned.join(spans, "row", "left").selectExpr(
        "doc_id", "nvl(spans, array()) AS spans"
    )
