"""Test suffix-array and fixed-block deduplication against brute-force implementations."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from quayside.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import (
    remove_duplicate_byte_spans,
    remove_duplicate_word_spans,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    sha256,
    generate_overlapping_rows,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=60),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, max_lcp):
    text = bytes(pattern) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        min(max_lcp, len(commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, max_lcp).tolist() == [0, *expected_lcp]


def test_merged_runs_are_in_byte_order():
    strings = np.array(
        [b"a\x00b", b"\xc3\xa5a", b"a\x00a", b"b\x00\x00", b"\x00\x00\x00", b"a\x00b"]
    )
    merged = merge_runs(strings, [np.array([0, 1]), np.array([2, 3]), np.array([4, 5])])
    assert strings[merged].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize(
    "width, sizes",
    [
        (100, {}),
        (100, {"shard_bytes": 900, "bundle_bytes": 2000}),
        (7, {"shard_bytes": 3000, "bundle_bytes": 5000}),
    ],
)
def test_byte_deduplication_matches_brute_force(spark, width, sizes):
    rows = generate_overlapping_rows(width)
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, rows), width, **sizes
    )
    assert collect_multiset(deduplicated_df, "*") == remove_duplicate_byte_spans(
        rows, width
    )


@pytest.mark.parametrize(
    "width, sizes",
    [(13, {}), (13, {"bundle_bytes": 1500}), (4, {"bundle_bytes": 5000})],
)
def test_passage_deduplication_matches_brute_force(spark, width, sizes):
    rows = generate_overlapping_rows(width)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, **sizes
    )
    assert collect_multiset(deduplicated_df, "*") == remove_duplicate_word_spans(
        rows, width
    )


def test_removes_duplicate_passages_at_any_offset_unless_below_min_length(spark):
    rng, rows = random.Random(1), []
    for offset in range(7):
        passage = generate_text(rng, 13)
        rows += [
            (offset, f"{generate_text(rng, offset)} {passage}"),
            (10 + offset, passage),
            (20 + offset, passage + "!"),
        ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_multiset(
        deduplicated_df.filter("n_removed > 0"), "doc_id", "n_removed"
    ) == Counter((10 + n, 13) for n in range(7))


def test_removes_duplicates_at_end_of_long_texts(spark):
    rng = random.Random(2)
    suffix = generate_text(rng, 40)
    rows = [
        (1, f"{generate_text(rng, 30_000)} {suffix}"),
        (2, f"{'ab ' * 40_000}{suffix}"),
        (3, "ab " * 50),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_multiset(
        remove_repeated_bytes(docs_df, bundle_bytes=50_000), "*"
    ) == remove_duplicate_byte_spans(rows, 100)
    assert collect_multiset(
        remove_repeated_passages(docs_df, bundle_bytes=50_000), "*"
    ) == remove_duplicate_word_spans(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_and_null_input(spark, rows):
    assert collect_multiset(
        remove_repeated_bytes(make_documents_df(spark, rows)), "*"
    ) == remove_duplicate_byte_spans(rows, 100)
    assert collect_multiset(
        remove_repeated_passages(make_documents_df(spark, rows)), "*"
    ) == remove_duplicate_word_spans(rows, 13)


def test_reports_match_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    assert collect_multiset(queries.repeated_bytes(spark, sample_dir), "*") == Counter(
        (*row, len(spans), sha256(deduplicated_text))
        for *row, spans, deduplicated_text in remove_duplicate_byte_spans(
            sample_rows, 100
        )
    )
    assert collect_multiset(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == Counter(
        (*row, sha256(deduplicated_text))
        for *row, _, deduplicated_text in remove_duplicate_word_spans(sample_rows, 13)
    )
