"""Test PII detection and secret scanning. All addresses, numbers and credentials here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import pii_candidates, secret_scan
from quayside.llm.boosting import BoostedTrees, calibrate, find_precision_threshold
from quayside.llm.pii import find_personal_data, redact_personal_data, train_detector
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.secret_scan import scan_secrets
from quayside.llm.spans import span_report
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_edge_case_rows,
    sha256,
)


def is_card(match):
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    checksum = sum(
        digit * 2 - 9 * (digit > 4) if index % 2 else digit
        for index, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_reference_spans(rules, text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [(kind, *match.span()) for kind, match in matches if rules[kind][1](match)]
    return sorted(spans, key=lambda span: span[1])


def build_reference_report(rules, rows):
    report = Counter()
    for doc_id, text in rows:
        spans = find_reference_spans(rules, text)
        counts = Counter(span[0] for span in spans)
        report[
            doc_id,
            *(counts[kind] for kind in rules),
            sha256(",".join("%s:%d:%d" % span for span in spans)),
        ] += 1
    return report


def generate_random_rows(fragments):
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + generate_edge_case_rows(rng)


PII_FRAGMENTS = [
    *"a_@.. -+(🐟٣",
    *(
        "b@c.d",
        "1.",
        "25.",
        "0255.",
        "256.",
        "7",
        "0000",
        "4111 1111 1111 1111",
        "+47 5551234",
    ),
]


@pytest.fixture(scope="module")
def detector():
    return train_detector()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=30).map("".join))
def test_base_rules_match_reference_regexes(text):
    assert sorted(pii_candidates.find_base_spans(text)) == sorted(
        find_reference_spans(PII_RULES, text)
    )


def test_boosted_trees_learn_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    probabilities = np.where((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5), 0.8, 0.1)
    labels = rng.random(8000) < probabilities
    trees = BoostedTrees(features[:4000], labels[:4000], n_trees=20, depth=3)
    margins = trees.margins(features[4000:])
    assert (
        np.abs(
            np.interp(margins, *calibrate(margins, labels[4000:]))
            - probabilities[4000:]
        ).mean()
        < 0.06
    )
    assert (
        find_precision_threshold(
            0.9, np.array([0.6, 0.7, 0.8, 0.9]), np.array([True, False, True, True])
        )
        == 0.8
    )


def test_holdout_precision_and_recall(detector):
    examples = list(generate_synthetic_examples(1000, seed=1))
    pairs = list(
        zip(
            (expected for _, expected in examples),
            detector.find([text for text, _ in examples]),
        )
    )
    assert (
        np.mean(
            [
                span in expected
                for expected, detections in pairs
                for span, is_base, _ in detections
                if not is_base
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                span in [detection[0] for detection in detections]
                for expected, detections in pairs
                for span in expected
            ]
        )
        >= 0.95
    )


def test_card_detection_requires_luhn_checksum_or_context(detector):
    rng = random.Random(2)
    numbers = [f"{rng.choice('1789')}{rng.randrange(10**15):015}" for _ in range(100)]
    invalid_numbers = [
        number for number in numbers if not pii_candidates.passes_luhn(number)
    ]
    assert not any(
        detector.find([f"filed under {number} last week" for number in invalid_numbers])
    )
    assert all(
        detector.find(
            [
                "paid by card 4111111111111112 last week",
                "filed 77 4111111111111111 last week",
            ]
        )
    )


def test_redacts_pii_based_on_format_and_context(spark, detector):
    cases = {
        "Write to kari [at] example [dot] org or ola@example.org.": "Write to [EMAIL] or [EMAIL].",
        "Please call 202-555-0143 today": "Please call [PHONE] today",
        "🐟 paid with 4111 1111 1111 1112 from 2001:db8::8a2e:73 today": "🐟 paid with [CARD] from [IP] today",
        "Reach +1 (202) 555-0143 192.168.120.200 now": "Reach [PHONE] [IP] now",
        "The server at 192.0.2.44 is down": "The server at [IP] is down",
        "Account DE89 3704 0044 0532 0130 00 is closed": "Account [IBAN] is closed",
    }
    non_pii_texts = [
        "Your order 202-555-0143 has shipped",
        "Landed at noon on 2024-03-17 with 1 250 000 kg",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, list(enumerate([*cases, *non_pii_texts])))
    redacted_df = redact_personal_data(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_detector_trains_on_labelled_rows(spark):
    rows = [
        (text, [span for span in spans if span.kind == "ssn"])
        for text, spans in generate_synthetic_examples(1500)
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    detections = train_detector(
        spark.createDataFrame([*rows, (None, None)], schema)
    ).find(["id 900-12-3456, or a[at]b.org"])
    assert [span for span, _, _ in detections[0]] == [("ssn", 3, 14)]


def test_pii_report_includes_all_base_spans(spark, detector):
    rows = generate_random_rows(PII_FRAGMENTS)
    report_df = span_report(
        find_personal_data(make_documents_df(spark, rows), detector),
        pii_candidates.BASE_KINDS,
    )
    assert collect_multiset(report_df.drop("spans"), "*") == build_reference_report(
        PII_RULES, rows
    )


def test_secret_report_includes_all_base_spans(spark):
    fragments = [
        *" \"'=:\n🐟",
        "toKEN",
        "toKen=",
        "api_key = ",
        "secret:",
        "AKIA",
        "B7" * 8,
        "0a1b2c3d4e5f",
        "abc",
    ]
    rows = generate_random_rows(fragments)
    report_df = span_report(
        scan_secrets(make_documents_df(spark, rows), "doc_id % 3", "doc_id"),
        secret_scan.BASE_KINDS,
    )
    assert collect_multiset(report_df.drop("spans"), "*") == build_reference_report(
        SECRET_RULES, rows
    )


def test_owner_count_distinguishes_example_keys_from_live_keys(spark):
    # Synthetic test keys; none of them was ever issued.
    example_token = "ghp_" + "q8Zr2LmW0xT5vB9nK3"
    leaked_token = "ghp_" + "Hs7Yd1PcE6uJ4gA0wN"
    example_access_key = "AKIA" + "Q7W2E9R4T6Y1U8I3"
    rows = [(n, f"{example_token} {example_access_key}") for n in range(6)] + [
        (n, leaked_token) for n in (10, 10, 11, 12, 13, 14, None)
    ]
    docs_df = make_documents_df(spark, [*rows, (20, "password = changeme")])
    spans_df = scan_secrets(
        docs_df, F.expr("if(doc_id < 10, doc_id, NULL)"), "doc_id"
    ).selectExpr("inline(spans)")
    assert collect_multiset(
        spans_df, "kind", "verdict", "n_repositories", "n_owners"
    ) == Counter(
        {
            ("access", "example", 6, 6): 6,
            ("vendor", "live", 6, 1): 7,
            ("assign", "placeholder", 1, 1): 1,
        }
    )


def test_detects_spans_at_end_of_long_repetitive_text(spark, detector):
    filler = (
        " ".join(pattern * 200_000 for pattern in ("z", "9x", "z@"))
        + " "
        + "9" * 100_000
        + ".1.1.1x "
    )
    docs_df = make_documents_df(spark, [(1, filler + "a@b.org token=q8Zr2L")])
    assert find_personal_data(docs_df, detector).first().spans[-1][:3] == (
        "email",
        len(filler),
        len(filler) + 7,
    )
    assert scan_secrets(docs_df, "owner", "doc_id").first().spans[-1][:3] == (
        "assign",
        len(filler) + 8,
        len(filler) + 20,
    )


def test_empty_input(spark, detector):
    assert find_personal_data(make_documents_df(spark, []), detector).collect() == []
    assert scan_secrets(make_documents_df(spark, []), "owner", "doc_id").collect() == []
