"""PII detection and redaction using gradient-boosted trees over candidate spans.

Base rules match unambiguous formats. High-recall patterns generate further candidates: obfuscated
addresses, national phone formats, mistyped cards, account and identity numbers. The model scores each
candidate on its format and context, and a calibrated threshold per PII kind decides which are accepted.
"""

from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.boosting import BoostedTrees, calibrate, find_precision_threshold
from quayside.llm.documents import select_id_and_text, batched_text_udf, sanitize_text
from quayside.llm.pii_candidates import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
    features,
)
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.spans import Span, redact_spans

CANDIDATES_PER_CALL = 10_000
FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)

Example = tuple[str, Sequence[Span]]


def _labelled_candidates(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate features, labels and kinds. Positives must exactly match a true span's kind and offsets."""
    rows = [
        (features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not rows:
        raise ValueError(
            "too few of the examples hold anything that looks like personal data"
        )
    return tuple(map(np.array, zip(*rows)))


class Detector:
    """PII detector trained on 75% of the examples, with the rest held out for calibration and threshold selection."""

    def __init__(self, examples: Sequence[Example], precision: float) -> None:
        self._trees = BoostedTrees(
            *_labelled_candidates(examples[len(examples) // 4 :])[:2]
        )
        holdout_features, labels, kinds = _labelled_candidates(
            examples[: len(examples) // 4]
        )
        self._curve = calibrate(self._trees.margins(holdout_features), labels)
        scores = self._scores(holdout_features)
        self.thresholds = {
            kind: find_precision_threshold(
                precision, scores[kinds == kind], labels[kinds == kind]
            )
            for kind in KINDS
        }

    def find(self, texts: Sequence[str]) -> list[list[tuple[Span, bool, float]]]:
        """Return ``(span, is_base, score)`` findings for each text, sorted by start offset and then kind."""
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, CANDIDATES_PER_CALL)):
            scores = self._scores(
                np.array([features(texts[row], span) for row, span in batch])
            )
            for (row, span), score in zip(batch, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append((span, score))
        return [
            _select_spans(text, scored_spans)
            for text, scored_spans in zip(texts, accepted)
        ]

    def _scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.interp(self._trees.margins(feature_matrix), *self._curve)


def _select_spans(
    text: str, accepted: list[tuple[Span, float]]
) -> list[tuple[Span, bool, float]]:
    """Keep all base spans, then add accepted spans, longest first, unless they are already fully covered."""
    selected, covered = [], bytearray(len(text))
    longest_first = sorted(
        accepted, key=lambda scored: (scored[0].start - scored[0].end, -scored[1])
    )
    for span, score in [
        *((span, None) for span in find_base_spans(text)),
        *longest_first,
    ]:
        if score is None or 0 in covered[span.start : span.end]:
            selected.append((span, score is None, 1.0 if score is None else score))
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    return sorted(
        selected,
        key=lambda finding: (
            finding[0].start,
            KINDS.index(finding[0].kind),
            finding[0].end,
        ),
    )


def train_detector(
    labelled_docs: DataFrame | None = None,
    max_examples: int = 4000,
    precision: float = 0.95,
) -> Detector:
    """Train a detector whose accepted candidates reach the target ``precision`` on held-out data.

    Uses at most ``max_examples`` texts, either synthetic or sampled by hash from ``labelled_docs``, which
    must have short texts in ``text`` and their PII annotations (``kind``, ``start``, ``end``) in ``spans``.
    """
    if labelled_docs is None:
        return Detector(list(generate_synthetic_examples(max_examples)), precision)
    sampled = (
        labelled_docs.select(sanitize_text().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sampled.collect()
    ]
    return Detector(examples, precision)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Base spans are always included, with score 1, and may overlap other spans. Each row is scanned
    independently and in full, in linear time, so null and duplicate ids pass through. Null or empty
    texts have no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        batch_findings = detector.find(texts.to_pylist())
        return pa.array(
            [
                [(*span, is_base, score) for span, is_base, score in findings]
                for findings in batch_findings
            ],
            FINDINGS,
        )

    spans_udf = batched_text_udf(
        find_spans,
        "array<struct<kind string, start bigint, end bigint, base boolean, score double>>",
    )
    return select_id_and_text(docs).select("doc_id", spans_udf("text").alias("spans"))


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving nulls and all other columns."""

    def redact(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        return pa.array(
            [
                redact_spans(text, (finding[0] for finding in findings))
                for text, findings in zip(text_list, detector.find(text_list))
            ]
        )

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), batched_text_udf(redact, "string")("text")),
    )
