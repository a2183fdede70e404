import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import arrays, crf, queries
from quayside.llm.crf import LinearChainCRF, Sequences, forward_backward
from quayside.llm.language_id import (
    drop_unidentified,
    identify_languages,
    label_words,
    train_language_model,
)
from tests.llm.corpora import collect_multiset, make_documents_df


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return queries.read_table(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter(f"NOT ({queries.HOLDOUT_FILTER})"))


@pytest.fixture(scope="module")
def unseen_words(corpus) -> dict[str, list[str]]:
    words_by_lang = {}
    for row in corpus.filter(queries.HOLDOUT_FILTER).orderBy("doc_id").collect():
        words_by_lang.setdefault(row.lang, []).extend(
            filter(str.isalpha, row.text.split())
        )
    return words_by_lang


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    emissions = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = [
            emissions[np.arange(start, end), path].prod()
            * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[np.arange(start, end), path] += weight / sum(weights)
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / sum(weights))
    actual = forward_backward(emissions, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize(
    "stickiness, evidence", [(0, 1), (2, 0.001), (3, 0.1), (2, 30)]
)
def test_chunked_inference_matches_full_sequence_inference(
    monkeypatch, stickiness, evidence
):
    rng = np.random.default_rng(1)
    crf_model = LinearChainCRF(3)
    crf_model.weights[:, :50] = evidence * rng.normal(size=(3, 50))
    crf_model.transitions = stickiness * (np.eye(3) + rng.random((3, 3)) / 10)
    segment_len = crf.MARGINS_PER_SEGMENT * crf.compute_mixing_distance(
        crf_model.transitions
    )
    offsets = arrays.lengths_to_offsets(
        np.array([0, 1, segment_len, segment_len + 1, 0, 20 * segment_len + 7, 5, 0])
    )
    batch = Sequences(
        rng.integers(50, size=offsets[-1]), offsets, np.arange(50), np.arange(50)
    )
    expected = crf_model.infer(batch)[0]
    pass_sizes = []

    def spy_forward_backward(emissions, *args):
        pass_sizes.append(emissions.size)
        return forward_backward(emissions, *args)

    monkeypatch.setattr(crf, "CELLS_PER_PASS", 12 * segment_len)
    monkeypatch.setattr(crf, "forward_backward", spy_forward_backward)
    row_indices, probabilities = map(
        np.concatenate, zip(*crf_model.probabilities(batch))
    )
    assert np.array_equal(row_indices, arrays.offsets_to_row_indices(offsets))
    assert np.allclose(probabilities, expected, rtol=1e-12, atol=0)
    assert max(pass_sizes) <= 12 * segment_len


def test_label_words_handles_batch_without_words(model):
    assert model.label_words(pa.array(["", "42"])).to_pylist() == [[], []]


def test_holdout_accuracy_with_masked_labels(spark, corpus, tmp_path):
    masked_df = corpus.withColumn(
        "lang", F.expr(f"if({queries.HOLDOUT_FILTER}, 'hidden', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.languages(spark, str(tmp_path)).join(corpus, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "hidden" for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_word_level_accuracy_on_code_switched_text(spark, model, unseen_words):
    segments = [
        (lang, words[start : start + 8])
        for start in range(0, 800, 8)
        for lang, words in unseen_words.items()
    ]
    text = " ".join(word for _, words in segments for word in words)
    predictions = dict(
        label_words(make_documents_df(spark, [(1, text), (2, None)]), model).collect()
    )
    expected_langs = [lang for lang, words in segments for _ in words]
    assert (
        np.mean(
            [
                word.lang == lang
                for word, lang in zip(predictions[1], expected_langs, strict=True)
            ]
        )
        >= 0.93
    )
    assert predictions[2] == []


def test_handles_edge_cases_and_long_texts(spark, model, unseen_words):
    french = " ".join(unseen_words["fr"][:50])
    long_text = " ".join(unseen_words["en"][:2000] * 5 + unseen_words["de"][:2000] * 15)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ ?! 🐟"),
        (None, french),
        (4, french),
        (4, french),
        (5, long_text),
        (6, "鱼" * 9999),
    ]
    docs_df = make_documents_df(spark, rows)
    predictions_df = identify_languages(docs_df, model)
    assert collect_multiset(
        predictions_df.filter("doc_id IS DISTINCT FROM 6"), "doc_id", "lang_pred"
    ) == Counter(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "fr"),
            (4, "fr"),
            (4, "fr"),
            (5, "de"),
        ]
    )
    assert all(
        (row.lang_pred == "und") == (row.score == 0) == (row.doc_id in (1, 2, 3))
        for row in predictions_df.collect()
    )
    identified_df = drop_unidentified(docs_df.filter("doc_id < 6"), model)
    assert identified_df.dtypes == docs_df.dtypes and collect_multiset(
        identified_df, "doc_id"
    ) == Counter([(4,), (4,), (5,)])
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_handles_no_usable_training_data(spark):
    docs_df = make_documents_df(spark, [(1, "words"), (2, "42")]).withColumn(
        "lang", F.expr("if(doc_id = 2, 'en', NULL)")
    )
    model = train_language_model(docs_df)
    assert collect_multiset(identify_languages(docs_df, model), "*") == Counter(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert collect_multiset(drop_unidentified(docs_df, model), "doc_id") == Counter(
        [(1,)]
    )
