"""Word-level language identification for code-switched text, using a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and membership in each language's lexicon.
Labels are only available per document, so training splices runs of words from different languages
into synthetic sequences, from which the model also learns how often the language switches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.crf import N_FEATURES, LinearChainCRF, Sequences
from quayside.llm.documents import select_id_and_text, batched_text_udf, sanitize_text
from quayside.llm.words import Words, span_hashes

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_MIN_COUNT = 3
TRAINING_STEPS = 60
SEQUENCE_WORDS = 50
RUNS_PER_STEP = 200
MEAN_RUN_WORDS = 15


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and their combining marks."""
    return Words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM ][^\pL ]*|(^| )\pM+", " "
        )
    )


def _spelling_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and feature hashes for the prefixes, suffixes and character n-grams of each length."""
    code_points = np.frombuffer(
        "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    char_to_word = arrays.offsets_to_row_indices(offsets)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        word_ids = np.flatnonzero(np.diff(offsets) >= size)
        counts = np.diff(offsets)[word_ids] - size + 1
        starts = arrays.expand_ranges(offsets[word_ids], counts)
        ngram_offsets = arrays.lengths_to_offsets(counts)
        ngram_hashes = span_hashes(code_points, starts, starts + size)
        yield word_ids, ngram_hashes[ngram_offsets[:-1]]
        yield word_ids, ngram_hashes[ngram_offsets[1:] - 1]
        if size <= MAX_NGRAM_LENGTH:
            yield char_to_word[starts], ngram_hashes


class LanguageModel:
    """A linear-chain CRF with its ``languages`` and their lexicons, trained on sample texts for each language."""

    def __init__(self, samples: dict[str, list[str]], seed: int = 0) -> None:
        token_streams = {
            language: _tokenize_words(pa.array(texts)).values
            for language, texts in sorted(samples.items())
        }
        token_streams = {
            language: words for language, words in token_streams.items() if len(words)
        }
        self.languages = list(token_streams)
        word_counts = [
            words.value_counts().flatten() for words in token_streams.values()
        ]
        self._lexicons = [
            words.filter(pc.greater_equal(counts, LEXICON_MIN_COUNT))
            for words, counts in word_counts
        ]
        self.chain = LinearChainCRF(max(len(token_streams), 1))
        if token_streams:
            self.chain.fit(
                self._spliced_batches(
                    list(token_streams.values()), np.random.default_rng(seed)
                )
            )

    def label_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words, labelled with their most likely language and its probability."""
        words = _tokenize_words(texts)
        best_labels = [np.zeros(0, np.int64)]
        best_probabilities = [np.zeros(0)]
        for _, probabilities in self.chain.probabilities(self._sequences(words)):
            best_labels.append(probabilities.argmax(axis=1))
            best_probabilities.append(probabilities.max(axis=1))
        language_names = self._names(np.concatenate(best_labels))
        labels = arrays.to_structs(
            word=words.values,
            lang=language_names,
            probability=np.concatenate(best_probabilities),
        )
        return arrays.to_lists(labels, words.offsets)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the language with the highest expected fraction of each text's words, and that fraction."""
        words = _tokenize_words(texts)
        nonempty_rows = np.flatnonzero(words.counts > 0)
        best_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(nonempty_rows):
            totals = np.zeros((len(texts), len(self.languages)))
            for rows, probabilities in self.chain.probabilities(self._sequences(words)):
                run_starts = np.flatnonzero(arrays.run_start_mask(rows))
                totals[rows[run_starts]] += np.add.reduceat(probabilities, run_starts)
            fractions = totals[nonempty_rows] / words.counts[nonempty_rows, None]
            best_labels[nonempty_rows], scores[nonempty_rows] = fractions.argmax(
                axis=1
            ), fractions.max(axis=1)
        return arrays.to_structs(
            lang_pred=self._names(best_labels), score=scores.round(9)
        )

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)

    def _sequences(self, words: Words) -> Sequences:
        feature_groups = list(_spelling_features(words.vocabulary))
        for lexicon in self._lexicons:
            matched_ids = np.flatnonzero(pc.is_in(words.vocabulary, lexicon))
            feature_groups.append((matched_ids, np.zeros(len(matched_ids), np.uint64)))
        features = [
            arrays.splitmix64_mix(hashes + group_index) % N_FEATURES
            for group_index, (_, hashes) in enumerate(feature_groups)
        ]
        word_ids = np.concatenate(
            [group_word_ids for group_word_ids, _ in feature_groups]
        )
        return Sequences(
            words.ids, words.offsets, word_ids, np.concatenate(features).view(np.int64)
        )

    def _spliced_batches(
        self, token_streams: list[pa.Array], rng: np.random.Generator
    ) -> Iterator[tuple[Sequences, np.ndarray]]:
        all_words = pa.concat_arrays(token_streams)
        stream_offsets = arrays.lengths_to_offsets(
            np.array([len(words) for words in token_streams])
        )
        sizes = np.diff(stream_offsets)
        for _ in range(TRAINING_STEPS):
            languages = rng.integers(
                len(token_streams), size=max(RUNS_PER_STEP, 20 * len(token_streams))
            )
            run_lengths = rng.geometric(1 / MEAN_RUN_WORDS, len(languages))
            labels = np.repeat(languages, run_lengths)
            indices = (
                stream_offsets[labels]
                + arrays.expand_ranges(rng.integers(sizes[languages]), run_lengths)
                % sizes[labels]
            )
            offsets = np.append(
                np.arange(0, len(indices), SEQUENCE_WORDS), len(indices)
            )
            yield self._sequences(
                Words(
                    pc.binary_join(
                        arrays.to_lists(all_words.take(indices), offsets), " "
                    )
                )
            ), labels


def train_language_model(
    docs: DataFrame,
    max_per_language: int = 500,
    max_documents: int = 20_000,
    excerpt_chars: int = 1000,
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of a bounded, stratified sample of ``docs``.

    Rows with a language label and at least one letter are sampled by text hash, up to ``max_per_language``
    rows per language and ``max_documents`` in total. Each contributes up to ``excerpt_chars`` characters from
    a pseudo-random offset. Duplicate texts count once, and all languages are weighted equally.
    If no rows qualify, the model has no languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    eligible = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    eligible = eligible.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    language_counts = eligible.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("n_texts")
    )
    # Hashes are uniformly distributed, so a row's rank within its language can be estimated without sorting.
    with_counts = eligible.join(
        F.broadcast(
            language_counts.orderBy(F.desc("n_texts"), "lang").limit(max_documents)
        ),
        "lang",
    )
    sampled = with_counts.withColumn("place", F.expr("draw * n_texts")).filter(
        F.col("place") <= max_per_language
    )
    start = f"1 + pmod(hash(text), greatest(length(text) - {excerpt_chars}, 0) + 1)"
    excerpts = sampled.selectExpr(
        "place", "lang", f"substr(text, {start}, {excerpt_chars}) AS excerpt"
    ).distinct()
    samples = {}
    for row in excerpts.orderBy(*excerpts.columns).limit(max_documents).collect():
        samples.setdefault(row.lang, []).append(row.excerpt)
    return LanguageModel(
        {language: texts[:max_per_language] for language, texts in samples.items()}
    )


def _prediction_column(model: LanguageModel) -> Column:
    return batched_text_udf(model.predict, "lang_pred string, score double")("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the expected fraction of words in that language) for each row.

    Predictions depend only on the text, which is never truncated, so null and duplicate ids pass through.
    Ties go to the language that sorts first. Returns ``und`` with score 0 for null text, text without
    letters, or a model with no languages.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _prediction_column(model).alias("best"))
        .select("doc_id", "best.*")
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ordered ``words``, each with its predicted ``lang`` and ``probability``."""
    label_udf = batched_text_udf(
        model.label_words, "array<struct<word string, lang string, probability double>>"
    )
    return select_id_and_text(docs).select("doc_id", label_udf("text").alias("words"))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where one language accounts for at least ``min_score`` of the words, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_prediction_column(model)["score"] >= min_score)
