"""Test token counts and BPE dropout against the reference tokenizer libraries."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import sentence_pieces, token_counts
from quayside.llm.documents import resolve_tokenizer_path
from quayside.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from quayside.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from quayside.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    generate_overlapping_rows,
)

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        " " * 70,
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\x00",
    ),
    *(
        "the",
        "'s",
        "'",
        "12",
        "!?",
        ");",
        "à",
        "鱼",
        "🧟",
        "a" * 80,
        "=" * 70,
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ),
]
batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(deadline=None, database=None)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_VOCABULARY))
    )


@pytest.fixture(
    scope="module", params=[BYTE_VOCABULARY, "word_bpe_49k.json", PIECE_VOCABULARY]
)
def counter_and_encoder(request, library):
    path = resolve_tokenizer_path(request.param)
    if path.suffix == ".model":
        return TokenCounter(path), library.encode
    tokenizer = Tokenizer.from_file(str(path))
    return TokenCounter(path), lambda text: tokenizer.encode(
        text, add_special_tokens=False
    )


def encode_texts(model, texts, dropout, key=0):
    return model.encode(pa.array(texts), np.full(len(texts), key, np.uint64), dropout)


@hypothesis_settings
@given(batches)
def test_chunking_preserves_token_counts(counter_and_encoder, texts):
    counter, encode = counter_and_encoder
    assert counter(pa.array(texts)).to_pylist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("bytes_per_call", [0, 1, 7])
def test_chunking_at_non_space_boundaries_preserves_token_counts(
    counter_and_encoder, monkeypatch, bytes_per_call
):
    monkeypatch.setattr(token_counts, "BYTES_PER_CALL", bytes_per_call)
    rng, (counter, encode) = random.Random(bytes_per_call), counter_and_encoder
    fragments = [
        *TEXT_FRAGMENTS,
        "'ll",
        "'re",
        "。",
        "，",
        "の",
        "я",
        "한",
        "²",
        "_",
        "\u0301",
        "7",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    assert counter(pa.array(texts)).to_pylist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize(
    "unit", ["鱼在海里。", '{"id":17},', "aGk9+Zm8/", "12\t", "a<|endoftext|>b,"]
)
def test_long_text_without_spaces_is_tokenized_in_chunks(monkeypatch, unit):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    text = unit * 2000
    chunk_sizes = []
    counter = TokenCounter(path)
    encoded_lengths = counter._tokenizer._encoded_lengths

    def spy_encoded_lengths(chunks):
        chunk_sizes.extend(map(len, chunks))
        return encoded_lengths(chunks)

    monkeypatch.setattr(token_counts, "BYTES_PER_CALL", 100)
    monkeypatch.setattr(counter._tokenizer, "_encoded_lengths", spy_encoded_lengths)
    assert counter(pa.array([text])).to_pylist() == [
        len(Tokenizer.from_file(str(path)).encode(text))
    ]
    assert max(chunk_sizes) < 120


def test_counts_tokens_for_edge_cases_and_long_documents(spark):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    rows = [
        *generate_overlapping_rows(1),
        (1, generate_text(random.Random(1), 50_000)),
        (2, " a" * 512),
        (3, " a" * 513),
    ]
    lengths = map(
        len,
        Tokenizer.from_file(str(path)).encode_batch([text or "" for _, text in rows]),
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, lengths)
    )
    assert (
        collect_multiset(
            count_tokens(make_documents_df(spark, rows), path, 512, batch_bytes=3000),
            "*",
        )
        == expected
    )
    assert count_tokens(make_documents_df(spark, []), path, 512).collect() == []


@hypothesis_settings
@given(batches)
def test_encoding_without_dropout_matches_sentencepiece(model, library, texts):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode_texts(model, texts, 0).to_pylist() == library.encode(texts)


@hypothesis_settings
@given(batches, st.sampled_from([0, 0.1, 0.5, 1]))
def test_encoding_round_trips_at_any_dropout_rate(model, library, texts, dropout):
    texts = [*texts, "▁a▁ ▁"]
    pieces = encode_texts(model, texts, dropout)
    assert [text.decode() for text in model.decode(pieces).to_pylist()] == texts
    assert [library.decode(ids) if ids else "" for ids in pieces.to_pylist()] == texts


def test_dropout_is_independent_of_agenda_width(model, sample_rows, monkeypatch):
    texts = [text for _, text in sample_rows[:10]]
    expected = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(sentence_pieces, "AGENDA_WIDTHS", (1,))
    assert encode_texts(model, texts, 0.3) == expected


def test_encoding_is_independent_of_chunk_size(model, sample_rows, monkeypatch):
    texts = [text for _, text in sample_rows[:10]] + ["", "a" * 3000]
    expected = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(sentence_pieces, "STRETCH_CHARS", 500)
    assert encode_texts(model, texts, 0.3) == expected


def test_merges_are_skipped_at_configured_dropout_rate(model):
    n_pieces = len(encode_texts(model, [" ".join("a" * 20_000)], 0.25).values)
    assert n_pieces / 20_000 - 1 == pytest.approx(0.25, abs=0.01)


def test_encoding_depends_on_seed_but_not_partitioning(spark, model):
    rows = [*generate_overlapping_rows(2), (1, "internationalisation " * 30_000)]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model, seed=1)
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("piece_ids", model), "lossless"
    )
    assert collect_multiset(decoded_df, "*") == Counter(
        (doc_id, text or "", True) for doc_id, text in rows
    )
    assert collect_multiset(encoded_df, "*") == collect_multiset(
        encode_pieces(make_documents_df(spark, rows[::-1], 9), model, seed=1), "*"
    )
    assert collect_multiset(encoded_df, "*") != collect_multiset(
        encode_pieces(make_documents_df(spark, rows), model, seed=2), "*"
    )
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []


def test_decoding_handles_null_special_and_invalid_ids(spark, model, library):
    piece_id = library.piece_to_id("▁the")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, piece_id, 2],), ([piece_id, None, 10**6, 200],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(decode_pieces("ids", model)).collect()] == [
        "",
        "",
        "the",
        "the���",
    ]
