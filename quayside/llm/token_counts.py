"""Exact token counting without materialising a document's token ids.

An Arrow UDF batches texts by byte size, splits them at boundaries no token can cross, encodes each
batch's distinct chunks with the native tokenizer library, and returns only the summed token counts.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import arrays
from quayside.llm.documents import select_id_and_text, batched_text_udf

BATCH_BYTES = 6 << 20
BYTES_PER_CALL = 64 << 10
# The last UTF-8 byte of each whitespace character. Splitting after one could break up a whitespace run.
WHITESPACE_LAST_BYTES = sorted(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)
# Latin, Cyrillic, kana, Han and Hangul letters, and punctuation, whose classes are stable across Unicode versions.
LETTER = "A-Za-zА-яぁ-んァ-ン一-龥가-힣"
PUNCTUATION = r"!-/:-@\[-`{-~、。，！？"
# Matches two adjacent characters that the byte-level pre-tokenizer always separates.
WORD_END = re.compile(
    rf"[{LETTER}][\t\n\r 0-9{PUNCTUATION}]|[0-9][\t\n\r {LETTER}{PUNCTUATION}]"
)


class _JsonTokenizer:
    """Adapter for a Hugging Face tokenizers ``.json`` file."""

    stub = ""

    def __init__(self, path: Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(path.read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        # The byte-level regex always ends a word where whitespace begins. Other pre-tokenizers may not.
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                token["rstrip"] or any(map(str.isspace, token["content"]))
                for token in config["added_tokens"]
            )
        )
        self.cut_before = b" \n" if is_plain_byte_level else b""
        self._special_strings = [token["content"] for token in config["added_tokens"]]

    def lengths(self, texts: list[str]) -> list[int]:
        if len(texts) == 1 and self.cut_before:
            return [
                sum(
                    self._encoded_lengths([chunk])[0]
                    for chunk in self._cut_at_word_ends(texts[0])
                )
            ]
        return self._encoded_lengths(texts)

    def _cut_at_word_ends(self, text: str) -> Iterator[str]:
        """Split long text without spaces, such as Chinese prose, minified code or encoded data, at word boundaries."""
        start, pos = 0, BYTES_PER_CALL
        while match := WORD_END.search(text, pos):
            pos = match.start() + 1
            if not any(
                match[0] in special_token for special_token in self._special_strings
            ):
                yield text[start:pos]
                start, pos = pos, pos + BYTES_PER_CALL
        yield text[start:]

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceTokenizer:
    """Adapter for a SentencePiece ``.model`` file."""

    # SentencePiece marks the start of each text, so continuation chunks are encoded after this prefix.
    stub = "a"

    def __init__(self, path: Path) -> None:
        self._processor = SentencePieceProcessor(model_file=str(path))
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self.cut_before = (
            b"" if any("▁" in piece.lstrip("▁") for piece in pieces) else b" "
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


class TokenCounter:
    """Counts tokens using a vocabulary file that is loaded once and shipped to the executors with the job."""

    def __init__(self, path: str | Path) -> None:
        path = Path(path)
        self._tokenizer = (
            _SentencePieceTokenizer(path)
            if path.suffix == ".model"
            else _JsonTokenizer(path)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for byte in self._tokenizer.cut_before:
            space_positions = np.flatnonzero(data == byte)
            is_boundary[
                space_positions[
                    ~np.isin(data[space_positions - 1], WHITESPACE_LAST_BYTES)
                ]
            ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.from_bytes(data, boundaries)
        chunk_offsets = np.searchsorted(boundaries, offsets)
        lengths = self._lengths(chunks, self._tokenizer.stub)
        if self._tokenizer.stub:
            first_chunk_idx = chunk_offsets[:-1][np.diff(chunk_offsets) > 0]
            lengths[first_chunk_idx] = self._lengths(chunks.take(first_chunk_idx), "")
        return pa.array(arrays.row_sums(lengths, chunk_offsets))

    def _lengths(self, chunks: pa.Array, prefix: str) -> np.ndarray:
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        lengths = []
        for batch_slice in arrays.slices_by_bytes(distinct, BYTES_PER_CALL):
            lengths += self._tokenizer.lengths(
                [
                    prefix + chunk
                    for chunk in distinct[batch_slice].to_numpy(zero_copy_only=False)
                ]
            )
        return (
            np.array(lengths, np.int64)[encoded.indices.to_numpy()]
            - self._tokenizer.lengths([prefix])[0]
        )


def token_count(
    text: Column | str, vocabulary_file: str | Path, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the number of tokens in ``text``, without BOS/EOS tokens, truncation or padding.

    Special tokens within the text follow the library's default handling. Null counts as zero tokens.
    """
    return batched_text_udf(TokenCounter(vocabulary_file), "bigint", batch_bytes)(text)


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str | Path,
    limit: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` flag (``n_tokens > limit``).

    Rows are counted independently, so null and duplicate ids pass through. Null text is treated as empty.
    Very long texts are counted in full; only a section with no safe boundary is tokenized as a single chunk.
    """
    token_counts = select_id_and_text(docs).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary_file, batch_bytes).alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
