"""SentencePiece byte-pair encoding (BPE) and decoding, with deterministic BPE-dropout.

Encoding starts from characters and maintains a priority queue of adjacent pairs that form a piece.
The highest-scoring pair (leftmost on ties) is popped and merged, unless it is dropped based on a hash
of the seed, document, position and piece. There is no RNG state, so the output is stable across
task retries and repartitioning, while a different seed gives a different segmentation.
"""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm import arrays
from quayside.llm.documents import select_id_and_text, map_batches
from quayside.llm.words import HASH_BASE

SPACE_MARK = "▁"
BATCH_BYTES = 256 << 10
# Texts longer than a batch are merged in chunks of about this length to bound memory usage.
STRETCH_CHARS = 2 * BATCH_BYTES
LOOKAHEAD_CHARS = 1024
# Segments are bucketed by these maximum lengths for vectorised merging. Longer segments use a heap.
AGENDA_WIDTHS = (4, 8, 12, 24, 64)
ABSORBED = -1
# Test input that detects models that normalise text or use a segmentation other than BPE.
PROBE_TEXT = "  The ﬁrst  internationalisations of 2024,\tｗｉｄｅ 鱼🧟\n"


class PieceModel:
    """Lookup tables for a BPE ``.model`` file. Lossless encoding requires byte fallback and no normalisation."""

    def __init__(self, path: str | Path) -> None:
        processor = SentencePieceProcessor(model_file=str(path))
        # Sentinel id, one past the last valid id, for an out-of-vocabulary character or pair.
        self.none = len(processor)
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in range(self.none)
            if not any(check(i) for check in special_checks)
        }

        char_to_id = {
            ord(piece.replace(SPACE_MARK, " ")): i
            for piece, i in vocab.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(char_to_id) + 2, self.none, np.int32)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())

        pairs = {(a, b): self.none for piece in vocab for a, b in zip(piece, piece[1:])}
        pairs |= {
            (piece[:split], piece[split:]): i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
        }
        self.merges = {
            self.pair(vocab[a], vocab[b]): i
            for (a, b), i in pairs.items()
            if a in vocab and b in vocab
        }
        self._pairs, self._merged = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), self.none]
        )
        scores = np.array([*map(processor.get_score, range(self.none)), -np.inf])
        self.priority = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        id_to_bytes = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in vocab.items()
        }
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)} | {
            self._unknown: "�".encode()
        }
        self._spellings = pa.array([id_to_bytes.get(i, b"") for i in range(self.none)])
        if self.encode(
            pa.array([PROBE_TEXT]), np.zeros(1, np.uint64), 0
        ).to_pylist() != [processor.encode(PROBE_TEXT)]:
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback that leaves text unchanged"
            )

    def pair(self, left, right):
        """Pack two ids into a single integer key."""
        return left * (self.none + 1) + right

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged piece id and whether its two symbols are adjacent in any piece."""
        indices = self._pairs.get_indexer(self.pair(left, right))
        return self._merged[indices], indices >= 0

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids, using its key to seed merge dropout."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets(
            np.array([len(text) for text in prefixed_texts])
        )
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")
        start = 0
        while start < len(symbols):
            end = self._next_border(symbols, start + STRETCH_CHARS)
            chunk_offsets = np.clip(offsets, start, end) - start
            position_keys = np.repeat(
                keys - offsets[:-1].view(np.uint64) * HASH_BASE, np.diff(chunk_offsets)
            )
            position_keys += np.arange(start, end, dtype=np.uint64) * HASH_BASE
            linked_list = _SymbolLinkedList(
                self, symbols[start:end].astype(np.int64), position_keys, dropout
            )
            linked_list.merge_all(chunk_offsets)
            symbols[start:end], start = linked_list.symbols, end
        remaining = np.flatnonzero(symbols != ABSORBED)
        return self._with_byte_fallback(
            symbols[remaining],
            code_points[remaining],
            np.searchsorted(remaining, offsets),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each id list to UTF-8 bytes. Control pieces are dropped, and null or unknown ids become U+FFFD."""
        ids = piece_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.none), ids, self._unknown)
        data, piece_offsets = arrays.to_bytes(self._spellings.take(ids))
        offsets = piece_offsets[
            arrays.lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_spaces = text_starts[data[text_starts] == ord(" ")]
        return arrays.from_bytes(
            np.delete(data, prefix_spaces),
            offsets - np.searchsorted(prefix_spaces, offsets),
        )

    def _next_border(self, char_ids: np.ndarray, start: int) -> int:
        """Return the first boundary at or after ``start`` that no piece can span."""
        for pos in range(start, len(char_ids), LOOKAHEAD_CHARS):
            lookahead = char_ids[pos - 1 : pos + LOOKAHEAD_CHARS].astype(np.int64)
            joinable = self.look_up(lookahead[:-1], lookahead[1:])[1]
            if not joinable.all():
                return pos + int(joinable.argmin())
        return len(char_ids)

    def _with_byte_fallback(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Replace out-of-vocabulary characters with the piece ids of their UTF-8 bytes."""
        oov_positions = np.flatnonzero(ids == self.none)
        utf8_bytes = np.frombuffer(
            code_points[oov_positions].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        is_continuation = (utf8_bytes & 0xC0) == 0x80
        ids[oov_positions] = self._byte_ids[utf8_bytes[~is_continuation]]
        insert_after = oov_positions[np.cumsum(~is_continuation)[is_continuation] - 1]
        ids = np.insert(
            ids, insert_after + 1, self._byte_ids[utf8_bytes[is_continuation]]
        )
        return arrays.to_lists(ids, offsets + np.searchsorted(insert_after, offsets))


class _SymbolLinkedList:
    """Linked list of a batch's symbols, each stored at its first character's index with its ``candidate`` merge."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skip_below = int(dropout * 2**63)
        self.following = np.arange(1, len(symbols) + 1)
        self.preceding = np.arange(-1, len(symbols))
        self.candidate, self.joinable = model.look_up(symbols[:-1], symbols[1:])

    def merge_all(self, offsets: np.ndarray) -> None:
        """Apply merges within each *segment*, a range of text whose boundaries no piece can span."""
        is_boundary = np.ones(len(self.symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *AGENDA_WIDTHS), AGENDA_WIDTHS):
            segments = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(segments):
                self._merge_side_by_side(
                    boundaries[segments], boundaries[segments + 1], width
                )
        for segment in np.flatnonzero(lengths > AGENDA_WIDTHS[-1]):
            self._merge_with_heap(
                int(boundaries[segment]), int(boundaries[segment + 1])
            )

    def _survives(self, pos, piece):
        return (
            arrays.splitmix64_mix(self.keys[pos] ^ piece.astype(np.uint64) << 40) >> 1
            >= self.skip_below
        )

    def _join(self, pos):
        right = self.following[pos]
        self.symbols[pos], self.symbols[right] = self.candidate[pos], ABSORBED
        self.following[pos] = next_pos = self.following[right]
        self.preceding[next_pos] = pos
        return right

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        priority = self.model.priority
        empty = self.model.priority[-1]
        queues = priority[
            self.candidate.take(starts[:, None] + np.arange(width), mode="clip")
        ]
        queues[np.arange(1, width + 1) >= (ends - starts)[:, None]] = empty
        while len(starts):
            best = queues.argmin(axis=1)
            active = np.flatnonzero(
                queues.ravel()[np.arange(0, queues.size, width) + best] != empty
            )
            queues = queues.take(active, axis=0)
            starts = starts[active]
            ends = ends[active]
            slots = queues.ravel()
            slot_offsets = np.arange(0, queues.size, width) - starts
            pos = starts + best[active]
            slots[pos + slot_offsets] = empty

            rows = np.flatnonzero(self._survives(pos, self.candidate[pos]))
            pos, slot_offsets = pos[rows], slot_offsets[rows]
            slots[self._join(pos) + slot_offsets] = empty
            for left, has_pair in (
                (self.preceding[pos], pos > starts[rows]),
                (pos, self.following[pos] < ends[rows]),
            ):
                in_bounds = np.flatnonzero(has_pair)
                left = left[in_bounds]
                pieces = self.model.look_up(
                    self.symbols[left], self.symbols[self.following[left]]
                )[0]
                self.candidate[left], slots[left + slot_offsets[in_bounds]] = (
                    pieces,
                    priority[pieces],
                )

    def _merge_with_heap(self, start: int, end: int) -> None:
        model, heap = self.model, []

        def push_candidate(pos: int) -> None:
            if pos >= start and self.following[pos] < end:
                pair = model.pair(
                    self.symbols.item(pos), self.symbols.item(self.following[pos])
                )
                self.candidate[pos] = piece = model.merges.get(pair, model.none)
                if piece != model.none:
                    heapq.heappush(heap, (model.priority.item(piece), pos, piece))

        for pos in range(start, end):
            push_candidate(pos)
        with np.errstate(over="ignore"):
            while heap:
                _, pos, piece = heapq.heappop(heap)
                is_current = (
                    self.symbols[pos] != ABSORBED and self.candidate[pos] == piece
                )
                if is_current and self._survives(pos, self.candidate[pos]):
                    self._join(pos)
                    self.candidate[pos] = model.none
                    push_candidate(self.preceding.item(pos))
                    push_candidate(pos)


def encode_pieces(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and whether it round-trips (``lossless``).

    Each candidate merge is skipped with probability ``dropout``. With no dropout the ids match the
    sentencepiece library, except that a literal ``▁`` uses byte fallback so that decoding preserves it.
    Null or empty texts have no pieces, and very long texts are encoded in full. Rows with the same id
    and text, including null ids, get the same pieces.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        piece_ids = model.encode(
            batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
        )
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": piece_ids,
            "n_pieces": piece_ids.value_lengths().cast(pa.int64()),
            "lossless": pc.equal(
                model.decode(piece_ids), batch["text"].cast(pa.binary())
            ),
        }

    keyed_docs = select_id_and_text(docs).withColumn(
        "key", F.xxhash64(F.lit(seed), "doc_id")
    )
    schema = "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean"
    return map_batches(keyed_docs, encode_batch, schema, BATCH_BYTES)


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of piece ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(piece_ids).cast("string"))
