"""Filter a stream's stored history to rows near a batch's events at scan time, before any shuffle."""

from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import BITS_PER_WORD
from quayside.functions.columns import alias_columns

WORDS_PER_EVENT = 16
MAX_WORDS = 1 << 20


class EventProximityFilter:
    """A Bloom-style bitmap (at most 8 MB) of the (company, time) pairs within ``hours`` of ``events``.

    Time is divided into buckets of ``hours``. Each event sets the hashed bits for its company in its own
    bucket and the two adjacent ones. False positives are possible, but false negatives are not.

    The bitmap is a broadcast variable, destroyed when the ``with`` block exits. A literal would be
    copied into every query plan and plan description that Spark retains.
    """

    def __init__(self, events: DataFrame, hours: int) -> None:
        self._hours = max(hours, 1)
        self._n_words = min(WORDS_PER_EVENT * events.count() + 1, MAX_WORDS)
        time_bucket = self._period("valid_time")
        buckets_df = events.select(
            "orgnr",
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("period"),
        )
        bit_index = self._bit_number(F.col("period"))
        word_index = (bit_index / BITS_PER_WORD).cast("int")
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_index % BITS_PER_WORD
        )
        nonzero_words = (
            buckets_df.groupBy(*alias_columns(word=word_index))
            .agg(*alias_columns(bits=F.bit_or(bit_mask)))
            .toArrow()
        )
        bitmap = np.zeros(self._n_words, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = events.sparkSession.sparkContext.broadcast(bitmap)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._words.destroy()

    def may_reach(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for rows whose ``orgnr`` may have an event near the ``start_col`` to ``end_col`` range."""
        broadcast_bitmap = self._words

        @F.arrow_udf("boolean")
        def any_bit_set(bit_indices: pa.Array) -> pa.Array:
            word_indices, bit_offsets = np.divmod(
                bit_indices.flatten().to_numpy(), BITS_PER_WORD
            )
            is_set = (broadcast_bitmap.value[word_indices] >> bit_offsets) & 1 == 1
            row_indices = bit_indices.value_parent_indices().to_numpy()
            return pa.array(
                np.bincount(row_indices[is_set], minlength=len(bit_indices)) > 0
            )

        time_buckets = F.sequence(self._period(start_col), self._period(end_col))
        return any_bit_set(F.transform(time_buckets, self._bit_number))

    def _period(self, time_col: str) -> Column:
        return F.expr(
            f"floor((unix_date(date({time_col})) * 24L + hour({time_col})) / {self._hours})"
        )

    def _bit_number(self, time_bucket: Column) -> Column:
        return F.pmod(
            F.xxhash64("orgnr", time_bucket), F.lit(self._n_words * BITS_PER_WORD)
        ).cast("int")
