"""Relay stages target corpora of hundreds of gigabytes. These tests lower the fan-out to trigger them on small data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import exchange
from quayside.llm.arrays import splitmix64_mix
from quayside.llm.exchange import PACKET_SCHEMA, Exchange, FingerprintQuery
from quayside.llm.jaccard_join import near_duplicate_groups
from quayside.llm.substring_dedup import (
    WINDOW_DTYPE,
    EARLIER_OCCURRENCE_QUERY,
    remove_repeated_passages,
)
from quayside.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import (
    GROUP_COLUMNS,
    jaccard_groups,
    remove_duplicate_byte_spans,
    remove_duplicate_word_spans,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_overlapping_rows,
)

N_BUCKETS = 64


def make_sender_extensions(n_senders: int) -> list[np.ndarray]:
    """Build window records per sender, ranked by sender ID. All senders share one fingerprint; the others are rare."""
    rng = np.random.default_rng(0)
    records_by_sender = []
    for sender in range(n_senders):
        hashes = np.unique(
            splitmix64_mix(np.append(rng.integers(2, 5000, 100), 1).astype(np.uint64))
        )
        records = np.empty(len(hashes), WINDOW_DTYPE)
        records["high"], records["low"], records["rank"] = hashes, hashes, sender
        records_by_sender.append(records)
    return records_by_sender


def collect_exchange_responses(
    spark, query: FingerprintQuery, records_by_sender: list[np.ndarray]
) -> list[list[int]]:
    query_exchange = Exchange(query, N_BUCKETS)
    packets = [
        pa.table(query_exchange.packets(sender, records["high"] >> 32, records))
        for sender, records in enumerate(records_by_sender)
    ]
    assert max(map(len, packets)) <= exchange.FAN_OUT
    responses = [[] for _ in records_by_sender]
    for response in sorted(
        query_exchange.replies(
            spark.createDataFrame(pa.concat_tables(packets), PACKET_SCHEMA)
        ).collect()
    ):
        responses[response.sender] += response.packed
    return responses


@pytest.mark.parametrize(
    "fan_out", [64, 8, 4], ids=["direct", "one relay", "two relays"]
)
def test_returns_correct_response_for_each_record(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    records_by_sender = make_sender_extensions(100)
    seen = set()
    expected = []
    for records in records_by_sender:
        expected.append([fingerprint in seen for fingerprint in records["high"]])
        seen.update(records["high"])
    assert (
        collect_exchange_responses(spark, EARLIER_OCCURRENCE_QUERY, records_by_sender)
        == expected
    )


def test_hot_fingerprint_reaches_bucket_once_per_relay(spark, monkeypatch):
    def count_occurrences(records: np.ndarray) -> np.ndarray:
        counts = Counter(records["high"])
        return np.array([counts[fingerprint] for fingerprint in records["high"]])

    monkeypatch.setattr(exchange, "FAN_OUT", 8)
    query = FingerprintQuery(
        WINDOW_DTYPE,
        EARLIER_OCCURRENCE_QUERY.key,
        count_occurrences,
        EARLIER_OCCURRENCE_QUERY.merge,
    )
    assert (
        max(
            map(
                max,
                collect_exchange_responses(spark, query, make_sender_extensions(200)),
            )
        )
        == 8
    )


@pytest.mark.parametrize(
    "rows", [generate_overlapping_rows(11), []], ids=["tangled", "empty"]
)
def test_operators_match_brute_force_with_relays(spark, monkeypatch, rows):
    monkeypatch.setattr(exchange, "FAN_OUT", 5)
    docs_df = make_documents_df(spark, rows)
    assert collect_multiset(
        remove_repeated_bytes(docs_df, bundle_bytes=1500), "*"
    ) == remove_duplicate_byte_spans(rows, 100)
    assert collect_multiset(
        remove_repeated_passages(docs_df, bundle_bytes=1500), "*"
    ) == remove_duplicate_word_spans(rows, 13)
    assert collect_multiset(
        near_duplicate_groups(docs_df, bundle_bytes=1500), *GROUP_COLUMNS
    ) == jaccard_groups(rows, 5, 80)
