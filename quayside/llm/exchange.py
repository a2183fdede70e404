"""Shuffle equal fingerprints to the same bucket and return a one-byte response for each to its sender.

The overhead of one Spark row per fingerprint would exceed the actual work, so fingerprints are batched
into *packets*: one row with all of a sender's records for one *node*, which is a group of rows. The nodes
that compute responses are the *buckets*, each covering an equal hash range.

With millions of senders and buckets, packets would shrink to single fingerprints, and a hot key's bucket
would receive a packet from every sender. Each sender is therefore limited to ``FAN_OUT`` nodes. If
there are more buckets, packets are routed through *relays*. A relay receives a wide hash range from a
subset of the senders, merges equal fingerprints and forwards them under its own id. It stores a routing
row (``is_slip``) for each packet, used to route the responses back. Every node then receives about the
same number of packets and records, regardless of corpus size or fingerprint skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from quayside.llm.arrays import run_start_mask, from_bytes, splitmix64_mix, to_bytes
from quayside.llm.documents import settle

FAN_OUT = 1 << 15
PACKET_SCHEMA = "node int, sender int, packed binary"
# Per input record: the index of its merged record in the relay, and a lower bound on its response.
ROUTING_DTYPE = np.dtype([("place", "<u4"), ("floor", "u1")])


@dataclass(frozen=True)
class FingerprintQuery:
    """The record format and aggregation logic of a query over fingerprints.

    Attributes:
        record: dtype of the record sent for each fingerprint.
        key: record fields that distinguish fingerprints with the same routing key.
        answer: returns one response byte per record in a bucket.
        merge: takes records sorted by key and the start index of each run of equal keys. Returns one
            merged record per run, and a lower bound on the response for each input record.
    """

    record: np.dtype
    key: tuple[str, ...]
    answer: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def group_round_robin(rows: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by a sequential id, partitioning round-robin. Hash partitioning a few large groups would cause skew."""
    n_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_groups
    )
    return rows.repartitionById(n_partitions, id_col).groupBy(id_col)


def _serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(records.view(np.uint8), offsets * records.itemsize)


def _deserialize_records(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packets["packed"].combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _replace_payloads(
    packets: pa.Table, records: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return packets.select(["node", "sender"]).append_column(
        "packed", _serialize_records(records, offsets)
    )


def _route_replies(slips: pa.Table, replies: pa.Table) -> pa.Table:
    """Map the replies a relay received back to its senders, using the routing rows in ``slips``."""
    responses = _deserialize_records(replies.sort_by("node"), np.dtype(np.uint8))[0]
    routing_entries, offsets = _deserialize_records(slips, ROUTING_DTYPE)
    return _replace_payloads(
        slips,
        np.maximum(responses[routing_entries["place"]], routing_entries["floor"]),
        offsets,
    )


class Exchange:
    """Routes a query to at least ``n_buckets`` buckets and back, in as few hops as ``FAN_OUT`` allows."""

    def __init__(self, query: FingerprintQuery, n_buckets: int) -> None:
        self._question = query
        self._routed = np.dtype([("route", "<u4"), ("record", query.record)])
        self._n_hops = next(
            n_hops for n_hops in count(1) if FAN_OUT**n_hops >= n_buckets
        )
        self._fan_out = math.ceil(n_buckets ** (1 / self._n_hops))

    def packets(
        self, sender: int, routing_keys: np.ndarray, records: np.ndarray, hop: int = 1
    ) -> dict:
        """Build ``PACKET_SCHEMA`` columns from records sorted by ``routing_keys``, the top 32 bits of their hashes."""
        n_ranges = self._fan_out**hop
        n_sender_groups = self._fan_out ** (self._n_hops - hop)
        sender_group = splitmix64_mix(np.array([sender], np.uint64)) % n_sender_groups
        nodes = (
            (routing_keys.astype(np.uint64) * n_ranges >> 32) * n_sender_groups
            + sender_group
        ).astype(np.int32)
        if hop < self._n_hops:
            records = np.asarray(
                np.rec.fromarrays([routing_keys, records], self._routed)
            )
        run_starts = np.flatnonzero(run_start_mask(nodes))
        payloads = _serialize_records(records, np.append(run_starts, len(records)))
        return {
            "node": nodes[run_starts],
            "sender": np.full(len(run_starts), sender, np.int32),
            "packed": payloads,
        }

    def replies(self, packets_df: DataFrame, hop: int = 1) -> DataFrame:
        """Return the packets with each record replaced by its response byte."""
        packets_by_node = group_round_robin(
            packets_df, "node", self._fan_out**self._n_hops
        )
        if hop == self._n_hops:
            return packets_by_node.applyInArrow(
                lambda bucket: self._answer(bucket), PACKET_SCHEMA
            )
        relayed_df = settle(
            packets_by_node.applyInArrow(
                lambda relay: self._relay(relay, hop),
                f"{PACKET_SCHEMA}, is_slip boolean",
            )
        )
        replies_df = self.replies(
            relayed_df.filter("NOT is_slip").drop("is_slip"), hop + 1
        )
        routing_by_node = relayed_df.filter("is_slip").groupBy("node")
        return routing_by_node.cogroup(replies_df.groupBy("sender")).applyInArrow(
            _route_replies, PACKET_SCHEMA
        )

    def _answer(self, packets: pa.Table) -> pa.Table:
        records, offsets = _deserialize_records(packets, self._question.record)
        return _replace_payloads(
            packets, self._question.answer(records).astype(np.uint8), offsets
        )

    def _relay(self, packets: pa.Table, hop: int) -> pa.Table:
        routed_records, offsets = _deserialize_records(packets, self._routed)
        keys = [
            *(routed_records["record"][field] for field in self._question.key),
            routed_records["route"],
        ]
        order = np.lexsort(keys)
        is_run_start = run_start_mask(*(key[order] for key in keys))
        merged, lower_bounds = self._question.merge(
            routed_records["record"][order], np.flatnonzero(is_run_start)
        )

        routing_entries = np.empty(len(routed_records), ROUTING_DTYPE)
        routing_entries["place"][order], routing_entries["floor"][order] = (
            np.cumsum(is_run_start) - 1,
            lower_bounds,
        )
        outgoing_packets = pa.table(
            self.packets(
                packets["node"][0].as_py(),
                routed_records["route"][order[is_run_start]],
                merged,
                hop + 1,
            )
        )
        rows = pa.concat_tables(
            [
                _replace_payloads(packets, routing_entries, offsets).cast(
                    outgoing_packets.schema
                ),
                outgoing_packets,
            ]
        )
        return rows.append_column(
            "is_slip", pa.array(np.arange(len(rows)) < len(packets))
        )
