"""Connected components and shortest distances in undirected graphs of any size.

A graph is a DataFrame of edges between the string ids ``a`` and ``b``. Both algorithms split the
edges into chunks of bounded size, solve each chunk locally within a task, and merge the results with
a shuffle. This takes far fewer passes than propagating one hop per shuffle. The ``torn`` column flags
nodes that different chunks assign conflicting leaders. The edges of a high-degree node are split
across tasks like any other skewed key. Every pass is staged, so losing an executor only requires
recomputing part of one pass.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.chunks import map_chunks, runs_in_tasks
from quayside.operators.joins import lookup_join
from quayside.sources.batch_tables import AppendTable
from quayside.staging import create_scratch_folder, stage, stage_with_metrics

EDGES_PER_CHUNK = 500_000
LABEL_COLUMNS = {
    "node": "string",
    "distance": "bigint",
    "source": "string",
    "found_in": "bigint",
}


def _repartition_and_sort(edges: DataFrame, column: str) -> DataFrame:
    """Co-locate edges with the same value of ``column``, as far as partition size allows.

    Sorting on both endpoints keeps chunk boundaries deterministic across task retries.
    """
    return edges.hint("rebalance", column).sortWithinPartitions(column, "a", "b")


def _concat_endpoint_columns(chunk: pd.DataFrame, prefix: str = "") -> pd.Series:
    """Concatenate the columns ``<prefix>a`` and ``<prefix>b`` into one Series, in that order."""
    return pd.concat([chunk[f"{prefix}a"], chunk[f"{prefix}b"]], ignore_index=True)


@runs_in_tasks
def _find_chunk_leaders(chunk: pd.DataFrame) -> pd.DataFrame:
    """Map each node to its leader: the node with the lowest hash in its chunk-local component."""
    endpoints = _concat_endpoint_columns(chunk)
    node_ids = pd.Index(
        endpoints.take(_concat_endpoint_columns(chunk, "draw_").argsort()).unique()
    )
    a, b = np.split(node_ids.get_indexer(endpoints), 2)
    leader = np.arange(len(node_ids))
    while (is_unmerged := leader[a] != leader[b]).any():
        a = leader[a[is_unmerged]]
        b = leader[b[is_unmerged]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return pd.DataFrame({"node": node_ids, "leader": node_ids[leader]})


def _choose_leaders(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Select each node's lowest-hash leader across chunks as its ``component``, and flag conflicts in ``torn``."""
    hashed_edges = edges.selectExpr(
        "*", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
    )
    candidate_leaders = map_chunks(
        _repartition_and_sort(hashed_edges, "b"),
        _find_chunk_leaders,
        "node string, leader string",
        chunk_size,
    )
    return candidate_leaders.groupBy("node").agg(
        *alias_columns(
            component=f"min(struct(xxhash64({seed}, leader), leader)).leader",
            torn="min(leader) != max(leader)",
        )
    )


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = lookup_join(
            edges, leader_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    contracted = edges.where("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted.distinct()


def _run_contraction_passes(edges: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Return each pass's mapping from ``node`` to leader (``component``). Leaders become the next pass's nodes."""
    contractions = []
    for seed in count():
        leaders, metrics = stage_with_metrics(
            _choose_leaders(edges, seed, chunk_size), n_torn="count_if(torn)"
        )
        contractions.append(leaders.drop("torn"))
        if not metrics["n_torn"]:
            return contractions
        edges = stage(_contract_edges(edges, contractions[-1]))


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` with its ``component``, the id of an arbitrary node in that component.

    Each pass ranks the nodes in a new pseudo-random order and contracts the graph by merging each
    node into the first node it is connected to within any chunk. A constant fraction of the nodes is
    eliminated per pass, so even a long chain takes a logarithmic number of passes. Edges are chunked
    by ``b``, so put the shared endpoint there for best performance. ``edges`` may be read twice.
    """
    contractions = _run_contraction_passes(edges, chunk_size)
    labels = contractions.pop()
    for leader_mapping in reversed(contractions):
        labels = lookup_join(
            leader_mapping, labels.toDF("component", "final"), "component"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return stage(labels) if contractions else labels


def _assign_edge_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each edge a ``chunk`` id, sorting first so that edges contracted together are adjacent."""
    edges_with_leaders = edges.selectExpr("a", "b", "b AS node", "array(b) AS leaders")
    for leader_mapping in _run_contraction_passes(edges, chunk_size):
        edges_with_leaders = lookup_join(
            edges_with_leaders, leader_mapping, "node"
        ).selectExpr(
            "a",
            "b",
            "nvl(component, node) AS node",
            "array_prepend(leaders, nvl(component, node)) AS leaders",
        )
    sorted_edges = edges_with_leaders.repartitionByRange(
        "leaders", "a"
    ).sortWithinPartitions("leaders", "a")
    return sorted_edges.selectExpr(
        "a", "b", f"monotonically_increasing_id() div {chunk_size} AS chunk"
    )


@runs_in_tasks
def _propagate_chunk_distances(
    chunk: pd.DataFrame, seeds: pd.DataFrame
) -> pd.DataFrame:
    """Propagate distances from ``seeds`` by relaxing the chunk's edges until convergence."""
    tails, node_ids = pd.factorize(_concat_endpoint_columns(chunk))
    source_codes, source_ids = pd.factorize(seeds["source"], sort=True)
    heads = np.roll(tails, len(chunk))[tails.argsort()]
    degree = np.bincount(tails)
    edge_offsets = degree.cumsum() - degree

    # Encode each label as a single integer that sorts by distance, then by source.
    n_sources = len(source_ids)
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(node_ids), unreached)
    frontier = node_ids.get_indexer(seeds["node"])
    labels[frontier] = seeds["distance"].to_numpy() * n_sources + source_codes
    while len(frontier):
        fanout = degree[frontier]
        targets = heads[
            np.repeat(edge_offsets[frontier] - fanout.cumsum() + fanout, fanout)
            + np.arange(fanout.sum())
        ]
        candidate_labels = np.repeat(labels[frontier], fanout) + n_sources
        is_improved = candidate_labels < labels[targets]
        np.minimum.at(labels, targets[is_improved], candidate_labels[is_improved])
        frontier = np.unique(targets[is_improved])

    reached = np.flatnonzero(labels < unreached)
    distances, nearest_codes = np.divmod(labels[reached], n_sources)
    return pd.DataFrame(
        {
            "node": node_ids[reached],
            "distance": distances,
            "source": source_ids[nearest_codes],
            "found_in": seeds["chunk"][0],
        }
    )


def _select_nearest_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(*alias_columns(best="min(struct(distance, source, found_in))"))
        .select("node", "best.*")
    )


def _improvements(edges: DataFrame, seeds: DataFrame, known: DataFrame) -> DataFrame:
    """Propagate ``seeds`` within their chunks and return the labels that are new or strictly improve on ``known``."""
    active_edges = lookup_join(edges, seeds.select("chunk").distinct(), "chunk", "semi")
    candidate_labels = (
        active_edges.groupBy("chunk")
        .cogroup(seeds.groupBy("chunk"))
        .applyInPandas(_propagate_chunk_distances, known.schema)
    )
    existing_labels = lookup_join(
        known,
        active_edges.selectExpr("explode(array(a, b)) AS node").distinct(),
        "node",
        "semi",
    )
    return _select_nearest_labels(
        candidate_labels.union(existing_labels.withColumn("found_in", F.lit(None)))
    ).where("found_in IS NOT NULL")


def nearest_sources(
    edges: DataFrame, sources: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for every ``node`` in the graph reachable from ``sources``.

    ``sources`` has the single column ``node``. Ties are broken by source id in code point order.
    The edges are staged once, with neighbouring edges chunked together. Each pass processes only the
    chunks containing a node whose label just improved in another chunk, runs them to convergence
    regardless of path length, and stores only the improved labels. Iteration stops when no label improves.
    """
    edges = stage(_assign_edge_chunks(edges, chunk_size))
    node_chunks = stage(
        edges.selectExpr("explode(array(a, b)) AS node", "chunk").distinct()
    )
    labels = AppendTable(
        edges.sparkSession,
        create_scratch_folder(edges.sparkSession, "distances"),
        LABEL_COLUMNS,
    )
    frontier = sources.selectExpr(
        "node", "0L AS distance", "node AS source", "-1L AS found_in"
    )
    for iteration in count():
        seeds, chunk_bounds = stage_with_metrics(
            lookup_join(node_chunks, frontier, "node", "inner").where(
                "chunk != found_in"
            ),
            low="min(chunk)",
            high="max(chunk)",
        )
        if chunk_bounds["low"] is None:
            return _select_nearest_labels(labels.read()).drop("found_in")
        edges_in_range = edges.where(
            F.col("chunk").between(chunk_bounds["low"], chunk_bounds["high"])
        )
        labels.append(iteration, _improvements(edges_in_range, seeds, labels.read()))
        frontier = labels.read_batch(iteration)
