"""Exact Jaccard similarity self-join on word shingles using count-vector R-trees, plus near-duplicate grouping.

A corpus does not fit in one tree, so sets are first partitioned into *cells* without losing any similar pair:

1. Prefix filtering: shingles are sorted by ascending corpus frequency. Similar sets share one of their
   first few shingles, the *prefix*. Sets whose prefix shingles occur nowhere else are pruned, and
   identical sets are deduplicated.
2. Sets of similar size that share a prefix shingle are assigned to the cell of the most typical one
   among them, the cell's representative (``host``).
3. Each task indexes a cell's count vectors in an R-tree, queries it with each vector, and verifies
   the candidates against the actual sets. Pairs already in the same component are skipped.
4. Large cells are split into blocks, with the host replicated to each. Sets still not connected to the
   host then probe a growing range of blocks, until they are connected or have probed every block.

This is sufficient for connected components. To list all similar pairs, every pair of blocks in a cell is compared instead.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.llm import arrays
from quayside.llm.bundles import Bundle, Corpus, frequency_levels
from quayside.llm.count_tree import CountRTree, count_vectors
from quayside.llm.documents import (
    BATCH_BYTES,
    keep_selected_documents,
    settle,
    materialize_with_metrics,
)
from quayside.llm.words import Words
from quayside.operators.graph import connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.rows import first_per_key

SETS_PER_BLOCK = 2000
MIN_SETS_PER_BLOCK = 100
# Growth factor, per pass, of the total number of blocks probed by unconnected sets.
REACH_GROWTH = 32
# A large set counts as several sets toward a block's capacity.
SET_WEIGHT_SQL = "1 + n_shingles / 1000"

SET_SCHEMA = (
    "doc_id bigint, text_sha256 string, n_shingles bigint, set_key string, "
    "n_unique bigint, typicality bigint, prefix array<bigint>, shingles binary"
)
EDGE_TYPE = pa.struct(
    {
        "set_key_a": pa.string(),
        "set_key_b": pa.string(),
        "n_shared": pa.int64(),
        "n_union": pa.int64(),
    }
)


class SimilarPairs(NamedTuple):
    """Similarity join result, with identical sets deduplicated. See ``similar_pairs`` for the columns."""

    members: DataFrame
    links: DataFrame


def _shingle_sets(width: int, bundle: Bundle) -> tuple[np.ndarray, np.ndarray]:
    return Words(pc.ascii_lower(bundle.texts)).shingle_sets(width)


def _build_set_records(
    width: int, percent: int, bundle: Bundle, tally: np.ndarray
) -> dict:
    """Build one set record per document. Only sets that may match get ``shingles`` and their non-unique prefix shingles."""
    shingles, offsets = _shingle_sets(width, bundle)
    levels = frequency_levels(shingles, tally)
    sizes = np.diff(offsets)
    n_unique = arrays.row_sums(levels == 0, offsets)
    prefix_sizes = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
    sets = np.split(shingles, offsets[1:-1])
    digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in bundle.texts]

    typicality = np.zeros_like(sizes)
    prefixes = [None] * len(sets)
    serialized_sets = [None] * len(sets)
    for row in np.flatnonzero(n_unique < prefix_sizes):
        row_levels = levels[offsets[row] : offsets[row + 1]]
        rarest_first = np.argsort(row_levels, kind="stable")
        prefixes[row] = sets[row][rarest_first[n_unique[row] : prefix_sizes[row]]].view(
            np.int64
        )
        serialized_sets[row] = sets[row].tobytes()
        # Treat shingles much rarer than the set's median as edits, so an original scores above its variants.
        n_edited = np.count_nonzero(
            row_levels + 1 < row_levels[rarest_first[sizes[row] // 2]]
        )
        typicality[row] = sizes[row] - 2 * n_edited
    return {
        "doc_id": bundle.doc_ids,
        "text_sha256": digests,
        "n_shingles": sizes,
        # Empty sets must not match each other, so key them by document id and text digest.
        "set_key": [
            xxhash.xxh3_128_hexdigest(
                tokens if len(tokens) else f"{doc_id} {digest}".encode()
            )
            for tokens, doc_id, digest in zip(sets, bundle.doc_ids.to_pylist(), digests)
        ],
        "n_unique": n_unique,
        "typicality": typicality,
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "shingles": pa.array(serialized_sets, pa.binary()),
    }


def _assign_sets_to_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Map each ``set_key`` to the ``host`` of every cell that may contain a match."""
    postings = sets.selectExpr(
        "set_key",
        "n_shingles",
        "n_unique",
        "typicality",
        "posexplode(prefix) AS (place, token)",
    )
    # Length filter: similar sets differ in size by less than one band, so add each to its own band and the next.
    band = f"floor(ln(n_shingles) / {math.log(101 / percent)}D)"
    postings = postings.withColumn(
        "band", F.expr(f"explode(array({band}, {band} + 1))")
    )
    hosts = postings.groupBy("token", "band").agg(
        *alias_columns(
            host="max(struct(typicality, set_key)).set_key",
            smallest="min(n_shingles)",
            n_holders="count(*)",
        )
    )
    # Positional filter: sets have no overlap before their first common shingle, so the rest must meet the threshold.
    positional_filter = f"(100 + {percent}) * (n_shingles - n_unique - place) >= {percent} * (n_shingles + smallest)"
    assignments = lookup_join(
        postings, hosts.filter("n_holders > 1"), ["token", "band"], "inner"
    ).filter(positional_filter)
    return assignments.select("host", "set_key", "n_shingles").distinct()


def _block_counts(members: DataFrame, name: str, sets_per_block: int) -> DataFrame:
    """Compute the number of blocks per cell.

    Block size grows with the square root of cell size: work within a block is quadratic, but every block must be probed.
    """
    capacity = f"least(greatest(2 * sqrt(sum({SET_WEIGHT_SQL})), {MIN_SETS_PER_BLOCK}), {sets_per_block})"
    return members.groupBy("host").agg(
        F.expr(f"ceil(sum({SET_WEIGHT_SQL}) / {capacity}) AS {name}")
    )


def _home_block_expr(count: str) -> str:
    return f"pmod(xxhash64(set_key), {count})"


def _all_blocks_expr(count: str) -> str:
    return f"sequence(0L, {count} - 1)"


def _read_shingle_sets(block: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in block["shingles"]
    ]


def _find_candidates(
    block: pa.Table, sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``searching`` row with its R-tree candidates among the ``indexed`` rows."""
    indexed_rows, query_rows = (
        np.flatnonzero(block[role].to_numpy()) for role in ("indexed", "searching")
    )
    vectors = count_vectors(sets)
    tree = CountRTree(vectors[indexed_rows])
    for query in query_rows:
        yield query, indexed_rows[tree.search(vectors[query], percent)]


def _find_edges_in_block(percent: int, block: pa.Table) -> pa.Table:
    """Return edges that merge the components of every similar pair of an ``indexed`` and a ``searching`` set."""
    component_keys, component_ids = np.unique(
        block["component"].to_numpy(), return_inverse=True
    )
    sets = _read_shingle_sets(block)
    roots = np.arange(len(component_keys))
    for query, candidates in _find_candidates(block, sets, percent):
        for candidate in candidates[
            roots[component_ids[candidates]] != roots[component_ids[query]]
        ]:
            query_root = roots[component_ids[query]]
            candidate_root = roots[component_ids[candidate]]
            if query_root != candidate_root and _is_similar(
                sets[query], sets[candidate], percent
            ):
                roots[roots == max(query_root, candidate_root)] = min(
                    query_root, candidate_root
                )
    merged = np.flatnonzero(roots != np.arange(len(component_keys)))
    return pa.table(
        {
            "a": pa.array(component_keys[merged], pa.string()),
            "b": pa.array(component_keys[roots[merged]], pa.string()),
        }
    )


def _find_pairs_in_block(percent: int, block: pa.Table) -> pa.Table:
    """Return every similar pair of an ``indexed`` and a ``searching`` set exactly once."""
    sets = _read_shingle_sets(block)
    keys = block["set_key"].to_pylist()
    is_indexed = block["indexed"].to_numpy()
    pairs = []
    for query, candidates in _find_candidates(block, sets, percent):
        for candidate in (
            candidates[candidates < query] if is_indexed[query] else candidates
        ):
            n_shared, n_union = _intersection_and_union_sizes(
                sets[query], sets[candidate]
            )
            if 100 * n_shared >= percent * n_union:
                pairs.append(
                    (*sorted((keys[query], keys[candidate])), n_shared, n_union)
                )
    return pa.Table.from_struct_array(pa.array(pairs, EDGE_TYPE))


def _intersection_and_union_sizes(
    shingles: np.ndarray, other: np.ndarray
) -> tuple[int, int]:
    n_shared = np.count_nonzero(
        shingles.take(np.searchsorted(shingles, other), mode="clip") == other
    )
    return n_shared, len(shingles) + len(other) - n_shared


def _is_similar(shingles: np.ndarray, other: np.ndarray, percent: int) -> bool:
    n_shared, n_union = _intersection_and_union_sizes(shingles, other)
    return 100 * n_shared >= percent * n_union


def _search_blocks(assignments: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def find_edges(block: pa.Table) -> pa.Table:
        return _find_edges_in_block(percent, block)

    with_shingles = lookup_join(
        assignments, sets.select("set_key", "shingles"), "set_key", "inner"
    )
    return settle(
        with_shingles.groupBy("host", "block", "visit").applyInArrow(
            find_edges, "a string, b string"
        )
    )


def _assign_blocks(
    members: DataFrame, block: str, visit: str, indexed: bool, searching: bool
) -> DataFrame:
    assignment_columns = alias_columns(
        block=block, visit=visit, indexed=F.lit(indexed), searching=F.lit(searching)
    )
    return members.select("host", "set_key", "component", *assignment_columns)


def _with_component(
    rows: DataFrame,
    components: DataFrame,
    key: str = "set_key",
    name: str = "component",
) -> DataFrame:
    return lookup_join(rows, components.toDF(key, name), key).withColumn(
        name, F.coalesce(name, key)
    )


def _find_unconnected_members(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = _with_component(
        _with_component(members, components), components, "host", "host_component"
    )
    return labelled.filter("component != host_component")


def _assign_unconnected_to_blocks(
    members: DataFrame, unconnected: DataFrame, block_range: range, sets_per_block: int
) -> DataFrame:
    """Build assignments that compare each cell's unconnected sets with its members in ``block_range``."""
    probe_counts = _block_counts(unconnected, "n_visits", sets_per_block)
    home_block = _home_block_expr("n_blocks")
    indexed_members = lookup_join(
        members.filter(f"{home_block} BETWEEN {block_range[0]} AND {block_range[-1]}"),
        probe_counts,
        "host",
        "inner",
    )
    probed_blocks = (
        f"explode(sequence({block_range[0]}L, least({block_range[-1]}L, n_blocks - 1)))"
    )
    probes = _assign_blocks(
        lookup_join(unconnected, probe_counts, "host"),
        probed_blocks,
        _home_block_expr("n_visits"),
        indexed=False,
        searching=True,
    )
    return probes.union(
        _assign_blocks(
            indexed_members,
            home_block,
            f"explode({_all_blocks_expr('n_visits')})",
            indexed=True,
            searching=False,
        )
    )


def _find_components(sets: DataFrame, percent: int, sets_per_block: int) -> DataFrame:
    """Return the connected ``component`` of each set (``node``) that has at least one match."""
    members = settle(_assign_sets_to_cells(sets, percent))
    cells, max_blocks = materialize_with_metrics(
        _block_counts(members, "n_blocks", sets_per_block), n="nvl(max(n_blocks), 0)"
    )
    members = lookup_join(members, cells, "host")
    block_expr = f"explode(if(set_key = host, {_all_blocks_expr('n_blocks')}, array({_home_block_expr('n_blocks')})))"
    assignments = _assign_blocks(
        members.withColumn("component", F.col("set_key")),
        block_expr,
        "0L",
        indexed=True,
        searching=True,
    )
    components = connected_components(_search_blocks(assignments, sets, percent))

    block_range = range(REACH_GROWTH)
    while max_blocks["n"] > max(block_range.start, 1):
        members = members.filter(f"n_blocks > {max(block_range.start, 1)}")
        unconnected, metrics = materialize_with_metrics(
            _find_unconnected_members(members, components), n="count(*)"
        )
        if not metrics["n"]:
            break
        probe_assignments = _assign_unconnected_to_blocks(
            _with_component(members, components),
            unconnected,
            block_range,
            sets_per_block,
        )
        components = connected_components(
            _search_blocks(probe_assignments, sets, percent).union(components)
        )
        block_range = range(block_range.stop, block_range.stop * REACH_GROWTH)
    return components


def _find_all_edges(sets: DataFrame, percent: int, sets_per_block: int) -> DataFrame:
    """Return one ``EDGE_TYPE`` row per similar pair. For each pair of blocks in a cell, the lower one is indexed."""

    def find_pairs(block: pa.Table) -> pa.Table:
        return _find_pairs_in_block(percent, block)

    members = settle(_assign_sets_to_cells(sets, percent))
    members = lookup_join(
        members, _block_counts(members, "n_blocks", sets_per_block), "host"
    )
    block_pairs = members.selectExpr(
        "*",
        f"{_home_block_expr('n_blocks')} AS own",
        f"explode({_all_blocks_expr('n_blocks')}) AS met",
    )
    assignment_columns = alias_columns(
        block="least(own, met)",
        visit="greatest(own, met)",
        indexed="own <= met",
        searching="own >= met",
    )
    with_shingles = lookup_join(
        block_pairs.select("host", "set_key", *assignment_columns),
        sets.select("set_key", "shingles"),
        "set_key",
        "inner",
    )
    schema = "set_key_a string, set_key_b string, n_shared bigint, n_union bigint"
    return (
        with_shingles.groupBy("host", "block", "visit")
        .applyInArrow(find_pairs, schema)
        .distinct()
    )


def _build_rows_and_sets(
    docs: DataFrame, shingle_words: int, min_percent: int, bundle_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return a ``SET_SCHEMA`` record for every input row, and the deduplicated sets that may have a match."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    corpus = Corpus(docs, bundle_bytes)
    shingle_counts = corpus.tally(
        lambda bundle: (_shingle_sets(shingle_words, bundle)[0], None)
    )
    set_records = settle(
        corpus.map(
            partial(_build_set_records, shingle_words, min_percent),
            SET_SCHEMA,
            shingle_counts,
        )
    )
    sets = (
        set_records.filter("shingles IS NOT NULL")
        .drop("doc_id", "text_sha256")
        .dropDuplicates(["set_key"])
    )
    return set_records, settle(sets)


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
    bundle_bytes: int = BATCH_BYTES,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, as defined in ``near_duplicate_groups``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles`` and a ``set_key`` shared by identical
    sets. ``links`` has one row per similar pair: ``set_key_a`` < ``set_key_b``, ``n_shared``, ``n_union``,
    and each set's smallest document id as ``doc_id_a`` and ``doc_id_b``.

    Exact duplicates and repeated rows never add pairs. Null or blank texts have no matches, a set that
    only occurs in rows with null ids gets a null id, and long texts are not truncated. Variants of one
    text can produce quadratically many pairs, so prefer ``near_duplicate_groups`` when groups are enough.
    """
    set_records, sets = _build_rows_and_sets(
        docs, shingle_words, min_percent, bundle_bytes
    )
    members = set_records.select("doc_id", "n_shingles", "set_key")
    min_doc_ids = members.groupBy("set_key").agg(F.min("doc_id"))
    edges = _find_all_edges(sets, min_percent, sets_per_block)
    for side in "ab":
        edges = lookup_join(
            edges,
            min_doc_ids.toDF(f"set_key_{side}", f"doc_id_{side}"),
            f"set_key_{side}",
        )
    return SimilarPairs(members, edges)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
    bundle_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group documents into connected components of pairs with a Jaccard similarity of at least ``min_percent``.

    Each document is represented by its set of ``shingle_words``-word shingles, as 64-bit hashes. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer words forms a single shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group), ``group_size`` in rows, ``group_key`` and ``text_sha256``. Null or blank texts have no matches.
    Repeated rows share a group. Matching ignores ids, so use ``group_key`` to distinguish groups when ids
    are null or duplicated; it is only valid within a single result. ``component_id`` is null if every id
    in the group is null. Long texts are not truncated.
    """
    set_records, sets = _build_rows_and_sets(
        docs, shingle_words, min_percent, bundle_bytes
    )
    rows = set_records.select("doc_id", "text_sha256", "n_shingles", "set_key")
    rows = _with_component(
        rows, _find_components(sets, min_percent, sets_per_block), name="group_key"
    )
    groups = rows.groupBy("group_key").agg(
        *alias_columns(component_id="min(doc_id)", group_size="count(*)")
    )
    return lookup_join(rows, groups, "group_key").select(
        "doc_id", "n_shingles", "component_id", "group_size", "group_key", "text_sha256"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns: smallest id (nulls last), then smallest digest."""
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    return keep_selected_documents(
        docs,
        first_per_key(
            groups, ["group_key"], [F.asc_nulls_last("doc_id"), "text_sha256"]
        ),
    )
