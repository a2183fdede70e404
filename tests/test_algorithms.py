"""Test the generic distributed operators against brute force, using low limits to exercise large-data code paths."""

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from quayside.operators import graph
from quayside.operators.edit_distance import edit_distance_join
from quayside.operators.graph import connected_components, nearest_sources
from quayside.operators.lending import shared_borrower_pairs
from quayside.operators.ranking import exact_percentiles, value_ranks
from quayside.operators.rows import flag_duplicates
from quayside.plans import audits
from quayside.plans.fleet import Fleet
from quayside.plans.sql import build_statement
from tests.builders import values
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.fixture(scope="module")
def samples() -> dict:
    rng = random.Random(3)
    return {
        "spread": [rng.gauss(0, 1000) for _ in range(400)],
        "narrow": [5 + rng.random() * 1e-9 for _ in range(400)] + [5.001, 4.999],
        "tied": [float(rng.choice([-1, 0, 0, 0, 7])) for _ in range(101)],
        "single": [4.0],
        None: [1.0, 1e300],
    }


def create_sample_df(spark, samples):
    rows = [
        (group, value) for group, sample in samples.items() for value in [*sample, None]
    ]
    return spark.createDataFrame([*rows, ("no values", None)], "grp string, x double")


@pytest.mark.parametrize("values_per_task", [5, 1_000_000])
def test_percentiles_are_exact(spark, samples, values_per_task):
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "upper": 0.95,
        "greatest": 1.0,
    }
    result = exact_percentiles(
        create_sample_df(spark, samples), ["grp"], "x", quantiles, values_per_task
    ).collect()
    assert len(result) == len(samples)
    for group, n, *actual in result:
        assert n == len(samples[group])
        assert actual == pytest.approx(
            np.quantile(samples[group], list(quantiles.values())), rel=1e-14, abs=0
        )


def test_ranks_count_smaller_equal_and_greater_values(spark, samples):
    expected = {
        (
            group,
            x,
            sum(y < x for y in sample),
            sample.count(x),
            sum(y > x for y in sample),
            len(sample),
        )
        for group, sample in samples.items()
        for x in sample
    }
    result = values(value_ranks(create_sample_df(spark, samples), ["grp"], "x"))
    assert len(result) == len(expected) and set(result) == expected


def test_flags_all_but_one_row_per_duplicate_group(spark):
    df = spark.createDataFrame(
        zip(["a"] + ["b"] * 10 + ["c"] * 11 + [None] * 23), "name string"
    )
    counts_df = (
        flag_duplicates(df, "again", per_task=10)
        .groupBy("name")
        .pivot("again", [False, True])
        .count()
    )
    assert values(counts_df) == [
        (None, 1, 22),
        ("a", 1, None),
        ("b", 1, 9),
        ("c", 1, 10),
    ]


def test_edit_distance_join_matches_brute_force_across_string_lengths(spark):
    rng = random.Random(5)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(["", "a", "🐟"])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("abø", k=length))
        for length in (1, 2, 3, 6, 30, 31, 32, 33, 34, 35, 50)
    ]
    queries, candidates = (
        {add_typos(base) for base in base_strings * 6} for _ in range(2)
    )
    candidate_pairs = [
        (a, b) for a in queries for b in candidates if abs(len(a) - len(b)) <= 2
    ]
    expected = {
        (a, b, edit_distance(a, b))
        for a, b in candidate_pairs
        if edit_distance(a, b) <= 2
    }
    matches_df = edit_distance_join(
        spark.createDataFrame(zip(queries), "query string"),
        spark.createDataFrame(zip(candidates), "name string"),
        2,
    )
    assert set(values(matches_df)) == expected


def test_vessel_names_match_nearest_registered_name(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    vessel_ids_by_name = defaultdict(list)
    for vessel_id, _, name, *_ in connection.sql(
        build_statement("current_register")
    ).fetchall():
        vessel_ids_by_name[(name or "").strip(" ").upper()].append(vessel_id)
    raw_name_rows = connection.sql(
        "SELECT fartoynavn FROM fangstdata WHERE fartoy_id IS NULL"
    ).fetchall()
    reported_names = [(name or "").strip(" ").upper() for (name,) in raw_name_rows]
    expected = []
    for reported_name in set(reported_names) - {""}:
        distance, name = min(
            (edit_distance(reported_name, name), name)
            for name in vessel_ids_by_name
            if name
        )
        ids = vessel_ids_by_name[name]
        unique_id = ids[0] if len(ids) == 1 else None
        match = (
            (name, distance, len(ids), unique_id)
            if distance <= 2
            else (None, None, 0, None)
        )
        expected.append((reported_name, reported_names.count(reported_name), *match))
    assert_same_rows(audits.vessel_name_matches(spark, awkward_dir).collect(), expected)


def test_creditor_pairs_match_sql_when_borrower_is_split_into_blocks(
    spark, awkward_dir
):
    pairs_df = shared_borrower_pairs(
        Fleet(spark, awkward_dir).current_liens, creditors_per_block=2
    )
    assert_matches_sql(pairs_df, build_statement("shared_borrower_pairs"), awkward_dir)


def generate_graph_edges(chain_length: int) -> list[tuple[str, str]]:
    rng = random.Random(11)
    chain_edges = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(chain_length)]
    hub_edges = [("hub", f"s{n}") for n in range(100)]
    random_edges = [
        (f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(50)
    ]
    return [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *random_edges[:5],
        ("loop", "loop"),
        ("Ｚ", "between"),
        ("between", "🐟"),
    ]


def create_edge_df(spark, edges):
    return spark.createDataFrame(edges, "a string, b string")


def search(
    edges: list[tuple[str, str]], sources: list[str]
) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = {
        source: (0, source) for source in sorted(sources) if source in neighbours
    }
    queue = list(visited)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


@pytest.mark.parametrize("chunk_size", [8, 100_000])
def test_connected_components_of_chains_hubs_and_cycles(spark, chunk_size):
    edges = generate_graph_edges(chain_length=500)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_edge_df(spark, edges), chunk_size
    ).collect():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        sorted(nodes) == sorted(search(edges, [component]))
        for component, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize(("chunk_size", "chain_length"), [(40, 60), (100_000, 3000)])
def test_nearest_sources_by_distance_then_name(spark, chunk_size, chain_length):
    edges = generate_graph_edges(chain_length)
    sources = ["c0000", "c0010", "s7", "s30", "t1", "t2", "🐟", "Ｚ", "absent"]
    result_df = nearest_sources(
        create_edge_df(spark, edges),
        spark.createDataFrame(zip(sources), "node string"),
        chunk_size,
    )
    assert_same_rows(
        result_df.collect(),
        [(node, *label) for node, label in search(edges, sources).items()],
    )


def test_chain_traversal_processes_one_frontier_chunk_per_pass(spark, monkeypatch):
    edges = [(str(n * 37 % 101), str((n + 1) * 37 % 101)) for n in range(80)]
    chunks_per_pass = []

    def spy_improvements(edges, seeds, known, original_fn=graph._improvements):
        chunks_per_pass.append(len({row.chunk for row in seeds.collect()}))
        return original_fn(edges, seeds, known)

    monkeypatch.setattr(graph, "_improvements", spy_improvements)
    result_df = nearest_sources(
        create_edge_df(spark, edges), spark.sql("SELECT '0' AS node"), chunk_size=10
    )
    assert_same_rows(
        result_df.collect(),
        [(node, *label) for node, label in search(edges, ["0"]).items()],
    )
    assert len(chunks_per_pass) <= len(edges) / 2 and max(chunks_per_pass) == 1
