import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm import jaccard_join, queries
from quayside.llm.count_tree import CountRTree, count_vectors
from quayside.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.brute_force import (
    GROUP_COLUMNS,
    jaccard_groups,
    jaccard_links,
    shingle_set,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    generate_text,
    generate_overlapping_rows,
)


def test_rtree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    base_sets = rng.integers(0, 2**63, (30, 200), np.uint64)
    token_sets = [
        tokens[rng.random(200) < 0.93] for tokens in base_sets for _ in range(10)
    ]
    vectors = count_vectors(token_sets)
    tree = CountRTree(vectors)
    for query_idx in range(0, 300, 7):
        candidates = set(tree.search(vectors[query_idx], 85).tolist())
        query_set = set(token_sets[query_idx])
        expected = {
            n
            for n, other in enumerate(map(set, token_sets))
            if 100 * len(query_set & other) >= 85 * len(query_set | other)
        }
        assert expected <= candidates and len(candidates) <= 10


@pytest.mark.parametrize(
    "width, percent, sizes",
    [(4, 85, {}), (5, 80, {"bundle_bytes": 2000}), (2, 60, {"sets_per_block": 4})],
)
def test_groups_match_brute_force(spark, width, percent, sizes):
    rows = generate_overlapping_rows(percent, 150)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), width, percent, **sizes
    )
    assert collect_multiset(groups_df, *GROUP_COLUMNS) == jaccard_groups(
        rows, width, percent
    )


def test_large_cluster_split_across_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REACH_GROWTH", 3)
    rng = random.Random(3)
    texts = [generate_text(rng, 150)]
    for _ in range(200):
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randrange(1, 5)
            )
        )
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), 4, 85, sets_per_block=10
    )
    assert collect_multiset(groups_df, *GROUP_COLUMNS) == jaccard_groups(rows, 4, 85)


@pytest.mark.parametrize(
    "width, percent, sizes", [(4, 85, {}), (2, 70, {"sets_per_block": 4})]
)
def test_pairs_match_brute_force(spark, width, percent, sizes):
    rng = random.Random(6)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 20_000)
    variants = [
        apply_random_edits(rng, original, rng.randrange(4)) for _ in range(40)
    ] + [long_text, f"{long_text} end"]
    rows = [
        *generate_overlapping_rows(percent),
        *enumerate(variants, 6000),
        (None, f"{original} end"),
    ]
    members_df, pairs_df = similar_pairs(
        make_documents_df(spark, rows), width, percent, **sizes
    )
    actual = Counter(
        (frozenset((row.doc_id_a, row.doc_id_b)), row.n_shared, row.n_union)
        for row in pairs_df.collect()
    )
    assert actual == jaccard_links(rows, width, percent) and len(actual) > 40
    set_sizes = Counter(
        (doc_id, len(shingle_set(text, width))) for doc_id, text in rows
    )
    assert collect_multiset(members_df, "doc_id", "n_shingles") == set_sizes


def test_exact_duplicates_share_set_key_and_add_no_pairs(spark):
    text = generate_text(random.Random(7), 104)
    members_df, pairs_df = similar_pairs(
        make_documents_df(
            spark, [*((n, text) for n in range(500)), (500, f"{text} more")]
        )
    )
    assert collect_multiset(members_df.groupBy("set_key").count(), "count") == Counter(
        [(500,), (1,)]
    )
    assert collect_multiset(pairs_df, "n_shared", "n_union") == Counter([(100, 101)])


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"t{n}" for n in range(40)]
    rng = random.Random(4)
    long_text = generate_text(rng, 40_000)
    texts = [words[:20], words[:17], words[20:40], words[20:36]]
    texts += [
        [long_text],
        [long_text, "end"],
        [long_text, generate_text(rng, 9000, 10**6)],
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))), 1, 85
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(5)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    null_id_text = generate_text(rng, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (2, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = make_documents_df(spark, [*rows, (7, None), (8, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(2, text), (2, other_text), (None, null_id_text), (7, None), (8, "")]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert [df.count() for df in similar_pairs(make_documents_df(spark, []))] == [0, 0]


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir), *GROUP_COLUMNS
    ) == jaccard_groups(sample_rows, 4, 85)
