import random
from collections import Counter

import duckdb

from quayside.llm.__main__ import main
from quayside.llm.cuckoo import CuckooFilter
from quayside.llm.exact_dedup import (
    Shard,
    TextIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from quayside.llm.queries import EXACT_COPIES_SQL
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    sha256,
    generate_overlapping_rows,
)


def test_filter_resizes_and_deletes_without_false_negatives():
    rng, shard = random.Random(0), Shard()
    digests = [rng.randrange(-(2**63), 2**63) for _ in range(5000)]
    for digest in digests:
        shard.insert(digest, b"text", 1, 1)
    assert shard.filter.n_buckets == 2048 > CuckooFilter().n_buckets
    for digest in digests[:2500]:
        shard.delete(digest, b"text")
    reloaded = CuckooFilter(bytes(shard.filter))
    assert all(digest in reloaded for digest in digests[2500:])
    assert sum(digest in reloaded for digest in digests[:2500]) <= 3


def test_filter_hits_are_verified_against_content():
    shard = Shard()
    shard.insert(8, b"one", 1, 1)
    assert 9 in shard.filter
    shard.delete(9, b"one")
    shard.insert(9, b"same fingerprint", 2, 1)
    shard.insert(8, b"same digest", 3, 1)
    shard.delete(8, b"one")
    shard.insert(8, b"same digest", None, 2)
    assert sorted(shard.entries()) == [
        (8, b"same digest", 3, 3),
        (9, b"same fingerprint", 2, 1),
    ]


def test_duplicate_groups_match_brute_force(spark):
    long_text = "long " * 200_000
    rows = [
        *generate_overlapping_rows(1),
        *((10_000 + n, "hot") for n in range(300)),
        (1, long_text),
        (2, long_text),
        (3, long_text + "."),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(ids) - {None}, default=None)
        expected[doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text or "")] += 1
    assert (
        collect_multiset(
            exact_duplicates(make_documents_df(spark, rows), shard_bytes=100_000), "*"
        )
        == expected
    )


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    initial_index = TextIndex.empty(spark, 2).insert(
        make_documents_df(spark, [(n, f"text {n % 900}") for n in range(1000)])
    )
    initial_index.rows.write.parquet(str(tmp_path / "index"))
    index = TextIndex(spark.read.parquet(str(tmp_path / "index")), 2)
    index = index.delete(
        make_documents_df(spark, [(None, f"text {n}") for n in range(2, 950)])
    )
    index = index.insert(make_documents_df(spark, [(5, "text 1"), (7, "text 2")]))
    assert collect_multiset(index.groups(), "*") == Counter(
        [
            (sha256("text 0"), 900, 2),
            (sha256("text 1"), 901, 3),
            (sha256("text 2"), 7, 1),
        ]
    )
    new_docs_df = make_documents_df(spark, [(1, "text 1"), (2, "text 3")])
    assert dict(
        index.look_up(new_docs_df).select("doc_id", "group_size").collect()
    ) == {1: 3, 2: None}


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (2, "A"),
            (None, "b"),
            (None, "b"),
            (3, ""),
            (4, None),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        [(2, "a", "mine"), (2, "A", "mine"), (None, "b", "mine"), (4, None, "mine")]
    )


def test_handles_empty_corpus(spark):
    assert exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_cli_report_matches_reference_sql(spark, sample_dir, tmp_path):
    main(["exact_copies", "--corpus", sample_dir, "--output", str(tmp_path / "copies")])
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", EXACT_COPIES_SQL
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "copies")), *expected.columns
    ) == Counter(expected.fetchall())
