import random
from collections import Counter

import pytest
import regex

from quayside.llm import decontamination
from quayside.llm.decontamination import drop_contaminated, find_benchmark_items
from quayside.llm.documents import settle
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("percent, block_bytes", [(80, 10**6), (50, 4000)])
def test_benchmark_overlap_matches_brute_force(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = list(
        enumerate(
            generate_text(rng, n_words)
            for n_words in (5, 6, 8, 13, 20, 21, 36, 37, 60, 130, 300) * 2
        )
    )
    rows = generate_edge_case_rows(rng) + [
        (1, f"{generate_text(rng, 50_000)} {items[3][1]}")
    ]
    for doc_id in range(10, 200):
        edited_item = apply_random_edits(rng, rng.choice(items)[1], rng.randrange(4))
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(200))} {edited_item} {rng.choice(items)[1][:150]}",
            )
        )
    items += [items[0], (50, None), (51, "?!"), (52, "One."), (53, items[4][1])]

    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    expected = Counter()
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        overlaps = [
            (item_id, len(item_shingles & doc_shingles), len(item_shingles))
            for item_id, item_shingles in shingles_by_item.items()
            if item_shingles
        ]
        matches = tuple(
            (item_id, n / size)
            for item_id, n, size in overlaps
            if 100 * n >= percent * size
        )
        expected[
            doc_id,
            bool(matches),
            len(matches),
            max((containment for _, containment in matches), default=0),
            matches,
        ] += 1
    result_df = find_benchmark_items(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        5,
        percent,
        block_bytes,
    )
    assert collect_multiset(result_df, "*") == expected


@pytest.mark.parametrize("block_bytes", [10**6, 30])
def test_drops_document_containing_reformatted_item(spark, block_bytes):
    item = "Which of these fjords is the deepest in the west?"
    reformatted_item = "“" + "!!\n".join(item.upper().split())
    docs_df = make_documents_df(
        spark, [(1, reformatted_item), (2, item[:28]), (None, None), (2, item[:28])]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(None, item)]), block_bytes=block_bytes
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id") == Counter([(2,), (2,), (None,)])


def test_rows_with_duplicate_ids_are_checked_independently_in_every_block(spark):
    rng = random.Random(3)
    items = list(enumerate(generate_text(rng, 20) for _ in range(12)))
    clean_text = generate_text(rng, 50)
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (clean_text, clean_text, None, *(text for _, text in items))
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), block_bytes=700
    )
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in rows if row[1] in (clean_text, None)
    )


def test_multi_block_benchmark_does_not_copy_or_shuffle_text(
    spark, monkeypatch, capsys
):
    staged_dfs = []

    def settle_spy(df):
        staged_dfs.append(settle(df))
        return staged_dfs[-1].hint("merge")

    monkeypatch.setattr(decontamination, "settle", settle_spy)
    rng = random.Random(4)
    items = list(enumerate(generate_text(rng, 20) for _ in range(12)))
    rows = [
        (0, " ".join(text for _, text in items)),
        *((doc_id, generate_text(rng, 50)) for doc_id in range(1, 100)),
    ]
    result_df = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), block_bytes=700
    )
    assert collect_multiset(result_df, "n_items") == Counter({(12,): 1, (0,): 99})
    assert len(staged_dfs) > 1 and all(df.count() <= 1 for df in staged_dfs)
    result_df.explain("formatted")
    shuffle_inputs = regex.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "text" in columns or "document" in columns for columns in shuffle_inputs
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_benchmark_items(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert collect_multiset(result_df, "*") == Counter([(1, False, 0, 0, ())])
