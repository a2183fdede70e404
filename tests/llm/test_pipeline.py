import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.documents import settle
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_rows = [
        (1, "which of these fjords is the deepest in the west"),
        (None, None),
    ]
    spark.createDataFrame(benchmark_rows, "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    texts = [
        " ".join(f"{prefix}{a}{b}" for a in "aeiouy" for b in "bcdfghjklmnpqrst")
        for prefix in "klmnp"
    ]
    rows = [
        *[(1, texts[0]), (2, texts[0]), (2, texts[0])],
        *[(3, texts[1]), (4, texts[1] + " more")],
        *[
            (5, f"{texts[2]} Which of these fjords is the deepest in the West?"),
            (6, f"{texts[3]} " * 300),
        ],
        *[(None, texts[4]), (7, None), (8, ""), (9, "12345")],
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "lang", F.expr("if(doc_id = 3, NULL, 'xx')")
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "lang"]
        docs_df = settle(stage(spark, docs_df, folder))
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 2, 2, 3, 4, 5, 6],
        [None, 2, 3, 4, 5, 6],
        [None, 2, 3, 5, 6],
        [None, 2, 3, 6],
        [None, 2, 3, 6],
    ]
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids) > 0
        for row in docs_df.collect()
    )


def test_empty_corpus(spark, folder):
    make_documents_df(spark, []).withColumn("lang", F.lit("xx")).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
