"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes the session, the output of the previous stage, and the corpus directory. All stages
but the last only filter rows and preserve the input schema. The first stage drops rows without
text, and the second keeps one row from each set of duplicates. A row with a null id is kept unless
an exact or near duplicate has an id. An empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.documents import settle, resolve_tokenizer_path
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.language_id import drop_unidentified, train_language_model
from quayside.llm.queries import PIECE_VOCABULARY, read_table
from quayside.llm.sentence_pieces import PieceModel, encode_pieces


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one of the languages learned from the ``lang`` labels."""
    return drop_unidentified(docs, train_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% Jaccard similarity of five-word shingles and keep the smallest id of each."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item of the folder's ``benchmark.parquet``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout and verify that it decodes to the original text."""
    return encode_pieces(docs, PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY)))


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("sentence_pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents.parquet``. Each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
