"""Each operator applied to all of a folder's ``documents.parquet``, with texts reported as digests."""

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.llm import pii_candidates, secret_scan
from quayside.llm.decontamination import find_benchmark_items
from quayside.llm.documents import resolve_tokenizer_path
from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.jaccard_join import near_duplicate_groups
from quayside.llm.language_id import identify_languages, train_language_model
from quayside.llm.pii import find_personal_data, train_detector
from quayside.llm.sentence_pieces import PieceModel, encode_pieces
from quayside.llm.spans import span_report
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.token_counts import count_tokens
from quayside.operators.rows import repartition_small_scan

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Hold out a quarter of the documents from training. Documents with a null id are in neither split.
HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"

# DuckDB equivalent of ``exact_copies``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(storage.join_path(folder, f"{name}.parquet"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 100 bytes that occur earlier."""
    return remove_repeated_bytes(read_table(spark, folder), min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, folder), shingle_words=4, min_percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing passages of at least 13 words that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder), min_words=13).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_duplicates(read_table(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the items of ``benchmark.parquet`` of which it has 80% of the five-word shingles."""
    return find_benchmark_items(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, folder)
    predictions = identify_languages(
        repartition_small_scan(docs),
        train_language_model(docs.filter(f"NOT ({HOLDOUT_FILTER})")),
    )
    return predictions.selectExpr(
        "doc_id", f"({HOLDOUT_FILTER}) IS TRUE AS held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    findings = find_personal_data(read_table(spark, folder), train_detector())
    return span_report(
        findings, pii_candidates.BASE_KINDS, "bigint(size(spans)) AS n_spans"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans in each document, treating the document as a repository and its source as the owner."""
    findings = secret_scan.scan_secrets(
        read_table(spark, folder), owner="source", repository="doc_id"
    )
    verdict_counts = [
        f"bigint(size(filter(spans, span -> span.verdict = '{v}'))) AS n_{v}"
        for v in ("live", "example")
    ]
    return span_report(findings, secret_scan.BASE_KINDS, *verdict_counts)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag documents that exceed a 512-token context window."""
    return count_tokens(
        repartition_small_scan(read_table(spark, folder)),
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        limit=512,
    )


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, verified by a round-trip decode."""
    return encode_pieces(
        repartition_small_scan(read_table(spark, folder)),
        PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)),
    )
