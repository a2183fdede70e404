"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "bundle",
    "rank",
    "kept",
    "score",
    "spans",
    "text_sha256",
    "document",
    "copy_no",
    "owner",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), "doc_id bigint, text string"
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate nulls, blanks, duplicate rows, duplicate IDs, periodic text and characters of every UTF-8 length."""
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    shared_passage = generate_text(rng, 30)
    return [
        (-5, "blåbær 鱼 🐟 " * 30),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "a" * 700),
        (9007, "abc" * 35),
        (9008, "\x00" * 150 + " x y\x1c\x85z" + "\x00" * 120),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, f"{shared_passage} {generate_text(rng, 20)}"),
        (9010, f"{generate_text(rng, 20)} {shared_passage}"),
        (9011, "\n " + duplicate_text.replace(" ", " \t") + "\n"),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def generate_overlapping_rows(seed: int, n_rows: int = 90) -> list[tuple]:
    """Generate duplicates, near-duplicates, excerpts and edge cases, with boilerplate in a third of the texts."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 30)
    texts = [generate_text(rng, 80)]
    while len(texts) < n_rows:
        source_text = rng.choice(texts)
        excerpt = source_text[rng.randrange(len(source_text)) :][
            : rng.randrange(40, 200)
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(12))} {boilerplate} {generate_text(rng, rng.randrange(12))}",
            rng.choice(
                [source_text, apply_random_edits(rng, source_text, rng.randrange(1, 4))]
            ),
            f"{generate_text(rng, rng.randrange(1, 60))} {excerpt} {generate_text(rng, rng.randrange(60), vocabulary=2)}",
        ]
    rows = list(
        zip(rng.sample(range(5000), len(texts)), texts)
    ) + generate_edge_case_rows(rng)
    rng.shuffle(rows)
    return rows


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
