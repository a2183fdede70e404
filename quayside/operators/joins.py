"""Equi-joins that handle skewed join keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Both the row count above which a key is hot and its number of salt buckets.
# Only the ``MAX_HOT_KEYS`` most frequent hot keys are salted.
SPLITS_PER_HOT_KEY = 1000
MAX_HOT_KEYS = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``, keeping the join eligible for Spark's skew join optimisation.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The result has the columns of ``df``
    followed by the non-key columns of ``lookup_df``. Null keys match only if ``nulls_match`` is set.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if its size is under the threshold. Otherwise
    adaptive query execution (AQE) splits skewed partitions, but only if the join has its own shuffle
    on both sides and no downstream operator relies on its partitioning. Neither holds for a join
    adjacent to a ``groupBy`` or another join on the same key. Adding a hash of the keys to the join
    condition leaves the result unchanged and gives this join a partitioning no other operator shares.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_keys = [f"looked_up_{key}" for key in keys]
    seed = zlib.crc32(" ".join(lookup_df.columns).encode())
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"hash({seed}, {', '.join(keys)}) = hash({seed}, {', '.join(lookup_keys)})",
        *(
            f"{key} {equality_op} {lookup_key}"
            for key, lookup_key in zip(keys, lookup_keys)
        ),
    ]
    renamed = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*lookup_keys)


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join_many(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` against a lookup table that may itself be skewed.

    AQE cannot split the right side of a left join, so that side's hot keys are salted and the
    matching left rows are replicated to every salt bucket. There are fewer replicas than matches.
    The key columns of ``lookup_df`` are read twice. Salting is skipped if Spark will broadcast
    ``lookup_df``, since no shuffle is needed.
    """
    if _will_be_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys)
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_struct = F.struct(*keys)
    frequent_keys = (
        lookup_df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(f"count > {SPLITS_PER_HOT_KEY}")
    )
    hot_keys = (
        frequent_keys.orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .agg(F.collect_list(key_struct))
    )
    is_hot = F.array_contains(hot_keys.scalar(), key_struct)
    salt_bucket = F.expr(
        f"1 + pmod(hash(*, spark_partition_id()), {SPLITS_PER_HOT_KEY})"
    )
    salted = lookup_df.withColumn("salt", F.when(is_hot, salt_bucket).otherwise(0))
    replicated = df.withColumn("salt", is_hot.cast("int"))
    replicated = replicated.withColumn(
        "salt", F.expr(f"explode(sequence(salt, salt * {SPLITS_PER_HOT_KEY}))")
    )
    joined = lookup_join(
        replicated, salted.withColumn("is_match", F.lit(True)), [*keys, "salt"]
    )
    return joined.filter("is_match OR salt = 0").drop("salt", "is_match")
