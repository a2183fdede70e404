"""Nearest-neighbour search and k-means clustering of vessels by the species mix of their catch."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import alias_columns
from quayside.operators.chunks import runs_in_tasks
from quayside.operators.joins import lookup_join
from quayside.operators.ranking import with_row_index
from quayside.operators.rows import top_n_per_key
from quayside.staging import stage, stage_with_metrics, stage_with_schema

# Sort keys that place similar vessels close together: the top species ordered by weight,
# the top two regardless of order, and the top three regardless of order.
ORDERINGS = [
    "slice(species, 1, 4)",
    "concat(sort_array(slice(species, 1, 2)), slice(species, 3, 1))",
    "concat(sort_array(slice(species, 1, 3)), slice(species, 1, 1))",
]
VESSELS_PER_CHUNK = 512

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
CLUSTERING_SEEDS = (1, 2, 3)
ENTRIES = "inline(arrays_zip(species, shares))"


def species_profiles(landings: DataFrame) -> DataFrame:
    """Return each vessel's ``total_kg`` with arrays of its ``species`` and their weight ``shares``, largest first."""
    return (
        landings.where("fartoy_id IS NOT NULL AND art IS NOT NULL AND rundvekt > 0")
        .groupBy("fartoy_id", "art")
        .agg(*alias_columns(kg="sum(rundvekt)"))
        .groupBy("fartoy_id")
        .agg(
            *alias_columns(
                total_kg="sum(kg)",
                mix="sort_array(collect_list(struct(kg, art)), false)",
            )
        )
        .selectExpr(
            "fartoy_id",
            "total_kg",
            "mix.art AS species",
            "transform(mix.kg, kg -> kg / total_kg) AS shares",
        )
    )


@runs_in_tasks
def _top_k_in_chunk(run: pd.DataFrame, count: int) -> pd.DataFrame:
    """Return each vessel's ``count`` nearest neighbours by cosine similarity within the chunk ``run``."""
    run = run.drop_duplicates("fartoy_id").sort_values("fartoy_id")
    ids = run["fartoy_id"].to_numpy()
    row_idx = np.repeat(np.arange(len(ids)), run["species"].map(len))
    col_idx, species = pd.factorize(np.concatenate(run["species"].to_list()))
    matrix = np.zeros((len(ids), len(species)))
    matrix[row_idx, col_idx] = np.concatenate(run["shares"].to_list())
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    # Round so that floating-point summation order does not affect tie-breaking.
    similarities = (matrix @ matrix.T).round(10)
    np.fill_diagonal(similarities, -1.0)
    k = min(count, len(ids) - 1)
    vessel_idx = np.repeat(np.arange(len(ids)), k)
    peer_idx = np.argsort(-similarities, axis=1, kind="stable")[:, :k].ravel()
    return pd.DataFrame(
        {
            "fartoy_id": ids[vessel_idx],
            "peer_id": ids[peer_idx],
            "similarity": similarities[vessel_idx, peer_idx],
        }
    )


def similar_vessels(
    profiles: DataFrame, count: int, run_length: int = VESSELS_PER_CHUNK
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours by cosine similarity for each row of ``species_profiles``.

    Uses the sorted-neighbourhood method. Vessels are sorted by each of ``ORDERINGS`` and split into chunks
    of ``run_length`` with 50% overlap, so each is compared with at least half a chunk on either side.
    The cost is linear in the number of vessels, even if most profiles are similar, and the result does
    not depend on the partitioning. The similarities are exact, but a closer neighbour can be missed.
    """

    def find_chunk_neighbours(run: pd.DataFrame) -> pd.DataFrame:
        return _top_k_in_chunk(run, count)

    stride = max(run_length // 2, len(ORDERINGS) * (count + 1))
    orderings_expr = f"posexplode(array({', '.join(ORDERINGS)})) AS (ordering, leading)"
    share_keys = [
        F.expr("floor(float(shares[0] * 10))"),
        F.expr("float(get(shares, 1))"),
    ]
    sort_keys = ["ordering", "leading", *share_keys, "fartoy_id"]
    indexed = with_row_index(
        stage(profiles.drop("total_kg")).selectExpr("*", orderings_expr),
        sort_keys,
        "place",
    )
    chunks = indexed.selectExpr(
        "fartoy_id",
        "species",
        "shares",
        f"explode(array(place div {stride}, place div {stride} + 1)) AS run",
    )
    neighbours = chunks.groupBy("run").applyInPandas(
        find_chunk_neighbours, "fartoy_id string, peer_id string, similarity double"
    )
    pairs = neighbours.repartition("fartoy_id").groupBy("fartoy_id", "peer_id")
    candidates = pairs.agg(*alias_columns(similarity="max(similarity)"))
    top_peers = top_n_per_key(
        candidates, ["fartoy_id"], [F.desc("similarity"), "peer_id"], count, "peer_rank"
    )
    return top_peers.select("fartoy_id", "peer_rank", "peer_id", "similarity")


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    """Add ``features``, a sparse vector of the shares with one dimension per species."""
    entries = profiles.selectExpr("fartoy_id", "total_kg", ENTRIES)
    species_index = with_row_index(
        entries.select("species").distinct(), ["species"], "axis"
    )
    indexed_profiles = (
        lookup_join(entries, species_index, "species")
        .groupBy("fartoy_id", "total_kg")
        .agg(
            *alias_columns(
                mix="sort_array(collect_list(struct(int(axis) AS axis, species, shares)))"
            )
        )
    )
    vector_expr = f"struct(0Y AS type, {species_index.count()} AS size, mix.axis AS indices, mix.shares AS values) AS features"
    vectors = indexed_profiles.selectExpr(
        "fartoy_id", "total_kg", "mix.species", "mix.shares", vector_expr
    )
    return stage_with_schema(
        vectors, StructType([*profiles.schema, StructField("features", VectorUDT())])
    )


def cluster_species_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each row of ``species_profiles`` to a k-means cluster and compute its squared distance to the centroid."""
    profiles, metrics = stage_with_metrics(profiles, n="count(*)")
    if metrics["n"]:
        vectors = _with_feature_vectors(profiles)
        # Only the row solver handles having fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters,
            maxIter=1000,
            tol=1e-3,
            solver="row",
            predictionCol="cluster_no",
        )
        models = (k_means.setSeed(seed).fit(vectors) for seed in CLUSTERING_SEEDS)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)
    else:
        assignments = profiles.withColumn("cluster_no", F.lit(0))

    # |profile - mean|^2 = |mean|^2 + sum(share * (share - 2 * mean)), summing over only the vessel's own species.
    shares = assignments.selectExpr("fartoy_id", "total_kg", "cluster_no", ENTRIES)
    cluster_window = "OVER (PARTITION BY cluster_no)"
    centroids = (
        shares.groupBy("cluster_no", "species")
        .agg(*alias_columns(summed="sum(shares)"))
        .selectExpr(
            "cluster_no", "species", f"summed / sum(summed) {cluster_window} AS mean"
        )
        .selectExpr("*", f"sum(mean * mean) {cluster_window} AS mean_norm")
    )
    return (
        lookup_join(shares, centroids, ["cluster_no", "species"])
        .groupBy("fartoy_id", "total_kg", "cluster_no")
        .agg(
            *alias_columns(
                squared_distance="greatest(max(mean_norm) + sum(shares * (shares - 2 * mean)), 0)"
            )
        )
    )
