"""Approximate nearest neighbours by cosine similarity, using multi-probe LSH and exact re-ranking.

For unit vectors, Euclidean distance and cosine similarity give the same ranking. The index has two
layers (Bahmani, Goel and Shinde, 2012). One coarse hash table partitions rows into regions, and a
query is routed only to the regions it probes. Within a region, multiple fine hash tables generate
the candidates. Rows are therefore shuffled once rather than once per table.

To handle skew, a large region's rows are hash-partitioned by id into shards, and its queries into
blocks. Each task searches one shard for one block, even if a third of all vectors share a bucket.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from plantdesk.llm.stable_hashing import HashFamily
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.workspace import materialise

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
# Number of hash functions in the coarse table, and the maximum number of regions probed per query
# regardless of the total region count.
REGION_HASHES, REGION_PROBES = 16, 128
# At twice the maximum distance between unit vectors, buckets are too wide to prune many candidates.
_MAX_BUCKET_WIDTH = 4


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    tables: int = 32,
    hashes: int = 12,
    probes: int = 2048,
    sample_queries: int = 200,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, key, score)`` for each query's ``k`` approximate nearest neighbours.

    Self-matches are excluded. The score is the exact cosine similarity in double precision, with
    ties broken by the smaller key. Bucket widths are tuned on a sample of ``sample_queries``
    queries to reach ``recall`` against a brute-force search of all rows. Every row is indexed and
    buckets are never truncated. Queries with fewer than ``k`` results are retried with wider
    buckets, eventually falling back to brute force.

    Rows with a null key are dropped, as are vectors that are null, empty or zero, contain a null or
    non-finite value, or differ from the most common dimension. Duplicate keys keep their smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors, queries, dimensions = _prepare_vectors(vectors, queries, key, vector)
    family = HashFamily.draw(dimensions, tables, hashes, probes, seed)
    coarse = HashFamily.draw(dimensions, 1, REGION_HASHES, REGION_PROBES, seed + 1)

    sampled_df = queries.orderBy(xxhash64(lit(seed), "id")).limit(sample_queries)
    tuning_df = materialise(sampled_df, "sample-queries")
    ground_truth_df = _brute_force_search(vectors, tuning_df, k).join(
        tuning_df.toDF("query_id", "query"), "query_id"
    )
    # Small enough to broadcast and collect: k rows per sampled query.
    pairs = vectors.join(
        broadcast(materialise(ground_truth_df, "true-neighbours")), "id"
    ).toArrow()
    if len(pairs):
        pair_vectors = [
            _l2_normalise(_to_scaled_matrix(pairs[name]))
            for name in ("query", "vector")
        ]
        # Allocate a quarter of the allowed recall loss to the coarse table.
        coarse = coarse.widened_for(*pair_vectors, 1 - (1 - recall) / 4)
        family = family.widened_for(*pair_vectors, 1 - (1 - recall) * 3 / 4)
    return _multi_probe_search(vectors, queries, k, coarse, family).withColumnRenamed(
        "id", key
    )


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find exact neighbours by brute force, as ground truth for ``find_nearest_neighbours``."""
    vectors, queries, _ = _prepare_vectors(vectors, queries, key, vector)
    return _brute_force_search(vectors, queries, k).withColumnRenamed("id", key)


def _prepare_vectors(
    vectors: DataFrame, queries: DataFrame, key: str, vector: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return both inputs cleaned and materialised as ``(id, vector)``, plus the vector dimension."""

    def clean_vectors(df: DataFrame) -> DataFrame:
        is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
        return materialise(
            df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
            .where(
                col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
            )
            .groupBy("id")
            .agg(F.min("vector").alias("vector")),
            "vectors",
        )

    vectors = clean_vectors(vectors)
    queries = clean_vectors(queries)
    vector_size = size("vector")
    dimensions = vectors.agg(mode(vector_size, True)).first()[0] or 1
    return (
        vectors.where(vector_size == dimensions),
        queries.where(vector_size == dimensions),
        dimensions,
    )


def _multi_probe_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    coarse: HashFamily,
    family: HashFamily,
) -> DataFrame:
    """Run the LSH search, retrying with wider buckets for queries with fewer than ``k`` results."""
    neighbours_df = materialise(
        _search_candidates(*_routed(vectors, queries, coarse), k, family), "neighbours"
    )
    complete_ids_df = neighbours_df.where(col("rank") == k).select("query_id")
    incomplete_df = queries.join(complete_ids_df.toDF("id"), "id", "left_anti")
    if incomplete_df.isEmpty():
        return neighbours_df
    incomplete_df = materialise(incomplete_df, "short-queries")
    if family.width < _MAX_BUCKET_WIDTH:
        retried_df = _multi_probe_search(
            vectors, incomplete_df, k, coarse.widened(4), family.widened(4)
        )
    else:
        retried_df = _brute_force_search(vectors, incomplete_df, k)
    return neighbours_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
        retried_df
    )


def _routed(
    vectors: DataFrame, queries: DataFrame, coarse: HashFamily
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector a ``region`` and explode each query to one row per probed region."""
    num_regions = math.ceil(2 * vectors.count() / SHARD_ROWS) or 1

    @arrow_udf("long")
    def assign_region(batch: pa.Array) -> pa.Array:
        return pa.array(
            coarse.keys(_l2_normalise(_to_scaled_matrix(batch)))[:, 0] % num_regions
        )

    @arrow_udf("array<long>")
    def get_probe_regions(batch: pa.Array) -> pa.Array:
        probe_keys = map(coarse.probe_keys, _l2_normalise(_to_scaled_matrix(batch)))
        return pa.array([np.unique(keys % num_regions) for keys in probe_keys])

    routed_queries_df = materialise(
        queries.withColumn("region", get_probe_regions("vector")), "routed-queries"
    )
    return (
        materialise(
            vectors.withColumn("region", assign_region("vector")), "placed-vectors"
        ),
        routed_queries_df.withColumn("region", explode("region")),
    )


def _brute_force_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return _search_candidates(
        *(df.withColumn("region", lit(0)) for df in (vectors, queries)), k, None
    )


def _search_candidates(
    vectors: DataFrame, queries: DataFrame, k: int, family: HashFamily | None
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    If ``family`` is None, every row in the query's regions is a candidate.
    """

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        neighbours = (
            _find_top_k_in_shard(shard, query_block, k, family)
            if len(shard) and len(query_block)
            else []
        )
        schema = pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in neighbours], schema
        )

    def count_splits(df: DataFrame, output_col: str, split_size: int) -> DataFrame:
        return df.groupBy("region").agg(ceil(count("*") / split_size).alias(output_col))

    shard_counts_df = count_splits(vectors, "shard", SHARD_ROWS)
    block_counts_df = count_splits(queries, "block", BLOCK_QUERIES)
    split_counts_df = materialise(
        shard_counts_df.join(block_counts_df, "region"), "region-cuts"
    )

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        return (
            lookup_join(df, split_counts_df, "region", "inner")
            .withColumn(salt_col, pmod(F.hash("id"), salt_col))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .groupBy("region", "shard", "block")
        )

    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        tiles.applyInArrow(search_tile, "query_id long, id long, score double")
        .select("query_id", rank.alias("rank"), "id", "score")
        .where(col("rank") <= k)
    )


def _find_top_k_in_shard(
    shard: pa.Table, query_block: pa.Table, k: int, family: HashFamily | None
) -> list[tuple[int, int, float]]:
    vectors = _to_scaled_matrix(shard["vector"])
    queries = _to_scaled_matrix(query_block["vector"])
    ids = shard["id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    candidates = [slice(None)] * len(queries)
    if family:
        candidates = family.candidates(_l2_normalise(queries), _l2_normalise(vectors))
    neighbours = []
    for query_id, query, rows in zip(
        query_block["id"].to_pylist(), queries, candidates
    ):
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        dot_products = np.einsum("ij,j->i", vectors[rows], query)
        scores, candidate_ids = (
            dot_products / (norms[rows] * np.linalg.norm(query)),
            ids[rows],
        )
        keep_mask = candidate_ids != query_id
        if len(scores) > k + 1:
            keep_mask &= scores >= np.partition(scores, -k - 1)[-k - 1]
        scores, candidate_ids = scores[keep_mask], candidate_ids[keep_mask]
        neighbours += [
            (query_id, candidate_ids[i], scores[i])
            for i in np.lexsort([candidate_ids, -scores])[:k]
        ]
    return neighbours


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling prevents overflow without changing cosine similarities.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
