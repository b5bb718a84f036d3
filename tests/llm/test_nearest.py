import math
from itertools import product

import numpy as np
import pytest

from plantdesk.llm import nearest, queries
from plantdesk.llm.nearest import find_exact_neighbours, find_nearest_neighbours
from plantdesk.llm.stable_hashing import HashFamily
from plantdesk.llm.tables import read_corpus_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(
    rows: list[tuple], query_ids: range, k: int
) -> dict[tuple, float]:
    ids, vectors = (np.array(column) for column in zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        scores = vectors @ vectors[ids == query_id][0]
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        neighbours |= {(query_id, ids[row]): scores[row] for row in top_k}
    return neighbours


def compute_recall(result, expected: dict[tuple, float]) -> float:
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in collect_sorted_rows(result)
    }
    assert len(actual) == len(expected)
    hits = actual.keys() & expected.keys()
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
    return len(hits) / len(expected)


def test_buckets_are_probed_in_ascending_distance_from_query():
    family = HashFamily.draw(dimensions=5, tables=2, hashes=3, probes=20, seed=1)
    query = np.random.default_rng(2).standard_normal(5)
    projections = family.directions @ query + family.shifts
    costs = {}
    for table_idx, perturbation in product(range(2), product([-1, 0, 1], repeat=3)):
        slots = np.floor(projections[table_idx]).astype(np.int64) + perturbation
        gaps = projections[table_idx] - projections[table_idx].clip(slots, slots + 1)
        costs[(slots * family.multipliers[table_idx]).sum()] = gaps @ gaps
    assert [costs[key] for key in family.probe_keys(query)] == sorted(costs.values())[
        :20
    ]


def test_lsh_finds_close_neighbours_with_few_candidates():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 32)) / 32**0.5
    query_vectors = vectors[:50] + rng.standard_normal((50, 32)) * 0.05
    family = HashFamily.draw(32, 16, 12, 256, seed=0).widened_for(
        query_vectors, vectors[:50], 0.96
    )
    candidates = list(family.candidates(query_vectors, vectors))
    assert (
        sum(row in candidate_rows for row, candidate_rows in enumerate(candidates))
        >= 48
    )
    assert np.mean(list(map(len, candidates))) < 20


def test_recall_holds_for_unsampled_queries_and_across_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 700)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 200)
    rows = list(
        enumerate(np.random.default_rng(4).standard_normal((2000, 24)).tolist())
    )
    vectors = table(spark, rows, VECTOR_SCHEMA)
    expected = reference_neighbours(rows, range(0, 2000, 5), 5)
    query_vectors = vectors.where("vec_id % 5 = 0")
    assert (
        compute_recall(
            find_nearest_neighbours(vectors, query_vectors, 5, sample_queries=60),
            expected,
        )
        > 0.92
    )
    assert (
        compute_recall(find_exact_neighbours(vectors, query_vectors, 5), expected) == 1
    )


def test_finds_clustered_neighbours_with_few_region_probes(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 20)
    monkeypatch.setattr(nearest, "REGION_PROBES", 16)
    rng = np.random.default_rng(5)
    routing_stats = []
    original_route = nearest._routed
    points = (
        rng.standard_normal((200, 1, 16)) + rng.standard_normal((200, 8, 16)) * 0.05
    )
    rows = list(enumerate(points.reshape(-1, 16).tolist()))

    def route_and_count(*args):
        routed_vectors, routed_queries = original_route(*args)
        routing_stats.extend(
            [
                routed_vectors.select("region").distinct().count(),
                routed_queries.count() / 100,
            ]
        )
        return routed_vectors, routed_queries

    monkeypatch.setattr(nearest, "_routed", route_and_count)
    vectors = table(spark, rows, VECTOR_SCHEMA)
    expected = reference_neighbours(rows, range(0, 1600, 16), 1)
    actual = find_nearest_neighbours(vectors, vectors.where("vec_id % 16 = 0"), 1)
    assert compute_recall(actual, expected) > 0.9
    assert routing_stats[0] > 100 and routing_stats[1] <= 16


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1, 0]),
        (9, [2, 2]),
        (8, [1e300, 1e300]),
        (7, [2, 2]),
        (7, [2, 2]),
        (6, [3, 0]),
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [math.nan, 1]),
        (None, [1, 0]),
    ]
    rows += [(10, [math.inf, 0]), (11, [1, 0, 0])]
    vectors = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors, vectors.where("vec_id < 6"), 5)
    )
    assert [row[:2] for row in actual] == [(0, rank) for rank in (1, 2, 3, 4)]
    assert [row[2] for row in actual if row[2] != 8] == [6, 7, 9]
    assert [row[3] for row in actual] == pytest.approx([1, *[0.5**0.5] * 3])


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        table(spark, [], VECTOR_SCHEMA), table(spark, [], VECTOR_SCHEMA), 5
    ).isEmpty()


def test_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = reference_neighbours(rows, range(0, len(rows), 50), 5)
    assert (
        compute_recall(queries.nearest_embeddings(spark, sample_dir), expected) >= 0.9
    )
