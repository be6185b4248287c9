import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from troygram.llm.centroids import CentroidGraph, fit_balanced_centroids
from troygram.llm.neighbours import (
    build_index,
    calibrate_pruning,
    nearest_neighbours,
    search,
)
from troygram.llm.queries import embedding_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    ).checkpoint()


def compute_recall(
    neighbours: list, matrix: np.ndarray, query_stride: int, k: int
) -> float:
    """Return recall@k, asserting that each query has ``k`` matches, ranked and scored exactly."""
    matrix = matrix.astype(np.float32).astype(float)
    matches_by_query = defaultdict(list)
    hits = 0
    for query_id, rank, vec_id, score in sorted(neighbours):
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id])
        assert score == np.cumsum(matrix[query_id] * matrix[vec_id])[-1]
    assert list(matches_by_query) == list(range(0, len(matrix), query_stride))
    for query_id, matches in matches_by_query.items():
        assert matches == sorted(set(matches)) and len(matches) == k
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in matches}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(matches_by_query))


def make_clustered_vectors(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=n_points)]
    points += 0.3 * rng.normal(size=points.shape)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = make_clustered_vectors(12_000)
    rng = np.random.default_rng(0)
    centroids = fit_balanced_centroids(points, 300, rng)
    exact_nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
        axis=1
    )
    assert 270 <= len(centroids) <= 330 and np.bincount(exact_nearest).max() <= 3 * 40
    approx_nearest, _ = CentroidGraph.build(centroids, rng).search(points, 16)
    assert (approx_nearest[:, 0] == exact_nearest).mean() >= 0.99


def test_clustered_vectors_reach_target_recall_with_few_posting_lists(spark):
    matrix = make_clustered_vectors(5000)
    vectors = table(spark, matrix)
    queries = vectors.where("vec_id % 10 = 0")
    index = build_index(vectors, list_size=40)
    replica_counts = [len(row.lists) for row in index.postings.collect()]
    assert (
        len(replica_counts) == 5000
        and min(replica_counts) == 1
        and max(replica_counts) > 1
    )
    pruning = calibrate_pruning(index, queries, 10, 0.97)
    assert pruning.beam <= len(index.list_sizes) / 3
    neighbours = search(index, queries, 10, pruning, tile_rows=30).collect()
    assert compute_recall(neighbours, matrix, 10, 10) >= 0.9


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    matrix[::3] = 20 * matrix[0] / np.linalg.norm(matrix[0])
    vectors = table(spark, matrix)
    neighbours = nearest_neighbours(
        vectors, vectors.where("vec_id % 5 = 0"), 20
    ).collect()
    assert compute_recall(neighbours, matrix, 5, 20) >= 0.9


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [3.0]),
        (2, [1.0, 0.0]),
    ]
    rows += [(1, [-1.0, 0.0]), (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    neighbours = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 or vec_id >= 10"), 20
    )
    assert sorted(map(tuple, neighbours.collect())) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vectors", "one vector"])
def test_no_candidates_returns_no_rows(spark, rows):
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors, vectors, 5).collect() == []


def test_query_recall_on_sample_data(spark, sample, sample_dir):
    matrix = np.array(
        [vector for _, vector in sorted(sample("embeddings", "vec_id", "embedding"))]
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir).collect(), matrix, 20, 20
        )
        >= 0.9
    )
