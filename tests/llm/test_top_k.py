from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from liftwatch.llm.kd_tree import METRICS, KdTree, NearestNeighbours
from liftwatch.llm.top_k import top_k
from tests.building import collect_rows
from tests.llm.corpus import create_df


def distances(queries, points, metric):
    return (
        -queries @ points.T
        if metric == "inner_product"
        else ((queries[:, None] - points) ** 2).sum(axis=2)
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("n_points", [1, 3, 17, 4000])
def test_kd_tree_matches_brute_force_and_visits_few_leaves(metric, n_points):
    rng = np.random.default_rng(n_points)
    points = rng.normal(size=(n_points, 3))
    queries = rng.normal(size=(150, 3))
    k = min(n_points, 5)
    neighbours = NearestNeighbours(np.full((150, k), np.inf), np.full((150, k), -1))
    leaves_visited = KdTree(points, np.arange(n_points), metric, leaf_points=8).search(
        queries, None, neighbours
    )
    assert (
        neighbours.ids == np.argsort(distances(queries, points, metric))[:, :k]
    ).all()
    assert leaves_visited < 150 * 20


def test_existing_kth_distance_prunes_entire_tree():
    tree = KdTree(
        np.arange(100, 200)[:, None], np.arange(100), "euclidean", leaf_points=4
    )
    assert (
        tree.search(
            np.zeros((1, 1), int),
            None,
            NearestNeighbours(np.array([[9999]]), np.array([[7]])),
        )
        == 0
    )


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_search_matches_brute_force(spark, metric):
    """A third of the vectors are identical and the rest have few distinct values, so tie-breaking decides most ranks."""
    points = np.random.default_rng(1).integers(-3, 4, size=(300, 4))
    points[::3] = points[0]
    vectors = create_df(
        spark, "vec_id long, embedding array<long>", enumerate(points.tolist())
    )
    actual = top_k(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        7,
        metric=metric,
        shard_bytes=800,
        block_bytes=2200,
    )
    distance_matrix = distances(points, points, metric)
    sign = -1 if metric == "inner_product" else 1
    expected = [
        (query_id, rank, vec_id, sign * distance_matrix[query_id, vec_id])
        for query_id in range(0, 300, 10)
        for rank, vec_id in enumerate(
            [
                i
                for i in np.argsort(distance_matrix[query_id], kind="stable")
                if i != query_id
            ][:7],
            1,
        )
    ]
    assert collect_rows(actual) == expected


def test_prunes_entire_shards_in_low_dimensions(spark, caplog):
    """With 64 shards of 8 leaves each, random sharding would make every query visit at least 64 leaves."""
    caplog.set_level("INFO", "liftwatch.llm.top_k")
    points = np.random.default_rng(2).random((4096, 2))
    vectors = create_df(
        spark, "vec_id long, embedding array<double>", enumerate(points.tolist())
    )
    actual = top_k(
        vectors.filter("vec_id < 50"),
        vectors,
        1,
        metric="euclidean",
        shard_bytes=1024,
        leaf_points=8,
    )
    nearest_ids = np.argsort(distances(points[:50], points, "euclidean"))[:, 1]
    assert collect_rows(actual, "query_id", "vec_id") == list(enumerate(nearest_ids))
    [(n_queries, leaves_visited, _)] = [
        record.args for record in caplog.records if record.name == "liftwatch.llm.top_k"
    ]
    assert leaves_visited < 32 * n_queries


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (1, [4.0]),
        (2, []),
        (3, [0.5] * 5000),
        *invalid_rows,
    ]
    vectors = create_df(spark, "vec_id long, embedding array<float>", rows)
    with_name_collisions = vectors.withColumns(
        {name: lit("x") for name in ("shard", "block", "rank", "score", "query_id")}
    )
    actual = top_k(
        with_name_collisions.filter("vec_id = 0 OR vec_id > 3"), with_name_collisions
    )
    assert collect_rows(actual) == [(0, 1, 1, 3.0), (0, 2, 3, 1.5), (0, 3, 2, 0.0)]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2])]
    vectors = create_df(spark, "vec_id long, embedding array<long>", rows)
    assert collect_rows(top_k(vectors.filter("vec_id = 0"), vectors)) == [
        (0, 1, 2, 2**62 + 2),
        (0, 2, 1, 2**62 + 1),
    ]


def test_handles_empty_input_and_raises_on_overflow(spark):
    large_vectors = create_df(
        spark, "vec_id long, embedding array<long>", [(0, [2**40]), (1, [2**40])]
    )
    assert (
        top_k(large_vectors, large_vectors.limit(0)).count()
        == top_k(large_vectors.limit(0), large_vectors).count()
        == 0
    )
    with pytest.raises(Exception, match="could overflow"):
        top_k(large_vectors, large_vectors)
