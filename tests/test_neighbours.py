"""Check that every k-nearest-neighbour search strategy exactly matches a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from liftwatch.models import cell_search
from liftwatch.models.finder import DISTANCE_COLUMN, KnnQuery
from liftwatch.models.geometry import NeighbourIndex
from liftwatch.models.neighbours import NeighbourModel
from liftwatch.models.search import with_neighbours
from liftwatch.plans import estimates, estimates_sql, patterns, shared_sql
from liftwatch.schema import SLOPES
from liftwatch.settings import (
    BROADCAST_BYTES,
    BROADCAST_EXAMPLES,
    CELL_EXAMPLES,
    SEGMENT_ROWS,
)
from tests.building import collect_rows
from tests.comparing import assert_same_rows, run_sql


def brute_force_knn(
    points, targets, k, groups=None, target_groups=None
) -> list[list[int]]:
    distances = sum(
        np.subtract.outer(point_coords, target_coords) ** 2
        for point_coords, target_coords in zip(points.T, targets.T)
    )
    if groups is not None:
        distances[np.equal.outer(groups, target_groups)] = np.inf
    return [
        [i for i in row.argsort(kind="stable")[:k] if np.isfinite(row[i])]
        for row in distances
    ]


def make_edge_case_points(rng, n: int, dimensions: int, offset: float = 0.0):
    """Generate random points: about a third are duplicates, a third lie on a coarse grid, and a few are outliers."""
    points = rng.normal(size=(n, dimensions))
    selector = rng.random(n)
    points[selector < 0.33] = 0.0
    points[selector > 0.67] = points[selector > 0.67].round()
    points[selector > 0.99] *= 1e6
    return points + offset


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    n_targets=st.sampled_from([0, 1, 5, 6, 300, 2500]),
    dimensions=st.integers(1, 7),
    k=st.sampled_from([1, 5, 15]),
    n_groups=st.sampled_from([None, 1, 2, 30]),
    offset=st.sampled_from([0.0, 1e9]),
)
def test_neighbour_index_matches_brute_force(
    seed, n_targets, dimensions, k, n_groups, offset
):
    rng = np.random.default_rng(seed)
    points, targets = (
        make_edge_case_points(rng, n, dimensions, offset) for n in (60, n_targets)
    )
    groups, target_groups = (
        rng.integers(n_groups, size=n) if n_groups else None for n in (60, n_targets)
    )
    indices, distances = NeighbourIndex(targets, target_groups).nearest(
        points, k, groups
    )
    assert [
        list(row[np.isfinite(row_distances)])
        for row, row_distances in zip(indices, distances)
    ] == brute_force_knn(points, targets, k, groups, target_groups)


@pytest.mark.parametrize(
    ("cell_examples", "max_depth"),
    [(None, None), (4, 2), (2, 16)],
    ids=["broadcast", "crowded cells", "tiny cells"],
)
def test_search_excludes_neighbours_from_same_well(
    spark, configure, monkeypatch, cell_examples, max_depth
):
    if cell_examples:
        monkeypatch.setattr(cell_search, "MAX_DEPTH", max_depth)
        configure(BROADCAST_EXAMPLES, 10)
        configure(CELL_EXAMPLES, cell_examples)
    rng = np.random.default_rng(5)
    # Skew the data: one well has a third of the rows, in a separate cluster.
    points = np.vstack(
        [make_edge_case_points(rng, 600, 3), rng.normal(3, 0.01, size=(300, 3))]
    )
    wells = np.array([*rng.integers(20, size=600), *[99] * 300])
    points_pdf = pd.DataFrame(points, columns=list("xyz"))
    df = spark.createDataFrame(points_pdf.assign(id=range(900), well=wells.astype(str)))
    neighbours_df = with_neighbours(
        df,
        df,
        KnnQuery(tuple("xyz"), 5, order=("id",), apart="well"),
        ["id", DISTANCE_COLUMN],
    )
    ids = [
        ids
        for _, ids in collect_rows(
            neighbours_df.select("id", col("neighbours.id").alias("ids"))
        )
    ]
    assert ids == brute_force_knn(points, points, 5, wells, wells)


def test_rate_backfill_matches_sql_with_broadcast_disabled(spark, configure, odd_fleet):
    for setting, value in (
        (BROADCAST_BYTES, 0),
        (BROADCAST_EXAMPLES, 0),
        (CELL_EXAMPLES, 20),
        (SEGMENT_ROWS, 40),
    ):
        configure(setting, value)
    expected = run_sql(estimates_sql.RATE_BACKFILL, odd_fleet)
    assert_same_rows(estimates.rate_backfill(spark, odd_fleet).toArrow(), expected)


def test_ties_are_broken_by_lowest_id_and_lowest_code(spark):
    examples = [
        (6, 1.0, 7),
        (5, -1.0, 3),
        (4, 1.0, 7),
        (3, 1.0, 7),
        (2, 1.0, 3),
        (1, 1.0, 0),
    ]
    model = NeighbourModel(
        spark.createDataFrame(examples, "example_id long, x double, code int"),
        ("x",),
        "code",
    )
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double")
    assert collect_rows(model.classify(df, [col("x")])) == [
        (0.0, 3, 2),
        (1.0, 7, 3),
        (None, None, None),
    ]
    assert collect_rows(model.estimate(df, [col("x")], "mean")) == [
        (0.0, 4.0),
        (1.0, 4.8),
        (None, None),
    ]


def test_similar_windows_returns_nearest_labelled_windows_from_other_wells(
    spark, odd_fleet
):
    labels_sql = f"""
        select well, window_start, min(status) as status from {shared_sql.VALID_STATUS_LOG}
        group by all having count(distinct status) = 1"""
    sql = f"select * from {shared_sql.half_hours()} left join ({labels_sql}) using (well, window_start) order by 1, 2"
    windows_pdf = run_sql(sql, odd_fleet).to_pandas().dropna(subset=SLOPES)
    labelled_pdf = windows_pdf.dropna(subset="status")
    points, targets = (
        pdf[list(SLOPES)].to_numpy() for pdf in (windows_pdf, labelled_pdf)
    )
    neighbour_indices = brute_force_knn(
        points, targets, 5, windows_pdf.well.to_numpy(), labelled_pdf.well.to_numpy()
    )
    expected = [
        (
            window.well,
            window.window_start,
            rank,
            *labelled_pdf.iloc[i][["well", "window_start", "status"]],
        )
        + (pytest.approx(np.linalg.norm(point - targets[i]), abs=1e-9),)
        for window, point, indices in zip(
            windows_pdf.itertuples(), points, neighbour_indices
        )
        for rank, i in enumerate(indices, start=1)
    ]
    assert len(expected) == 5 * len(windows_pdf) > 0
    assert collect_rows(patterns.similar_windows(spark, odd_fleet)) == expected


@pytest.mark.parametrize(
    ("dimensions", "k", "offset"), [(1, 1, 0.0), (2, 5, 1e9), (4, 5, 0.0), (7, 15, 0.0)]
)
def test_shared_candidate_lists_preserve_neighbours_and_ties(dimensions, k, offset):
    rng = np.random.default_rng(dimensions)
    points, targets = (
        make_edge_case_points(rng, n, dimensions, offset) for n in (1501, 900)
    )
    indices, _ = NeighbourIndex(targets).nearest(points, k)
    assert indices.tolist() == brute_force_knn(points, targets, k)


def test_nearby_points_share_one_search(monkeypatch):
    rng = np.random.default_rng(3)
    search_sizes = []
    search_leaf = NeighbourIndex._search_leaf
    targets = rng.normal(size=(1000, 4))
    points = rng.normal(size=(8, 4))[rng.integers(8, size=4000)] + rng.normal(
        0, 0.01, size=(4000, 4)
    )
    monkeypatch.setattr(
        NeighbourIndex,
        "_search_leaf",
        lambda *args: search_sizes.append(len(args[2])) or search_leaf(*args),
    )
    indices, _ = NeighbourIndex(targets).nearest(points, 5)
    assert indices.tolist() == brute_force_knn(points, targets, 5)
    assert sum(search_sizes) < len(points) / 2
