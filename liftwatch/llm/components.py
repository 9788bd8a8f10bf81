"""Connected components for graphs of any size, using randomised contraction (Bögeholz et al., 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from liftwatch.llm.tables import materialize
from liftwatch.operators.joins import salted_join
from liftwatch.sources.storage import releases_work_tables


@releases_work_tables
def connected_components(edges: DataFrame, task_edges: int = 250_000) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each vertex in edges (``one``, ``other``).

    Each iteration merges every vertex into the one with the lowest hash among itself and its neighbours.
    This shrinks any graph, including long chains, by a constant factor, and each result is materialized.
    Once at most ``task_edges`` edges remain, they are resolved in a single task.
    """
    parent_tables = []
    while not parent_tables or edges.count() > task_edges:
        parent_tables.append(_select_parents(edges, seed=len(parent_tables)))
        edges = _contract_edges(edges, parent_tables[-1])

    roots = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "vertex long, root long"
    )
    for parents in reversed(parent_tables):
        parent_roots = roots.withColumnRenamed("vertex", "parent")
        with_roots = salted_join(
            parents.drop("count"), parent_roots, ["parent"], "left"
        )
        roots = materialize(
            with_roots.select("vertex", coalesce("root", "parent").alias("root"))
        )
    component_ids = roots.groupBy("root").agg(F.min("vertex").alias("component_id"))
    return salted_join(roots, component_ids, ["root"]).select(
        col("vertex").alias("doc_id"), "component_id"
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertices of an in-memory edge list and the smallest vertex reachable from each."""
    vertices, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return vertices, vertices[roots]


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("vertex"),
        least(*hashed_endpoints).alias("lower"),
    )
    return materialize(
        candidates.groupBy("vertex").agg(
            F.min("lower")["id"].alias("parent"), count("*").alias("count")
        )
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        parent_lookup = parents.withColumnRenamed("vertex", endpoint)
        joined = salted_join(
            edges, parent_lookup.drop("count"), [endpoint], counts=parent_lookup
        )
        edges = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
    sorted_endpoints = (
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    )
    return materialize(
        edges.filter("one <> other").select(*sorted_endpoints).distinct()
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        vertices, roots = local_connected_components(
            edges["one"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"vertex": vertices, "root": roots})
