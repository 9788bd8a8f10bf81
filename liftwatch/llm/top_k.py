"""Exact top-k vector search with a k-d tree per shard."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from liftwatch.llm.kd_tree import (
    METRICS,
    KdTree,
    NearestNeighbours,
    max_value_for_dtype,
)
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import Shared, map_batches
from liftwatch.settings import get_shuffle_partitions
from liftwatch.sources.storage import create_empty_df, releases_work_tables

logger = logging.getLogger(__name__)

# Each round searches this multiple of all previously searched shards, so it finds about this many times k new rows.
ROUND_GROWTH_FACTOR = 8
_BYTES_PER_NUMBER = 8


@dataclass(frozen=True)
class _SearchConfig:
    k: int
    metric: str
    skip_own_id: bool
    leaf_points: int
    width: int

    def matrix(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        values = pc.list_flatten(batch["embedding"]).to_numpy()
        lengths = pc.list_value_length(batch["embedding"])
        matrix = np.zeros((len(batch), self.width), values.dtype)
        matrix[np.arange(self.width) < lengths.to_numpy()[:, None]] = values
        return matrix

    def tree(self, table: pa.Table, *, is_ordered: bool = False) -> KdTree:
        return KdTree(
            self.matrix(table),
            table["vec_id"].to_numpy(),
            self.metric,
            self.leaf_points,
            is_ordered,
        )


@releases_work_tables
def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 16 << 20,
    leaf_points: int = 64,
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product or lowest squared Euclidean distance for each query.

    Both inputs have ``vec_id`` and ``embedding``. Regardless of the number of queries, the vectors are shuffled
    twice, into shards of at most ``shard_bytes`` that each cover a small region, and each shard's tree is
    materialized. Queries are then broadcast in blocks of about ``block_bytes``. Each query's k-th distance is
    carried as a bound between the trees of a task, and from each round of shards to the next, larger one. The
    bound prunes trees from the start and filters out rows that cannot reach the top k. The fraction of
    leaves visited is logged: it is small in low dimensions and close to 1 in high dimensions.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. A query has fewer than ``k`` rows only if
    there are too few candidates, and empty input gives empty output. Ties go to the smaller id. Integer
    vectors get exact integer scores, or raise an error if the scores could overflow.

    Rows with a null id or vector, or a null or non-finite component, are excluded. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"The metric must be one of {METRICS} and k at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    valid_queries, points = (
        materialize(_select_valid_vectors(df, "long" if is_integral else "double"))
        for df in (queries, vectors)
    )
    counts, widths = zip(
        *(
            df.agg(count("*"), F.max(size("embedding"))).first()
            for df in (valid_queries, points)
        )
    )
    search = _SearchConfig(
        k, metric, skip_own_id, leaf_points, max(width or 1 for width in widths)
    )

    shard_bits = (
        max(shard_bytes // (_BYTES_PER_NUMBER * search.width), 1).bit_length() - 1
    )
    n_shards = math.ceil(counts[1] / 2**shard_bits) if counts[0] else 0
    trees = (
        materialize(_shard_in_tree_order(points, n_shards, shard_bits, search))
        if n_shards
        else points
    )
    n_blocks = max(
        1,
        math.ceil(counts[0] * _BYTES_PER_NUMBER * (search.width + 2 * k) / block_bytes),
    )
    blocks = (
        valid_queries.filter(_hash_bucket("vec_id", n_blocks) == block_id)
        for block_id in range(n_blocks)
    )
    top_k_df = reduce(
        DataFrame.union,
        (_search_block(block, trees, n_shards, search) for block in blocks),
    )
    score = lit(0) - col("distance") if metric == "inner_product" else col("distance")
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def is_finite_vector(col_name: str) -> Column:
    """Check that all components are finite. False or null for a null vector or a null, infinite or NaN component."""
    return forall(col_name, lambda x: F.abs(x.cast("double")) < math.inf)


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite_vector("embedding"))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(
        F.min("embedding").cast(f"array<{element_type}>").alias("embedding")
    )


def _shard_in_tree_order(
    points: DataFrame, n_shards: int, shard_bits: int, search: _SearchConfig
) -> DataFrame:
    """Assign each point a ``shard`` and sort each shard in k-d tree leaf order.

    A tree built on a shard-sized sample partitions the space into regions. Shards are equal-sized ranges of
    rows sorted by region and id, so even duplicates of one vector are spread across shards.
    """
    spark = points.sparkSession
    sample_tree = Shared(
        spark,
        search.tree(points.orderBy(xxhash64("vec_id")).limit(2**shard_bits).toArrow()),
    )

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "region", pa.array(sample_tree.value.leaves_of(search.matrix(batch)))
            )
            for batch in batches
        )

    def sort_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for shard in _group_by_shard(batches)
            for batch in shard.take(search.tree(shard).order).to_batches()
        )

    with_regions = map_batches(
        points, assign_regions, points.withColumn("region", lit(0).cast("long")).schema
    )
    partitioned = with_regions.repartitionByRange(
        min(n_shards, get_shuffle_partitions(spark)), "region", "vec_id"
    )
    shard = shiftright(monotonically_increasing_id(), shard_bits).alias("shard")
    sharded = partitioned.sortWithinPartitions("region", "vec_id").select(
        "vec_id", "embedding", shard
    )
    return map_batches(sharded, sort_by_leaf, sharded.schema)


@releases_work_tables
def _search_block(
    asked: DataFrame, trees: DataFrame, n_shards: int, search: _SearchConfig
) -> DataFrame:
    spark, block = asked.sparkSession, asked.toArrow()
    broadcast_queries = Shared(
        spark, (block["vec_id"].to_numpy(), search.matrix(block))
    )
    visited_leaves, total_leaves = (spark.sparkContext.accumulator(0) for _ in range(2))
    schema = f"query_id long, vec_id long, distance {asked.schema['embedding'].dataType.elementType.simpleString()}"

    def find_candidates(bounds: Shared, shards: DataFrame) -> DataFrame:
        """Return each task's nearest neighbours per query that outrank the k-th result of earlier rounds."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, queries = broadcast_queries.value
            kth_distances = (
                bounds.value["distance"]
                .fill_null(max_value_for_dtype(queries.dtype))
                .to_numpy()[:, None]
            )
            kth_ids = (
                bounds.value["vec_id"]
                .fill_null(np.iinfo(np.int64).min)
                .to_numpy()[:, None]
            )
            nearest = NearestNeighbours(
                kth_distances.repeat(search.k, axis=1), kth_ids.repeat(search.k, axis=1)
            )
            for tree in (
                search.tree(shard, is_ordered=True)
                for shard in _group_by_shard(batches)
            ):
                visited_leaves.add(
                    tree.search(
                        queries, query_ids if search.skip_own_id else None, nearest
                    )
                )
                total_leaves.add(tree.n_leaves * len(queries))
            new_idx = np.nonzero(
                (nearest.distances < kth_distances) | (nearest.ids != kth_ids)
            )
            columns = {
                "query_id": query_ids[new_idx[0]],
                "vec_id": nearest.ids[new_idx],
                "distance": nearest.distances[new_idx],
            }
            yield pa.record_batch(columns)

        return map_batches(shards, search_partition, schema)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    top_k_df = create_empty_df(spark, f"{schema}, rank int")
    for first, last in _shard_ranges_by_round(n_shards):
        kth_rows = top_k_df.filter(col("rank") == search.k).toArrow()
        bounds = Shared(
            spark,
            kth_rows.take(
                pc.index_in(block["vec_id"], kth_rows["query_id"].combine_chunks())
            ),
        )
        candidates = find_candidates(
            bounds, trees.filter(_hash_bucket("shard", n_shards).between(first, last))
        )
        top_k_df = materialize(
            top_k_df.drop("rank")
            .union(candidates)
            .withColumn("rank", rank)
            .filter(col("rank") <= search.k)
        )
    logger.info(
        "%d queries opened %d of %d leaves",
        len(block),
        visited_leaves.value,
        total_leaves.value,
    )
    return top_k_df


def _hash_bucket(col_name: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col_name), lit(n_buckets))


def _shard_ranges_by_round(n_shards: int) -> Iterator[tuple[int, int]]:
    stop = 0
    while stop < n_shards:
        start = stop
        stop = min(n_shards, stop + max(1, ROUND_GROWTH_FACTOR * stop))
        yield start, stop - 1


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive rows with the same ``shard`` into one table each."""
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["shard"]).run_ends.to_pylist()]
        )
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(slices, lambda batch_slice: batch_slice["shard"][0])
    )
