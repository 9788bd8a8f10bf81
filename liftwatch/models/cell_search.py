"""Exact nearest-neighbour search for example sets that are too large to broadcast.

A k-d tree fitted to a sample partitions the feature space into cells with similar example counts.
Each query point first searches its own cell. The distance to its k-th neighbour sets the search radius:
only cells within that radius can hold closer neighbours. Those cells are probed nearest first over a
few passes, each tightening the radius for the next. The final pass covers all remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from liftwatch.models.finder import (
    DISTANCE_COLUMN,
    CellRouter,
    NeighbourFinder,
    KnnQuery,
)
from liftwatch.models.geometry import KDTree
from liftwatch.settings import CELL_EXAMPLES, get_shuffle_partitions
from liftwatch.sources.storage import materialise

# These two limits bound the size of the sample, the tree and the cell statistics. Nothing else is broadcast.
MAX_DEPTH = 16
SAMPLES_PER_CELL = 16
_MIN_SAMPLES = 4096
# Distance ranks of the other cells that a point probes in each pass.
PASSES = (range(0, 16), range(16, 256), range(256, 2**MAX_DEPTH))
# A task handles at most this many cells' worth of examples, and the same number of query points.
_CELLS_PER_TASK = 16
_TASK = ("cell", "lane", "shard")


def neighbours_type(examples: DataFrame, fields: Sequence[str]) -> ArrayType:
    field_types = {
        DISTANCE_COLUMN: DoubleType(),
        **{field.name: field.dataType for field in examples.schema},
    }
    return ArrayType(
        StructType([StructField(name, field_types[name]) for name in fields])
    )


def search_by_cells(
    points: DataFrame, examples: DataFrame, query: KnnQuery, fields: Sequence[str]
) -> DataFrame:
    """Add a ``neighbours`` column to ``points``, which must be distinct and have no null features."""
    index = _CellIndex(examples, query)
    # Put the distance and tie-breaker fields first so that neighbours from several cells can be merged by sorting.
    sort_fields = list(dict.fromkeys([DISTANCE_COLUMN, *query.order, *fields]))
    radius = coalesce(get("neighbours", query.k - 1)[DISTANCE_COLUMN], lit(math.inf))

    initial_probes = materialise(
        points.withColumns({"cell": index.own_cell(), "reach": lit(math.inf)})
    )
    best = _merge_neighbours(index.visit(initial_probes, sort_fields), query)
    completed = []
    for ranks in PASSES:
        if ranks.start >= index.count:
            break
        routed = materialise(
            best.withColumn("reach", radius).withColumn(
                "cells", index.within_reach(ranks)
            )
        )
        pending = routed.filter(size("cells") > 0)
        if pending.isEmpty():
            best = routed.select(*best.columns)
            break
        completed.append(routed.filter(size("cells") == 0).select(*best.columns))
        probes = pending.select(
            *query.point_columns, explode("cells").alias("cell"), "reach"
        )
        candidates = index.visit(probes, sort_fields).filter(size("neighbours") > 0)
        best = _merge_neighbours(
            candidates.unionByName(pending.select(*best.columns)), query
        )

    projected = transform(
        "neighbours",
        lambda found: struct(*(found[name].alias(name) for name in fields)),
    )
    return reduce(DataFrame.unionByName, completed, best).withColumn(
        "neighbours", projected
    )


class _CellIndex:
    """A spatial index that stores each example with its k-d tree cell."""

    def __init__(self, examples: DataFrame, query: KnnQuery):
        pruned = materialise(_drop_excess_duplicates(examples, query))
        self._spark = examples.sparkSession
        self._search = query
        self._cuts = _fit_splits(pruned, query)
        self._examples = materialise(pruned.withColumn("cell", self.own_cell()))
        cell_stats = _compute_cell_stats(self._examples, query).toArrow()
        self._described = self._spark.sparkContext.broadcast(cell_stats)
        self.count = cell_stats.num_rows

    def own_cell(self) -> Column:
        tree, query = self._cuts, self._search

        @arrow_udf("bigint")
        def locate(features: pa.Array) -> pa.Array:
            return pa.array(
                tree.locate(query.points(pa.RecordBatch.from_struct_array(features)))
            )

        return locate(struct(*query.features))

    def within_reach(self, ranks: range) -> Column:
        tree = self._cuts
        query = self._search
        cell_stats = self._described

        @arrow_udf("array<bigint>")
        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            router = CellRouter(tree, cell_stats.value, query)
            for batch in batches:
                yield router.cells(pa.RecordBatch.from_struct_array(batch), ranks)

        return route(struct(*query.point_columns, "reach"))

    def visit(self, probes: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Search each probe's cell. Skewed cells are salted: probes by ``lane`` and examples by ``shard``."""
        query = self._search
        n_buckets = ceil(count("*") / (_CELLS_PER_TASK * CELL_EXAMPLES.of(self._spark)))
        probe_buckets = probes.groupBy("cell").agg(n_buckets.alias("lanes"))
        example_buckets = self._examples.groupBy("cell").agg(n_buckets.alias("shards"))
        bucket_counts = broadcast(
            probe_buckets.join(example_buckets, "cell", "left").fillna(1)
        )

        def salt_and_group(
            df: DataFrame, hash_cols: Sequence[str], salt_col: str, replica_col: str
        ) -> GroupedData:
            return (
                df.join(bucket_counts, "cell")
                .withColumn(salt_col, pmod(xxhash64(*hash_cols), f"{salt_col}s"))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
                )
                .drop("lanes", "shards")
                .repartition(get_shuffle_partitions(self._spark), *_TASK)
                .groupBy(*_TASK)
            )

        def search_cell(cell_probes: pa.Table, cell_examples: pa.Table) -> pa.Table:
            nearest = NeighbourFinder(cell_examples, query).neighbours(
                cell_probes, fields, cell_probes["reach"].to_numpy()
            )
            return cell_probes.select(query.point_columns).append_column(
                "neighbours", nearest
            )

        neighbours_field = StructField(
            "neighbours", neighbours_type(self._examples, fields)
        )
        schema = StructType(
            [*probes.select(*query.point_columns).schema, neighbours_field]
        )
        grouped_probes = salt_and_group(
            probes, query.point_columns, salt_col="lane", replica_col="shard"
        )
        grouped_examples = salt_and_group(
            self._examples, query.order, salt_col="shard", replica_col="lane"
        )
        return grouped_probes.cogroup(grouped_examples).applyInArrow(
            search_cell, schema
        )


def _drop_excess_duplicates(examples: DataFrame, query: KnnQuery) -> DataFrame:
    """Cap examples with identical features, such as stopped pumps, since only the first few can be neighbours.

    With at most k per group, keeping the first 2k still leaves k after any one group is excluded.
    """

    def limit_per_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*query.order)
        )
        return (
            df.withColumn("_copy", row_number).filter(col("_copy") <= n).drop("_copy")
        )

    pruned = limit_per_key(examples, query.k, query.point_columns)
    return limit_per_key(pruned, 2 * query.k, query.features) if query.apart else pruned


def _fit_splits(examples: DataFrame, query: KnnQuery) -> KDTree:
    n_examples = examples.count()
    depth = min(
        MAX_DEPTH, (n_examples // CELL_EXAMPLES.of(examples.sparkSession)).bit_length()
    )
    stride = math.ceil(n_examples / max(SAMPLES_PER_CELL * 2**depth, _MIN_SAMPLES))
    sample = examples.filter(pmod(xxhash64(*query.order), lit(stride)) == 0).select(
        *query.features
    )
    return KDTree.fit(query.points(sample.toArrow()), depth)


def _compute_cell_stats(examples: DataFrame, query: KnnQuery) -> DataFrame:
    low, high = (
        struct(*(agg_fn(name).alias(name) for name in query.features))
        for agg_fn in (F.min, F.max)
    )
    agg_exprs = [low.alias("low"), high.alias("high")]
    if query.apart:
        agg_exprs.append(
            when(F.min(query.apart) == F.max(query.apart), F.min(query.apart)).alias(
                "owner"
            )
        )
    return examples.groupBy("cell").agg(*agg_exprs)


def _merge_neighbours(found: DataFrame, query: KnnQuery) -> DataFrame:
    nearest = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, query.k)
    return found.groupBy(*query.point_columns).agg(nearest.alias("neighbours"))
