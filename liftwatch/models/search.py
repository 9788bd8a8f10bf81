"""Exact k-nearest-neighbour join between two DataFrames of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, struct

from liftwatch.models.cell_search import neighbours_type, search_by_cells
from liftwatch.models.finder import DISTANCE_COLUMN, NeighbourFinder, KnnQuery
from liftwatch.operators.joins import salted_join
from liftwatch.settings import BROADCAST_EXAMPLES
from liftwatch.sources.storage import materialise


def with_neighbours(
    df: DataFrame,
    examples: DataFrame,
    query: KnnQuery,
    fields: Sequence[str],
    inputs: Sequence[Column] = (),
) -> DataFrame:
    """Add a ``neighbours`` array with a struct of ``fields`` for each of the row's nearest examples, nearest first.

    Each field is a column of ``examples``, or ``squared_distance``. ``inputs`` holds one expression per
    feature and defaults to the columns of the same names. Rows with a null input have no neighbours.

    A small examples table is broadcast, so ``df`` isn't shuffled. A large one is partitioned into
    spatial cells and searched per cell.
    """
    values = [
        *(inputs or map(col, query.features)),
        *([col(query.apart)] if query.apart else []),
    ]
    point = struct(
        *(
            value.alias(name)
            for value, name in zip(values, query.point_columns, strict=True)
        )
    )
    required_cols = dict.fromkeys([*query.point_columns, *query.order, *fields])
    examples = examples.select(
        *(name for name in required_cols if name != DISTANCE_COLUMN)
    )

    broadcast_threshold = BROADCAST_EXAMPLES.of(df.sparkSession)
    collected_examples = examples.limit(broadcast_threshold + 1).toArrow()
    if collected_examples.num_rows > broadcast_threshold:
        return _join_neighbours(df.withColumn("_point", point), examples, query, fields)

    broadcast_examples = df.sparkSession.sparkContext.broadcast(collected_examples)

    @arrow_udf(neighbours_type(examples, fields))
    def nearest_examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NeighbourFinder(broadcast_examples.value, query)
        for points in batches:
            yield finder.neighbours(pa.RecordBatch.from_struct_array(points), fields)

    return df.withColumn("neighbours", nearest_examples(point))


def _join_neighbours(
    df: DataFrame, examples: DataFrame, query: KnnQuery, fields: Sequence[str]
) -> DataFrame:
    """Search each distinct point once, then join its neighbours back to the input rows."""
    df = materialise(df)
    points = df.select("_point.*").dropna(subset=query.features).distinct()
    neighbours_df = search_by_cells(points, examples, query, fields)
    neighbours_by_point = neighbours_df.select(
        struct(*query.point_columns).alias("_point"), "neighbours"
    )
    joined_df = salted_join(df, neighbours_by_point, ["_point"], "left").drop("_point")
    return joined_df.withColumn("neighbours", coalesce("neighbours", array()))
