"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from liftwatch.operators.timeline import Timeline
from liftwatch.sources.storage import materialise


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, **count_conditions: Column
) -> DataFrame:
    """Compute each group's non-null count ``n`` and exact ``median``, which is null if all values are null.

    ``count_conditions`` maps output column names to predicates on the value; matches are counted in the same pass.

    Spark's built-in ``median`` holds a group's distinct values in a single task's memory. This function
    instead counts and ranks them on a `Timeline`, which splits large groups across tasks.
    """
    value_counts = materialise(
        df.groupBy(*keys, value_column).agg(count(value_column).alias("copies"))
    )
    frequency = col("copies")
    cumulative_count = col("up_to")
    n = col("n")
    ranked_df = (
        Timeline.of(value_counts, keys, [value_column])
        .total(n=frequency)
        .running_sum(up_to=frequency)
        .rows
    )
    is_middle_value = (2 * cumulative_count >= n) & (
        2 * (cumulative_count - frequency) <= n
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        *(
            F.sum(when(condition, frequency).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        avg(when(is_middle_value, col(value_column))).alias("median"),
    )
