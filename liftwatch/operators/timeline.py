"""Ordered window computations per well that stay parallel under data skew.

A window partitioned by well would process an entire well in one task. A `Timeline` materialises the
skewed wells in a work table, splits each into consecutive segments of roughly equal size, and runs the
window per segment. The state a segment needs from earlier ones (a last value, a sum, a few rows) is
computed from that table alone and carried over, so the result exactly matches an unsegmented window.
All other wells use a regular window. The source is scanned at most three times: for the row counts, the
skewed wells and the remaining wells.

Segment boundaries use the full sort key, so readings with identical or null timestamps are split as
evenly as a long history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    get,
    greatest,
    grouping_id,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from liftwatch.schema import TIME_ORDER
from liftwatch.settings import (
    SEGMENT_ROWS,
    TASK_ROWS,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from liftwatch.sources.storage import materialise

# Segments are hash-partitioned, which only balances the load if each partition gets several.
SEGMENTS_PER_PARTITION = 8
# Segment size grows to stay within this count, which bounds the size of every timeline broadcast.
MAX_SEGMENTS = 65_536
# Sampled rows per segment, which is also a lower bound on a segment's row count.
SAMPLES_PER_SEGMENT = 32

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows in a total order per key, nulls last. Methods change columns but never add or remove rows.

    ``cut`` holds the rows of skewed keys, if any, with their ``_segment``; ``whole`` holds all other rows.
    ``is_shuffled`` is true if a window has been applied to ``cut`` since it was last materialised.
    ``n_cut`` is the row count of ``cut``.
    """

    whole: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut: DataFrame | None = None
    is_shuffled: bool = False
    n_cut: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("well",),
        order: Sequence[str] = TIME_ORDER,
        at_most: float = math.inf,
    ) -> Timeline:
        """Count rows per key and split keys too large for one shuffle partition into segments.

        ``order`` must be unique within a key. ``at_most`` is a known upper bound on rows per key; the
        count is skipped if that bound fits in one segment.
        """
        spark = df.sparkSession
        unsegmented = cls(df, tuple(keys), tuple(order))
        if at_most <= SEGMENT_ROWS.of(spark):
            return unsegmented
        # The grand total sorts first. Only keys larger than one segment can be skewed.
        with_total = df.groupBy(*keys).count().groupingSets([list(keys), []], *keys)
        counts = with_total.agg(
            F.sum("count").alias("_n_rows"), grouping_id().alias("_is_total")
        )
        large_counts = counts.filter(col("_n_rows") > SEGMENT_ROWS.of(spark))
        top_counts = (
            large_counts.orderBy(desc("_is_total"), desc("_n_rows"))
            .limit(MAX_SEGMENTS)
            .toArrow()
        )
        total_rows, *key_counts = top_counts["_n_rows"].to_pylist() or [0]
        partition_size = min(
            total_rows // get_shuffle_partitions(spark), TASK_ROWS.of(spark)
        )
        segment_size = max(
            SEGMENT_ROWS.of(spark),
            partition_size // SEGMENTS_PER_PARTITION,
            total_rows // MAX_SEGMENTS,
        )
        n_skewed_keys = sum(
            count > max(segment_size, partition_size) for count in key_counts
        )
        if not n_skewed_keys:
            return replace(
                unsegmented, whole=_repartition_by_keys(df, total_rows, keys)
            )

        skewed_keys = broadcast(
            spark.createDataFrame(
                top_counts.slice(1, n_skewed_keys), counts.schema
            ).select(*keys)
        )
        skewed_df = materialise(df.join(skewed_keys, list(keys), "left_semi"))
        boundaries = materialise(
            _sample_segment_boundaries(skewed_df, keys, order, segment_size)
        )
        regular_df = df.join(skewed_keys, list(keys), "left_anti").select(*df.columns)
        segmented_df = _assign_segments(
            skewed_df, keys, order, boundaries, 2 * key_counts[0] // segment_size
        )
        n_skewed_rows = sum(key_counts[:n_skewed_keys])
        return replace(
            unsegmented,
            whole=_repartition_by_keys(regular_df, total_rows - n_skewed_rows, keys),
            cut=segmented_df,
            n_cut=n_skewed_rows,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop("_segment"))
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        return self._on_both(lambda df: df.withColumns(dict(columns)))

    def drop(self, *names: str) -> Timeline:
        return self._on_both(lambda df: df.drop(*names))

    def fill_forward(self, *names: str) -> Timeline:
        """Forward-fill nulls with the last non-null value."""
        return self._running(
            {name: col(name) for name in names},
            lambda value: last(value, ignorenulls=True),
            merge=coalesce,
            summarise=lambda value: max_by(
                value, when(value.isNotNull(), _sort_key(self.order))
            ),
        )

    def running_sum(self, **columns: Column) -> Timeline:
        return self._running(
            columns,
            F.sum,
            merge=lambda current, carry: coalesce(current + carry, current, carry),
        )

    def running_max(self, **columns: Column) -> Timeline:
        return self._running(columns, F.max, merge=greatest)

    def numbered(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self.running_sum(**{name: lit(1)})

    def total(self, **columns: Column) -> Timeline:
        """Add the per-key sum of each expression as a column."""
        full_frame = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        regular_df = self.whole.withColumns(
            {name: F.sum(value).over(full_frame) for name, value in columns.items()}
        )
        if self.cut is None:
            return replace(self, whole=regular_df)
        segmented_df = self._stored_cut()
        totals = segmented_df.groupBy(*self.keys).agg(
            *(F.sum(value).alias(name) for name, value in columns.items())
        )
        return replace(
            self,
            whole=regular_df,
            cut=segmented_df.join(broadcast(totals), list(self.keys)),
            is_shuffled=False,
        )

    def look_back(
        self, n_rows: int, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> Timeline:
        """Apply ``transform`` to add window columns that together depend on at most ``n_rows`` preceding rows.

        Each segment is padded with copies of its preceding rows, which are dropped afterwards.
        """
        regular_df = transform(self.whole, self._window())
        if self.cut is None:
            return replace(self, whole=regular_df)
        segmented_df = self._stored_cut()
        reverse_window = Window.partitionBy(*self.keys, "_segment").orderBy(
            *map(desc_nulls_first, self.order)
        )
        tail_rows = segmented_df.withColumn(
            "_lent", row_number().over(reverse_window)
        ).filter(col("_lent") <= n_rows)
        target_segments = sequence(
            col("_segment") + 1,
            col("_segment") + math.ceil(n_rows / SAMPLES_PER_SEGMENT),
        )
        padded = segmented_df.unionByName(
            tail_rows.withColumn("_segment", explode(target_segments)),
            allowMissingColumns=True,
        )
        result = transform(self._by_segment(padded), self._window("_segment"))
        return replace(
            self,
            whole=regular_df,
            cut=result.filter(col("_lent").isNull()).drop("_lent"),
            is_shuffled=True,
        )

    def _on_both(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(
            self,
            whole=transform(self.whole),
            cut=None if self.cut is None else transform(self.cut),
        )

    def _stored_cut(self) -> DataFrame:
        """Return ``cut``, materialised if needed so that reading it twice does not recompute an earlier window."""
        return materialise(self.cut) if self.is_shuffled else self.cut

    def _by_segment(self, segmented_df: DataFrame) -> DataFrame:
        return _repartition_by_keys(segmented_df, self.n_cut, [*self.keys, "_segment"])

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _running(
        self,
        columns: Mapping[str, Column],
        aggregate: Aggregate,
        merge: Callable[[Column, Column], Column],
        summarise: Aggregate | None = None,
    ) -> Timeline:
        """Compute running aggregates per segment and merge in a carry-over from one summary row per earlier segment."""

        def build_running_exprs(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(value).over(frame) for name, value in columns.items()
            }

        regular_df = self.whole.withColumns(build_running_exprs(self._window()))
        if self.cut is None:
            return replace(self, whole=regular_df)
        segmented_df = self._stored_cut()
        segment_keys = [*self.keys, "_segment"]
        preceding_frame = (
            Window.partitionBy(*self.keys)
            .orderBy("_segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs = {
            name: aggregate((summarise or aggregate)(value)).over(preceding_frame)
            for name, value in columns.items()
        }
        carry_names = {name: f"_handed_{name}" for name in columns}
        summaries = segmented_df.groupBy(*segment_keys).agg(
            *(value.alias(carry_names[name]) for name, value in carry_exprs.items())
        )
        partial_results = self._by_segment(segmented_df).withColumns(
            build_running_exprs(self._window("_segment"))
        )
        joined = partial_results.join(broadcast(summaries), segment_keys, "left")
        merged = joined.withColumns(
            {name: merge(col(name), col(carry_names[name])) for name in columns}
        )
        return replace(
            self,
            whole=regular_df,
            cut=merged.drop(*carry_names.values()),
            is_shuffled=True,
        )


def _repartition_by_keys(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by the window keys to bound task size. Small inputs use Spark's default shuffle."""
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_partitions(spark, n_rows), *keys)
        if n_rows > TASK_ROWS.of(spark)
        else df
    )


def _sort_key(order: Sequence[str]) -> Column:
    parts = (part for name in order for part in (col(name).isNull(), col(name)))
    return struct(*(part.alias(f"part_{i}") for i, part in enumerate(parts)))


def _sample_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_size: int
) -> DataFrame:
    """Sample sort keys about ``segment_size`` rows apart within each key. Hash sampling keeps retries deterministic."""
    is_sampled = (
        pmod(xxhash64(*keys, *order), lit(max(1, segment_size // SAMPLES_PER_SEGMENT)))
        == 0
    )
    sample = df.filter(is_sampled).select(*keys, _sort_key(order).alias("_end"))
    return (
        sample.withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy("_end"))
        )
        .filter(col("_place") % SAMPLES_PER_SEGMENT == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_end")).alias("_ends"))
    )


def _assign_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    n_segments: int,
) -> DataFrame:
    """Add ``_segment``, the number of the key's boundaries that precede the row, using binary search."""
    segmented_df = df.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_segment", lit(0)
    )
    for power in reversed(range(n_segments.bit_length())):
        candidate = col("_segment") + 2**power
        is_past_boundary = get("_ends", candidate - 1) < _sort_key(order)
        segmented_df = segmented_df.withColumn(
            "_segment", when(is_past_boundary, candidate).otherwise(col("_segment"))
        )
    return segmented_df.drop("_ends")
