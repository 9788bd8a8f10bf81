"""A persisted min/max pyramid that downsamples any range of a chart series to a bounded number of points.

Buckets at level ``n`` span ``2 ** n`` minutes, aligned to the Unix epoch. Counts, minima and maxima are mergeable,
so coarse levels are rolled up from finer ones, preserving peaks and troughs at every zoom level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from liftwatch.functions.times import MICROS_PER_MINUTE, timestamp_ntz_lit, epoch_micros
from liftwatch.operators.joins import filter_by_keys, join_lookup_table, salted_join
from liftwatch.settings import EAGER_SHUFFLE_CLEANUP, defaults, estimate_num_partitions
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.storage import materialise, create_empty_df, store

# At this level, every Spark timestamp falls in one of the two buckets on either side of the epoch.
TOP_LEVEL = 38
# Levels up to this one are built per tile from raw points; coarser levels are rolled up from its much smaller output.
_FINE_LEVEL = 9
# A page has 2 ** _PAGE_BITS buckets. Requests join only to the pages they overlap, never to a well's full history.
_PAGE_BITS = 6
_PAGE_KEY = ("well", "revision", "level", "page")
_LEVELS_SCHEMA = (
    "well string, series string, bucket bigint, n_points bigint, min_value double, max_value double, "
    "revision int, level int"
)
_SPANS_SCHEMA = "well string, revision int, first_minute bigint, last_minute bigint"


@dataclass(frozen=True)
class Pyramid:
    """A pyramid stored at ``path``, partitioned by revision and level, with files sorted by well and time.

    A revision holds the wells written together. The spans table records each well's current revision and is
    written last, making updates atomic: readers never see a partial revision, and a failed one has no effect.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, points: DataFrame, path: str) -> Pyramid:
        """Build all levels from rows of ``well``, ``series``, ``time`` and ``value``, dropping rows with nulls.

        Overwrites any existing pyramid, including all its revisions.
        """
        pyramid = cls(points.sparkSession, path)
        store(create_empty_df(pyramid.spark, _LEVELS_SCHEMA), pyramid._table)
        return pyramid.replace(points, create_empty_df(pyramid.spark, "well string"))

    def replace(self, points: DataFrame, wells: DataFrame) -> Pyramid:
        """Replace the given wells without reading or writing others. Listed ``wells`` with no points are cleared."""
        revision = max(self._spans.batches(), default=-1) + 1
        value = col("value")
        point_stats = {"n_points": lit(1), "min_value": value, "max_value": value}
        bucketed_df = points.dropna().select(
            "well", "series", _epoch_minute(col("time")).alias("bucket"), value
        )
        with defaults(self.spark, EAGER_SHUFFLE_CLEANUP):
            tiles = _repartition_by_tile(
                bucketed_df, _FINE_LEVEL, points.count()
            ).withColumns(point_stats)
            fine_dfs = (
                _roll_up_levels(tiles, 0, [level]) for level in range(_FINE_LEVEL + 1)
            )
            self._write(reduce(DataFrame.union, fine_dfs), revision, "overwrite")
            base_df = self._levels({revision: [_FINE_LEVEL]})
            coarse_levels = range(_FINE_LEVEL + 1, TOP_LEVEL + 1)
            tiles = _repartition_by_tile(
                base_df, len(coarse_levels), base_df.count() * len(coarse_levels)
            )
            self._write(_roll_up_levels(tiles, _FINE_LEVEL, coarse_levels), revision)
        minutes = self._levels({revision: [0]}).unionByName(
            wells.select("well"), allowMissingColumns=True
        )
        spans = minutes.groupBy("well").agg(
            F.min("bucket").alias("first_minute"), F.max("bucket").alias("last_minute")
        )
        self._spans.write(revision, spans.withColumn("revision", lit(revision)))
        return self

    def is_built(self) -> bool:
        return bool(self._spans.batches())

    def envelopes(self, requests: DataFrame, max_buckets: int) -> DataFrame:
        """Return each request's non-empty buckets at the finest level where it spans at most ``max_buckets``.

        A request with a null bound covers the well's full span, and a reversed range returns no rows.
        Partially covered buckets are included in full. Only the partitions of required levels are read.
        """
        if max_buckets < 2:
            raise ValueError(
                "A view needs at least 2 buckets, since a range may lie across a border at every width"
            )
        if not self.is_built():
            raise FileNotFoundError(f"There is no finished pyramid at {self.path}")
        views = self._views(requests, max_buckets)
        pages = sequence(
            *(shiftright(bound, _PAGE_BITS) for bound in ("first", "last"))
        )
        requested_pages = materialise(views.withColumn("page", explode(pages)))

        levels_df = self._levels(
            dict(
                requested_pages.groupBy("revision").agg(collect_set("level")).collect()
            )
        )
        paged_df = levels_df.withColumn("page", shiftright("bucket", _PAGE_BITS))
        candidate_buckets = filter_by_keys(
            paged_df,
            requested_pages.select(*_PAGE_KEY).distinct(),
            _PAGE_KEY,
            exactly=False,
        )
        # Use the requests as the hash join's build side. The buckets, hundreds of times as many, are streamed unsorted.
        joined_df = salted_join(
            requested_pages, candidate_buckets, _PAGE_KEY, rows_hint="shuffle_hash"
        )
        width = expr("shiftleft(1L, level)")
        start = timestamp_ntz_lit("1970-01-01") + (col("bucket") * width).cast(
            "interval minute"
        )
        return joined_df.filter(
            col("bucket").between(col("first"), col("last"))
        ).select(
            "request_id",
            "series",
            start.alias("bucket_start"),
            "well",
            width.alias("width_minutes"),
            "n_points",
            "min_value",
            "max_value",
        )

    def _views(self, requests: DataFrame, max_buckets: int) -> DataFrame:
        """Resolve each request to a ``revision``, a ``level``, and its ``first`` and ``last`` bucket at that level."""
        start = col("zoom_start")
        end = col("zoom_end")
        is_unbounded = start.isNull() | end.isNull()
        spans = self._spans.read().dropna()
        minute_ranges = join_lookup_table(
            requests.filter(is_unbounded | (start <= end)), spans, ["well"], "inner"
        ).select(
            "request_id",
            "well",
            "revision",
            when(is_unbounded, col("first_minute"))
            .otherwise(_epoch_minute(start))
            .alias("first"),
            when(is_unbounded, col("last_minute"))
            .otherwise(_epoch_minute(end))
            .alias("last"),
        )

        def is_within_bucket_limit(level: Column) -> Column:
            return (
                _coarsen_bucket(col("last"), level)
                - _coarsen_bucket(col("first"), level)
                < max_buckets
            )

        ranges_with_level = minute_ranges.withColumn(
            "level",
            array_min(
                F.filter(sequence(lit(0), lit(TOP_LEVEL)), is_within_bucket_limit)
            ),
        )
        return ranges_with_level.withColumns(
            {
                name: _coarsen_bucket(col(name), col("level"))
                for name in ("first", "last")
            }
        )

    @property
    def _table(self) -> str:
        return f"{self.path}/levels.parquet"

    @property
    def _spans(self) -> BatchTable:
        """The spans table, stored in a hidden subdirectory of the levels table so one overwrite replaces both."""
        return BatchTable(
            self.spark,
            f"{self._table}/_spans",
            StructType.fromDDL(_SPANS_SCHEMA),
            ["well"],
        )

    def _levels(self, levels_by_revision: Mapping[int, Sequence[int]]) -> DataFrame:
        """Read the given levels of each revision without listing other revisions or scanning other levels."""
        if not levels_by_revision:
            return create_empty_df(self.spark, _LEVELS_SCHEMA)
        revision_paths = (
            f"{self._table}/revision={revision}" for revision in levels_by_revision
        )
        stored_df = (
            self.spark.read.schema(_LEVELS_SCHEMA)
            .option("basePath", self._table)
            .parquet(*revision_paths)
        )
        partitions = [
            f"{revision}/{level}"
            for revision, levels in levels_by_revision.items()
            for level in levels
        ]
        levels = stored_df.filter(concat_ws("/", "revision", "level").isin(partitions))
        return levels.withColumn("max_value", coalesce("max_value", "min_value"))

    def _write(self, levels_df: DataFrame, revision: int, mode: str = "append") -> None:
        """Write levels, storing the maximum only where it differs from the minimum: most fine buckets hold one point."""
        sparse_df = levels_df.withColumn(
            "max_value", when(col("max_value") != col("min_value"), col("max_value"))
        )
        sorted_df = sparse_df.sortWithinPartitions("level", "well", "bucket", "series")
        # Force static partition overwrite; dynamic mode would leave behind the coarser levels of a failed attempt.
        writer = sorted_df.write.options(
            partitionOverwriteMode="static", compression="zstd"
        )
        writer.parquet(f"{self._table}/revision={revision}", mode, partitionBy="level")


def _repartition_by_tile(df: DataFrame, levels_up: int, n_rows: int) -> DataFrame:
    """Repartition by well and tile (the bucket ``levels_up`` levels higher), sized for ``n_rows`` total output rows."""
    tiled_df = df.withColumn("tile", shiftright("bucket", levels_up))
    return tiled_df.repartition(
        estimate_num_partitions(df.sparkSession, n_rows), "well", "tile"
    )


def _roll_up_levels(
    tiles: DataFrame, base_level: int, levels: Sequence[int]
) -> DataFrame:
    """Roll up tiles from ``base_level`` to ``levels``. No bucket crosses a tile boundary, so no shuffle is needed."""
    exploded_df = tiles.withColumn("level", explode(lit(list(levels))))
    bucket = _coarsen_bucket(col("bucket"), col("level") - base_level).alias("bucket")
    aggregated_df = exploded_df.groupBy("level", "well", "tile", bucket, "series").agg(
        F.sum("n_points").alias("n_points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return aggregated_df.drop("tile")


def _epoch_minute(timestamp: Column) -> Column:
    micros = epoch_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(MICROS_PER_MINUTE)), lit(MICROS_PER_MINUTE)
    )


def _coarsen_bucket(bucket: Column, levels_up: Column) -> Column:
    return call_function("shiftright", bucket, levels_up)
