"""Read CSV files of any name and size in place on disk, each with its own header.

The file listing is a DataFrame, so it can be filtered with a join without collecting file names to the driver.
"""

from __future__ import annotations

import glob
import json
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    split,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from liftwatch.settings import RANGE_BYTES, defaults, get_shuffle_partitions
from liftwatch.sources import byte_ranges
from liftwatch.sources.byte_ranges import map_ranges
from liftwatch.sources.compression import CODECS
from liftwatch.sources.delimited import with_header
from liftwatch.sources.folder_source import WellFileSource
from liftwatch.sources.storage import exists, glob_folders, materialise, register_source

SUFFIX = ".csv"
RANGES_PER_TASK = 16
# Assumed compression ratio of a compressed export.
EXPANSION = 8

_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
# Spark rejects filter pushdown if another thread concurrently unsets the setting above.
_LISTING = Lock()
# Fixed, so that a file's digest doesn't depend on the session config.
_DIGEST_RANGE_BYTES = 8 << 20


def find_files(
    spark: SparkSession, path: str, wells: Sequence[str] = (), *, required: bool = True
) -> DataFrame:
    """List the ``well``, ``path``, ``size`` and ``modified`` time of each ``<well>.csv`` in a folder or glob.

    If ``wells`` is given, only their files are looked up, and each must exist if ``required``. A single
    file passed with a single well is assigned to that well regardless of its name. A glob that ends in
    a codec extension, such as ``*.csv.gz``, matches files compressed with that codec.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    path_exists = exists(spark, path)
    if path_exists and (folders := glob_folders(spark, path)):
        files_df = _list_files(spark, folders, "*", SUFFIX, wells)
    elif path_exists and len(wells) == 1:
        return _list_files(
            spark, glob_folders(spark, parent or "."), "*", "", [name]
        ).withColumn("well", lit(wells[0]))
    else:
        folders = glob_folders(spark, parent or ".")
        extension = name.rpartition(".")[2]
        suffix = f"{SUFFIX}.{extension}" if extension in CODECS else SUFFIX
        files_df = (
            _list_files(
                spark,
                folders,
                glob.escape(name) if path_exists else name,
                suffix,
                wells,
            )
            if folders
            else None
        )
        if files_df is None or not (path_exists or wells or files_df.first()):
            raise FileNotFoundError(f"There is nothing at {path}")

    invalid_wells = (
        set(wells) - {row.well for row in files_df.select("well").collect()}
        if required and wells
        else set()
    )
    if len(folders) > 1:
        invalid_wells |= {
            row.well
            for row in files_df.groupBy("well").count().filter("count > 1").take(10)
        }
    if invalid_wells:
        raise FileNotFoundError(
            f"{path} must have exactly one file for each of {', '.join(map(repr, sorted(invalid_wells)))}"
        )
    return files_df


def compute_content_digests(listing_df: DataFrame) -> DataFrame:
    """Return the ``well`` of each listed file and a ``digest`` that depends only on the file's bytes."""
    ranges_df, n_tasks, _ = _split_into_byte_ranges(
        listing_df, _DIGEST_RANGE_BYTES, codecs=()
    )
    hashes_df = map_ranges(
        ranges_df.repartition(n_tasks), byte_ranges.digest, "hash binary"
    )
    return hashes_df.groupBy("well").agg(
        bit_xor(xxhash64("start", "hash")).alias("digest")
    )


@dataclass(frozen=True)
class DiskFiles:
    """CSV files split into byte ranges.

    ``files`` holds each file's ``well``, ``first_line`` and ``header``. Use `lines_of` to read the data lines.
    """

    files: DataFrame
    ranges: DataFrame
    n_tasks: int
    has_long_range: bool

    @classmethod
    def read(cls, listing_df: DataFrame) -> DiskFiles:
        """Read the headers of the files in a `find_files` listing and split the files into byte ranges.

        Line numbers are derived from the line feed counts of preceding ranges, so only those counts are stored.
        A file that can't be decompressed has a null ``first_line`` and no data lines.
        """
        ranges_df, n_tasks, has_long_range = _split_into_byte_ranges(
            listing_df, RANGE_BYTES.of(listing_df.sparkSession), list(CODECS)
        )
        fields_ddl = "n_line_feeds bigint, first_line string"
        scanned_df = materialise(
            map_ranges(ranges_df.repartition(n_tasks), byte_ranges.survey, fields_ddl)
        )
        line_offset = F.sum("n_line_feeds").over(
            Window.partitionBy("well").orderBy("start")
        ) - col("n_line_feeds")
        files_df = with_header(
            scanned_df.filter(col("start") == 0).select("well", "first_line"),
            "first_line",
        )
        valid_df = scanned_df.filter(
            col("codec").isNull() | col("first_line").isNotNull()
        )
        return cls(
            files_df,
            valid_df.select(*ranges_df.columns, (line_offset + 2).alias("first_no")),
            n_tasks,
            has_long_range,
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return one row per data line of the given files, with ``line_no``, ``line`` and the file's columns.

        Each compressed file is decompressed by one task. If any is large, the chunks are repartitioned
        so that they are parsed in parallel.
        """
        metadata_df = files_df.drop("first_line")
        ranges_df = self.ranges.join(metadata_df, "well").repartition(self.n_tasks)
        chunks_df = map_ranges(
            ranges_df, byte_ranges.pieces, "n_before bigint, text string"
        )
        if self.has_long_range:
            chunks_df = chunks_df.repartition(
                max(self.n_tasks, get_shuffle_partitions(files_df.sparkSession)),
                "well",
                "n_before",
            )
        lines_df = chunks_df.select(
            "*", posexplode(split("text", "\n")).alias("place", "line")
        )
        line_no = (col("first_no") + col("n_before") + col("place")).cast("int")
        return lines_df.select(*metadata_df.columns, line_no.alias("line_no"), "line")


def _list_files(
    spark: SparkSession,
    folders: list[str],
    pattern: str,
    suffix: str,
    wells: Sequence[str],
) -> DataFrame:
    with _LISTING, defaults(spark, {_PUSHDOWN: "true"}):
        reader = spark.read.format(register_source(spark, WellFileSource)).option(
            "pushdown", spark.conf.get(_PUSHDOWN)
        )
        files_df = reader.load(
            folders=json.dumps(folders), pattern=pattern, suffix=suffix
        )
        return materialise(
            files_df.filter(col("well").isin(*wells)) if wells else files_df
        )


def _split_into_byte_ranges(
    listing_df: DataFrame, range_bytes: int, codecs: Sequence[str]
) -> tuple[DataFrame, int, bool]:
    """Return the byte ranges, the task count and whether any range is oversized. An empty file gets one range."""
    extension = substring_index("path", ".", -1)
    files_df = listing_df.select(
        "well",
        "path",
        "size",
        "modified",
        when(extension.isin(*codecs), extension).alias("codec"),
    )
    step = when(isnull("codec"), range_bytes).otherwise(col("size") + 1)
    start = explode(sequence(lit(0), greatest(col("size") - 1, lit(0)), step))
    ranges_df = files_df.withColumn("start", start).withColumn(
        "end", least(col("start") + step, "size")
    )
    weight = when(isnull("codec"), 1).otherwise(
        floor(col("size") * EXPANSION / range_bytes) + 1
    )
    n_ranges, total_weight = ranges_df.agg(
        count("*"), zeroifnull(F.sum(weight))
    ).first()
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return (
        ranges_df,
        max(1, min(n_ranges, n_cores), total_weight // RANGES_PER_TASK),
        total_weight > n_ranges,
    )
