"""Output tables partitioned by well, so that a run overwrites only the partitions of its own wells."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    regexp_replace,
    sha2,
    sort_array,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwatch.operators.joins import join_lookup_table
from liftwatch.settings import defaults, get_shuffle_partitions
from liftwatch.sources.files import (
    to_csv_line,
    file_format,
    prepare_for_format,
    load_table,
)
from liftwatch.sources.storage import (
    resolve_uri,
    exists,
    make_folder,
    materialise,
    create_empty_df,
    remove_temp_folder,
)
from liftwatch.sources.well_folders import (
    STAGED_FILES_SCHEMA,
    WELL_FOLDER,
    FolderWriter,
)

# By default Spark starts one task per folder during partition discovery, which costs far more than the listing.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def folder_name(well: Column) -> Column:
    """Return a partition folder name that is safe and unique on any file system. Names like ``ORV-1`` are unchanged."""
    sanitised = substring(regexp_replace(well, "[^A-Za-z0-9-]", "_"), 1, 64)
    digest = substring(sha2(well, 256), 1, 24)
    return when(well.rlike(r"\A[A-Z][A-Z0-9-]{0,63}\z"), well).otherwise(
        concat_ws("_", sanitised, digest)
    )


def range_partition_and_sort(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition the rows and sort each partition, nulls last. A large well spans several partitions."""
    sort_cols = [asc_nulls_last(name) for name in order]
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_cols
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def arrange(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows for `write_per_well`, so that several tables can share one shuffle."""
    if WELL_FOLDER in rows.columns:
        return rows
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession),
        *map(asc_nulls_last, ("well", *order)),
    )
    return partitioned_df.withColumn(WELL_FOLDER, folder_name(col("well")))


def repartition_for_write(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition and sort the rows in output file order. Caching the result avoids a sort on each write."""
    return arrange(rows, order).sortWithinPartitions(
        WELL_FOLDER, *map(asc_nulls_last, order)
    )


def write_per_well(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    *,
    columns: Sequence[Column | str] = (),
    wells: DataFrame | None = None,
) -> None:
    """Overwrite the partition of each well in ``rows``. Read in file name order, a partition is sorted by ``order``.

    ``columns`` selects the output columns (default: all). ``wells`` lists the wells in the run: if one
    of them has no rows, its existing files are replaced with an empty table. Rows already partitioned
    by `arrange` aren't shuffled again.

    All files are staged before any partition is modified. Tasks then commit the partitions in parallel,
    whereas Spark's dynamic partition overwrite would rename the folders sequentially on the driver.
    """
    spark = rows.sparkSession
    output_format = file_format(path)
    sorted_df = repartition_for_write(rows, order)
    output_df = prepare_for_format(
        sorted_df.select(*columns or rows.drop(WELL_FOLDER).columns, WELL_FOLDER),
        output_format,
    )
    schema = output_df.drop(WELL_FOLDER).schema
    if output_format == "csv":
        output_df = output_df.select(
            to_csv_line(schema.names).alias("line"), WELL_FOLDER
        )

    is_rerun = exists(spark, path)
    staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
    make_folder(spark, staging_path)
    try:
        writer = FolderWriter(
            resolve_uri(spark, path),
            resolve_uri(spark, staging_path),
            output_format,
            to_arrow_schema(schema),
        )
        staged_df = output_df.mapInArrow(writer.stage, STAGED_FILES_SCHEMA)
        if wells is not None and is_rerun:
            staged_df = staged_df.unionByName(
                _get_partition_keys(wells), allowMissingColumns=True
            )
        by_well = staged_df.repartition(
            spark.sparkContext.defaultParallelism, WELL_FOLDER
        ).groupBy(WELL_FOLDER)
        files_df = by_well.agg(sort_array(collect_list("file")).alias("files"))
        files_df.mapInArrow(writer.publish, f"{WELL_FOLDER} string").write.save(
            format="noop", mode="append"
        )
    finally:
        remove_temp_folder(spark, staging_path)


def read_per_well(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    wells: DataFrame | None = None,
) -> DataFrame:
    """Read the table, optionally filtered to ``wells``, since it may contain other wells from earlier runs."""
    return read_with_partition_column(spark, path, schema, wells).drop(WELL_FOLDER)


def read_with_partition_column(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    wells: DataFrame | None = None,
) -> DataFrame:
    """Like `read_per_well`, but keep the partition column so that the rows can be rewritten without a shuffle.

    The table is semi-joined to ``wells`` on the partition column. If ``wells`` is small enough to broadcast,
    dynamic partition pruning skips the files of all other wells.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        df = load_table(
            spark, path, StructType(list(fields)).add(WELL_FOLDER, "string")
        )
    return (
        df
        if wells is None
        else join_lookup_table(
            df, _get_partition_keys(wells), [WELL_FOLDER], "left_semi"
        ).select(*df.columns)
    )


@dataclass(frozen=True)
class WellOutputs:
    """A folder of tables partitioned by well, scoped to a run's ``wells`` (all wells if None)."""

    spark: SparkSession
    folder: str
    wells: DataFrame | None = None

    @classmethod
    def of_run(cls, folder: str, wells: DataFrame) -> WellOutputs:
        """Create outputs scoped to ``wells``. A new folder contains no other wells, so it needs no filter."""
        spark = wells.sparkSession
        return cls(
            spark,
            folder,
            (
                materialise(wells.select("well").distinct())
                if exists(spark, folder)
                else None
            ),
        )

    def within(self, subfolder: str) -> WellOutputs:
        return replace(self, folder=f"{self.folder}/{subfolder}")

    def write(
        self, table: str, rows: DataFrame, *order: str, columns: Sequence[str] = ()
    ) -> None:
        write_per_well(
            rows, f"{self.folder}/{table}", order, columns=columns, wells=self.wells
        )

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read this run's wells using `read_with_partition_column`. The result is empty if the table doesn't exist."""
        if not exists(self.spark, f"{self.folder}/{table}"):
            return create_empty_df(self.spark, schema)
        return read_with_partition_column(
            self.spark, f"{self.folder}/{table}", schema, self.wells
        )

    def store(self, table: str, rows: DataFrame, *order: str) -> DataFrame:
        self.write(table, rows, *order)
        return self.read(table, rows.drop(WELL_FOLDER).schema)


def make_well_filter(wells: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters a DataFrame to the given wells."""
    return lambda rows: join_lookup_table(
        rows, wells.select("well").distinct(), ["well"], "left_semi"
    ).select(*rows.columns)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str, order: Sequence[str]
) -> DataFrame:
    """Read a Parquet table sorted by the unique key ``order`` and add ``row_no``, a 1-based row number per well.

    Avoids re-sorting by adding each row's index within its file to the row count of the well's preceding files.
    """
    indexed_df = read_per_well(spark, path, schema).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    first_rows_df = indexed_df.where(col("row_index") == 0).select(
        "well", "file_name", *order
    )
    file_counts_df = (
        indexed_df.groupBy("well", "file_name")
        .count()
        .join(first_rows_df, ["well", "file_name"])
    )
    running_total = F.sum("count").over(
        Window.partitionBy("well").orderBy(*map(asc_nulls_last, order))
    )
    offsets_df = materialise(
        file_counts_df.select(
            "well", "file_name", (running_total - col("count")).alias("earlier_rows")
        )
    )
    row_no = (col("earlier_rows") + col("row_index") + 1).alias("row_no")
    return join_lookup_table(indexed_df, offsets_df, ["well", "file_name"]).select(
        *indexed_df.columns[:-2], row_no
    )


def _get_partition_keys(wells: DataFrame) -> DataFrame:
    """Return distinct partition keys. Dynamic partition pruning needs a filter, so add one Spark can't optimise out."""
    counts_df = wells.groupBy(folder_name(col("well")).alias(WELL_FOLDER)).count()
    return counts_df.where(col("count") > 0).select(WELL_FOLDER)
