"""Track which version of each well's export produced the stored results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when
from pyspark.sql.types import StructType

from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.disk_files import compute_content_digests
from liftwatch.sources.storage import materialise

ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"
_SCHEMA = "well string, size bigint, modified bigint, digest bigint, run_no int, is_settled boolean"
_VERSION_COLUMNS = ("size", "modified", "digest", "run_no")


class ExportLedger:
    """A write-ahead log of changes to each well's export.

    For each changed well, a run writes a pending entry before updating the results and a commit entry after.
    A well left incomplete by an interrupted run is therefore reprocessed, even if its file has since been restored.
    Run n writes batches 2n - 1 and 2n. A deleted file has a null ``digest``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, StructType.fromDDL(_SCHEMA), ["well"])

    def files(self) -> DataFrame:
        """Return the files whose results are committed, each with the ``run_no`` that produced them."""
        return self.table.read().filter(col("is_settled") & col("digest").isNotNull())

    @contextmanager
    def run(
        self, listing_df: DataFrame, wells: Sequence[str], compare_all: bool
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the run number and the changed or deleted files with their ``change`` type, and commit on success."""
        run_no = max(self.table.batches(), default=0) // 2 + 1
        candidates_df = materialise(self._doubtful(listing_df, wells, compare_all))
        compared_df = candidates_df.join(
            compute_content_digests(candidates_df.dropna(subset="path")), "well", "left"
        )
        is_unchanged = col("known.is_settled") & (col("digest") == col("known.digest"))
        change_type = (
            when(isnull("path"), REMOVED)
            .when(isnull("known.digest"), ADDED)
            .when(~is_unchanged, REPLACED)
        )
        compared_df = materialise(compared_df.withColumn("change", change_type))

        changes_df = compared_df.dropna(subset="change")
        previous_version = (col("known")[name].alias(name) for name in _VERSION_COLUMNS)
        self.table.write(
            2 * run_no - 1,
            changes_df.select(
                "well", *previous_version, lit(False).alias("is_settled")
            ),
        )
        yield run_no, changes_df.select(*listing_df.columns, "change")
        last_run = when(isnull("change"), col("known.run_no")).otherwise(run_no)
        self.table.write(
            2 * run_no,
            compared_df.withColumns({"run_no": last_run, "is_settled": lit(True)}),
        )

    def _doubtful(
        self, listing_df: DataFrame, wells: Sequence[str], compare_all: bool
    ) -> DataFrame:
        entries_df = self.table.read(
            narrow=lambda df: df.filter(col("well").isin(*wells)) if wells else df
        )
        tracked_df = entries_df.filter(~col("is_settled") | col("digest").isNotNull())
        joined_df = listing_df.join(
            tracked_df.select(
                "well", struct(*_VERSION_COLUMNS, "is_settled").alias("known")
            ),
            "well",
            "full",
        )
        metadata_matches = equal_null("size", "known.size") & equal_null(
            "modified", "known.modified"
        )
        return (
            joined_df
            if compare_all
            else joined_df.filter(~metadata_matches | ~col("known.is_settled"))
        )
