"""Store the latest sensor file and production file for each well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, octet_length, row_number, struct
from pyspark.sql.types import StructType

from liftwatch.operators.columns import explode_variants
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.well_tables import make_well_filter

_TEXT_COLUMNS = ("sensor_csv", "prod_csv")
_KEY_COLUMNS = ("well", "file_kind")
_SCHEMA = "well string, file_kind string, upload_id bigint, uploaded_at timestamp_ntz, text string, n_bytes bigint"


def filter_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Drop uploads that have no sensor file, even if they include a production file."""
    return uploads.filter(col("sensor_csv").isNotNull())


def latest(uploads: DataFrame, *keys: str) -> DataFrame:
    """Return the latest upload per key, breaking ties by the highest ``upload_id``."""
    latest_first = Window.partitionBy(*keys).orderBy(
        desc("uploaded_at"), desc("upload_id")
    )
    return (
        uploads.withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_newer_uploads(uploads: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return the latest upload per key, if the key is new or the upload is newer than the existing one."""
    version = struct("uploaded_at", "upload_id")
    joined = latest(uploads, *keys).join(
        existing.select(*keys, version.alias("_stored")), list(keys), "left"
    )
    return joined.filter(col("_stored").isNull() | (version > col("_stored"))).select(
        *uploads.columns
    )


class UploadStore:
    """Table of each well's latest files. Merges are idempotent and independent of upload order and batching."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, StructType.fromDDL(_SCHEMA), _KEY_COLUMNS)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert the raw files from a batch of uploads, replacing stored files only with newer ones."""
        file_rows = explode_variants(
            "file_kind", {name: {"text": col(name)} for name in _TEXT_COLUMNS}
        )
        files = (
            filter_accepted_uploads(uploads)
            .select("well", "upload_id", "uploaded_at", file_rows)
            .dropna(subset="text")
        )
        with_sizes = files.withColumn("n_bytes", octet_length("text").cast("bigint"))
        updates = get_newer_uploads(
            with_sizes, self.table.read(narrow=make_well_filter(uploads)), *_KEY_COLUMNS
        )
        self.table.write(max(self.table.batches(), default=-1) + 1, updates)

    def current(self, text_column: str) -> DataFrame:
        """Return each well's current ``sensor_csv`` or ``prod_csv``, using the column names of the uploads table."""
        return self._files(text_column).select(
            "upload_id", "well", "uploaded_at", col("text").alias(text_column)
        )

    def inventory(self) -> DataFrame:
        """Return the source upload IDs and sizes in bytes of each well's files."""
        sensor = self._files("sensor_csv").select(
            "well",
            col("upload_id").alias("sensor_upload_id"),
            "uploaded_at",
            col("n_bytes").alias("sensor_bytes"),
        )
        production = self._files("prod_csv").select(
            "well",
            col("upload_id").alias("prod_upload_id"),
            col("n_bytes").alias("prod_bytes"),
        )
        return sensor.join(production, "well", "left")

    def _files(self, text_column: str) -> DataFrame:
        return self.table.read().filter(col("file_kind") == text_column)
