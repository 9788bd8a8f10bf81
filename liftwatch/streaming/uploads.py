"""Rebuild a well's half-hour pressure and rate whenever a newer sensor file arrives for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwatch.operators import half_hours
from liftwatch.schema import HALF_HOUR_KEY
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.sensor_files import parse_readings
from liftwatch.sources.storage import exists, materialise, create_empty_df
from liftwatch.sources.upload_store import filter_accepted_uploads, get_newer_uploads
from liftwatch.sources.well_tables import (
    make_well_filter,
    read_per_well,
    write_per_well,
)
from liftwatch.streaming.live import LiveTable

_CHANNELS = ("discharge_psi", "virtual_rate")


def live_upload_tables(uploads: DataFrame, folder: str) -> LiveTable:
    """Parse only files newer than their well's current upload, and overwrite those wells' partitions.

    A metadata table tracks each well's current upload. It is written last, so a retry reprocesses the same wells.
    """
    spark = uploads.sparkSession
    path = f"{folder}/half_hours.csv"
    schema = _build_half_hour_series(uploads).schema
    metadata_df = uploads.select("well", "upload_id", "uploaded_at")
    metadata_table = BatchTable(
        spark, f"{folder}/current", metadata_df.schema, ["well"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        newer_df = get_newer_uploads(
            filter_accepted_uploads(batch_df),
            metadata_table.read(before=batch_id, narrow=make_well_filter(batch_df)),
            "well",
        )
        write_per_well(
            materialise(_build_half_hour_series(newer_df)),
            path,
            ["window_start"],
            wells=newer_df,
        )
        metadata_table.write(batch_id, newer_df)

    def read_output() -> DataFrame:
        return (
            read_per_well(spark, path, schema)
            if exists(spark, path)
            else create_empty_df(spark, schema)
        )

    return LiveTable(
        uploads.drop("prod_csv"), folder, process_batch, [metadata_table], read_output
    )


def _build_half_hour_series(files_df: DataFrame) -> DataFrame:
    upload_id = F.max("upload_id").alias("upload_id")
    summary_df = half_hours.summarise(
        parse_readings(files_df), upload_id, *half_hours.channel_means(_CHANNELS)
    )
    return summary_df.select(*HALF_HOUR_KEY, "upload_id", "n_readings", *_CHANNELS)
