"""Live tables over a stream of readings. There is no watermark, so late readings always update the affected rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from liftwatch.functions.numbers import or_zero
from liftwatch.models.estimates import estimate_rate_per_reading
from liftwatch.models.neighbours import NeighbourModel
from liftwatch.operators import half_hours
from liftwatch.operators.columns import nullify_non_finite, explode_variants
from liftwatch.operators.labels import enrich_status_codes
from liftwatch.operators.rules import DRIVE_CHANNELS, GAUGE_CHANNELS, shut_in_conditions
from liftwatch.schema import CHANNELS, HALF_HOUR_KEY
from liftwatch.sources.batch_table import BatchTable
from liftwatch.streaming.live import LiveTable, create_upsert_table


def live_slopes(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain the slopes of each half-hour window that has at least one reading."""
    return create_upsert_table(
        half_hours.summarise(nullify_non_finite(readings), *half_hours.slopes()),
        folder,
        HALF_HOUR_KEY,
    )


def live_shut_in_alerts(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain alerts for windows flagged by the shut-in rule. An update with a null ``cause`` retracts the alert."""
    aggregates = *half_hours.channel_means(
        [*DRIVE_CHANNELS, *GAUGE_CHANNELS]
    ), *half_hours.slopes(GAUGE_CHANNELS)
    flags = shut_in_conditions()
    cause = when(
        flags["shut_in"], when(flags["all_zero"], "all_zero").otherwise("trend")
    )
    summary_df = half_hours.summarise(nullify_non_finite(readings), *aggregates)
    alerts_table = create_upsert_table(
        summary_df.select(*HALF_HOUR_KEY, cause.alias("cause"), "n_readings"),
        folder,
        HALF_HOUR_KEY,
    )
    return replace(
        alerts_table, read=lambda: alerts_table.read().dropna(subset="cause")
    )


def live_statuses(
    readings: DataFrame, folder: str, failure: NeighbourModel, codes: DataFrame
) -> LiveTable:
    """Classify each half-hour window. Null slopes default to 0, so only changed windows need reclassifying."""
    schema = StructType.fromDDL(
        "well string, window_start timestamp_ntz, prediction int, status string"
    )
    table = BatchTable(readings.sparkSession, f"{folder}/table", schema, HALF_HOUR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = failure.classify(
            batch_df, [or_zero(col(name)) for name in failure.features]
        )
        table.write(batch_id, enrich_status_codes(classified_df, codes))

    return LiveTable(
        half_hours.window_slopes(nullify_non_finite(readings)),
        folder,
        process_batch,
        [table],
        table.read,
    )


def live_rate_estimates(
    readings: DataFrame, folder: str, rate: NeighbourModel
) -> LiveTable:
    """Estimate the flow rate for each reading independently."""
    schema = StructType.fromDDL(
        "reading_id bigint, well string, reading_time timestamp_ntz, rate_estimate double"
    )
    table = BatchTable(readings.sparkSession, f"{folder}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id,
            estimate_rate_per_reading(
                nullify_non_finite(batch_df), rate, "rate_estimate"
            ),
        )

    return LiveTable(readings, folder, process_batch, [table], table.read)


def live_latest_values(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest finite value per well and channel, with the timestamp and ID of its source reading."""
    valid_df = nullify_non_finite(readings).filter(col("reading_time").isNotNull())
    value_structs = {
        name: struct("reading_time", "reading_id", col(name).alias("latest_value"))
        for name in CHANNELS
    }
    aggregates = {
        name: {"latest": F.max(when(col(name).isNotNull(), value_structs[name]))}
        for name in CHANNELS
    }
    latest_df = (
        valid_df.groupBy("well")
        .agg(explode_variants("channel", aggregates))
        .dropna(subset="latest")
    )
    flattened_df = latest_df.select(
        "well",
        "channel",
        "latest.latest_value",
        "latest.reading_time",
        "latest.reading_id",
    )
    return create_upsert_table(flattened_df, folder, ["well", "channel"])
