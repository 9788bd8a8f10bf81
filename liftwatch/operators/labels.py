"""Status codes, their labels and recommendations, and the labels logged by engineers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from liftwatch import statuses
from liftwatch.functions.numbers import map_values
from liftwatch.functions.times import is_on_day
from liftwatch.operators.joins import join_lookup_table
from liftwatch.schema import HALF_HOUR_KEY, N_ROWS


def enrich_status_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the ``status`` and ``recommendation`` for the code in ``prediction``."""
    enriched_df = join_lookup_table(
        df, _build_status_lookup(codes), ["prediction"]
    ).select(*df.columns, "status", "recommendation")
    return enriched_df.fillna(statuses.UNIDENTIFIED, ["status", "recommendation"])


def enrich_status_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the code (as ``prediction``) and ``recommendation`` for the label in ``status``."""
    enriched_df = join_lookup_table(df, _build_status_lookup(codes), ["status"]).select(
        *df.columns, "prediction", "recommendation"
    )
    return enriched_df.fillna(statuses.UNIDENTIFIED, ["recommendation"])


def build_published_columns(code: Column) -> list[Column]:
    """Build the published code, label, recommendation and reason columns, mapping all but two problems to Running.

    The detected problem's recommendation is preserved, so a Running row can still carry a warning.
    """
    return [
        when(code.isin(*statuses.PUBLISHED_LABELS), code)
        .otherwise(statuses.RUNNING_CODE)
        .alias("prediction"),
        map_values(code, statuses.PUBLISHED_LABELS, statuses.RUNNING).alias("status"),
        col("recommendation"),
        map_values(code, statuses.PUBLISHED_REASONS, "").alias("reason"),
    ]


def filter_valid_log_rows(status_log: DataFrame) -> DataFrame:
    """Keep status log rows that have both a timestamp and a status."""
    return status_log.filter(
        col("window_start").isNotNull() & col("status").isNotNull()
    )


def count_log_rows(status_log: DataFrame) -> Column:
    """Return an aggregate that counts log rows, weighting pre-aggregated status store rows by ``n_rows``."""
    return F.sum(N_ROWS) if N_ROWS in status_log.columns else count("*")


def of_day(status_log: DataFrame, day: date) -> DataFrame:
    return status_log.filter(is_on_day(col("window_start"), day))


def deduplicate_labels(status_log: DataFrame) -> DataFrame:
    """Return the distinct statuses logged for each well and timestamp."""
    return filter_valid_log_rows(status_log).select(*HALF_HOUR_KEY, "status").distinct()


def get_unambiguous_labels(status_log: DataFrame) -> DataFrame:
    """Return the label for each well and timestamp with exactly one distinct logged status."""
    min_max_status = F.min("status").alias("status"), F.max("status").alias("other")
    labels = (
        filter_valid_log_rows(status_log).groupBy(*HALF_HOUR_KEY).agg(*min_max_status)
    )
    return labels.filter(col("status") == col("other")).drop("other")


def join_labels(
    half_hours: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the labels logged at the start of each half-hour window, forcing a sort-merge join.

    A log takes less than a byte per row on disk, so Spark would otherwise try to broadcast millions of labels.
    """
    return half_hours.join(labels.hint("merge"), list(HALF_HOUR_KEY), how)


def _build_status_lookup(codes: DataFrame) -> DataFrame:
    return codes.select(
        col("code").cast("int").alias("prediction"), "status", "recommendation"
    )
