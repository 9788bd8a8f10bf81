"""Reports on the stored half-hour statuses. Rows with a null time or status are skipped; duplicates are counted.

Each report reads the status log, or the table at ``status_path``, such as the output of the main job.
If that is the bucketed table written by `fleet_report_store`, per-well reports need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, to_date

from liftwatch.operators import blocks, events
from liftwatch.operators.labels import (
    count_log_rows,
    enrich_status_labels,
    filter_valid_log_rows,
)
from liftwatch.operators.well_reports import build_well_reports
from liftwatch.sources.status_store import (
    is_status_store,
    read_status_store,
    write_status_store,
)
from liftwatch.sources.storage import resolve_output_folder
from liftwatch.sources.tables import (
    read_statuses,
    read_statuses_if_any,
    read_table,
    table_path,
)
from liftwatch.statuses import RUNNING, SHUT_IN


def event_report_3h(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return the dominant status per well and three-hour block, or no rows if the table is missing or invalid."""
    path = status_path or table_path(data_dir, "status_log")
    read_fn = (
        read_status_store
        if status_path and is_status_store(spark, path)
        else read_statuses_if_any
    )
    return blocks.by_report_rule(read_fn(spark, path))


def dominant_status_simple(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return the most frequent status per well and three-hour block, using the same plain rule as the charts."""
    return blocks.by_plain_rule(_read_status_log(spark, data_dir, status_path))


def dominant_status_majority(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return each well's three-hour majority status, counting shut-ins separately and problem statuses as a group."""
    return blocks.by_majority_rule(_read_status_log(spark, data_dir, status_path)).drop(
        "n_windows"
    )


def detected_events(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return the three-hour blocks whose dominant status is not Running, with their display labels."""
    return events.get_labelled_events(_load_report_blocks(spark, data_dir, status_path))


def event_episodes(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Sessionise consecutive events with the same status into episodes, so a long stop or fault is one row."""
    return events.sessionise_events(_load_report_blocks(spark, data_dir, status_path))


def daily_event_summary(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return the count of three-hour events and their most frequent status per well and day."""
    return events.summarise_daily_events(
        _load_report_blocks(spark, data_dir, status_path)
    )


def status_distribution(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return each well's distribution of dominant statuses, over all blocks and over events only."""
    return events.compute_status_distribution(
        _load_report_blocks(spark, data_dir, status_path)
    )


def majority_status_distribution(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return each well's distribution of three-hour statuses under the majority rule."""
    return events.compute_status_distribution(
        blocks.by_majority_rule(_read_status_log(spark, data_dir, status_path))
    )


def recommendation_summary(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Build each well's recommendation text, ordered by how often each problem was the dominant status."""
    return events.summarise_recommendations(
        _load_report_blocks(spark, data_dir, status_path)
    )


def fleet_attention_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    status_path: str | None = None,
    n_wells: int = 10,
) -> DataFrame:
    """Return the top ``n_wells`` wells per day by three-hour event count, for engineers to prioritise."""
    return events.rank_wells_by_events(
        _load_report_blocks(spark, data_dir, status_path), n_wells
    )


def daily_problem_counts(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Count half-hour windows per well, day and status, excluding Running and Shut-in."""
    problems = filter_valid_log_rows(
        _read_status_log(spark, data_dir, status_path)
    ).filter(~col("status").isin(RUNNING, SHUT_IN))
    daily_groups = problems.groupBy(
        "well", to_date("window_start").alias("event_date"), "status"
    )
    return daily_groups.agg(count_log_rows(problems).alias("n_windows"))


def status_table_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    status_path: str | None = None,
    n_rows: int = 500,
) -> DataFrame:
    """Return the first ``n_rows`` statuses per well, with status code and recommendation.

    The limit is also applied within each input partition to reduce the shuffle.
    """
    status_log = filter_valid_log_rows(read_statuses(spark, data_dir, status_path))

    def limit_rows_per_well(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_no = row_number().over(
            Window.partitionBy("well", *partition_cols).orderBy(
                "window_start", "status"
            )
        )
        return df.withColumn("row_no", row_no).filter(col("row_no") <= n_rows)

    # Up to this threshold, Spark applies the per-partition limit automatically.
    if n_rows > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        status_log = limit_rows_per_well(
            status_log.withColumn("task", spark_partition_id()), "task"
        )
    enriched = enrich_status_labels(
        limit_rows_per_well(status_log), read_table(spark, data_dir, "status_codes")
    )
    return enriched.select(
        "well", "row_no", "window_start", "prediction", "status", "recommendation"
    )


def fleet_report_store(
    spark: SparkSession,
    data_dir: str,
    *,
    status_path: str | None = None,
    output_dir: str | None = None,
    table: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write the statuses to a bucketed catalog table and build each well's full report from it.

    The table is stored in ``statuses.parquet`` under ``output_dir`` as ``n_buckets`` files (by default, one per
    shuffle partition), regardless of the number of wells. The default table name is derived from its path.
    """
    folder = resolve_output_folder(spark, output_dir, "status_store")
    write_status_store(
        read_statuses(spark, data_dir, status_path),
        table_path(folder, "statuses"),
        table,
        n_buckets,
    )
    return stored_fleet_report(spark, folder)


def stored_fleet_report(
    spark: SparkSession, data_dir: str, *, wells: Sequence[str] = ()
) -> DataFrame:
    """Build full reports for ``wells`` (default: all) from the status store alone, in one scan with no shuffle.

    Here ``data_dir`` is the ``output_dir`` of `fleet_report_store`.
    """
    counts = blocks.tally(
        read_status_store(spark, table_path(data_dir, "statuses"), wells)
    )
    return build_well_reports(blocks.build_report_from_counts(counts, is_by_well=True))


def _load_report_blocks(
    spark: SparkSession, data_dir: str, status_path: str | None
) -> DataFrame:
    return blocks.by_report_rule(_read_status_log(spark, data_dir, status_path))


def _read_status_log(
    spark: SparkSession, data_dir: str, status_path: str | None
) -> DataFrame:
    if status_path and is_status_store(spark, status_path):
        return read_status_store(spark, status_path)
    return read_statuses(spark, data_dir, status_path)
