"""Jobs that reconcile daily production sheets and flow tests with sensor readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, struct, when

from liftwatch.functions.times import timestamp_ntz_lit
from liftwatch.operators import blocks, events, production
from liftwatch.operators.identity import get_first_site_names
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.operators.labels import of_day
from liftwatch.plans.exports import REPORT_DAY
from liftwatch.sources import rate_files
from liftwatch.sources.disk_files import SUFFIX
from liftwatch.sources.storage import (
    materialise,
    resolve_output_folder,
    releases_work_tables,
)
from liftwatch.sources.tables import (
    read_flow_tests,
    read_readings,
    read_statuses,
    read_table,
)
from liftwatch.sources.well_tables import make_well_filter


def production_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the production table's string columns into dates and numbers, and flag the first row of each day."""
    return production.flag_first_of_day(
        production.clean_production(read_table(spark, data_dir, "daily_production"))
    )


def daily_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's mean virtual flow rate per calendar day."""
    return production.compute_daily_mean_rates(read_readings(spark, data_dir))


def observed_vs_virtual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the virtual flow meter by comparing each measured flow test with the well's mean virtual rate that day."""
    return production.compare_with_flow_tests(
        read_readings(spark, data_dir), read_flow_tests(spark, data_dir)
    )


def daily_production_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported daily production with sensor flow rates and downtime from the status log."""
    daily_production = read_table(spark, data_dir, "daily_production")
    status_log = read_table(spark, data_dir, "status_log")
    return production.reconcile_production(
        daily_production, read_readings(spark, data_dir), status_log
    )


def observed_rate_lookup(
    spark: SparkSession, data_dir: str, *, archive_path: str | None = None
) -> DataFrame:
    """Report which wells have usable flow tests, parsing only the file that matches each well's first site name.

    With ``archive_path``, files are read from the archive written by `event_flow_tests`, and only matching ones are opened.
    """
    wells = materialise(_get_file_names(read_readings(spark, data_dir)))
    file_names = wells.select("file_name").distinct()
    if archive_path:
        files = rate_files.read_from_archive(archive_path, file_names)
    else:
        files = join_lookup_table(
            read_table(spark, data_dir, "rate_files"),
            file_names,
            ["file_name"],
            "left_semi",
        )
    # Add a placeholder row per matched file so that files without tests still appear in the aggregation.
    flow_tests = rate_files.parse_flow_tests(files).unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    summaries = flow_tests.groupBy("file_name").agg(
        lit(True).alias("found"),
        count("observed_rate").alias("n_tests"),
        avg("observed_rate").alias("mean_observed_rate"),
        F.max("reading_time").alias("last_test"),
    )
    joined = salted_join(wells, summaries, ["file_name"], "left").fillna(
        {"found": False, "n_tests": 0}
    )
    return joined.select("well", *summaries.columns)


@releases_work_tables
def event_flow_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    status_path: str | None = None,
    archive_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """For each well with events on ``day``, return the last flow test before that day and the first on or after it.

    Flow tests come from an archive partitioned by site, pruned to the sites derived from those wells' readings.
    Without ``archive_path``, the archive is first written to ``rate_files.parquet`` in ``output_dir``.
    """
    if not archive_path:
        archive_path = f"{resolve_output_folder(spark, output_dir, 'flow_test_archive')}/rate_files.parquet"
        rate_files.write_archive(
            read_table(spark, data_dir, "rate_files"), archive_path
        )
    report = blocks.by_report_rule(
        of_day(read_statuses(spark, data_dir, status_path), day)
    )
    event_summary = materialise(
        events.summarise_daily_events(report).drop("event_date")
    )
    wells = materialise(
        event_summary.join(
            _get_file_names(
                make_well_filter(event_summary)(read_readings(spark, data_dir))
            ),
            "well",
            "left",
        )
    )
    flow_tests = rate_files.parse_flow_tests(
        rate_files.read_from_archive(archive_path, wells)
    )

    def flatten_flow_test(struct_col: str) -> list[Column]:
        return [
            col(struct_col).reading_time.alias(f"tested_{struct_col}"),
            col(struct_col).observed_rate.alias(f"rate_{struct_col}"),
        ]

    flow_test_struct = struct("reading_time", "line_no", "observed_rate")
    is_before = col("reading_time") < timestamp_ntz_lit(day)
    nearest_tests = flow_tests.groupBy("file_name").agg(
        F.max(when(is_before, flow_test_struct)).alias("before"),
        F.min(when(~is_before, flow_test_struct)).alias("since"),
    )
    joined = salted_join(wells, nearest_tests, ["file_name"], "left")
    return joined.select(
        *wells.columns, *flatten_flow_test("before"), *flatten_flow_test("since")
    )


def _get_file_names(readings: DataFrame) -> DataFrame:
    return get_first_site_names(readings).select(
        "well", concat("site_name", lit(SUFFIX)).alias("file_name")
    )
