"""The four-stage analysis with the full rule set. Stages run individually or as a resumable pipeline.

``input_path``, ``wells`` and ``date_order`` control input selection and parsing, as in the main job. Every table
is partitioned by well, so a run overwrites and reads back only the partitions of the wells it processes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, to_date, when

from liftwatch.models.estimates import (
    backfill_pressure,
    classify_half_hours,
    estimate_rate_per_reading,
)
from liftwatch.models.neighbours import (
    STAGED_RATE_FEATURES,
    build_failure_model,
    build_pressure_model,
    build_rate_model,
)
from liftwatch.operators import blocks, events, half_hours, production
from liftwatch.operators.identity import get_first_site_names, site_names
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.operators.labels import enrich_status_codes, of_day
from liftwatch.operators.rules import full_rules_override
from liftwatch.plans.exports import REPORT_DAY
from liftwatch.plans.grids import block_means, half_hour_grid
from liftwatch.schema import (
    HALF_HOUR_KEY,
    MEASURED_CHANNELS,
    READING_ID_COLUMNS,
    SLOPES,
    TIME_ORDER,
    get_table_ddl,
)
from liftwatch.sources import rate_files
from liftwatch.sources.disk_files import SUFFIX, DiskFiles, find_files
from liftwatch.sources.job_input import (
    assign_reading_ids,
    list_input_files,
    load_input,
    create_wells_df,
)
from liftwatch.sources.sensor_files import TimestampParser, parse_exports
from liftwatch.sources.storage import (
    list_table_files,
    fingerprint_files,
    read_success_marker,
    write_success_marker,
    materialise,
    create_empty_df,
    resolve_output_folder,
    releases_work_tables,
    store,
    write_concurrently,
)
from liftwatch.sources.tables import read_flow_tests, read_table, table_path
from liftwatch.sources.well_files import current_files, load_well_files
from liftwatch.sources.well_tables import (
    WELL_FOLDER,
    WellOutputs,
    arrange,
    write_per_well,
)

logger = logging.getLogger(__name__)

READINGS = "readings.parquet"
HALF_HOURS = "half_hours.parquet"
BLOCKS = "blocks.parquet"
_COMPLETED = f"{get_table_ddl('pump_readings')}, estimated boolean"
_MAJORITIES = (
    "well string, group_start timestamp_ntz, n_windows bigint, dominant_status string"
)


@releases_work_tables
def pressure_backfill_job(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage 1: backfill estimated pressure for wells without a discharge gauge, and write the readings."""
    job_input = load_input(
        spark, data_dir, input_path, wells, times=TimestampParser(date_order=date_order)
    )
    outputs = WellOutputs.of_run(
        resolve_output_folder(spark, output_dir, "pressure"), job_input.wells
    )
    backfilled = run_pressure_stage(job_input.readings, data_dir, outputs)
    return backfilled.select(*READING_ID_COLUMNS, "discharge_psi", "estimated")


@releases_work_tables
def virtual_rate_job(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage 2: estimate flow rates for complete readings, write them, and compare them with the flow tests."""
    job_input = load_input(
        spark, data_dir, input_path, wells, times=TimestampParser(date_order=date_order)
    )
    outputs = WellOutputs.of_run(
        resolve_output_folder(spark, output_dir, "rate"), job_input.wells
    )
    rate_estimates = run_rate_stage(job_input.readings, data_dir, outputs)
    comparison = production.compare_with_flow_tests(
        rate_estimates, read_flow_tests(spark, data_dir)
    )
    outputs.write("comparison.parquet", comparison, "log_id")
    return rate_estimates.select(*READING_ID_COLUMNS, "virtual_rate")


@releases_work_tables
def slope_features_job(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage 3: write slopes for half-hour windows with at least two readings, and the grid of half-hour means."""
    job_input = load_input(
        spark, data_dir, input_path, wells, times=TimestampParser(date_order=date_order)
    )
    summary = run_slope_stage(
        job_input.readings,
        WellOutputs.of_run(
            resolve_output_folder(spark, output_dir, "slopes"), job_input.wells
        ),
    )
    return summary.filter(half_hours.has_enough_readings()).select(
        *HALF_HOUR_KEY, *SLOPES
    )


@releases_work_tables
def failure_rules_job(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Stage 4: classify each half-hour window, with overrides for 100% water cut, shut-in and electrical problems."""
    job_input = load_input(
        spark, data_dir, input_path, wells, times=TimestampParser(date_order=date_order)
    )
    outputs = WellOutputs.of_run(
        resolve_output_folder(spark, output_dir, "rules"), job_input.wells
    )
    return run_rules_stage(
        outputs.store(
            HALF_HOURS, _summarise_half_hours(job_input.readings), "window_start"
        ),
        data_dir,
        outputs,
        day,
    )


@releases_work_tables
def staged_analysis_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Run all four stages, each on the previous stage's stored output, and return three-hour majority statuses.

    Each stage records its input fingerprints and options in a success marker. A rerun with the same
    ``output_dir`` resumes at the first stage that didn't finish or whose inputs or options have changed.
    """
    folder = resolve_output_folder(spark, output_dir, "stages")
    wells_path = f"{folder}/pressure/wells.parquet"

    def get_outputs(stage: str) -> WellOutputs:
        return WellOutputs(spark, f"{folder}/{stage}", spark.read.parquet(wells_path))

    def run_first_stage() -> DataFrame:
        job_input = load_input(
            spark,
            data_dir,
            input_path,
            wells,
            times=TimestampParser(date_order=date_order),
        )
        store(job_input.wells.distinct(), wells_path)
        return run_pressure_stage(job_input.readings, data_dir, get_outputs("pressure"))

    def fingerprint_tables(*tables: str) -> int | None:
        return fingerprint_files(
            list_table_files(spark, *(table_path(data_dir, table) for table in tables))
        )

    summary_schema = _summarise_half_hours(create_empty_df(spark, _COMPLETED)).schema
    stages = {
        "pressure": run_first_stage,
        "rate": lambda: run_rate_stage(
            get_outputs("pressure").read(READINGS, _COMPLETED),
            data_dir,
            get_outputs("rate"),
        ),
        "slopes": lambda: run_slope_stage(
            get_outputs("rate").read(READINGS, _COMPLETED), get_outputs("slopes")
        ),
        "rules": lambda: run_rules_stage(
            get_outputs("slopes").read(HALF_HOURS, summary_schema),
            data_dir,
            get_outputs("rules"),
            day,
        ),
    }
    readings_fingerprint = fingerprint_files(
        list_input_files(spark, data_dir, input_path, wells)
    )
    stage_inputs = {
        "pressure": [
            readings_fingerprint,
            sorted(wells),
            date_order,
            fingerprint_tables("pressure_examples"),
        ],
        "rate": [fingerprint_tables("rate_examples")],
        "rules": [
            str(day),
            fingerprint_tables("daily_production", "failure_examples", "status_codes"),
        ],
    }
    lineage, needs_run = [], False
    for stage_name, run_stage in stages.items():
        lineage += stage_inputs.get(stage_name, [])
        stage_dir = f"{folder}/{stage_name}"
        expected_marker = json.dumps(lineage)
        if (
            needs_run := needs_run
            or read_success_marker(spark, stage_dir) != expected_marker
        ):
            logger.info("Running stage %s into %s", stage_name, folder)
            if read_success_marker(spark, stage_dir):
                write_success_marker(spark, stage_dir, "out of date")
            run_stage()
            write_success_marker(spark, stage_dir, expected_marker)
    return read_stored_blocks(
        WellOutputs(spark, folder, spark.read.parquet(wells_path))
    )


@releases_work_tables
def upload_failure_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_path: str | None = None,
    production_path: str | None = None,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the four stages on each well's sensor file, using the water cut from its production sheet.

    Reads each well's latest uploads or, if ``sensor_path`` is set, the ``<well>.csv`` files there and
    in ``production_path``. Half-hour statuses, three-hour majority statuses and the list of unusable
    files are partitioned by well, so a rerun overwrites only the wells it processes.
    """
    if production_path and not sensor_path:
        raise ValueError("Production files on disk go with sensor files on disk")
    if date_order and not sensor_path:
        raise ValueError("A date order goes with sensor files on disk")
    if sensor_path:
        job_input = load_well_files(
            spark,
            sensor_path,
            production_path,
            wells,
            TimestampParser(date_order=date_order),
        )
    else:
        job_input = current_files(read_table(spark, data_dir, "uploads"), wells)
    backfilled = materialise(
        backfill_pressure(job_input.readings, build_pressure_model(spark, data_dir))
    )
    summary = materialise(
        _summarise_half_hours(_estimate_virtual_rate(backfilled, data_dir)).filter(
            half_hours.has_enough_readings()
        )
    )
    classified = join_lookup_table(
        _classify_statuses(summary, job_input.watercuts, data_dir),
        job_input.files,
        ["well"],
        "inner",
    )
    statuses = classified.select(
        *HALF_HOUR_KEY,
        "sensor_upload_id",
        "prod_upload_id",
        "wc",
        "prediction",
        "status",
    )
    statuses = materialise(statuses)

    target_wells = (
        create_wells_df(spark, wells) if wells else job_input.files.select("well")
    )
    wells_without_trends = target_wells.subtract(summary.select("well")).withColumn(
        "file_kind", lit("sensor")
    )
    wells_without_dates = (
        job_input.files.filter("has_sheet")
        .select("well")
        .subtract(job_input.watercuts.select("well"))
    )
    unusable_files = materialise(
        wells_without_trends.union(
            wells_without_dates.withColumn("file_kind", lit("production"))
        )
    )
    folder = resolve_output_folder(spark, output_dir, "upload_rules")
    majority_blocks = blocks.by_majority_rule(statuses)
    write_concurrently(
        spark,
        lambda: write_per_well(
            statuses, f"{folder}/statuses.csv", ["window_start"], wells=target_wells
        ),
        lambda: write_per_well(
            majority_blocks, f"{folder}/blocks.csv", ["group_start"], wells=target_wells
        ),
        lambda: write_per_well(
            unusable_files, f"{folder}/unusable.csv", ["file_kind"], wells=target_wells
        ),
    )
    return statuses


@releases_work_tables
def export_rate_check(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_path: str,
    flow_test_path: str,
    wells: Sequence[str] = (),
    date_order: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the rate model by joining each flow test to that day's mean estimate from the well's sensor export.

    The first two stages run on the exports and write their readings. Only the flow test file matching
    each well's first site name is read. Wells with no complete readings or no matching file are listed
    in ``unmatched.csv``; the remaining wells are still processed.
    """
    flow_test_files = find_files(spark, flow_test_path)
    exports = DiskFiles.read(find_files(spark, sensor_path, wells))
    outputs = WellOutputs.of_run(
        resolve_output_folder(spark, output_dir, "rate_check"), exports.files
    )
    readings = materialise(
        assign_reading_ids(
            parse_exports(exports, times=TimestampParser(date_order=date_order)),
            exports.files,
        )
    )
    backfilled = _store_backfilled_readings(
        readings, data_dir, outputs.within("pressure")
    )
    rate_estimates = run_rate_stage(backfilled, data_dir, outputs.within("rate"))

    available_sites = flow_test_files.select(
        col("well").alias("site_name"), lit(True).alias("found")
    )
    sites = materialise(
        salted_join(
            get_first_site_names(rate_estimates), available_sites, ["site_name"], "left"
        )
    )
    unmatched_reason = (
        when(isnull("site_name"), "no_complete_readings")
        .otherwise("no_flow_test_file")
        .alias("fault")
    )
    unmatched = exports.files.join(sites, "well", "left").filter(isnull("found"))
    outputs.write("unmatched.csv", unmatched.select("well", unmatched_reason))

    matched_files = flow_test_files.join(
        sites.select(col("site_name").alias("well")).distinct(), "well", "left_semi"
    )
    flow_tests = rate_files.parse_flow_tests_on_disk(DiskFiles.read(matched_files))
    dated_tests = flow_tests.withColumnRenamed("well", "site_name").withColumn(
        "test_date", to_date("reading_time")
    )
    daily_rates = production.compute_daily_mean_rates(rate_estimates, "test_date").join(
        sites, "well"
    )
    return salted_join(
        materialise(dated_tests), daily_rates, ["site_name", "test_date"]
    ).select(
        "well",
        "line_no",
        concat("site_name", lit(SUFFIX)).alias("file_name"),
        "test_date",
        "observed_rate",
        col("n_values").alias("n_readings"),
        "mean_virtual_rate",
    )


def run_stages(
    readings: DataFrame, data_dir: str, outputs: WellOutputs, day: date = REPORT_DAY
) -> DataFrame:
    """Run all four stages, each on the previous stage's stored output. Return the result of `read_stored_blocks`."""
    backfilled = run_pressure_stage(readings, data_dir, outputs.within("pressure"))
    summary = run_slope_stage(
        run_rate_stage(backfilled, data_dir, outputs.within("rate")),
        outputs.within("slopes"),
    )
    run_rules_stage(summary, data_dir, outputs.within("rules"), day)
    return read_stored_blocks(outputs)


def read_stored_blocks(outputs: WellOutputs) -> DataFrame:
    """Read the three-hour majority statuses from the pipeline's output folder."""
    return outputs.within("rules").read(BLOCKS, _MAJORITIES).drop(WELL_FOLDER)


def run_pressure_stage(
    readings: DataFrame, model_dir: str, outputs: WellOutputs
) -> DataFrame:
    """Write and return the pressure-backfilled readings. Also write their three-hour means and site names."""
    backfilled = _store_backfilled_readings(readings, model_dir, outputs)
    write_concurrently(
        outputs.spark,
        lambda: outputs.write(
            "block_means.parquet", block_means(backfilled), "group_start"
        ),
        lambda: outputs.write("site_names.csv", site_names(backfilled), "identity_no"),
    )
    return backfilled


def run_rate_stage(
    readings: DataFrame, model_dir: str, outputs: WellOutputs
) -> DataFrame:
    """Write and return the readings with no missing required values, replacing their rate with an estimate."""
    return outputs.store(
        READINGS,
        _estimate_virtual_rate(arrange(readings, TIME_ORDER), model_dir),
        *TIME_ORDER,
    )


def run_slope_stage(readings: DataFrame, outputs: WellOutputs) -> DataFrame:
    """Write and return the half-hour summary. Also write the slopes, with and without key columns, and the grid."""
    summary = outputs.store(HALF_HOURS, _summarise_half_hours(readings), "window_start")
    trends = summary.filter(half_hours.has_enough_readings())
    write_concurrently(
        outputs.spark,
        lambda: outputs.write(
            "slopes.parquet", trends, "window_start", columns=[*HALF_HOUR_KEY, *SLOPES]
        ),
        lambda: outputs.write(
            "classifier_input.parquet", trends, "window_start", columns=SLOPES
        ),
        lambda: outputs.write(
            "grid.parquet", half_hour_grid(summary, time="window_start"), "window_start"
        ),
    )
    return summary


def run_rules_stage(
    summary: DataFrame, data_dir: str, outputs: WellOutputs, day: date
) -> DataFrame:
    """Write and return the half-hour statuses.

    Also write the statuses for ``day``, the three-hour blocks and their status distribution.
    """
    watercuts = production.clean_daily_production(
        read_table(outputs.spark, data_dir, "daily_production"), "wc"
    )
    classified = _classify_statuses(
        summary.filter(half_hours.has_enough_readings()), watercuts, data_dir
    )
    statuses = materialise(classified.select(*HALF_HOUR_KEY, "prediction", "status"))
    majority_blocks = materialise(blocks.by_majority_rule(statuses))
    write_concurrently(
        outputs.spark,
        lambda: outputs.write("statuses.parquet", statuses, "window_start"),
        lambda: outputs.write(
            f"statuses_{day}.csv", of_day(statuses, day), "window_start"
        ),
        lambda: outputs.write(BLOCKS, majority_blocks, "group_start"),
        lambda: outputs.write(
            "shares.parquet",
            events.compute_status_distribution(majority_blocks),
            "status_rank",
        ),
    )
    return statuses


def _store_backfilled_readings(
    readings: DataFrame, model_dir: str, outputs: WellOutputs
) -> DataFrame:
    model = build_pressure_model(outputs.spark, model_dir)
    backfilled = backfill_pressure(readings, model, partial(arrange, order=TIME_ORDER))
    return outputs.store(READINGS, backfilled, *TIME_ORDER)


def _estimate_virtual_rate(readings: DataFrame, model_dir: str) -> DataFrame:
    complete_readings = readings.dropna(
        subset=["site_name", "uwi", "reading_time", *MEASURED_CHANNELS]
    )
    return estimate_rate_per_reading(
        complete_readings,
        build_rate_model(readings.sparkSession, model_dir, STAGED_RATE_FEATURES),
        "virtual_rate",
    )


def _summarise_half_hours(readings: DataFrame) -> DataFrame:
    return half_hours.summarise(
        readings,
        *half_hours.channel_means(),
        *half_hours.slopes(),
        half_hours.count_varying_channels(),
    )


def _classify_statuses(
    summary: DataFrame, watercuts: DataFrame, model_dir: str
) -> DataFrame:
    spark = summary.sparkSession
    enriched = production.with_daily_watercut(summary, watercuts)
    classified = classify_half_hours(
        enriched, build_failure_model(spark, model_dir), full_rules_override()
    )
    return enrich_status_codes(classified, read_table(spark, model_dir, "status_codes"))
