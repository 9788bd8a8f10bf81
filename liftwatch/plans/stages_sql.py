"""DuckDB reference queries that define the expected output of each stage and the full pipeline for the tests."""

from liftwatch.plans.ingest_sql import WATERCUT_FILE_LOAD
from liftwatch.plans.shared_sql import (
    GAUGE_CHANNELS,
    PRODUCTION,
    READINGS,
    SLOPE_LIST,
    UPLOADED_READINGS,
    classify_failures,
    expand_template,
    half_hours,
    majority_blocks,
    with_virtual_rate,
    backfill_pressure,
    with_watercut,
)
from liftwatch.streaming.jobs_sql import UPLOAD_STORE_UPSERT


def _build_status_query(readings: str, production: str = PRODUCTION) -> str:
    def all_zero(*columns: str) -> str:
        return expand_template("abs(@) <= 1e-8", columns, " and ")

    return f"""
        with summary as materialized (from {with_watercut(half_hours(readings), production)} where n_readings >= 2),
        judged as (
            select well, window_start,
                case when full_watercut then 12
                    when {all_zero("amps", "frequency")} and ({all_zero(*GAUGE_CHANNELS)} or n_varying > 0) then 11
                    when {all_zero("amps", "frequency", "virtual_rate", *(channel + "_slope" for channel in GAUGE_CHANNELS))} then 10
                    else class end as prediction
            from summary join {classify_failures("summary")} using (well, window_start))
        select well, window_start, prediction, status from judged join status_codes on code = prediction"""


def build_stage_chain_query(readings: str) -> str:
    return f"""
        with statuses as ({_build_status_query(with_virtual_rate(backfill_pressure(readings)))})
        select well, group_start, n_rows as n_windows, dominant_status from {majority_blocks("statuses")}"""


PRESSURE_BACKFILL_JOB = f"select reading_id, well, reading_time, discharge_psi, estimated from {backfill_pressure()}"

VIRTUAL_RATE_JOB = (
    f"select reading_id, well, reading_time, virtual_rate from {with_virtual_rate()}"
)

SLOPE_FEATURES_JOB = (
    f"select well, window_start, {SLOPE_LIST} from {half_hours()} where n_readings >= 2"
)

FAILURE_RULES_JOB = _build_status_query(READINGS)

STAGED_ANALYSIS_CHAIN = build_stage_chain_query(READINGS)

UPLOAD_FAILURE_RULES = f"""
    with files as ({UPLOAD_STORE_UPSERT}), uploaded as materialized {UPLOADED_READINGS},
    sheets as materialized (
        select *, line_no = min(line_no) over (partition by well, prod_date) as first_of_day
        from ({WATERCUT_FILE_LOAD}) where upload_id in (select prod_upload_id from files)),
    statuses as ({_build_status_query(with_virtual_rate(backfill_pressure("uploaded")), "sheets")})
    select s.well, window_start, sensor_upload_id, prod_upload_id, wc, prediction, status
    from statuses s join files using (well)
        left join sheets on sheets.well = s.well and prod_date = window_start::date and first_of_day"""
