"""DuckDB reference queries for tests: the expected contents of each live table after all input is processed."""

from liftwatch.plans.shared_sql import (
    CURRENT_SENSOR_FILES,
    RATE_FEATURES,
    READINGS,
    SLOPE_LIST,
    TIMED_READINGS,
    classify_failures,
    expand_template,
    half_hours,
    estimate_rates,
    report_blocks,
    parse_sensor_readings,
    with_shut_in_flags,
    with_half_hour_window,
)
from liftwatch.schema import CHANNELS, SLOPES, TREND_CHANNELS

STREAM_WINDOW_SLOPES = (
    f"select well, window_start, n_readings, {SLOPE_LIST} from {half_hours()}"
)

STREAM_SHUT_IN_ALERTS = f"""
    select well, window_start, if(all_zero, 'all_zero', 'trend') as cause, n_readings
    from {with_shut_in_flags(half_hours())} where shut_in"""

STREAM_WINDOW_STATUS = f"""
    with zeroed as (select well, window_start, {expand_template("coalesce(@, 0) as @", SLOPES)} from {half_hours()})
    select well, window_start, class as prediction, status from {classify_failures("zeroed")} join status_codes on code = class"""

STREAM_RATE_ESTIMATES = f"""
    with complete as (select * from {READINGS} where {expand_template("@ is not null", RATE_FEATURES, " and ")})
    select reading_id, well, reading_time, if(amps = 0 and frequency = 0, 0, estimate) as rate_estimate
    from {READINGS} left join {estimate_rates("complete")} using (reading_id)"""

STREAM_LATEST_VALUES = f"""
    select well, channel, latest_value, reading_time, reading_id
    from {TIMED_READINGS} unpivot (latest_value for channel in ({expand_template("@", CHANNELS)}))
    qualify row_number() over (partition by well, channel order by reading_time desc, reading_id desc) = 1"""

STREAM_SEALED_WINDOWS = f"""
    select well, window_start, count(*) as n_readings, {expand_template("avg(@) as @", CHANNELS)}
    from (
        select *, window_start + interval 40 minute as deadline from {with_half_hour_window()}
        qualify max(reading_time) over (partition by well order by reading_id) < deadline
            and max(reading_time) over (partition by well) >= deadline)
    group by well, window_start"""

STREAM_DOMINANT_STATUS = f"select well, group_start, dominant_status, non_running_count from {report_blocks()}"

STREAM_EVENT_REPORT = f"""
    with statuses as (
        select well, window_start,
            case when cause is not null then 'Shut-in' when prediction = 1 then 'Low PI' else 'Running' end as status
        from ({STREAM_WINDOW_STATUS}) left join ({STREAM_SHUT_IN_ALERTS}) using (well, window_start))
    select well, group_start, group_end, n_rows as n_windows, dominant_status, non_running_count
    from {report_blocks("statuses")}
    where event_date + interval 1 day + interval 10 minute <= (select max(reading_time) from pump_readings)"""

STREAM_UPLOAD_REFRESH = f"""
    select well, window_start, upload_id, n_readings, discharge_psi, virtual_rate
    from {half_hours(parse_sensor_readings(CURRENT_SENSOR_FILES))} join {CURRENT_SENSOR_FILES} using (well)"""

INCREMENTAL_SLOPE_MERGE = f"""
    select well, window_start, channel, count(*) as n, sum(t) as sum_t, sum(y) as sum_y, sum(t * t) as sum_t2,
        sum(t * y) as sum_ty, case when count(distinct t) > 1 then regr_slope(y, t) end as slope
    from {with_half_hour_window()} unpivot (y for channel in ({expand_template("@", TREND_CHANNELS)}))
    group by well, window_start, channel"""

UPLOAD_STORE_UPSERT = f"""
    select well, upload_id as sensor_upload_id, uploaded_at, strlen(sensor_csv) as sensor_bytes, prod_upload_id,
        prod_bytes
    from {CURRENT_SENSOR_FILES} left join (
        select well, upload_id as prod_upload_id, strlen(prod_csv) as prod_bytes
        from uploads where sensor_csv is not null and prod_csv is not null
        qualify row_number() over (partition by well order by uploaded_at desc, upload_id desc) = 1
    ) using (well)"""
