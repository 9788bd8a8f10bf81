"""DuckDB reference queries for testing the export jobs."""

from liftwatch.plans.shared_sql import (
    TIME_ORDER_WINDOW,
    VALID_STATUS_LOG,
    READINGS,
    expand_template,
    estimate_pressures,
    estimate_rates,
)

PREDICTION_EXPORT = f"""
    select reading_id, model, well, strftime(reading_time, '%Y-%m-%d %H:%M:%S') as timestamp_text,
        printf('%.4f', estimate) as prediction_text
    from pump_readings join (
        select reading_id, 'discharge_pressure' as model, estimate from {estimate_pressures()}
        union all
        select reading_id, 'virtual_rate', estimate from {estimate_rates()}
    ) using (reading_id)"""

STATUS_TABLE_EXPORT = f"""
    select well, window_start, l.status as logged_status,
        case l.status when 'Low PI' then 1 when 'Shut-in' then 11 else 0 end as prediction,
        if(prediction = 0, 'Running', l.status) as status, coalesce(recommendation, 'Unidentified') as recommendation,
        case prediction when 1 then 'Model: Low PI' when 11 then 'Rule: Shut-in (Amps & Frequency ~ 0)' else '' end
            as reason
    from {VALID_STATUS_LOG} l left join status_codes c on c.status = l.status"""

STATUS_DAY_EXTRACT = """
    select well, window_start, status, code::int as prediction
    from status_log left join status_codes using (status) where window_start::date = date '2025-03-30'"""

WELL_IDENTITY_EXPORT = """
    select well, site_name, (row_number() over (partition by well order by min(reading_id)))::int as identity_no
    from pump_readings where site_name is not null group by well, site_name"""

SORTED_READINGS_EXPORT = f"""
    select reading_id, well, reading_time, row_number() over ({TIME_ORDER_WINDOW}) as row_no from pump_readings"""

_NULLIFY_EMPTY_TEXT = expand_template(
    "nullif(@, '') as @", ("well", "site_name", "uwi")
)

TABLE_FORMAT_ROUNDTRIP = f"""
    select unnest(['csv', 'parquet']) as file_format, * replace ({_NULLIFY_EMPTY_TEXT}) from {READINGS}"""
