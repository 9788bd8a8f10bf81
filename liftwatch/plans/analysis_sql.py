"""DuckDB reference queries used to test the full analysis jobs."""

from liftwatch.plans.shared_sql import (
    CURRENT_SENSOR_FILES,
    READINGS,
    SLOPE_LIST,
    UPLOADED_READINGS,
    chart_payloads,
    classify_failures,
    daily_events,
    expand_template,
    half_hours,
    backfill_rate,
    report_blocks,
    with_shut_in_flags,
)
from liftwatch.schema import SLOPES


def _build_status_query(readings_sql: str) -> str:
    return f"""
        with summary as materialized {with_shut_in_flags(half_hours(backfill_rate(readings_sql)))},
        judged as (
            select well, window_start, case when shut_in then 11 else class end as found,
                case when found in (1, 11) then found else 0 end as prediction
            from summary join {classify_failures("summary")} using (well, window_start))
        select well, window_start, prediction, shown.status,
            coalesce(advised.recommendation, 'Unidentified') as recommendation,
            case prediction when 1 then 'Model: Low PI' when 11 then 'Rule: Shut-in (Amps & Frequency ~ 0)' else '' end
                as reason
        from judged join status_codes shown on shown.code = prediction
            join status_codes advised on advised.code = found"""


FLEET_FULL_ANALYSIS = _build_status_query(READINGS)

FLEET_DAILY_EVENTS = f"""
    with statuses as ({FLEET_FULL_ANALYSIS}) select * from {daily_events(report_blocks("statuses"))}"""

_UPLOAD_CTES = f"""
    with uploaded as materialized {UPLOADED_READINGS},
    statuses as ({_build_status_query("uploaded")})"""

UPLOAD_ANALYSIS = f"""{_UPLOAD_CTES}
    select well, group_start, group_end, upload_id, dominant_status, non_running_count
    from {report_blocks("statuses")} join {CURRENT_SENSOR_FILES} using (well)"""

UPLOAD_CHART_PAYLOAD = f"""{_UPLOAD_CTES}
    select * from {chart_payloads(half_hours(backfill_rate("uploaded")), report_blocks("statuses"))}"""

UPLOAD_ZOOM_VIEW = f"""{_UPLOAD_CTES},
    fitted as materialized {half_hours(backfill_rate("uploaded"))},
    series as (
        select request_id, list(window_start::varchar order by window_start) as times,
            max(greatest({SLOPE_LIST})) as peak, {expand_template("list(@ order by window_start) as @", SLOPES)}
        from zoom_requests join fitted using (well)
        where zoom_start is null or zoom_end is null or window_start between zoom_start and zoom_end
        group by request_id),
    marked as (
        select request_id,
            list(
                struct_pack(band_start := group_start::varchar, band_end := group_end::varchar, label := status)
                order by group_start) as bands
        from zoom_requests join {report_blocks("statuses")} using (well)
        where status <> 'Running'
            and (zoom_start is null or zoom_end is null or (group_end >= zoom_start and group_start <= zoom_end))
        group by request_id)
    select request_id, well, upload_id, {expand_template("coalesce(@, []) as @", ("times", *SLOPES, "bands"))},
        case when series.times is null then 0 else peak end as label_height
    from zoom_requests join {CURRENT_SENSOR_FILES} using (well)
        left join series using (request_id) left join marked using (request_id)
    where well in (select well from fitted)"""

UPLOAD_RATE_SERIES = f"""
    with uploaded as materialized {UPLOADED_READINGS}
    select well, line_no, upload_id, reading_time, virtual_rate, estimated
    from {backfill_rate("uploaded")} where reading_time is not null"""
