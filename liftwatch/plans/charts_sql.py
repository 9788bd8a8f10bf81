"""DuckDB reference queries used to test the chart jobs."""

from liftwatch.plans.shared_sql import (
    PLAIN_BLOCKS,
    READINGS,
    SLOPE_LIST,
    TIMED_READINGS,
    UPLOADED_READINGS,
    chart_payloads,
    half_hours,
    estimate_pressures,
    backfill_rate,
    estimate_rates,
)

_BANDS = f"(select * from {PLAIN_BLOCKS} where dominant_status <> 'Running')"
_IS_UNBOUNDED = "zoom_start is null or zoom_end is null"

SLOPE_CHART_PAYLOAD = f"select * from {chart_payloads(half_hours(), PLAIN_BLOCKS)}"

ZOOM_SLOPES = f"""
    select request_id, window_start, well, {SLOPE_LIST}
    from zoom_requests join {half_hours()} using (well)
    where {_IS_UNBOUNDED} or window_start between zoom_start and zoom_end"""

ZOOM_BANDS = f"""
    select request_id, group_start, group_end, well, dominant_status, group_start + interval 90 minute as label_time,
        case when n_points is null then 0 else peak end as label_height
    from zoom_requests join {_BANDS} using (well) left join (
        select request_id, count(*) as n_points, max(greatest({SLOPE_LIST})) as peak from ({ZOOM_SLOPES}) group by all
    ) using (request_id)
    where {_IS_UNBOUNDED} or (group_end >= zoom_start and group_start <= zoom_end)"""


def _build_envelope_query(readings_sql: str) -> str:
    return f"""
    with charted as materialized (select * from {readings_sql} where reading_time is not null),
    points as materialized (
        select well, 'virtual_rate' as series, epoch_us(reading_time) / 6e7 as minutes, virtual_rate as y
        from charted where virtual_rate is not null
        union all
        select well, series, epoch_us(window_start) / 6e7, y
        from {half_hours("charted")} unpivot (y for series in ({SLOPE_LIST}))),
    ranges as (
        select request_id, well, if({_IS_UNBOUNDED}, earliest, epoch_us(zoom_start) / 6e7) as low,
            if({_IS_UNBOUNDED}, latest, epoch_us(zoom_end) / 6e7) as high
        from zoom_requests
            join (select well, min(minutes) as earliest, max(minutes) as latest from points group by well) using (well)
        where {_IS_UNBOUNDED} or zoom_start <= zoom_end),
    views as (
        select request_id, well, low, high, min(width) as width
        from ranges, (select 1::bigint << range as width from range(40))
        where floor(high / width) - floor(low / width) + 1 <= 200 group by all)
    select request_id, series,
        timestamp '1970-01-01' + to_minutes(floor(minutes / width)::bigint * width) as bucket_start,
        well, width as width_minutes, count(*) as n_points, min(y) as min_value, max(y) as max_value
    from views join points using (well)
    where floor(minutes / width) between floor(low / width) and floor(high / width) group by all"""


ZOOM_CHART_ENVELOPE = _build_envelope_query(READINGS)

UPLOAD_CHART_ENVELOPE = f"""
    with uploaded as materialized {UPLOADED_READINGS} select * from ({_build_envelope_query(backfill_rate("uploaded"))})"""

ESTIMATE_CHART_SERIES = f"""
    select reading_id, well, reading_time, discharge_psi, p.estimate as pressure_estimate, virtual_rate,
        r.estimate as rate_estimate
    from {TIMED_READINGS} join {estimate_pressures()} p using (reading_id) join {estimate_rates()} r using (reading_id)"""
