"""DuckDB reference queries that give the expected output of the trend jobs in tests."""

from liftwatch.plans.shared_sql import (
    TIME_ORDER_WINDOW,
    SLOPE_LIST,
    TIMED_READINGS,
    half_hours,
    point_slopes,
    smoothed_slopes,
)

WINDOW_SLOPES_30M = f"select well, window_start, {SLOPE_LIST} from {half_hours()}"

WINDOW_VARIATION = f"""
    select well, window_start, n_readings, n_varying, n_varying > 0 as has_variation from {half_hours()}"""

ROLLING_SLOPE = f"""
    with placed as (select *, row_number() over ({TIME_ORDER_WINDOW}) as place from {TIMED_READINGS}),
    frames as (select reading_id, well, reading_time, unnest([place, place - 1, place - 2]) as place from placed)
    select f.reading_id, well, f.reading_time,
        case when count(*) < 3 then 0
            when count(virtual_rate) = 3 and count(distinct p.reading_time) > 1
            then regr_slope(virtual_rate, (epoch_us(p.reading_time) - epoch_us(f.reading_time)) / 1e6) end as slope
    from frames f join placed p using (well, place) group by f.reading_id, well, f.reading_time"""

RATE_POINT_SLOPE = f"select reading_id, well, reading_time, gap_minutes, point_slope from {point_slopes()}"

RATE_SMOOTHED_SLOPE = (
    f"select reading_id, well, reading_time, k, smoothed_slope from {smoothed_slopes()}"
)
