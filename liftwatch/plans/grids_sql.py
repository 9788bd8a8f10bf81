"""DuckDB reference queries for testing the time grid jobs."""

from liftwatch.plans.shared_sql import TIMED_READINGS, expand_template
from liftwatch.schema import CHANNELS, MEASURED_CHANNELS


def _join_time_grid(
    minutes: int, bucket_col: str, end_expr: str = "max(reading_time)"
) -> str:
    """Return a subquery that buckets timestamped readings, with a row of nulls for each empty bucket."""
    width = f"interval {minutes} minute"
    return f"""(
        with placed as (
            select *, time_bucket({width}, reading_time, (min(reading_time) over (partition by well))::date::timestamp)
                as {bucket_col}
            from {TIMED_READINGS}),
        grid as (
            select well, unnest(generate_series(min({bucket_col}), {end_expr}, {width})) as {bucket_col} from placed group by well)
        select * from grid left join placed using (well, {bucket_col}))"""


def _build_resample_query(
    minutes: int, bucket_col: str, channels: tuple[str, ...]
) -> str:
    return f"select well, {bucket_col}, {expand_template('avg(@) as @', channels)} from {_join_time_grid(minutes, bucket_col)} group by all"


RESAMPLE_MEAN_30M = _build_resample_query(30, "window_start", CHANNELS)

RESAMPLE_MEAN_3H = _build_resample_query(180, "group_start", MEASURED_CHANNELS)

RESAMPLE_ANCHORED_WIDTH = _build_resample_query(420, "bucket_start", CHANNELS)

_AGGREGATE_TEMPLATES = {
    "mean": "avg(@) as @",
    "sum": "coalesce(sum(@), 0) as @",
    "first": "first(@ order by reading_time, reading_id) filter (@ is not null) as @",
    "last": "last(@ order by reading_time, reading_id) filter (@ is not null) as @",
}

RESAMPLE_HOURLY_METHODS = " union all ".join(
    f"""select well, hour_start, '{method}' as method, {expand_template(template, CHANNELS)}
    from {_join_time_grid(60, "hour_start")} group by well, hour_start"""
    for method, template in _AGGREGATE_TEMPLATES.items()
)

WINDOW_COVERAGE = f"""
    select well, window_start, count(reading_id) as n_readings, n_readings >= 2 as usable
    from {_join_time_grid(30, "window_start", "max(reading_time) + interval 30 minute - interval 1 microsecond")}
    group by well, window_start"""
