"""DuckDB reference queries for testing the pattern jobs."""

from liftwatch.plans.shared_sql import (
    VALID_STATUS_LOG,
    SLOPE_LIST,
    expand_template,
    half_hours,
)
from liftwatch.schema import SLOPES, TREND_CHANNELS

STATUS_SLOPE_SIGNATURES = f"""
    select status, name[:-7] as channel, count(*) as n_windows, count(*) filter (slope > 1e-8) as n_rising,
        count(*) filter (slope < -1e-8) as n_falling, median(slope) as median_slope
    from (select * from {half_hours()} join (select distinct * from {VALID_STATUS_LOG}) using (well, window_start))
        unpivot (slope for name in ({SLOPE_LIST}))
    group by status, name"""

_SCALED_SLOPES = expand_template(
    "greatest(-3, least(3, @ / (select coalesce(nullif(stddev_samp(@), 0), 1) from failure_examples))) as @",
    SLOPES,
)


def _build_kmeans_iteration(iteration: int) -> str:
    squared_distance = expand_template("(p.@ - c.@) * (p.@ - c.@)", SLOPES, " + ")
    return f"""centres_{iteration} as materialized (
        select code, count(p.well) as n_windows, {expand_template("coalesce(avg(p.@), any_value(c.@)) as @", SLOPES)}
        from centres_{iteration - 1} c left join (
            select p.*, min_by(code, ({squared_distance}, code)) as code from points p, centres_{iteration - 1} c group by all
        ) p using (code)
        group by code)"""


SLOPE_PATTERN_CLUSTERS = f"""
    with points as materialized (
        select well, window_start, {_SCALED_SLOPES} from {half_hours()} h where {expand_template("h.@ is not null", SLOPES, " and ")}),
    centres_0 as (
        select failure as code, {expand_template("avg(@) as @", SLOPES)}
        from (select failure, {_SCALED_SLOPES} from failure_examples) group by failure),
    {", ".join(_build_kmeans_iteration(iteration) for iteration in range(1, 11))}
    select code as cluster_code, n_windows, {expand_template("@_slope as @_centre", TREND_CHANNELS)} from centres_10"""
