"""DuckDB reference queries for testing the exact profiling jobs."""

from liftwatch.plans.shared_sql import READINGS, expand_template, point_slopes
from liftwatch.schema import CHANNELS

_STATISTICS = expand_template(
    "count(@) as @_count, avg(@) as @_mean, stddev_samp(@) as @_std, min(@) as @_min, max(@) as @_max",
    CHANNELS,
)

FLEET_STATISTICS = f"select {_STATISTICS} from {READINGS}"

WELL_STATISTICS = f"select well, {_STATISTICS} from {READINGS} group by well"

CHANNEL_NULL_PROFILE = f"""
    select well, channel, count(*) as n_readings, count(*) filter (value is null) as n_missing,
        bool_or(value is null) as any_missing, bool_and(value is null) as all_missing
    from {READINGS} unpivot include nulls (value for channel in ({expand_template("@", CHANNELS)}))
    group by well, channel"""

MEDIAN_READING_INTERVAL = f"""
    select well, count(*) - 1 as n_gaps, median(gap_minutes) as median_minutes from {point_slopes()} group by well"""
