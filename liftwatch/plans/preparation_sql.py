"""DuckDB reference queries for testing the preparation jobs."""

from liftwatch.plans.shared_sql import (
    TIME_ORDER_WINDOW,
    PRESSURE_FEATURES,
    READINGS,
    TIMED_READINGS,
    expand_template,
    forward_fill_readings,
    impute_with_well_mean,
)
from liftwatch.schema import CHANNELS

FORWARD_FILL = (
    f"select * exclude (site_name, uwi) from {forward_fill_readings(CHANNELS)}"
)

_READINGS_WITH_NULL_COUNTS = f"(select *, {expand_template('(@ is null)::int', CHANNELS, ' + ')} as n_imputed from {READINGS})"

MODEL_INPUT_IMPUTATION = f"select * exclude (site_name, uwi, reading_time) from {impute_with_well_mean(_READINGS_WITH_NULL_COUNTS, CHANNELS)}"

ROLLING_FEATURES = f"""
    select reading_id, well, hour(reading_time)::int as hour, (isodow(reading_time) - 1)::int as day_of_week,
        month(reading_time)::int as month,
        {expand_template("@, avg(@) over recent as @_mean_24, stddev_samp(@) over recent as @_std_24", PRESSURE_FEATURES)}
    from (
        select * replace ({expand_template("coalesce(@, avg(@) over (partition by well)) as @", PRESSURE_FEATURES)})
        from {forward_fill_readings(PRESSURE_FEATURES)})
    window recent as ({TIME_ORDER_WINDOW} rows 23 preceding)"""

_ZSCORE_TEMPLATE = """case when min(@) over whole = max(@) over whole then @ - @
    else (@ - avg(@) over whole) / stddev_samp(@) over whole end as @_z"""

CHANNEL_ZSCORES = f"""
    select reading_id, well, reading_time,
        {expand_template(_ZSCORE_TEMPLATE, ("amps", "frequency", "intake_psi", "motor_temp", "vibration"))}
    from {TIMED_READINGS} window whole as (partition by well)"""
