"""DuckDB reference queries for testing the single-model jobs."""

from liftwatch.plans.shared_sql import (
    expand_template,
    forward_fill_readings,
    impute_with_well_mean,
    neighbours,
    estimate_pressures,
    estimate_rates,
    smoothed_slopes,
)
from liftwatch.schema import CHANNELS, SLOPES, TREND_CHANNELS

_FORWARD_FILLED = forward_fill_readings(CHANNELS)
_VALUES_AS_SLOPES = f"(select reading_id, {expand_template('@ as @_slope', TREND_CHANNELS)} from {impute_with_well_mean(_FORWARD_FILLED, CHANNELS)})"

PRESSURE_MODEL_RUN = f"""
    select reading_id, well, reading_time, estimate as prediction
    from pump_readings join {estimate_pressures(_FORWARD_FILLED)} using (reading_id)"""

RATE_MODEL_RUN = f"""
    select reading_id, well, reading_time, estimate as prediction
    from pump_readings join {estimate_rates(_FORWARD_FILLED)} using (reading_id)"""

FAILURE_MODEL_RUN = f"""
    select reading_id, well, reading_time, class as prediction
    from pump_readings join {neighbours(_VALUES_AS_SLOPES, "reading_id", "failure_examples", SLOPES, "failure")}
        using (reading_id)"""

SLOPE_MODEL_RUN = f"""
    with rates as (select *, prediction as virtual_rate from ({RATE_MODEL_RUN}))
    select reading_id, well, reading_time, smoothed_slope as prediction from {smoothed_slopes("rates")}
    union all select reading_id, well, reading_time, 0 from rates where reading_time is null"""
