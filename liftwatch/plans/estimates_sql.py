"""DuckDB reference queries used to test the estimation jobs."""

from liftwatch.plans.shared_sql import (
    READINGS,
    impute_with_well_mean,
    backfill_pressure,
    estimate_pressures,
    backfill_rate,
    estimate_rates,
)

RATE_BACKFILL = (
    f"select reading_id, well, virtual_rate, estimated from {backfill_rate()}"
)

RATE_FROM_ESTIMATED_PRESSURE = f"""
    with completed as materialized {impute_with_well_mean(backfill_pressure(), ["discharge_psi"])}
    select reading_id, well, estimated as pressure_estimated, discharge_psi, estimate as rate_estimate
    from completed join {estimate_rates("completed")} using (reading_id)"""

ESTIMATE_ERROR_BY_WELL = f"""
    select well, model, count(*) as n, avg(miss) as bias, avg(abs(miss)) as mae, sqrt(avg(miss * miss)) as rmse
    from (
        select well, 'discharge_pressure' as model, estimate - discharge_psi as miss
        from {READINGS} join {estimate_pressures()} using (reading_id)
        union all
        select well, 'virtual_rate', estimate - virtual_rate from {READINGS} join {estimate_rates()} using (reading_id))
    where miss is not null group by well, model"""
