"""DuckDB reference queries for testing the production jobs."""

from liftwatch.plans.shared_sql import (
    FLOW_TESTS_FROM_FILES,
    FLOW_TESTS,
    PRODUCTION,
    TIMED_READINGS,
    daily_events,
    report_blocks,
)

PRODUCTION_CLEAN = f"select * from {PRODUCTION}"

DAILY_MEAN_RATE = f"""
    select well, reading_time::date as reading_date, count(virtual_rate) as n_values,
        avg(virtual_rate) as mean_virtual_rate
    from {TIMED_READINGS} group by all"""

OBSERVED_VS_VIRTUAL_RATE = f"""
    select log_id, t.well, reading_date as test_date, observed_rate, mean_virtual_rate
    from {FLOW_TESTS} t join ({DAILY_MEAN_RATE}) d on d.well = t.well and reading_date = reading_time::date
    where observed_rate is not null"""

DAILY_PRODUCTION_RECONCILIATION = f"""
    select p.well, prod_date, gross, time_prod, mean_virtual_rate, mean_virtual_rate - gross as rate_difference,
        shut_in_hours
    from {PRODUCTION} p
        left join ({DAILY_MEAN_RATE}) d on d.well = p.well and reading_date = prod_date
        left join (
            select well, window_start::date as log_date,
                count(distinct time_bucket(interval 30 minute, window_start)) filter (status = 'Shut-in') / 2
                    as shut_in_hours
            from status_log group by all
        ) l on l.well = p.well and log_date = prod_date
    where first_of_day"""

OBSERVED_RATE_LOOKUP = f"""
    select well, file_name, file_name in (select file_name from rate_files) as found,
        count(observed_rate) as n_tests, avg(observed_rate) as mean_observed_rate, max(reading_time) as last_test
    from (
        select well, first(site_name order by reading_id) || '.csv' as file_name
        from pump_readings where site_name is not null group by well
    ) left join {FLOW_TESTS_FROM_FILES} using (file_name)
    group by well, file_name"""

EVENT_FLOW_TESTS = f"""
    with tests as materialized {FLOW_TESTS_FROM_FILES}
    select well, n_events, status, file_name,
        earlier.reading_time as tested_before, earlier.observed_rate as rate_before,
        later.reading_time as tested_since, later.observed_rate as rate_since
    from {daily_events(report_blocks())} left join ({OBSERVED_RATE_LOOKUP}) using (well)
        left join (
            from tests where reading_time < '2025-03-30'
            qualify row_number() over (partition by file_name order by reading_time desc, line_no desc) = 1
        ) earlier using (file_name)
        left join (
            from tests where reading_time >= '2025-03-30'
            qualify row_number() over (partition by file_name order by reading_time, line_no) = 1
        ) later using (file_name)
    where event_date = '2025-03-30'"""
