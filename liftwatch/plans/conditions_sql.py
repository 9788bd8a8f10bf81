"""DuckDB reference queries used to test the condition jobs."""

from liftwatch.plans.shared_sql import (
    VALID_STATUS_LOG,
    classify_failures,
    half_hours,
    with_shut_in_flags,
    with_watercut,
)

SHUT_IN_WINDOWS = f"""
    select well, window_start, drive_off, all_zero, any_trend, shut_in from {with_shut_in_flags(half_hours())}"""

WATERCUT_WINDOWS = (
    f"select well, window_start, wc, full_watercut from {with_watercut(half_hours())}"
)

WINDOW_FAILURE_CLASSES = f"""
    select well, window_start, class as prediction, status, votes
    from {classify_failures(half_hours())} join status_codes on code = class"""

CLASSIFIER_CONFUSION = f"""
    select status as logged_status, class as prediction, count(*) as n_windows,
        count(*) / sum(count(*)) over (partition by status) as share
    from {classify_failures(half_hours())} join (select distinct * from {VALID_STATUS_LOG}) using (well, window_start)
    group by status, class"""
