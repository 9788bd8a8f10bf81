"""DuckDB reference queries that define the expected report output for the tests."""

from liftwatch.plans.shared_sql import (
    VALID_STATUS_LOG,
    PLAIN_BLOCKS,
    daily_events,
    majority_blocks,
    report_blocks,
)
from liftwatch.statuses import SUMMARY_LINES

_EVENTS = f"(select * from {report_blocks()} where dominant_status <> 'Running')"


def _build_distribution_query(blocks: str) -> str:
    return f"""
        select well, dominant_status, n_blocks, 100 * n_blocks / sum(n_blocks) over (partition by well) as percent_all,
            case when dominant_status <> 'Running'
                then 100 * n_blocks / sum(n_blocks) over (partition by well, dominant_status = 'Running')
                end as percent_non_running,
            (row_number() over (partition by well order by n_blocks desc, first_block))::int as status_rank
        from (
            select well, dominant_status, count(*) as n_blocks, min(group_start) as first_block
            from {blocks} group by all)"""


EVENT_REPORT_3H = f"""
    select well, group_start, group_end, event_date, dominant_status, non_running_count from {report_blocks()}"""

DOMINANT_STATUS_SIMPLE = f"select well, group_start, group_end, dominant_status, n as n_dominant from {PLAIN_BLOCKS}"

DOMINANT_STATUS_MAJORITY = (
    f"select well, group_start, dominant_status from {majority_blocks()}"
)

DETECTED_EVENTS = f"""
    select well, group_start, group_end, dominant_status,
        strftime(group_start, '%Y-%m-%d %H:%M:%S–') || strftime(group_end, '%H:%M:%S: ') || dominant_status as label
    from {_EVENTS}"""

EVENT_EPISODES = f"""
    select well, min(group_start) as episode_start, max(group_end) as episode_end, status, count(*) as n_blocks
    from (
        select *, group_start - interval 3 hour * row_number() over (partition by well, status order by group_start)
            as run
        from {_EVENTS})
    group by well, status, run"""

DAILY_EVENT_SUMMARY = f"select * from {daily_events(report_blocks())}"

STATUS_DISTRIBUTION = _build_distribution_query(report_blocks())

MAJORITY_STATUS_DISTRIBUTION = _build_distribution_query(majority_blocks())

RECOMMENDATION_SUMMARY = f"""
    select well,
        coalesce('Recommendations:' || string_agg(chr(10) || line, '' order by status_rank), '') as summary_text
    from (
        select *, case dominant_status when 'Low PI' then '{SUMMARY_LINES["Low PI"]}'
            when 'Shut-in' then '{SUMMARY_LINES["Shut-in"]}' end as line
        from ({STATUS_DISTRIBUTION}) where dominant_status <> 'Running')
    group by well"""

FLEET_ATTENTION_RANKING = f"""
    select event_date,
        (row_number() over (partition by event_date order by n_events desc, non_running_count desc, well))::int
            as attention_rank,
        well, n_events, non_running_count
    from (select well, event_date, count(*) as n_events from {_EVENTS} group by all)
        join (
            select well, window_start::date as event_date, count(*) as non_running_count
            from {VALID_STATUS_LOG} where status <> 'Running' group by all
        ) using (well, event_date)
    qualify attention_rank <= 10"""

DAILY_PROBLEM_COUNTS = f"""
    select well, window_start::date as event_date, status, count(*) as n_windows
    from {VALID_STATUS_LOG} where status not in ('Running', 'Shut-in') group by all"""

STATUS_TABLE_PREVIEW = f"""
    select well, (row_number() over (partition by well order by window_start, status))::int as row_no, window_start,
        code::int as prediction, status, coalesce(recommendation, 'Unidentified') as recommendation
    from {VALID_STATUS_LOG} left join status_codes using (status) qualify row_no <= 500"""

FLEET_REPORT_STORE = f"""
    select well, n_statuses, blocks, coalesce(event_labels, []) as event_labels, shares,
        coalesce(daily_events, []) as daily_events, summary_text
    from (select well, count(*) as n_statuses from {VALID_STATUS_LOG} group by well)
        join (
            select well, list(
                struct_pack(group_start := group_start::varchar, dominant_status, non_running_count)
                order by group_start) as blocks
            from ({EVENT_REPORT_3H}) group by well) using (well)
        join (
            select well, list(
                struct_pack(dominant_status, n_blocks, percent_all, percent_non_running) order by status_rank) as shares
            from ({STATUS_DISTRIBUTION}) group by well) using (well)
        left join (
            select well, list(label order by group_start) as event_labels
            from ({DETECTED_EVENTS}) group by well) using (well)
        left join (
            select well, list(
                struct_pack(event_date := event_date::varchar, n_events, status) order by event_date) as daily_events
            from ({DAILY_EVENT_SUMMARY}) group by well) using (well)
        left join ({RECOMMENDATION_SUMMARY}) using (well)"""
