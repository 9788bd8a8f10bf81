"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The SQL favours readability, using full per-well windows and brute-force searches. The jobs don't
use it; the tests compare job output against it. Each fragment is a subquery or a list of expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from liftwatch.schema import (
    CHANNELS,
    MEASURED_CHANNELS,
    PRODUCTION_NUMERIC_COLUMNS,
    SENSOR_HEADERS,
    SLOPES,
    TREND_CHANNELS,
)

PRESSURE_FEATURES = ("amps", "intake_psi", "intake_temp", "motor_temp", "vibration")
RATE_FEATURES = ("amps", "frequency", "intake_psi", "discharge_psi")
GAUGE_CHANNELS = (
    "discharge_psi",
    "intake_temp",
    "motor_temp",
    "vibration",
    "virtual_rate",
)

TIME_ORDER_WINDOW = "partition by well order by reading_time nulls last, reading_id"
SLOPE_LIST = ", ".join(SLOPES)


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(template.replace("@", column) for column in columns)


def nullify_non_finite(table: str, columns: Sequence[str]) -> str:
    return f"(select * replace ({expand_template('case when isfinite(@) then @ end as @', columns)}) from {table})"


READINGS = nullify_non_finite("pump_readings", CHANNELS)
TIMED_READINGS = f"(select * from {READINGS} where reading_time is not null)"
FLOW_TESTS = nullify_non_finite("rate_logs", [*CHANNELS[:-1], "observed_rate"])
VALID_STATUS_LOG = (
    "(select * from status_log where window_start is not null and status is not null)"
)


def point_slopes(readings: str = READINGS) -> str:
    """Select timestamped readings with the time since the previous reading and the flow rate change per minute."""
    return f"""(
        select *, epoch_us(reading_time) - lag(epoch_us(reading_time)) over ({TIME_ORDER_WINDOW}) as gap_micros,
            gap_micros / 6e7 as gap_minutes,
            virtual_rate - lag(virtual_rate) over ({TIME_ORDER_WINDOW}) as change,
            case when gap_minutes > 0 and gap_minutes <= 1440 then coalesce(change, 0) / gap_minutes else 0 end
                as point_slope
        from {readings} where reading_time is not null)"""


def smoothed_slopes(readings: str = READINGS) -> str:
    return f"""(
        select *, sum(point_slope) over ({TIME_ORDER_WINDOW} rows between k // 2 preceding and (k - 1) // 2 following) / k
            as smoothed_slope
        from (
            select *, median(gap_micros) over (partition by well) as usual,
                case when usual is null then 1 when usual = 0 then 30 else greatest(floor(18e8 / usual), 1) end::bigint
                    as k
            from {point_slopes(readings)}))"""


def half_hours(readings: str = READINGS) -> str:
    """Aggregate counts, means, slopes and variation per well and half-hour window."""
    slope_template = "case when count(distinct reading_time) filter (@ is not null) > 1 then regr_slope(@, t) end as @_slope"
    return f"""(
        select well, window_start, count(*) as n_readings, {expand_template("avg(@) as @", CHANNELS)},
            {expand_template(slope_template, TREND_CHANNELS)},
            {expand_template("(count(distinct @ + 0) > 1)::int", ("intake_psi", *GAUGE_CHANNELS), " + ")} as n_varying
        from {with_half_hour_window(readings)} group by well, window_start)"""


def with_half_hour_window(readings: str = READINGS) -> str:
    return f"""(
        select *, time_bucket(interval 30 minute, reading_time) as window_start,
            (epoch_us(reading_time) - epoch_us(window_start)) / 1e6 as t
        from {readings} where reading_time is not null)"""


def impute_with_well_mean(table: str, columns: Sequence[str]) -> str:
    return f"(select * replace ({expand_template('coalesce(@, avg(@) over (partition by well), 0) as @', columns)}) from {table})"


def forward_fill_readings(columns: Sequence[str]) -> str:
    fill_template = f"last_value(@ ignore nulls) over ({TIME_ORDER_WINDOW}) as @"
    return f"(select * replace ({expand_template(fill_template, columns)}) from {READINGS})"


def neighbours(
    query_points: str, key: str, examples: str, features: Sequence[str], label: str
) -> str:
    """Select the mean (``estimate``) and mode (``class``) of the five nearest neighbours' labels for each key."""
    squared_distance = expand_template("(p.@ - e.@) * (p.@ - e.@)", features, " + ")
    return f"""(
        select *, list_avg(labels) as estimate,
            list_transform(labels, lambda a: len(list_filter(labels, lambda b: a = b))) as copies,
            list_max(copies)::int as votes, labels[list_position(copies, votes)] as class
        from (
            select {key}, list_sort(min_by(e.{label}, ({squared_distance}, example_id), 5)) as labels
            from {query_points} p, {examples} e group by {key}))"""


def estimate_pressures(readings: str = READINGS) -> str:
    query_points = impute_with_well_mean(readings, PRESSURE_FEATURES)
    return neighbours(
        query_points,
        "reading_id",
        "pressure_examples",
        PRESSURE_FEATURES,
        "discharge_psi",
    )


def estimate_rates(
    readings: str = READINGS, features: Sequence[str] = RATE_FEATURES
) -> str:
    return neighbours(
        impute_with_well_mean(readings, features),
        "reading_id",
        "rate_examples",
        features,
        "rate",
    )


def classify_failures(summary: str) -> str:
    return neighbours(
        impute_with_well_mean(summary, SLOPES),
        "well, window_start",
        "failure_examples",
        SLOPES,
        "failure",
    )


def backfill_rate(readings: str = READINGS) -> str:
    return f"""(
        with flagged as (select *, count(virtual_rate) over (partition by well) = 0 as estimated from {readings})
        select flagged.* replace (
            case when not estimated then virtual_rate
                when coalesce(amps, 0) = 0 and coalesce(frequency, 0) = 0 then 0
                else estimate end as virtual_rate)
        from flagged left join {estimate_rates("(from flagged where estimated)")} using (reading_id))"""


def backfill_pressure(readings: str = READINGS) -> str:
    return f"""(
        with flagged as (select *, count(discharge_psi) over (partition by well) = 0 as estimated from {readings})
        select flagged.* replace (case when estimated then estimate else discharge_psi end as discharge_psi)
        from flagged left join {estimate_pressures("(from flagged where estimated)")} using (reading_id))"""


def with_virtual_rate(readings: str = READINGS) -> str:
    required_columns = ("site_name", "uwi", "reading_time", *MEASURED_CHANNELS)
    return f"""(
        with complete as materialized (select * from {readings} where {expand_template("@ is not null", required_columns, " and ")})
        select complete.* replace (case when amps = 0 and frequency = 0 then 0 else estimate end as virtual_rate)
        from complete join {estimate_rates("complete", ("amps", "intake_psi", "intake_temp", "motor_temp"))}
            using (reading_id))"""


def with_shut_in_flags(summary: str) -> str:
    is_zero_template = "abs(coalesce(@, 0)) <= 1e-8"
    return f"""(
        select *, {expand_template(is_zero_template, ("amps", "frequency"), " and ")} as drive_off,
            {expand_template(is_zero_template, GAUGE_CHANNELS, " and ")} as all_zero,
            {expand_template("abs(coalesce(@_slope, 0)) > 1e-8", GAUGE_CHANNELS, " or ")} as any_trend,
            drive_off and (all_zero or any_trend) as shut_in
        from {summary})"""


def _with_status_counts(status_log: str) -> str:
    return f"""(
        select *, group_start + interval 3 hour as group_end, window_start::date as event_date,
            count(*) over in_block as n, min(window_start) over in_block as first_in_block,
            count(*) over in_day as n_in_day, min(window_start) over in_day as first_in_day,
            count(*) over block as n_rows,
            count(*) filter (status <> 'Running') over block as non_running_count,
            count(*) filter (status = 'Shut-in') over block as n_shut_in
        from (select well, window_start, status, time_bucket(interval 3 hour, window_start) as group_start from {status_log})
        window block as (partition by well, group_start),
            in_block as (partition by well, group_start, status),
            in_day as (partition by well, window_start::date, status))"""


def _select_dominant_status(status_log: str, order: str) -> str:
    return f"""(
        select *, status as dominant_status from {_with_status_counts(status_log)}
        qualify row_number() over (partition by well, group_start order by {order}, status) = 1)"""


def report_blocks(status_log: str = VALID_STATUS_LOG) -> str:
    severity = "list_position(['Increase in Watercut', 'Shut-in', 'Electrical Downhole Problem'], status)"
    return _select_dominant_status(
        status_log, f"n desc, n_in_day desc, {severity} nulls last, first_in_day"
    )


def majority_blocks(status_log: str = VALID_STATUS_LOG) -> str:
    return f"""(
        select * replace (
            case when n_shut_in > n_rows / 2 then 'Shut-in'
                when non_running_count - n_shut_in < (n_rows - n_shut_in) / 2 then 'Running'
                else status end as dominant_status)
        from {_select_dominant_status(status_log, "status in ('Running', 'Shut-in'), n desc, n_in_day desc, first_in_block")})"""


PLAIN_BLOCKS = _select_dominant_status(VALID_STATUS_LOG, "n desc, first_in_block")


def daily_events(blocks: str) -> str:
    return f"""(
        select well, event_date, count(*) as n_events, first(status order by n_alike desc, group_start) as status
        from (
            select *, count(*) over (partition by well, event_date, status) as n_alike
            from {blocks} where status <> 'Running')
        group by well, event_date)"""


def chart_payloads(summary: str, blocks: str) -> str:
    return f"""(
        select series.*, coalesce(bands, []) as bands
        from (
            select well, window_start::date as chart_date, list(window_start::varchar order by window_start) as times,
                {expand_template("list(@ order by window_start) as @", SLOPES)}
            from {summary} group by all
        ) series left join (
            select well, event_date as chart_date,
                list(
                    struct_pack(band_start := group_start::varchar, band_end := group_end::varchar, label := status)
                    order by group_start) as bands
            from {blocks} where status <> 'Running' group by all
        ) using (well, chart_date))"""


def number(expr: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast({expr} as double)"
    return f"case when regexp_full_match({expr}, '{decimal_pattern}') and isfinite({parsed}) then {parsed} end"


def parse_cleaned_number(expr: str) -> str:
    return number(f"regexp_replace({expr}, '[^0-9.-]', '', 'g')")


def parse_timestamp(expr: str) -> str:
    timestamp_pattern = (
        r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"
    )
    parsed = f"try_strptime({expr}, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M'])"
    return (
        f"case when regexp_full_match({expr}, '{timestamp_pattern}') then {parsed} end"
    )


def parse_sheet_date(expr: str) -> str:
    date_pattern = r"\d{1,2}-[A-Za-z]{3}-\d{2}"
    parsed = f"try_strptime({expr}[:-3] || '20' || {expr}[-2:], '%d-%b-%Y')::date"
    return f"case when regexp_full_match({expr}, '{date_pattern}') then {parsed} end"


PRODUCTION = f"""(
    select *, line_id = min(line_id) over (partition by well, prod_date) as first_of_day
    from (
        select line_id, well, {parse_sheet_date("prod_date")} as prod_date,
            {expand_template(parse_cleaned_number("@") + " as @", PRODUCTION_NUMERIC_COLUMNS)}
        from daily_production)
    where prod_date is not null)"""


def with_watercut(summary: str, production: str = PRODUCTION) -> str:
    return f"""(
        select h.*, wc, coalesce(abs(wc - 100) <= 0.001001, false) as full_watercut
        from {summary} h left join (from {production} where first_of_day) p
            on p.well = h.well and prod_date = window_start::date)"""


def parse_csv_lines(files: str, text: str) -> str:
    """Select each line with its ``line_no`` and parsed ``cells`` (null for empty lines or unbalanced quotes)."""
    unquoted = """nullif(case when c like '"%"' then replace(c[2:-2], '""', '"') else c end, '')"""
    cells = f"""list_transform(regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1), lambda c: {unquoted})"""
    return f"""(
        select *, case when line <> '' and len(string_split(line, '"')) % 2 = 1 then {cells} end as cells
        from (
            select * exclude (lines), unnest(lines) as line, generate_subscripts(lines, 1)::int as line_no
            from (
                select * exclude ({text}),
                    regexp_split_to_array(regexp_replace({text}, '^' || chr(65279), ''), '\\r?\\n') as lines
                from {files} where {text} is not null)))"""


def parse_data_lines(files: str, text: str, key: str) -> str:
    """Select the valid data lines after line 1, joined to their file's ``header``."""
    return f"""(
        with lines as {parse_csv_lines(files, text)}
        select * from lines join (select {key}, cells as header from lines where line_no = 1) using ({key})
        where line_no > 1 and len(cells) <= len(header))"""


def cell(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


SENSOR_FILES = "(select upload_id, well, sensor_csv from uploads)"
PRODUCTION_FILES = "(select upload_id, well, prod_csv from uploads)"
CURRENT_SENSOR_FILES = """(
    select upload_id, well, uploaded_at, sensor_csv from uploads where sensor_csv is not null
    qualify row_number() over (partition by well order by uploaded_at desc, upload_id desc) = 1)"""


def parse_sensor_readings(files: str = SENSOR_FILES) -> str:
    channel_exprs = ", ".join(
        f"{number(cell(SENSOR_HEADERS[channel]))} as {channel}" for channel in CHANNELS
    )
    return f"""(
        select upload_id, line_no, well, {cell("Location")} as site_name, {cell("UWI")} as uwi,
            {parse_timestamp(cell("Reading Time"))} as reading_time, {channel_exprs}
        from {parse_data_lines(files, "sensor_csv", "upload_id")} where list_contains(header, 'Reading Time'))"""


UPLOADED_READINGS = f"(select *, row_number() over () as reading_id from {parse_sensor_readings(CURRENT_SENSOR_FILES)})"

FLOW_TESTS_FROM_FILES = f"""(
    select file_name, line_no, {parse_timestamp("cells[1]")} as reading_time, {number("cells[9]")} as observed_rate
    from {parse_data_lines("rate_files", "csv_text", "file_name")}
    where reading_time is not null and observed_rate is not null)"""
