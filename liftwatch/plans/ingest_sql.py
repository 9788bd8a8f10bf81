"""DuckDB reference queries for testing the ingestion jobs."""

from liftwatch.plans.shared_sql import (
    FLOW_TESTS_FROM_FILES,
    PRODUCTION_FILES,
    SENSOR_FILES,
    parse_csv_lines,
    cell,
    parse_cleaned_number,
    parse_data_lines,
    parse_timestamp,
    number,
    parse_sensor_readings,
    parse_sheet_date,
)
from liftwatch.schema import DEFAULT_VALUES, PRODUCTION_NUMERIC_COLUMNS, SENSOR_HEADERS

_SENSOR_LINES = parse_data_lines(SENSOR_FILES, "sensor_csv", "upload_id")
_PRODUCTION_LINES = parse_data_lines(PRODUCTION_FILES, "prod_csv", "upload_id")

SENSOR_FILE_INGEST = f"select * from {parse_sensor_readings()}"

_MISSING_COLUMN_CHECKS = ", ".join(
    f"case when list_position(cells, '{header}') is null then '{name}' end"
    for name, header in SENSOR_HEADERS.items()
    if name != "virtual_rate"
)

UPLOAD_VALIDATION = f"""
    select upload_id, uploads.well,
        case when sensor_csv is null then 'no_file' when line = '' then 'no_header'
            when list_position(cells, 'Reading Time') is null then 'no_time_column'
            when coalesce(timed, 0) = 0 then 'no_readings' else 'ok' end as verdict,
        list_filter([{_MISSING_COLUMN_CHECKS}], lambda name: name is not null) as missing_columns,
        coalesce(counted, 0) as n_lines, coalesce(timed, 0) as n_timed
    from uploads
        left join (from {parse_csv_lines(SENSOR_FILES, "sensor_csv")} where line_no = 1) using (upload_id)
        left join (
            select upload_id, count(*) as counted, count({parse_timestamp(cell("Reading Time"))}) as timed
            from {_SENSOR_LINES} group by all
        ) using (upload_id)"""


def _column_or_default(name: str) -> str:
    header = SENSOR_HEADERS.get(name, "Slope")
    return f"if(list_position(header, '{header}') is null, {DEFAULT_VALUES[name]}, {number(cell(header))}) as {name}"


SENSOR_DEFAULT_COLUMNS = f"""
    select upload_id, line_no, {", ".join(map(_column_or_default, DEFAULT_VALUES))}
    from {_SENSOR_LINES} where list_contains(header, 'Reading Time')"""

_POSITIONAL_COLUMNS = ", ".join(
    f"{parse_cleaned_number(f'cells[{position}]')} as {name}"
    for position, name in enumerate(PRODUCTION_NUMERIC_COLUMNS, start=2)
)

PRODUCTION_FILE_INGEST = f"""
    select upload_id, line_no, well, {parse_sheet_date("cells[1]")} as prod_date, {_POSITIONAL_COLUMNS}
    from {_PRODUCTION_LINES} where len(header) = 12 and prod_date is not null"""

WATERCUT_FILE_LOAD = f"""
    select upload_id, line_no, well, {parse_sheet_date(cell("Date"))} as prod_date, {cell("WC")} as wc_raw,
        {number("wc_raw")} as wc_plain, {parse_cleaned_number("wc_raw")} as wc
    from {_PRODUCTION_LINES} where list_contains(header, 'WC') and prod_date is not null"""

RATE_FILE_INGEST = f"""
    select file_name, line_no, if(ends_with(file_name, '.csv'), file_name[:-5], file_name) as well, reading_time,
        observed_rate
    from {FLOW_TESTS_FROM_FILES}"""

HEADER_NAME_CLEANUP = f"""
    select file_kind, raw_name, replace(lower(raw_name), ' ', '_') as clean_name, count(distinct upload_id) as n_files
    from (
        select 'sensor' as file_kind, upload_id, unnest(cells) as raw_name
        from {parse_csv_lines(SENSOR_FILES, "sensor_csv")} where line_no = 1
        union all
        select 'production', upload_id, unnest(cells) from {parse_csv_lines(PRODUCTION_FILES, "prod_csv")} where line_no = 1)
    where raw_name is not null group by file_kind, raw_name"""

_TIME_FORMATS = (
    "",
    " %H:%M",
    " %H:%M:%S",
    " %H:%M:%S.%f",
    "T%H:%M:%S",
    " %I:%M %p",
    " %I:%M:%S %p",
)


def _try_parse_formats(*date_formats: str) -> str:
    return f"try_strptime(text, {[date_format + time_format for date_format in date_formats for time_format in _TIME_FORMATS]})"


def _parse_with_date_order(format_prefix: str) -> str:
    """Return SQL that parses timestamps in the given day/month order. Covers only the most common formats."""
    return f"if(text ~ '[0-9]{{4}}-.*', {_try_parse_formats('%Y-%m-%d')}, {_try_parse_formats(f'{format_prefix}/%y', f'{format_prefix}/%Y')})"


UPLOAD_DATE_ORDERS = f"""
    select upload_id, well,
        count(d) > count(m) or count(d) = count(m) and coalesce(max(d) - min(d) < max(m) - min(m), false) as day_first,
        count(d) = count(m) and bool_or(d is distinct from m) as in_doubt,
        count(text) as n_times, count(text) - greatest(count(d), count(m)) as n_unreadable,
        if(day_first, min(d), min(m)) as first_time, if(day_first, max(d), max(m)) as last_time
    from (
        select upload_id, well, trim({cell("Reading Time")}) as text,
            {_parse_with_date_order("%m/%d")} as m, {_parse_with_date_order("%d/%m")} as d
        from {_SENSOR_LINES} where list_contains(header, 'Reading Time'))
    group by upload_id, well"""
