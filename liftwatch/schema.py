"""Column names and schemas of the input tables."""

CHANNELS = (
    "amps",
    "frequency",
    "intake_psi",
    "discharge_psi",
    "intake_temp",
    "motor_temp",
    "vibration",
    "virtual_rate",
)
MEASURED_CHANNELS = tuple(channel for channel in CHANNELS if channel != "virtual_rate")
# The frequency is set by the operator, so its trend says nothing about the pump.
TREND_CHANNELS = tuple(channel for channel in CHANNELS if channel != "frequency")
SLOPES = tuple(f"{channel}_slope" for channel in TREND_CHANNELS)

READING_ID_COLUMNS = ("reading_id", "well", "reading_time")
TIME_ORDER = ("reading_time", "reading_id")
HALF_HOUR_KEY = ("well", "window_start")
BLOCK_KEY = ("well", "group_start")
# Status store column that counts the identical log rows aggregated into each row.
N_ROWS = "n_rows"

# Maps column names to their headers in a sensor export.
SENSOR_HEADERS = {
    "site_name": "Location",
    "uwi": "UWI",
    "reading_time": "Reading Time",
    "amps": "Average Amps (A) (Raw)",
    "frequency": "Drive Frequency (Hz) (Raw)",
    "intake_psi": "Intake Pressure (psi) (Raw)",
    "discharge_psi": "Discharge Pressure (psi) (Raw)",
    "intake_temp": "Intake Temperature (F) (Raw)",
    "motor_temp": "Motor Temperature (F) (Raw)",
    "vibration": "Vibration (gravit) (Raw)",
    "virtual_rate": "Virtual Rate (BFPD) (Raw)",
}

# Channel abbreviations that engineers use in charts and as model feature names.
SHORT_CODES = {
    "amps": "A",
    "intake_psi": "IP",
    "discharge_psi": "DP",
    "intake_temp": "IT",
    "motor_temp": "MT",
    "vibration": "V",
    "virtual_rate": "R",
}

# Default values for columns that are entirely missing from the input.
DEFAULT_VALUES = {
    "amps": 50.0,
    "frequency": 50.0,
    "intake_psi": 300.0,
    "discharge_psi": 1000.0,
    "intake_temp": 150.0,
    "motor_temp": 180.0,
    "vibration": 0.5,
    "virtual_rate": 2000.0,
    "slope": 0.0,
}

# The columns that follow the date column in a production sheet.
PRODUCTION_NUMERIC_COLUMNS = (
    "fwhp",
    "choke",
    "time_prod",
    "oil",
    "water",
    "gross",
    "gas",
    "wc",
    "gor",
    "cumm_oil",
    "cumm_oil_2",
)


def _double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


TABLE_SCHEMAS = {
    "pump_readings": {
        "reading_id": "bigint",
        "well": "string",
        "site_name": "string",
        "uwi": "string",
        "reading_time": "timestamp_ntz",
        **_double_fields(*CHANNELS),
    },
    "uploads": {
        "upload_id": "bigint",
        "well": "string",
        "uploaded_at": "timestamp_ntz",
        "sensor_csv": "string",
        "prod_csv": "string",
    },
    "daily_production": {
        "line_id": "bigint",
        "well": "string",
        "prod_date": "string",
        **dict.fromkeys(PRODUCTION_NUMERIC_COLUMNS, "string"),
    },
    "status_log": {
        "well": "string",
        "window_start": "timestamp_ntz",
        "status": "string",
    },
    "rate_logs": {
        "log_id": "bigint",
        "well": "string",
        "reading_time": "timestamp_ntz",
        **_double_fields(*MEASURED_CHANNELS, "observed_rate"),
    },
    "rate_files": {"file_name": "string", "csv_text": "string"},
    "zoom_requests": {
        "request_id": "bigint",
        "well": "string",
        "zoom_start": "timestamp_ntz",
        "zoom_end": "timestamp_ntz",
    },
    "pressure_examples": {
        "example_id": "bigint",
        **_double_fields(
            "amps",
            "intake_psi",
            "intake_temp",
            "motor_temp",
            "vibration",
            "discharge_psi",
        ),
    },
    "rate_examples": {
        "example_id": "bigint",
        **_double_fields(
            "amps",
            "frequency",
            "intake_psi",
            "discharge_psi",
            "intake_temp",
            "motor_temp",
            "rate",
        ),
    },
    "failure_examples": {
        "example_id": "bigint",
        **_double_fields(*SLOPES),
        "failure": "int",
    },
    "status_codes": {"code": "bigint", "status": "string", "recommendation": "string"},
}


def get_table_ddl(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
