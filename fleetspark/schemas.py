"""Field names and table schemas of the telemetry data model."""

BODY = "json_document"
MINUTE = "created_minute"

# Sensor field names as they appear in the documents, including misspellings.
SENSORS = (
    "cast_bar_temperature",
    "solube_oil_temperature",
    "casting_water_temprature",
    "flue_gaz_temperature",
    "iron_fe",
    "mill_rpm",
    "cathode_voltage",
    "casting_rate",
    "silicon_si",
    "ambient_temperature",
    "lube_oil_temperature",
    "cast_wheel_speed",
)

# Typed tables and models refer to sensors by their view names, which correct one misspelling.
VIEW_NAMES = {name: name for name in SENSORS} | {
    "flue_gaz_temperature": "flue_gas_temperature"
}
FEATURES = tuple(VIEW_NAMES.values())

# The voltage at which a machine stops ramping up.
VOLTAGE = "cathode_voltage"
VOLTAGE_CUTOFF = 260.0


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


COLLECTION_SCHEMA = f"id string, created_on timestamp, {BODY} string"
PARTITIONED_COLLECTION_SCHEMA = f"{COLLECTION_SCHEMA}, {MINUTE} bigint"
DEVICE_TABLE_SCHEMA = "id_machine string, country string, state string, city string, lon double, lat double"
FEED_SCHEMA = (
    "reading_no bigint, received_at timestamp, id_machine string, sampleperiod timestamp, "
    + _double_columns_ddl(SENSORS)
)
LOG_SCHEMA = (
    "id string, logged_at timestamp, origin string, total bigint, "
    "docs_per_second double, mega_bytes_per_second double"
)

INPUT_TABLES = {
    "devices": COLLECTION_SCHEMA,
    "device_metrics": COLLECTION_SCHEMA,
    "sensor_feed": FEED_SCHEMA,
    "device_export": "line_no bigint, line_text string",
    "load_statistics": LOG_SCHEMA,
    "failure_cases": (
        "case_id bigint, id_machine string, observed_at timestamp, "
        f"{_double_columns_ddl(FEATURES)}, failure int"
    ),
    "forest_nodes": (
        "node_id bigint, model_name string, root_id bigint, is_leaf boolean, feature string, "
        "threshold double, fill_value double, left_id bigint, right_id bigint, "
        "failure_share double"
    ),
    "sensor_ranges": (
        "sensor string, view_name string, low_value double, high_value double, drifts boolean"
    ),
}
