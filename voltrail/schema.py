"""Column names and schemas of the telemetry that the library reads."""

SIGNALS = (
    "lat",
    "lon",
    "speed_kmh",
    "maf_g_s",
    "rpm",
    "abs_load_pct",
    "oat_c",
    "fuel_rate_lph",
    "ac_kw",
    "ac_w",
    "heater_w",
    "hv_current_a",
    "hv_soc_pct",
    "hv_voltage_v",
    "stft_b1",
    "stft_b2",
    "ltft_b1",
    "ltft_b2",
)

# Signals with a natural operating range, whose distributions are worth monitoring.
GAUGES = (
    "speed_kmh",
    "rpm",
    "abs_load_pct",
    "oat_c",
    "fuel_rate_lph",
    "hv_current_a",
    "hv_soc_pct",
    "hv_voltage_v",
)

# Trip numbers are scoped to a vehicle, and ts_ms is scoped to a trip.
TRIP_KEY = ("veh_id", "trip")
PING_KEY = (*TRIP_KEY, "ts_ms")
SESSION_KEY_COLUMNS = (*TRIP_KEY, "session_idx")

# Fields of a log line, in the order the loggers write them.
LOG_COLUMNS = ("day_num", *PING_KEY, *SIGNALS)

# Names of those fields in the header row of a log file.
LOG_HEADER = (
    "DayNum",
    "VehId",
    "Trip",
    "Timestamp(ms)",
    "Latitude[deg]",
    "Longitude[deg]",
    "Vehicle Speed[km/h]",
    "MAF[g/sec]",
    "Engine RPM[RPM]",
    "Absolute Load[%]",
    "OAT[DegC]",
    "Fuel Rate[L/hr]",
    "Air Conditioning Power[kW]",
    "Air Conditioning Power[Watts]",
    "Heater Power[Watts]",
    "HV Battery Current[A]",
    "HV Battery SOC[%]",
    "HV Battery Voltage[V]",
    "Short Term Fuel Trim Bank 1[%]",
    "Short Term Fuel Trim Bank 2[%]",
    "Long Term Fuel Trim Bank 1[%]",
    "Long Term Fuel Trim Bank 2[%]",
)

# Bronze columns that record a ping's lineage rather than its measurements.
PROVENANCE_COLUMNS = ("load_seq", "file_path", "line_no", "source_file")

SCOOTER_SIGNALS = (
    "lat",
    "lon",
    "speed_kmh",
    "oat_c",
    "hv_current_a",
    "hv_soc_pct",
    "hv_voltage_v",
    "motor_temp_c",
)
MESSAGE_KEY = ("scooter_id", "event_time")

DRIVETRAINS = ("ICE", "HEV", "PHEV", "EV")
PLUGIN_TYPES = ("EV", "PHEV")

# Readings outside these inclusive limits are physically impossible; cleaning sets them to null.
PHYSICAL_LIMITS = {
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
    "speed_kmh": (0.0, 200.0),
    "hv_soc_pct": (0.0, 100.0),
    "hv_voltage_v": (0.0, 500.0),
}


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


PING_SCHEMA = (
    "load_seq bigint, source_file string, day_num double, veh_id bigint, trip bigint, ts_ms bigint, "
    + _double_columns_ddl(SIGNALS)
)
LOG_LINE_SCHEMA = "file_path string, line_no bigint, line string"
RULE_SCHEMA = (
    "column_name string, min_value double, max_value double, description string"
)
FUEL_SHEET_SCHEMA = "vehid bigint, vehicle_type string, vehicle_class string, transmission string, generalized_weight double"
PLUGIN_SHEET_SCHEMA = "vehid bigint, enginetype string, vehicle_class string, drive_wheels string, generalized_weight double"
MESSAGE_SCHEMA = (
    "ingest_seq bigint, received_at timestamp_ntz, scooter_id bigint, event_time timestamp_ntz, "
    "firmware string, region_name string, " + _double_columns_ddl(SCOOTER_SIGNALS)
)
BOOKING_SCHEMA = "ride_id bigint, scooter_id bigint, rider_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz"

# Schemas of the input tables in a data directory, by table name.
INPUT_SCHEMAS = {
    "pings": PING_SCHEMA,
    "resent_pings": PING_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
    "fuel_vehicles": FUEL_SHEET_SCHEMA,
    "plugin_vehicles": PLUGIN_SHEET_SCHEMA,
    "range_rules": RULE_SCHEMA,
    "scooter_pings": MESSAGE_SCHEMA,
    "app_rides": BOOKING_SCHEMA,
}
