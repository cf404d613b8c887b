"""Streaming jobs for scheduled runs: each query processes all available input and returns its output table.

Calling a query again with the same `out_dir` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from voltrail.plans.tables import BRONZE
from voltrail.queries.scooters import dedup_messages_sql, rides_sql
from voltrail.queries.sql import unpivot_readings
from voltrail.schema import LOG_COLUMNS, SCOOTER_SIGNALS
from voltrail.sources.inputs import read_table
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming import alerts, bookings, dedup, landing, monitors, rides
from voltrail.streaming.sinks import run_available_now
from voltrail.streaming.sources import read_table_stream


def stream_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each complete log file into the bronze table exactly once, regardless of arrival order."""
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        landing.land_lines(read_table_stream(spark, data_dir, "log_lines"), warehouse)
    )
    return warehouse.read(BRONZE)


def stream_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each file's null rates and range violations from the ping stream."""
    warehouse = Warehouse(spark, out_dir)
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), LOG_COLUMNS
    )
    run_available_now(
        monitors.maintain_scorecard(
            read_table_stream(spark, data_dir, "pings"), warehouse, rules
        )
    )
    return warehouse.read(monitors.SCORECARD)


def stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once scooter message stream into a table with one row per ping."""
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        dedup.deduplicate_messages(
            read_table_stream(spark, data_dir, "scooter_pings", in_order=True),
            warehouse,
        )
    )
    return warehouse.read(dedup.DEDUPLICATED_PINGS).drop("event_day")


def stream_rides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise out-of-order scooter messages into rides, excluding messages that arrive over an hour late."""
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        rides.maintain_rides(
            read_table_stream(spark, data_dir, "scooter_pings", in_order=True),
            warehouse,
        )
    )
    return rides.read_rides(warehouse)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts per region of scooter messages that are late, out of range or missing a GPS fix."""
    warehouse = Warehouse(spark, out_dir)
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), SCOOTER_SIGNALS
    )
    run_available_now(
        monitors.maintain_daily_quality(
            read_table_stream(spark, data_dir, "scooter_pings"), warehouse, rules
        )
    )
    return warehouse.read(monitors.DAILY_QUALITY)


def stream_dropout_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per dropout as soon as a scooter's signal is null in five consecutive messages."""
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        alerts.write_dropout_alerts(
            read_table_stream(spark, data_dir, "scooter_pings", in_order=True),
            warehouse,
        )
    )
    return warehouse.read(alerts.ALERTS)


def stream_latest_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each scooter's latest known position, state of charge and firmware version."""
    warehouse = Warehouse(spark, out_dir)
    run_available_now(
        monitors.maintain_latest_state(
            read_table_stream(spark, data_dir, "scooter_pings"), warehouse
        )
    )
    return warehouse.read(monitors.LATEST_STATE)


def stream_booking_pings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the scooter message stream to the booking stream by scooter and booking time range."""
    warehouse = Warehouse(spark, out_dir)
    message_stream = read_table_stream(spark, data_dir, "scooter_pings")
    booking_stream = read_table_stream(spark, data_dir, "app_rides")
    run_available_now(
        bookings.maintain_booking_pings(message_stream, booking_stream, warehouse)
    )
    return warehouse.read(bookings.BOOKING_PINGS)


FIRST_COPIES_SQL = dedup_messages_sql("scooter_pings")

RIDES_IN_TIME_SQL = rides_sql(
    "(SELECT * FROM scooter_pings WHERE received_at <= event_time + INTERVAL 1 HOUR)"
)

DAILY_QUALITY_SQL = f"""
WITH out_of_range AS (
    SELECT ingest_seq FROM {unpivot_readings("scooter_pings", "ingest_seq", SCOOTER_SIGNALS)}
    JOIN range_rules ON name = column_name WHERE reading NOT BETWEEN min_value AND max_value
)
SELECT event_time::DATE AS event_day, region_name, count(*) AS n_pings,
       count(*) FILTER (received_at > event_time + INTERVAL 10 MINUTE) AS n_late,
       count(*) FILTER (ingest_seq IN (SELECT * FROM out_of_range)) AS n_out_of_range,
       count(*) FILTER (lat + lon IS NULL) AS n_no_fix,
       max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_delay_s
FROM scooter_pings WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

DROPOUT_ALERTS_SQL = f"""
SELECT scooter_id, name AS signal, min(ingest_seq) OVER run AS first_ingest_seq, ingest_seq AS alert_ingest_seq,
       received_at AS alerted_at, firmware
FROM (
    SELECT *, count(reading) OVER (PARTITION BY scooter_id, name ORDER BY ingest_seq) AS n_read
    FROM {unpivot_readings("scooter_pings", "scooter_id, ingest_seq, received_at, firmware", alerts.ALERTED_SIGNALS)}
) WHERE reading IS NULL
WINDOW run AS (PARTITION BY scooter_id, name, n_read ORDER BY ingest_seq) QUALIFY row_number() OVER run = 5
"""


def _latest_sql(condition: str) -> str:
    order_by = "scooter_id, event_time DESC, ingest_seq"
    return f"(SELECT DISTINCT ON (scooter_id) * FROM timed WHERE {condition} ORDER BY {order_by})"


LATEST_STATE_SQL = f"""
WITH timed AS (SELECT * FROM scooter_pings WHERE event_time IS NOT NULL)
SELECT scooter_id, seen.event_time AS last_seen, seen.firmware, charge.hv_soc_pct, charge.event_time AS soc_time,
       fix.lat, fix.lon, fix.event_time AS fix_time
FROM {_latest_sql("true")} seen
LEFT JOIN {_latest_sql("hv_soc_pct BETWEEN 0 AND 100")} charge USING (scooter_id)
LEFT JOIN {_latest_sql("abs(lat) <= 90 AND abs(lon) <= 180")} fix USING (scooter_id)
"""

BOOKING_PINGS_SQL = f"""
SELECT ride_id, b.scooter_id, rider_id, count(event_time) AS n_pings, min(event_time) AS first_ping,
       max(event_time) AS last_ping, max(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 200) AS max_speed_kmh
FROM (SELECT DISTINCT * FROM app_rides WHERE ended_at >= started_at) b
LEFT JOIN ({FIRST_COPIES_SQL}) p ON p.scooter_id = b.scooter_id AND event_time BETWEEN started_at AND ended_at
GROUP BY ALL
"""
