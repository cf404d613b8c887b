"""Silver layer queries: ping cleaning and sessionisation."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import dropouts, reports, sessions
from voltrail.operators.cleaning import deduplicate_by_key
from voltrail.plans import layers, tables
from voltrail.queries.sql import decimal_round, exact_percent, km_from_previous, within
from voltrail.schema import PING_KEY
from voltrail.sources.inputs import read_with_inferred_schema, read_table
from voltrail.sources.warehouse import Warehouse


def create_warehouse_from_pings(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Create a warehouse that uses the `pings` table in `data_dir` as its bronze table."""
    return Warehouse(
        spark,
        out_dir,
        external={tables.BRONZE: read_with_inferred_schema(spark, data_dir, "pings")},
    )


def unstored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver pings as a lazy plan, so Spark can prune whatever a query doesn't need."""
    return sessions.silver_pings(read_table(spark, data_dir, "pings"))


def unstored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.summarise_sessions(unstored_silver(spark, data_dir))


def silver_pings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_ms: int = sessions.DEFAULT_GAP_MS,
) -> DataFrame:
    """Write the deduplicated pings, with session keys assigned and out-of-range readings set to null."""
    return layers.write_silver_pings(
        create_warehouse_from_pings(spark, data_dir, out_dir), gap_ms
    ).drop("seg_km")


def silver_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the silver pings, then each session's duration, distance, speed, temperature and state of charge."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    layers.write_silver_pings(warehouse)
    return layers.write_sessions(warehouse)


def trip_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each recorded trip maps to exactly one session and write the results."""
    return Warehouse(spark, out_dir).write(
        tables.TRIPS, sessions.validate_trips(unstored_sessions(spark, data_dir))
    )


def silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts of sessions, trips and split trips."""
    return sessions.rebuild_report(
        sessions.validate_trips(unstored_sessions(spark, data_dir))
    )


def sessions_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by number of sessions, grouping five or more into one bucket."""
    return reports.sessions_per_trip(
        sessions.validate_trips(unstored_sessions(spark, data_dir))
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of session durations up to two hours, with 40 equal-width bins."""
    return reports.duration_histogram(unstored_sessions(spark, data_dir))


def dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings, keeping the first-loaded row per key unchanged and adding that key's row count."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "pings"), PING_KEY, "load_seq"
    )


def ping_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's distance from the previous ping in its session."""
    return unstored_silver(spark, data_dir).select(
        "load_seq", "session_key", "ts_ms", "seg_km"
    )


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts across candidate gap thresholds to help tune the threshold."""
    return sessions.sweep_gap_thresholds(read_table(spark, data_dir, "pings"))


def fill_short_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short dropouts in the monitored signals, leaving long dropouts null."""
    return dropouts.fill_short_dropouts(read_table(spark, data_dir, "pings"))


DEDUP_PINGS_SQL = """
SELECT pings.*, n_copies
FROM pings
JOIN (SELECT min(load_seq) AS load_seq, count(*) AS n_copies FROM pings GROUP BY veh_id, trip, ts_ms) USING (load_seq)
"""

_IN_SESSION = (
    "in_session AS (PARTITION BY veh_id, trip, session_idx ORDER BY ts_ms NULLS LAST)"
)

SILVER_PINGS_SQL = f"""
WITH paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY veh_id, trip ORDER BY ts_ms NULLS LAST) AS pause_ms
    FROM ({DEDUP_PINGS_SQL})
), numbered AS (
    SELECT *,
           count(*) FILTER (pause_ms > 30000) OVER (PARTITION BY veh_id, trip ORDER BY ts_ms NULLS LAST) AS session_idx
    FROM paused
)
SELECT load_seq, source_file, day_num, veh_id, trip, ts_ms, {within("lat", -90, 90)}, {within("lon", -180, 180)},
       {within("speed_kmh", 0, 200)}, rpm, abs_load_pct, oat_c, fuel_rate_lph, ac_kw, heater_w, hv_current_a,
       {within("hv_soc_pct", 0, 100)}, {within("hv_voltage_v", 0, 500)}, session_idx,
       format('{{}}-{{}}-{{}}', veh_id, trip, session_idx) AS session_key, lead(ts_ms) OVER in_session - ts_ms AS dt_ms
FROM numbered WINDOW {_IN_SESSION}
"""

_SEGMENTS = f"SELECT *, {km_from_previous('in_session')} AS seg_km FROM ({SILVER_PINGS_SQL}) WINDOW {_IN_SESSION}"

PING_DISTANCES_SQL = f"SELECT load_seq, session_key, ts_ms, seg_km FROM ({_SEGMENTS})"

SILVER_SESSIONS_SQL = f"""
SELECT session_key, source_file, veh_id, trip, session_idx, min(day_num) AS start_day, max(day_num) AS end_day,
       (max(ts_ms) - min(ts_ms)) / 1e3 AS duration_s, count(*) AS n_pings,
       round(coalesce(sum(seg_km), 0), 3) AS distance_km,
       {decimal_round("coalesce(sum(dt_ms) FILTER (speed_kmh > 3), 0) / 1e3", 1)} AS moving_s,
       {decimal_round("coalesce(sum(dt_ms) FILTER ((speed_kmh > 3) IS NOT TRUE), 0) / 1e3", 1)} AS idle_s,
       {decimal_round("avg(speed_kmh)", 1)} AS avg_speed_kmh, {decimal_round("avg(oat_c)", 1)} AS avg_oat_c,
       first(hv_soc_pct ORDER BY ts_ms) FILTER (hv_soc_pct + ts_ms IS NOT NULL) AS soc_start,
       last(hv_soc_pct ORDER BY ts_ms) FILTER (hv_soc_pct + ts_ms IS NOT NULL) AS soc_end
FROM ({_SEGMENTS}) GROUP BY ALL
"""

TRIP_VALIDATION_SQL = f"""
SELECT veh_id, trip, count(*) AS n_sessions, if(n_sessions > 1, 'trip_split_by_gap', 'matches_trip') AS verdict
FROM ({SILVER_SESSIONS_SQL}) GROUP BY veh_id, trip
"""

SILVER_REPORT_SQL = f"""
SELECT coalesce(sum(t.n_sessions), 0)::BIGINT AS n_sessions, count(*) AS n_trips,
       count(*) FILTER (verdict = 'trip_split_by_gap') AS n_split_trips,
       {exact_percent("n_split_trips", "n_trips", 1)} AS split_pct
FROM ({TRIP_VALIDATION_SQL}) t
"""

SESSIONS_PER_TRIP_SQL = f"""
SELECT if(n_sessions > 5, 5, n_sessions) AS sessions_per_trip, count(*) AS n_trips
FROM ({TRIP_VALIDATION_SQL}) GROUP BY ALL
"""

DURATION_HISTOGRAM_SQL = f"""
WITH durations AS (SELECT (duration_s * 1000)::BIGINT AS ms FROM ({SILVER_SESSIONS_SQL}) WHERE duration_s <= 7200),
span AS (
    SELECT if(min(ms) = max(ms), 30000, 0) AS pad, min(ms) - pad AS low, max(ms) + pad AS high
    FROM durations HAVING count(*) > 0
), bins AS (
    SELECT bin, 40 * low + bin * (high - low) AS from_40, from_40 + high - low AS to_40
    FROM (SELECT *, unnest(range(40)) AS bin FROM span)
)
SELECT bin::INT AS bin, from_40 / 24e5 AS from_minutes, to_40 / 24e5 AS to_minutes, count(ms) AS n_sessions
FROM bins LEFT JOIN durations ON 40 * ms >= from_40 AND 40 * ms < to_40 + (bin = 39)::INT
GROUP BY ALL
"""

GAP_THRESHOLD_SWEEP_SQL = """
WITH gaps AS (SELECT unnest([5000, 10000, 30000, 60000, 300000, 900000])::BIGINT AS gap_ms),
paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY veh_id, trip ORDER BY ts_ms) AS pause_ms
    FROM (SELECT DISTINCT veh_id, trip, ts_ms FROM pings) WHERE COLUMNS(*) IS NOT NULL
), numbered AS (
    SELECT gap_ms, (veh_id, trip) AS trip_id,
           count(*) FILTER (pause_ms > gap_ms) OVER (PARTITION BY gap_ms, veh_id, trip ORDER BY ts_ms) AS idx
    FROM (SELECT *, unnest((SELECT list(gap_ms) FROM gaps)) AS gap_ms FROM paused)
)
SELECT gap_ms, count(*) FILTER (idx = 0) AS n_trips, count(idx) AS n_sessions,
       count(*) FILTER (idx = 1) AS n_split_trips, count(*) FILTER (n = 1) AS n_single_ping
FROM gaps LEFT JOIN (SELECT *, count(*) AS n FROM numbered GROUP BY ALL) USING (gap_ms) GROUP BY gap_ms
"""


def _forward_fill_sql(signal: str) -> str:
    return f"""(
        SELECT load_seq, if({signal} IS NULL AND count(*) OVER run <= 6, max({signal}) OVER run, NULL) AS fill_{signal}
        FROM (SELECT *, count({signal}) OVER in_session AS n_read FROM silver WINDOW {_IN_SESSION})
        WINDOW run AS (PARTITION BY veh_id, trip, session_idx, n_read)
    )"""


FILL_SHORT_DROPOUTS_SQL = f"""
WITH silver AS ({SILVER_PINGS_SQL})
SELECT load_seq, session_key, ts_ms,
       {", ".join(f"coalesce({name}, fill_{name}) AS {name}" for name in dropouts.MONITORED_SIGNALS)},
       {" + ".join(f"(fill_{name} IS NOT NULL)::INT" for name in dropouts.MONITORED_SIGNALS)} AS n_filled
FROM silver {" ".join(f"JOIN {_forward_fill_sql(name)} USING (load_seq)" for name in dropouts.MONITORED_SIGNALS)}
"""
