"""Geospatial queries over the fleet's GPS data."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import positions, sketches
from voltrail.queries.sessions import SILVER_PINGS_SQL, unstored_silver
from voltrail.queries.sql import IS_VALID_GPS_FIX, km_from_previous
from voltrail.sources.inputs import read_table


def gps_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fixed-size uniform random sample of ping positions for a coverage map."""
    return positions.sample_positions(read_table(spark, data_dir, "pings"))


def gps_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all pings into ping, vehicle and trip counts and mean speed per grid cell."""
    return positions.build_coverage_grid(read_table(spark, data_dir, "pings"))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that contain a large share of all pings, with approximate counts."""
    return sketches.find_frequent_cells(read_table(spark, data_dir, "pings"))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS fixes that pass the range checks but imply impossible speeds, inflating session distances."""
    return positions.detect_gps_jumps(read_table(spark, data_dir, "pings"))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster session end points into vehicle stop locations."""
    return positions.cluster_stop_locations(unstored_silver(spark, data_dir))


_LOCATED = f"(SELECT * FROM ({SILVER_PINGS_SQL}) WHERE session_key IS NOT NULL AND ts_ms + lat + lon IS NOT NULL)"

GPS_COVERAGE_GRID_SQL = f"""
SELECT floor(lat * 128)::BIGINT AS cell_y, floor(lon * 128)::BIGINT AS cell_x, count(*) AS n_pings,
       count(DISTINCT veh_id) AS n_vehicles, count(DISTINCT veh_id || '/' || trip) AS n_trips,
       avg(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 200) AS avg_speed_kmh
FROM pings WHERE {IS_VALID_GPS_FIX} GROUP BY ALL
"""

GPS_JUMPS_SQL = f"""
SELECT load_seq, session_key, ts_ms, lag(ts_ms) OVER fixes AS prev_ts_ms, {km_from_previous("fixes")} AS jump_km,
       3600000 * jump_km / (ts_ms - prev_ts_ms) AS implied_kmh
FROM {_LOCATED} WINDOW fixes AS (PARTITION BY session_key ORDER BY ts_ms) QUALIFY jump_km > 1 AND implied_kmh > 200
"""

STOP_PLACES_SQL = f"""
WITH RECURSIVE stops AS (
    SELECT veh_id, lat, lon, floor(lat * 1024)::BIGINT AS y, floor(lon * 1024)::BIGINT AS x
    FROM {_LOCATED} QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY session_key)
), busy AS (
    SELECT y, x FROM stops GROUP BY y, x HAVING count(*) >= 2
), reached AS (
    SELECT y, x, y AS to_y, x AS to_x FROM busy
    UNION
    SELECT r.y, r.x, b.y, b.x
    FROM reached r JOIN busy b ON b.y BETWEEN to_y - 1 AND to_y + 1 AND b.x BETWEEN to_x - 1 AND to_x + 1
)
SELECT anchor[1] AS anchor_y, anchor[2] AS anchor_x, count(DISTINCT [y, x]) AS n_cells, count(*) AS n_stops,
       count(DISTINCT veh_id) AS n_vehicles, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM stops JOIN (SELECT y, x, min([to_y, to_x]) AS anchor FROM reached GROUP BY y, x) USING (y, x) GROUP BY anchor
"""
