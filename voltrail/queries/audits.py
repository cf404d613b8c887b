"""Audits of duplicate pings, late deliveries and session distances."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import audits
from voltrail.queries.sessions import (
    DEDUP_PINGS_SQL,
    SILVER_PINGS_SQL,
    SILVER_SESSIONS_SQL,
    unstored_silver,
)
from voltrail.queries.sql import decimal_round, unpivot_readings
from voltrail.schema import SIGNALS
from voltrail.sources.inputs import read_table


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting duplicate pings and readings lost to deduplication, per signal."""
    return audits.count_duplicate_conflicts(read_table(spark, data_dir, "pings"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a late delivery per file, for review before it is applied."""
    return audits.audit_delivery(
        read_table(spark, data_dir, "pings"),
        read_table(spark, data_dir, "resent_pings"),
    )


def distance_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GPS and speedometer distance per session, since every per-kilometre metric depends on distance."""
    return audits.cross_check_distances(unstored_silver(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""
WITH copies AS (
    SELECT name AS signal, list(reading ORDER BY load_seq) AS seen
    FROM {unpivot_readings("pings", "load_seq, veh_id, trip, ts_ms", SIGNALS)}
    GROUP BY name, veh_id, trip, ts_ms HAVING count(*) > 1
)
SELECT signal, count(seen) AS n_repeated, count(*) FILTER (list_unique(seen) > 1) AS n_conflicting,
       count(*) FILTER (seen[1] IS NULL AND list_unique(seen) > 0) AS n_lost
FROM (SELECT unnest({list(SIGNALS)}) AS signal) LEFT JOIN copies USING (signal) GROUP BY signal
"""


def _null_safe_equal_sql(*columns: str) -> str:
    return " AND ".join(
        f"late.{name} IS NOT DISTINCT FROM loaded.{name}" for name in columns
    )


DELIVERY_AUDIT_SQL = f"""
WITH late AS (SELECT * FROM resent_pings QUALIFY load_seq = max(load_seq) OVER (PARTITION BY veh_id, trip, ts_ms)),
kinds AS (
    SELECT late.source_file,
           CASE WHEN loaded.load_seq IS NOT NULL THEN if({_null_safe_equal_sql(*SIGNALS)}, 'unchanged', 'corrected')
                WHEN EXISTS (SELECT * FROM pings loaded WHERE {_null_safe_equal_sql("veh_id", "trip")}) THEN 'filled in'
                ELSE 'new trip' END AS kind
    FROM late LEFT JOIN ({DEDUP_PINGS_SQL}) loaded ON {_null_safe_equal_sql("veh_id", "trip", "ts_ms")}
)
SELECT source_file, count(*) AS n_pings, count(*) FILTER (kind = 'unchanged') AS n_unchanged,
       count(*) FILTER (kind = 'corrected') AS n_corrected, count(*) FILTER (kind = 'filled in') AS n_filled_in,
       count(*) FILTER (kind = 'new trip') AS n_in_new_trips
FROM kinds GROUP BY source_file
"""

DISTANCE_CROSS_CHECK_SQL = f"""
WITH dials AS (
    SELECT source_file, veh_id, trip, session_idx,
           {decimal_round("ifnull(sum(speed_kmh * dt_ms / 3600000), 0)", 3)} AS km,
           avg((lat + lon + speed_kmh IS NOT NULL)::INT) AS share
    FROM ({SILVER_PINGS_SQL}) GROUP BY ALL
), paired AS (
    SELECT source_file, veh_id, trip, session_idx, max(distance_km) AS distance_km, max(km) AS speedometer_km,
           max(share) AS coverage
    FROM (SELECT * FROM dials UNION ALL BY NAME SELECT * FROM ({SILVER_SESSIONS_SQL})) GROUP BY ALL
)
SELECT *, CASE WHEN coverage < 0.9 THEN 'too_sparse' WHEN distance_km > 1.25 * speedometer_km THEN 'gps_longer'
               WHEN speedometer_km > 1.25 * distance_km THEN 'speedometer_longer' ELSE 'agrees' END AS verdict
FROM paired WHERE distance_km > 0.5 OR speedometer_km > 0.5
"""
