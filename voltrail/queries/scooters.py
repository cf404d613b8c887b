"""Rental scooter queries: data quality, rides, energy and reconciliation against bookings."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import bookings, scooters
from voltrail.operators.quality import overall_score
from voltrail.plans import scooter_layers, tables
from voltrail.queries.sql import (
    temp_band_label,
    decimal_round,
    exact_percent,
    km_from_previous,
    unpivot_readings,
    within,
)
from voltrail.schema import SCOOTER_SIGNALS
from voltrail.sources.inputs import read_table
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse


def scooter_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every scooter layer, from the messages and bookings to the export, and return the flat ride table."""
    inputs = {
        name: read_table(spark, data_dir, name)
        for name in (tables.MESSAGES, tables.BOOKINGS)
    }
    warehouse = Warehouse(spark, out_dir, external=inputs)
    scooter_layers.run(warehouse, read_table(spark, data_dir, "range_rules"))
    return spark.read.parquet(warehouse.path(tables.FLAT_RIDES))


def scooter_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality scorecard for scooter messages, per firmware version and region."""
    return Warehouse(spark, out_dir).write(
        tables.SCOOTER_HEALTH, _run_health_checks(spark, data_dir)
    )


def firmware_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score per firmware version to identify the release with the worst data quality."""
    return overall_score(_run_health_checks(spark, data_dir), by=["firmware"])


def scooter_dropout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dropout run lengths per signal, firmware version and region."""
    return scooters.summarise_scooter_dropouts(
        read_table(spark, data_dir, "scooter_pings")
    )


def scooter_rides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each scooter's messages into rides by inactivity gap and write the ride summaries."""
    rides = scooters.summarise_rides(_load_ride_pings(spark, data_dir))
    return Warehouse(spark, out_dir).write(tables.RIDES, rides)


def ride_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rides, then validate each booking against them and write the results."""
    rides = scooter_rides(spark, data_dir, out_dir)
    bookings_df = read_table(spark, data_dir, "app_rides")
    booking_checks = bookings.validate_bookings(
        bookings.match_rides(rides, bookings_df), bookings_df
    )
    return Warehouse(spark, out_dir).write(tables.BOOKING_CHECKS, booking_checks)


def unbooked_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides above the minimum distance that have no matching booking."""
    return bookings.find_unbooked_rides(
        scooter_rides(spark, data_dir), read_table(spark, data_dir, "app_rides")
    )


def scooter_ride_energy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ride's discharged and regenerated energy, state-of-charge drop and energy per kilometre."""
    energy = scooters.compute_ride_energy(_load_ride_pings(spark, data_dir))
    return Warehouse(spark, out_dir).write(tables.RIDE_ENERGY, energy).drop("ride_end")


def scooter_efficiency_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scooter energy per kilometre and range loss for five temperature bands."""
    return scooters.compute_ride_efficiency_by_temp(
        scooters.compute_ride_energy(_load_ride_pings(spark, data_dir))
    )


def inefficient_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 riders by energy consumption per kilometre."""
    energy = materialize(
        scooters.compute_ride_energy(_load_ride_pings(spark, data_dir))
    )
    bookings_df = read_table(spark, data_dir, "app_rides")
    matches = bookings.match_rides(
        energy.filter(scooters.IS_PLAUSIBLE_RIDE), bookings_df
    )
    return bookings.inefficient_riders(
        energy, bookings.assign_ride_owners(matches, bookings_df)
    )


def scooter_battery_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scooters whose usable battery capacity declines over time."""
    return scooters.estimate_pack_degradation(
        scooters.compute_ride_energy(_load_ride_pings(spark, data_dir))
    )


def inefficient_scooter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 scooter routes by energy consumption per kilometre."""
    return scooters.find_inefficient_ride_routes(_load_ride_pings(spark, data_dir))


def _load_ride_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scooters.build_ride_pings(read_table(spark, data_dir, "scooter_pings"))


def _run_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), SCOOTER_SIGNALS
    )
    return scooters.scooter_health(read_table(spark, data_dir, "scooter_pings"), rules)


def dedup_messages_sql(messages: str) -> str:
    return f"""
    SELECT * FROM {messages} WHERE event_time IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY scooter_id, event_time)
    """


def _ride_pings_sql(messages: str) -> str:
    valid_ranges = (("lat", -90, 90), ("lon", -180, 180), ("speed_kmh", 0, 200))
    valid_ranges += (("hv_soc_pct", 0, 100), ("hv_voltage_v", 0, 500))
    return f"""(
    WITH kept AS (
        SELECT * REPLACE ({", ".join(within(*valid_range) for valid_range in valid_ranges)}),
               lag(event_time) OVER (PARTITION BY scooter_id ORDER BY event_time) + INTERVAL 30 SECOND AS expected_by
        FROM ({dedup_messages_sql(messages)})
    ), started AS (
        SELECT *, max(event_time) FILTER ((event_time <= expected_by) IS NOT TRUE)
                  OVER (PARTITION BY scooter_id ORDER BY event_time) AS ride_start
        FROM kept
    )
    SELECT *, ifnull({km_from_previous("ride")}, 0) AS km,
           ifnull(epoch_us(lead(event_time) OVER ride) - epoch_us(event_time), 0) / 1e6 AS seconds
    FROM started WINDOW ride AS (PARTITION BY scooter_id, ride_start ORDER BY event_time)
    )"""


def rides_sql(messages: str) -> str:
    return f"""
    SELECT scooter_id, ride_start, max(event_time) AS ride_end, count(*) AS n_pings, sum(km) AS distance_km,
           sum(if(speed_kmh > 3, seconds, 0)) AS moving_s, sum(if(speed_kmh > 3, 0, seconds)) AS idle_s,
           avg(speed_kmh) AS avg_speed_kmh, avg(oat_c) AS avg_oat_c
    FROM {_ride_pings_sql(messages)} GROUP BY ALL
    """


SCOOTER_RIDES_SQL = rides_sql("scooter_pings")

SCOOTER_HEALTH_SQL = f"""
WITH signals AS {unpivot_readings("scooter_pings", "firmware, region_name", SCOOTER_SIGNALS)}, counts AS (
    SELECT firmware, region_name, 'null_rate' AS check_category, name AS check_name, count(*) AS n_total,
           count(*) FILTER (reading IS NULL) AS n_flagged
    FROM signals GROUP BY ALL
    UNION ALL
    SELECT firmware, region_name, 'range_violation', name, count(reading),
           count(*) FILTER (reading NOT BETWEEN min_value AND max_value)
    FROM signals JOIN range_rules ON name = column_name GROUP BY ALL
    UNION ALL
    SELECT firmware, region_name, 'duplicate_key', 'natural_key_dup', count(*),
           count(*) - count(DISTINCT {{id: scooter_id, time: event_time}})
    FROM scooter_pings GROUP BY ALL
    UNION ALL
    SELECT firmware, region_name, 'out_of_order', 'late_timestamp', count(*), count(*) FILTER (event_time < before)
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY scooter_id ORDER BY ingest_seq) AS before FROM scooter_pings)
    GROUP BY ALL
)
SELECT *, if(check_category = 'null_rate', {exact_percent("n_flagged", "n_total", 2)},
             {exact_percent("n_flagged", "n_total", 4)}) AS flagged_pct
FROM counts
"""

FIRMWARE_SCORES_SQL = f"""
SELECT firmware, {decimal_round("avg(100 - flagged_pct)", 2)} AS overall_score
FROM ({SCOOTER_HEALTH_SQL}) WHERE check_category != 'null_rate' GROUP BY firmware
"""

SCOOTER_DROPOUT_RUNS_SQL = f"""
WITH runs AS (
    SELECT firmware, region_name, name AS signal, scooter_id, last_heard, count(*) AS n
    FROM (
        SELECT *, max(ingest_seq) FILTER (reading IS NOT NULL)
                  OVER (PARTITION BY firmware, region_name, scooter_id, name ORDER BY ingest_seq) AS last_heard
        FROM {unpivot_readings("scooter_pings", "firmware, region_name, scooter_id, ingest_seq", SCOOTER_SIGNALS)}
    ) WHERE reading IS NULL GROUP BY ALL
)
SELECT firmware, region_name, signal, max(n) AS max_null_run, {decimal_round("avg(n)", 1)} AS avg_null_run
FROM runs GROUP BY ALL
"""

_MATCHES = f"""(
SELECT r.*, ride_id, rider_id, count(*) OVER (PARTITION BY r.scooter_id, ride_start) AS n_bookings,
       epoch_us(least(ride_end, ended_at)) - epoch_us(greatest(ride_start, started_at)) AS overlap_us
FROM ({SCOOTER_RIDES_SQL}) r JOIN (SELECT DISTINCT * FROM app_rides WHERE ended_at >= started_at) b
  ON r.scooter_id = b.scooter_id AND ride_start <= ended_at AND ride_end >= started_at
)"""

RIDE_VALIDATION_SQL = f"""
SELECT ride_id, b.scooter_id, count(ride_start) AS n_matches, ifnull(sum(distance_km), 0) AS matched_km,
       CASE WHEN (ended_at >= started_at) IS NOT TRUE THEN 'unusable' WHEN n_matches = 0 THEN 'no_telemetry'
            WHEN n_matches > 1 THEN 'split_by_gap' WHEN max(n_bookings) > 1 THEN 'shared_ride'
            ELSE 'matches_ride' END AS verdict
FROM (SELECT DISTINCT * FROM app_rides) b LEFT JOIN {_MATCHES} USING (ride_id)
GROUP BY ride_id, b.scooter_id, started_at, ended_at
"""

UNBOOKED_RIDES_SQL = f"""
SELECT scooter_id, ride_start, ride_end, n_pings, distance_km
FROM ({SCOOTER_RIDES_SQL}) ANTI JOIN {_MATCHES} USING (scooter_id, ride_start) WHERE distance_km > 0.5
"""

SCOOTER_RIDE_ENERGY_SQL = f"""
SELECT scooter_id, ride_start, sum(km) AS distance_km, avg(oat_c) AS avg_oat_c,
       first(hv_soc_pct ORDER BY event_time) FILTER (hv_soc_pct IS NOT NULL)
       - last(hv_soc_pct ORDER BY event_time) FILTER (hv_soc_pct IS NOT NULL) AS soc_drop_pct,
       sum(if(wh < 0, -wh, 0)) AS discharge_wh, sum(if(wh > 0, wh, 0)) AS regen_wh, -sum(wh) AS net_consumed_wh,
       if(distance_km > 0.5, net_consumed_wh / distance_km, NULL) AS wh_per_km
FROM (SELECT *, hv_voltage_v * hv_current_a * seconds / 3600 AS wh FROM {_ride_pings_sql("scooter_pings")})
GROUP BY scooter_id, ride_start HAVING count(wh) > 0
"""

SCOOTER_EFFICIENCY_BY_TEMP_SQL = f"""
WITH bands AS (
    SELECT {temp_band_label("avg_oat_c")} AS temp_band, count(*) AS n_rides, avg(wh_per_km) AS avg_wh_per_km,
           avg(soc_drop_pct / distance_km) AS avg_soc_pct_per_km
    FROM ({SCOOTER_RIDE_ENERGY_SQL}) WHERE distance_km > 0.5 AND soc_drop_pct > 0 AND avg_oat_c IS NOT NULL GROUP BY ALL
), mild AS (SELECT avg_wh_per_km FROM bands WHERE temp_band = '4. 20-30C')
SELECT *, 100 * (1 - (SELECT * FROM mild) / nullif(avg_wh_per_km, 0)) AS range_loss_pct FROM bands
"""

INEFFICIENT_RIDERS_SQL = f"""
WITH owners AS (
    SELECT scooter_id, ride_start, first(rider_id ORDER BY overlap_us DESC, ride_id) AS rider_id
    FROM {_MATCHES} GROUP BY ALL
), riders AS (
    SELECT rider_id, count(*) AS n_rides, sum(distance_km) AS total_km,
           round(sum(net_consumed_wh) / total_km, 3) AS wh_per_km
    FROM ({SCOOTER_RIDE_ENERGY_SQL}) JOIN owners USING (scooter_id, ride_start)
    WHERE distance_km > 0.5 AND distance_km <= 40 AND soc_drop_pct > 0 AND rider_id IS NOT NULL GROUP BY rider_id
)
SELECT row_number() OVER (ORDER BY wh_per_km DESC, rider_id)::INT AS position, *
FROM riders WHERE total_km >= 2 QUALIFY position <= 100
"""

SCOOTER_FULL_RUN_SQL = f"""
SELECT r.*, firmware, region_name, soc_drop_pct, discharge_wh, regen_wh, net_consumed_wh, wh_per_km, ride_id, rider_id
FROM ({SCOOTER_RIDES_SQL}) r
JOIN (SELECT *, event_time AS ride_start FROM ({dedup_messages_sql("scooter_pings")})) USING (scooter_id, ride_start)
LEFT JOIN ({SCOOTER_RIDE_ENERGY_SQL}) USING (scooter_id, ride_start)
LEFT JOIN (
    SELECT DISTINCT ON (scooter_id, ride_start) * FROM {_MATCHES} ORDER BY overlap_us DESC, ride_id
) USING (scooter_id, ride_start)
"""

SCOOTER_BATTERY_DEGRADATION_SQL = f"""
SELECT scooter_id, count(*) AS n_rides, avg(capacity) AS mean_capacity_wh,
       covar_pop(capacity, day) / var_pop(day) AS slope_wh_per_day,
       -36500 * slope_wh_per_day / mean_capacity_wh AS fade_pct_per_year, fade_pct_per_year > 10 AS is_degrading
FROM (
    SELECT scooter_id, 100 * net_consumed_wh / soc_drop_pct AS capacity, epoch_us(ride_start) / 864e8 AS day
    FROM ({SCOOTER_RIDE_ENERGY_SQL}) WHERE soc_drop_pct >= 2 AND net_consumed_wh > 0
) GROUP BY scooter_id HAVING count(*) >= 4 AND max(day) - min(day) >= 90
"""

INEFFICIENT_SCOOTER_ROUTES_SQL = f"""
WITH ends AS (
    SELECT scooter_id, ride_start, first(y ORDER BY event_time) AS from_y, first(x ORDER BY event_time) AS from_x,
           last(y ORDER BY event_time) AS to_y, last(x ORDER BY event_time) AS to_x
    FROM (
        SELECT *, floor(lat * 128)::BIGINT AS y, floor(lon * 128)::BIGINT AS x FROM {_ride_pings_sql("scooter_pings")}
    ) WHERE y + x IS NOT NULL GROUP BY ALL
), routes AS (
    SELECT from_y, from_x, to_y, to_x, count(*) AS n_rides, {decimal_round("sum(distance_km)", 3)} AS total_km,
           {decimal_round("sum(net_consumed_wh) / total_km", 3)} AS wh_per_km
    FROM ({SCOOTER_RIDE_ENERGY_SQL}) JOIN ends USING (scooter_id, ride_start)
    WHERE distance_km > 0.5 AND distance_km <= 40 AND soc_drop_pct > 0 GROUP BY from_y, from_x, to_y, to_x
)
SELECT row_number() OVER (ORDER BY wh_per_km DESC, from_y, from_x, to_y, to_x)::INT AS position, *
FROM routes WHERE total_km >= 2 QUALIFY position <= 100
"""
