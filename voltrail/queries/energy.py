"""Gold layer queries: battery energy of plug-in vehicles and derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import battery, energy, reports
from voltrail.operators.fleet import plugin_vehicles
from voltrail.operators.sessions import silver_pings
from voltrail.plans import layers, tables
from voltrail.queries.fleet import VEHICLE_DIMENSION_SQL
from voltrail.queries.sessions import (
    SILVER_PINGS_SQL,
    SILVER_SESSIONS_SQL,
    create_warehouse_from_pings,
)
from voltrail.queries.sql import temp_band_label, temp_band_number, decimal_round
from voltrail.scaling.joins import Lookup
from voltrail.sources.inputs import read_table, read_vehicles
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse


def plan_silver_and_plugins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    """Return a silver pings plan, filtered to plug-in vehicles before the shuffle, and the plug-in lookup."""
    plugins = plugin_vehicles(read_vehicles(spark, data_dir))
    return silver_pings(plugins.matching(read_table(spark, data_dir, "pings"))), plugins


def plan_plugin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.aggregate_plugin_sessions(*plan_silver_and_plugins(spark, data_dir))


def plan_session_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a session energy plan that shuffles the pings only once."""
    return energy.compute_session_energy(plan_plugin_sessions(spark, data_dir))


def gold_session_energy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the silver pings and vehicles, then each plug-in session's energy and consumption per kilometre."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    plugins = plugin_vehicles(
        warehouse.write(tables.VEHICLES, read_vehicles(spark, data_dir))
    )
    plugin_sessions = energy.aggregate_plugin_sessions(
        layers.write_silver_pings(warehouse), plugins
    )
    return warehouse.write(
        tables.ENERGY, energy.compute_session_energy(plugin_sessions)
    ).select(*energy.ENERGY_COLUMNS)


def efficiency_by_temp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the main output table and its CSV copy: battery consumption per kilometre in five temperature bands."""
    return layers.write_efficiency(
        Warehouse(spark, out_dir), plan_session_energy(spark, data_dir)
    )


def hvac_by_temp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean heater and air-conditioning power per temperature band."""
    return layers.write_hvac(
        Warehouse(spark, out_dir), plan_plugin_sessions(spark, data_dir)
    )


def efficiency_with_hvac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join battery consumption per kilometre with heater and air-conditioning power on temperature band."""
    plugin_sessions = materialize(plan_plugin_sessions(spark, data_dir))
    efficiency = energy.efficiency_by_temp(
        energy.compute_session_energy(plugin_sessions)
    )
    return reports.efficiency_with_hvac(
        efficiency, energy.hvac_by_temp(plugin_sessions)
    )


def drivetrain_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy per kilometre of electric and plug-in hybrid vehicles in each temperature band."""
    return reports.drivetrain_efficiency(plan_session_energy(spark, data_dir))


def energy_vs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy and distance of plausible plug-in sessions for a scatter plot."""
    return reports.energy_vs_distance(plan_session_energy(spark, data_dir))


def soc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-of-charge curve for the long EV session with the most pings."""
    silver, plugins = plan_silver_and_plugins(spark, data_dir)
    return reports.soc_curve(
        silver,
        energy.compute_session_energy(
            energy.aggregate_plugin_sessions(silver, plugins)
        ),
    )


def cold_weather_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra energy per kilometre and the range loss below freezing."""
    return battery.compute_cold_weather_penalty(plan_session_energy(spark, data_dir))


def efficiency_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per kilometre and its standard error by temperature band, to assess significance."""
    return battery.compute_efficiency_confidence(
        energy.compute_whole_session_energy(*plan_silver_and_plugins(spark, data_dir))
    )


def power_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the sign convention of the pack current against the drop in state of charge."""
    return battery.check_power_sign(plan_session_energy(spark, data_dir))


def hvac_energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of battery energy used by HVAC, per engine type and temperature band."""
    return energy.compute_hvac_energy_share(*plan_silver_and_plugins(spark, data_dir))


def battery_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the vehicles whose usable pack capacity falls over time."""
    return battery.estimate_battery_degradation(plan_session_energy(spark, data_dir))


def inefficient_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plug-in vehicles by excess energy consumption relative to peers in the same temperature bands."""
    return battery.rank_inefficient_vehicles(plan_session_energy(spark, data_dir))


def inefficient_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 routes on which plug-in vehicles use the most energy per kilometre."""
    return battery.find_inefficient_routes(*plan_silver_and_plugins(spark, data_dir))


_PLUGIN_PINGS = f"""(
SELECT * FROM ({SILVER_PINGS_SQL}) JOIN (
    SELECT veh_id, if(bool_or(v.engine_type = 'EV'), 'EV', 'PHEV') AS engine_type
    FROM ({VEHICLE_DIMENSION_SQL}) v WHERE v.engine_type IN ('EV', 'PHEV') GROUP BY veh_id
) USING (veh_id)
)"""

GOLD_SESSION_ENERGY_SQL = f"""
WITH metered AS (
    SELECT session_key, engine_type, coalesce(-sum(wh) FILTER (wh < 0), 0) AS drawn,
           coalesce(sum(wh) FILTER (wh > 0), 0) AS recovered
    FROM (SELECT *, hv_voltage_v * hv_current_a * ifnull(dt_ms, 0) / 3600000 AS wh FROM {_PLUGIN_PINGS})
    WHERE wh IS NOT NULL GROUP BY ALL
)
SELECT session_key, source_file, veh_id, engine_type, avg_oat_c, distance_km, duration_s, soc_start, soc_end,
       soc_start - soc_end AS soc_drop_pct, {decimal_round("drawn", 1)} AS discharge_wh,
       {decimal_round("recovered", 1)} AS regen_wh, {decimal_round("drawn - recovered", 1)} AS net_consumed_wh,
       round(soc_drop_pct / km, 3) AS soc_pct_per_km, round((drawn - recovered) / km, 1) AS wh_per_km
FROM (SELECT *, if(distance_km > 0.5, distance_km, NULL) AS km FROM ({SILVER_SESSIONS_SQL}))
JOIN metered USING (session_key)
"""

_DRIVES = f"(SELECT * FROM ({GOLD_SESSION_ENERGY_SQL}) WHERE wh_per_km IS NOT NULL AND soc_drop_pct > 0)"

PLAUSIBLE_DRIVES_SQL = f"""
SELECT * FROM ({GOLD_SESSION_ENERGY_SQL})
WHERE soc_drop_pct > 0 AND distance_km >= 0.5 AND distance_km <= 40 AND net_consumed_wh >= 0 AND net_consumed_wh <= 8000
"""

_SINGLE_FILE = f"""(
SELECT session_key, min(start_day) AS day FROM ({SILVER_SESSIONS_SQL}) GROUP BY 1 HAVING count(*) = 1
)"""
_SCOPES = "(SELECT unnest(['EV', 'PHEV', 'ALL']) AS scope)"

EFFICIENCY_BY_TEMP_SQL = f"""
SELECT {temp_band_label("avg_oat_c")} AS temp_band, count(*) AS n_sessions,
       {decimal_round("avg(avg_oat_c)", 1)} AS mean_oat_c,
       {decimal_round("avg(soc_pct_per_km)", 3)} AS avg_soc_pct_per_km,
       {decimal_round("avg(wh_per_km)", 1)} AS avg_wh_per_km,
       {decimal_round("avg(distance_km)", 2)} AS avg_distance_km,
       {decimal_round("avg(soc_drop_pct)", 1)} AS avg_soc_drop_pct
FROM {_DRIVES} GROUP BY ALL
"""

HVAC_BY_TEMP_SQL = f"""
SELECT {temp_band_label("oat")} AS temp_band, count(*) AS n_sessions,
       {decimal_round("avg(heater / 1000)", 3)} AS avg_heater_kw, {decimal_round("avg(cooling)", 3)} AS avg_ac_kw
FROM (
    SELECT avg(oat_c) AS oat, avg(heater_w) AS heater, avg(ac_kw) AS cooling FROM {_PLUGIN_PINGS} GROUP BY session_key
) GROUP BY ALL
"""

EFFICIENCY_WITH_HVAC_SQL = f"""
SELECT temp_band, e.n_sessions AS n_drive_sessions, avg_soc_pct_per_km, avg_wh_per_km,
       h.n_sessions AS n_hvac_sessions, avg_heater_kw, avg_ac_kw
FROM ({EFFICIENCY_BY_TEMP_SQL}) e FULL JOIN ({HVAC_BY_TEMP_SQL}) h USING (temp_band)
"""

DRIVETRAIN_EFFICIENCY_SQL = f"""
SELECT engine_type, ['< 0', '0-10', '10-20', '20-30', '30+'][band_order] AS band, band_order,
       avg(d.wh_per_km) AS wh_per_km
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS band_order FROM (SELECT unnest(['EV', 'PHEV']) AS engine_type))
LEFT JOIN (SELECT *, {temp_band_number("avg_oat_c")} AS band_order FROM {_DRIVES}) d USING (engine_type, band_order)
GROUP BY ALL
"""

ENERGY_VS_DISTANCE_SQL = f"""
SELECT session_key, source_file, distance_km, net_consumed_wh, avg_oat_c FROM ({PLAUSIBLE_DRIVES_SQL})
"""

SOC_CURVE_SQL = f"""
SELECT load_seq, session_key, ts_ms, ts_ms / 6e4 AS minutes, hv_soc_pct
FROM ({SILVER_PINGS_SQL})
WHERE hv_soc_pct IS NOT NULL AND session_key = (
    SELECT first(session_key ORDER BY n_pings DESC, veh_id, trip, session_idx)
    FROM ({SILVER_SESSIONS_SQL})
    WHERE n_pings > 200 AND distance_km > 5
      AND session_key IN (
          SELECT session_key FROM ({GOLD_SESSION_ENERGY_SQL}) WHERE soc_drop_pct > 8 AND engine_type = 'EV'
      )
)
"""

COLD_WEATHER_PENALTY_SQL = f"""
SELECT scope, count(cold) AS n_cold, count(mild) AS n_mild, avg(cold) AS cold_wh_per_km, avg(mild) AS mild_wh_per_km,
       100 * (avg(cold) / nullif(avg(mild), 0) - 1) AS extra_energy_pct,
       100 * (1 - avg(mild) / nullif(avg(cold), 0)) AS range_loss_pct
FROM {_SCOPES} LEFT JOIN (
    SELECT engine_type, if(avg_oat_c < 0, wh_per_km, NULL) AS cold,
           if(avg_oat_c >= 20 AND avg_oat_c < 30, wh_per_km, NULL) AS mild
    FROM {_DRIVES}
) ON scope IN (engine_type, 'ALL') GROUP BY scope
"""

EFFICIENCY_CONFIDENCE_SQL = f"""
WITH one_file AS (SELECT * REPLACE ('' AS source_file) FROM pings), usage AS (
    WITH pings AS (SELECT * FROM one_file)
    SELECT {temp_band_label("avg_oat_c")} AS temp_band, veh_id, count(*) AS n, sum(distance_km) AS km,
           sum(net_consumed_wh) AS wh
    FROM ({PLAUSIBLE_DRIVES_SQL}) WHERE avg_oat_c IS NOT NULL GROUP BY ALL
)
SELECT temp_band, count(*) AS n_vehicles, sum(n)::BIGINT AS n_sessions, sum(km) AS total_km, max(rate) AS wh_per_km,
       sqrt(sum((wh - rate * km) ** 2) * n_vehicles / nullif(n_vehicles - 1, 0)) / total_km AS standard_error
FROM (SELECT *, sum(wh) OVER band / sum(km) OVER band AS rate FROM usage WINDOW band AS (PARTITION BY temp_band))
GROUP BY temp_band
"""

POWER_SIGN_CHECK_SQL = f"""
SELECT scope, count(soc_drop_pct) AS n_sessions,
       if(count(DISTINCT soc_drop_pct) > 1 AND count(DISTINCT net_consumed_wh) > 1,
          corr(-net_consumed_wh, soc_drop_pct), NULL) AS correlation,
       correlation < 0 AS discharge_is_negative
FROM {_SCOPES} LEFT JOIN ({GOLD_SESSION_ENERGY_SQL}) ON scope IN (engine_type, 'ALL') AND soc_drop_pct IS NOT NULL
GROUP BY scope
"""

HVAC_ENERGY_SHARE_SQL = f"""
SELECT engine_type, {temp_band_label("oat_c")} AS temp_band, sum(h) AS hours,
       -sum(hv_voltage_v * hv_current_a * h) AS net_consumed_wh, sum(ifnull(heater_w, 0) * h) AS heater_wh,
       sum(1000 * ifnull(ac_kw, 0) * h) AS ac_wh,
       if(net_consumed_wh > 0, 100 * (heater_wh + ac_wh) / net_consumed_wh, NULL) AS hvac_share_pct
FROM (SELECT *, dt_ms / 3600000 AS h FROM {_PLUGIN_PINGS})
WHERE hv_voltage_v + hv_current_a + oat_c + h IS NOT NULL GROUP BY 1, 2
"""

BATTERY_DEGRADATION_SQL = f"""
SELECT veh_id, engine_type, count(*) AS n_sessions, avg(capacity) AS mean_capacity_wh,
       covar_pop(capacity, day) / var_pop(day) AS slope_wh_per_day,
       -36500 * slope_wh_per_day / mean_capacity_wh AS fade_pct_per_year, fade_pct_per_year > 10 AS is_degrading
FROM (
    SELECT *, 100 * net_consumed_wh / soc_drop_pct AS capacity
    FROM ({GOLD_SESSION_ENERGY_SQL}) JOIN {_SINGLE_FILE} USING (session_key)
    WHERE soc_drop_pct >= 2 AND net_consumed_wh > 0 AND day IS NOT NULL
) GROUP BY veh_id, engine_type HAVING count(*) >= 4 AND max(day) - min(day) >= 90
"""

INEFFICIENT_VEHICLES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY engine_type ORDER BY excess_pct DESC NULLS LAST, veh_id) AS position
FROM (
    SELECT veh_id, engine_type, count(*) AS n_sessions, sum(distance_km) AS total_km, sum(net_consumed_wh) AS total_wh,
           sum(distance_km * rate) AS expected_wh, round(100 * (total_wh / nullif(expected_wh, 0) - 1), 3) AS excess_pct
    FROM (
        SELECT *, sum(net_consumed_wh) OVER peers / sum(distance_km) OVER peers AS rate
        FROM ({PLAUSIBLE_DRIVES_SQL}) WHERE avg_oat_c IS NOT NULL
        WINDOW peers AS (PARTITION BY engine_type, {temp_band_number("avg_oat_c")})
    ) GROUP BY veh_id, engine_type
)
"""

INEFFICIENT_ROUTES_SQL = f"""
WITH ends AS (
    SELECT session_key, first(y ORDER BY ts_ms) AS from_y, first(x ORDER BY ts_ms) AS from_x,
           last(y ORDER BY ts_ms) AS to_y, last(x ORDER BY ts_ms) AS to_x
    FROM (SELECT *, floor(lat * 128)::BIGINT AS y, floor(lon * 128)::BIGINT AS x FROM ({SILVER_PINGS_SQL}))
    WHERE ts_ms + lat + lon IS NOT NULL GROUP BY session_key
), routes AS (
    SELECT from_y, from_x, to_y, to_x, count(*) AS n_sessions, {decimal_round("sum(distance_km)", 3)} AS total_km,
           {decimal_round("sum(net_consumed_wh) / total_km", 3)} AS wh_per_km
    FROM ({ENERGY_VS_DISTANCE_SQL}) JOIN {_SINGLE_FILE} USING (session_key) JOIN ends USING (session_key)
    GROUP BY from_y, from_x, to_y, to_x
)
SELECT row_number() OVER (ORDER BY wh_per_km DESC, from_y, from_x, to_y, to_x)::INT AS position, *
FROM routes WHERE total_km >= 5 QUALIFY position <= 100
"""
