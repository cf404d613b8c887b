"""Session energy analytics: cold-weather penalty, battery degradation, and inefficient vehicles and routes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.bands import FREEZING_LABEL, MILD_LABEL, temp_band
from voltrail.functions.geo import to_cell_index
from voltrail.functions.numbers import round_half_up, round_total
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.operators.energy import (
    IS_BATTERY_DRIVE,
    aggregate_plugin_sessions,
    compute_session_energy,
)
from voltrail.scaling.joins import Lookup
from voltrail.scaling.ranking import rank_within_groups, get_top_k
from voltrail.schema import PLUGIN_TYPES
from voltrail.sources.scratch import materialize

# Excludes drives whose distance or energy is inflated by a bad GPS fix or a current spike.
IS_PLAUSIBLE = "distance_km BETWEEN 0.5 AND 40 AND net_consumed_wh BETWEEN 0 AND 8000 AND soc_drop_pct > 0"

_ROUTE_KEY = ("from_y", "from_x", "to_y", "to_x")
_SCOPE_FILTERS = {
    **{name: f"engine_type = {text(name)}" for name in PLUGIN_TYPES},
    "ALL": "true",
}


def compute_cold_weather_penalty(energy: DataFrame) -> DataFrame:
    """Compute the extra energy per kilometre and the range loss below freezing, relative to 20 to 30 degrees Celsius."""

    def build_aggs(scope_filter: str) -> dict[str, str]:
        cold_filter, mild_filter = (
            f"FILTER (WHERE {scope_filter} AND temp_band = {text(band)})"
            for band in (FREEZING_LABEL, MILD_LABEL)
        )
        return {
            "n_cold bigint": f"count(*) {cold_filter}",
            "n_mild bigint": f"count(*) {mild_filter}",
            "cold_wh_per_km double": f"avg(wh_per_km) {cold_filter}",
            "mild_wh_per_km double": f"avg(wh_per_km) {mild_filter}",
        }

    drives = energy.filter(IS_BATTERY_DRIVE).selectExpr(
        "*", f"{temp_band('avg_oat_c')} AS temp_band"
    )
    return _aggregate_by_scope(drives, build_aggs).selectExpr(
        "*",
        "100 * (try_divide(cold_wh_per_km, mild_wh_per_km) - 1) AS extra_energy_pct",
        "100 * (1 - try_divide(mild_wh_per_km, cold_wh_per_km)) AS range_loss_pct",
    )


def compute_efficiency_confidence(energy: DataFrame) -> DataFrame:
    """Compute energy per kilometre and its standard error over the plausible drives in each temperature band.

    Drives of the same vehicle are correlated, so the error is that of a ratio estimator clustered by vehicle.
    It is null for a band with one vehicle. `energy` should come from `compute_whole_session_energy`.
    """
    drives = energy.filter(f"{IS_PLAUSIBLE} AND avg_oat_c IS NOT NULL")
    vehicle_aggs = {
        "n_sessions": "count(*)",
        "km": "sum(distance_km)",
        "wh": "sum(net_consumed_wh)",
    }
    vehicles = drives.groupBy(
        *to_aliased_columns({"temp_band": temp_band("avg_oat_c")}), "veh_id"
    ).agg(*to_aliased_columns(vehicle_aggs))
    rate = "(sum(wh) / sum(km))"
    residual_variance = f"abs(var_samp(wh) - 2 * {rate} * covar_samp(wh, km) + {rate} * {rate} * var_samp(km))"
    band_aggs = {
        "n_vehicles": "count(*)",
        "n_sessions": "sum(n_sessions)",
        "total_km": "sum(km)",
        "wh_per_km": rate,
        "standard_error": f"sqrt({residual_variance} / count(*)) / avg(km)",
    }
    return vehicles.groupBy("temp_band").agg(*to_aliased_columns(band_aggs))


def check_power_sign(energy: DataFrame) -> DataFrame:
    """Check that integrated pack power decreases as the state of charge drops, as the energy calculations assume."""

    def build_aggs(scope_filter: str) -> dict[str, str]:
        signed_wh = f"IF({scope_filter}, -net_consumed_wh, NULL)"
        soc_drop = f"IF({scope_filter}, soc_drop_pct, NULL)"
        both_vary = (
            f"min({signed_wh}) < max({signed_wh}) AND min({soc_drop}) < max({soc_drop})"
        )
        pearson = f"try_divide(covar_pop({signed_wh}, {soc_drop}), stddev_pop({signed_wh}) * stddev_pop({soc_drop}))"
        return {
            "n_sessions bigint": f"count({soc_drop})",
            "correlation double": f"IF({both_vary}, {pearson}, NULL)",
        }

    correlations = _aggregate_by_scope(
        energy.filter("soc_drop_pct IS NOT NULL"), build_aggs
    )
    return correlations.selectExpr("*", "correlation < 0 AS discharge_is_negative")


def estimate_battery_degradation(energy: DataFrame) -> DataFrame:
    """Run `fit_capacity_trends` per plug-in vehicle, excluding multi-file sessions, which would overstate capacity."""
    return fit_capacity_trends(energy.filter("n_files = 1"), ["veh_id", "engine_type"])


def fit_capacity_trends(
    drives: DataFrame,
    pack_keys: Sequence[str],
    min_sessions: int = 4,
    min_days: float = 90,
    max_fade_pct: float = 10,
) -> DataFrame:
    """Regress each battery pack's implied capacity (energy used over state-of-charge drop) on `start_day`."""
    valid_drives = drives.filter(
        "soc_drop_pct >= 2 AND net_consumed_wh > 0 AND start_day IS NOT NULL"
    )
    capacity = "100 * net_consumed_wh / soc_drop_pct"
    trend_aggs = {
        "n_sessions": "count(*)",
        "mean_capacity_wh": f"avg({capacity})",
        "slope_wh_per_day": f"regr_slope({capacity}, start_day)",
        "n_days": "max(start_day) - min(start_day)",
    }
    trends = valid_drives.groupBy(*pack_keys).agg(*to_aliased_columns(trend_aggs))
    fade = "-36500 * slope_wh_per_day / mean_capacity_wh"
    eligible_trends = trends.filter(
        f"n_sessions >= {min_sessions} AND n_days >= {min_days}"
    ).drop("n_days")
    return eligible_trends.selectExpr(
        "*", f"{fade} AS fade_pct_per_year", f"{fade} > {max_fade_pct} AS is_degrading"
    )


def rank_inefficient_vehicles(energy: DataFrame) -> DataFrame:
    """Rank vehicles within each engine type by excess energy use relative to peers in the same temperature band."""
    peer_keys = ("engine_type", "temp_band")
    drives = energy.filter(f"{IS_PLAUSIBLE} AND avg_oat_c IS NOT NULL")
    usage_aggs = {
        "n_sessions": "count(*)",
        "total_km": "sum(distance_km)",
        "total_wh": "sum(net_consumed_wh)",
    }
    with_band = drives.selectExpr("*", f"{temp_band('avg_oat_c')} AS temp_band")
    usage = materialize(
        with_band.groupBy("veh_id", *peer_keys).agg(*to_aliased_columns(usage_aggs))
    )

    # Safe to broadcast: two engine types times five temperature bands is at most ten rows.
    peer_rates = F.broadcast(
        usage.groupBy(*peer_keys).agg(
            *to_aliased_columns({"peer_rate": "sum(total_wh) / sum(total_km)"})
        )
    )
    vehicle_aggs = {
        **{name: f"sum({name})" for name in usage_aggs},
        "expected_wh": "sum(total_km * peer_rate)",
    }
    vehicles = (
        usage.join(peer_rates, list(peer_keys))
        .groupBy("veh_id", "engine_type")
        .agg(*to_aliased_columns(vehicle_aggs))
    )
    excess = round_half_up("100 * (try_divide(total_wh, expected_wh) - 1)", 3)
    return rank_within_groups(
        vehicles.selectExpr("*", f"{excess} AS excess_pct"),
        ["engine_type"],
        ["0 - excess_pct", "veh_id"],
    )


def find_inefficient_routes(
    silver: DataFrame, plugins: Lookup, k: int = 100
) -> DataFrame:
    """Return the top `k` routes by energy per kilometre over plausible plug-in drives."""
    energy = compute_session_energy(
        aggregate_plugin_sessions(silver, plugins, route_endpoint_aggs("ts_ms")),
        keep=_ROUTE_KEY,
    )
    return rank_routes_by_consumption(
        energy.filter(f"{IS_PLAUSIBLE} AND n_files = 1"), k
    )


def route_endpoint_aggs(time_column: str) -> dict[str, str]:
    """Build aggregates over a drive's pings for the map cells of its first and last GPS fixes."""
    fix_time = f"IF(lat IS NULL OR lon IS NULL, NULL, {time_column})"
    cells = (
        to_cell_index(f"{agg_func}({coord}, {fix_time})")
        for agg_func in ("min_by", "max_by")
        for coord in ("lat", "lon")
    )
    return dict(zip(_ROUTE_KEY, cells))


def rank_routes_by_consumption(
    drives: DataFrame, k: int = 100, min_km: float = 5
) -> DataFrame:
    """Return the top `k` routes (see `route_endpoint_aggs`) by energy per km, among those with at least `min_km` driven."""
    total_km = round_total("sum(distance_km)", 3)
    route_aggs = {
        "n_sessions": "count(*)",
        "total_km": total_km,
        "wh_per_km": round_total(f"sum(net_consumed_wh) / {total_km}", 3),
    }
    routes = (
        drives.dropna(subset=_ROUTE_KEY)
        .groupBy(*_ROUTE_KEY)
        .agg(*to_aliased_columns(route_aggs))
        .filter(f"total_km >= {min_km}")
    )
    return get_top_k(routes, [F.desc("wh_per_km"), *_ROUTE_KEY], k)


def _aggregate_by_scope(
    df: DataFrame, build_aggs: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Return one row per plug-in type and one overall row, even for empty input.

    `build_aggs` takes a scope's filter condition and returns aggregate expressions keyed by column name and type.
    """
    schema = ", ".join(["scope string", *build_aggs("true")])
    return df.select(
        unpivot_records(
            schema,
            (
                (text(name), *build_aggs(condition).values())
                for name, condition in _SCOPE_FILTERS.items()
            ),
        )
    )
