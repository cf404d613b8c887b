"""Per-session battery energy for plug-in vehicles, and its relationship to outside temperature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.bands import temp_band
from voltrail.functions.numbers import (
    percent,
    round_half_up,
    rounded_mean,
    round_total,
    total,
)
from voltrail.functions.rows import to_aliased_columns
from voltrail.functions.times import HOUR_MS
from voltrail.operators.sessions import SESSION_KEY, summarise_sessions
from voltrail.scaling.joins import Lookup
from voltrail.schema import SESSION_KEY_COLUMNS

# Pack power in watts. Current, and therefore power, is negative while the pack discharges.
POWER_W = "hv_voltage_v * hv_current_a"

# Per-kilometre metrics are mostly noise at distances of 0.5 km or less.
HAS_MIN_DISTANCE = "distance_km > 0.5"
# Sessions above the minimum distance with a net drop in state of charge.
IS_BATTERY_DRIVE = f"{HAS_MIN_DISTANCE} AND soc_drop_pct > 0"

ENERGY_COLUMNS = (
    *(
        "session_key",
        "source_file",
        "veh_id",
        "engine_type",
        "avg_oat_c",
        "distance_km",
        "duration_s",
        "soc_start",
    ),
    *(
        "soc_end",
        "soc_drop_pct",
        "discharge_wh",
        "regen_wh",
        "net_consumed_wh",
        "soc_pct_per_km",
        "wh_per_km",
    ),
)
# Session columns denormalised into the energy table, so downstream analyses need no join back to sessions.
_CONTEXT_COLUMNS = (
    "trip",
    "session_idx",
    "n_files",
    "n_pings",
    "start_day",
    "avg_speed_kmh",
    "moving_s",
)


def energy_aggs(dt: str, units_per_hour: int) -> dict[str, str]:
    """Build aggregates for watt-hours discharged and regenerated, treating each ping's power as constant over `dt`."""
    watt_hours = f"{POWER_W} * {dt} / {units_per_hour}"
    return {
        "n_metered": f"count({POWER_W})",
        "discharge_wh": f"sum(greatest(-{watt_hours}, 0))",
        "regen_wh": f"sum(greatest({watt_hours}, 0))",
    }


_PACK_ENERGY_AGGS = energy_aggs("dt_ms", HOUR_MS)
_CABIN_SIGNALS = ("oat_c", "heater_w", "ac_kw")


def aggregate_plugin_sessions(
    silver: DataFrame, plugins: Lookup, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate plug-in vehicle pings into session rows with engine type and sums of pack and cabin readings.

    The energy and HVAC tables need only this one pass over the pings. `extra_aggs` defines additional
    aggregates over each row's pings.
    """
    aggs = {f"own_{name}": expr for name, expr in _PACK_ENERGY_AGGS.items()}
    aggs |= {
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in _CABIN_SIGNALS
        for agg_func in ("sum", "count")
    }
    pings = plugins.matching(silver.filter("veh_id IS NOT NULL"))
    return plugins.join(summarise_sessions(pings, aggs | dict(extra_aggs or {})))


def compute_session_energy(sessions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute energy and per-km consumption for the sessions from `aggregate_plugin_sessions` with pack readings.

    A session spanning `n_files` files has one row per file, each reporting the whole session's energy.
    `keep` lists additional columns to pass through.
    """
    session_window = f"OVER (PARTITION BY {', '.join(SESSION_KEY_COLUMNS)})"
    session_totals = {
        f"session_{name}": f"sum(own_{name}) {session_window}"
        for name in _PACK_ENERGY_AGGS
    }
    session_totals["n_files"] = f"count(*) {session_window}"
    metered_sessions = (
        sessions.filter("trip IS NOT NULL")
        .select("*", *to_aliased_columns(session_totals))
        .filter("session_n_metered > 0")
    )

    net_wh = "(session_discharge_wh - session_regen_wh)"
    soc_drop = "(soc_start - soc_end)"
    metric_exprs = {
        "soc_drop_pct": soc_drop,
        "discharge_wh": round_total("session_discharge_wh", 1),
        "regen_wh": round_total("session_regen_wh", 1),
        "net_consumed_wh": round_total(net_wh, 1),
        "soc_pct_per_km": f"IF({HAS_MIN_DISTANCE}, {round_half_up(f'{soc_drop} / distance_km', 3)}, NULL)",
        "wh_per_km": f"IF({HAS_MIN_DISTANCE}, {round_half_up(f'{net_wh} / distance_km', 1)}, NULL)",
    }
    return metered_sessions.select("*", *to_aliased_columns(metric_exprs)).select(
        *ENERGY_COLUMNS, *_CONTEXT_COLUMNS, *keep
    )


def compute_whole_session_energy(
    silver: DataFrame, plugins: Lookup, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return `compute_session_energy` output plus `extra_aggs`, with one row per session even if it spans files."""
    as_one_file = silver.withColumn("source_file", F.lit(""))
    return compute_session_energy(
        aggregate_plugin_sessions(as_one_file, plugins, extra_aggs),
        keep=list(extra_aggs or ()),
    )


def efficiency_by_temp(energy: DataFrame, null_band: str | None = None) -> DataFrame:
    """Compute mean battery use per temperature band. Null temperatures map to `null_band`, by default the warmest."""
    band_aggs = {
        "n_sessions": "count(*)",
        "mean_oat_c": rounded_mean("avg_oat_c", 1),
        "avg_soc_pct_per_km": rounded_mean("soc_pct_per_km", 3),
        "avg_wh_per_km": rounded_mean("wh_per_km", 1),
        "avg_distance_km": rounded_mean("distance_km", 2),
        "avg_soc_drop_pct": rounded_mean("soc_drop_pct", 1),
    }
    group_columns = to_aliased_columns({"temp_band": temp_band("avg_oat_c", null_band)})
    return (
        energy.filter(IS_BATTERY_DRIVE)
        .groupBy(*group_columns)
        .agg(*to_aliased_columns(band_aggs))
    )


def hvac_by_temp(sessions: DataFrame, null_band: str | None = None) -> DataFrame:
    """Compute mean heater and air-conditioning power per temperature band from `aggregate_plugin_sessions` output.

    Sessions are weighted equally; all pings with a null session key count as one session.
    """

    def mean_sql(signal: str) -> str:
        return f"try_divide(sum(sum_{signal}), sum(count_{signal}))"

    session_aggs = {
        "oat_c": mean_sql("oat_c"),
        "heater_kw": f"{mean_sql('heater_w')} / 1000",
        "ac_kw": mean_sql("ac_kw"),
    }
    session_means = sessions.groupBy(
        *to_aliased_columns({"session_key": SESSION_KEY})
    ).agg(*to_aliased_columns(session_aggs))
    band_aggs = {
        "n_sessions": "count(*)",
        "avg_heater_kw": rounded_mean("heater_kw", 3),
        "avg_ac_kw": rounded_mean("ac_kw", 3),
    }
    return session_means.groupBy(
        *to_aliased_columns({"temp_band": temp_band("oat_c", null_band)})
    ).agg(*to_aliased_columns(band_aggs))


def compute_hvac_energy_share(silver: DataFrame, plugins: Lookup) -> DataFrame:
    """Compute the share of battery energy used for cabin heating and cooling, per engine type and temperature band."""
    hours = f"(dt_ms / {HOUR_MS})"
    sum_aggs = {
        "hours": f"sum({hours})",
        "net_consumed_wh": f"sum(-{POWER_W} * {hours})",
        "heater_wh": total(f"heater_w * {hours}"),
        "ac_wh": total(f"1000 * ac_kw * {hours}"),
    }
    metered_pings = plugins.matching(silver).dropna(
        subset=["veh_id", "hv_voltage_v", "hv_current_a", "oat_c", "dt_ms"]
    )
    per_vehicle = metered_pings.groupBy(
        "veh_id", *to_aliased_columns({"temp_band": temp_band("oat_c")})
    ).agg(*to_aliased_columns(sum_aggs))
    per_type = plugins.join(per_vehicle).groupBy("engine_type", "temp_band")
    share_expr = f"IF(net_consumed_wh > 0, {percent('heater_wh + ac_wh', 'net_consumed_wh')}, NULL) AS hvac_share_pct"
    return per_type.agg(
        *to_aliased_columns({name: f"sum({name})" for name in sum_aggs})
    ).selectExpr("*", share_expr)
