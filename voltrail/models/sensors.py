"""Detect stuck or drifting sensors whose readings are still within range.

Some signals are correlated: air flow with engine load, pack current with speed and acceleration, and the
speedometer with GPS speed. Each relation is fitted within every trip, with a time-varying gain term, and across
each vehicle's trips, to detect a bias over a whole trip. Both estimates are scored against their spread over all
trips with the same drivetrain. A sensor is stuck if its reading is constant but rarely is on comparable trips.
The scan over the pings retains only a few moments per trip and relation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.geo import haversine_km
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.functions.times import HOUR_MS
from voltrail.models.regression import moment_aggs, partial_out, pooled_moment_aggs
from voltrail.operators.cleaning import nullify_out_of_range
from voltrail.operators.fleet import get_unambiguous_drivetrains
from voltrail.operators.sessions import deduplicate_and_apply
from voltrail.scaling.joins import Lookup
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows, lag, lead
from voltrail.schema import GAUGES, TRIP_KEY
from voltrail.sources.rules import RangeRule
from voltrail.sources.scratch import materialize

MONITORED_SIGNALS = (*GAUGES, "maf_g_s")


class _SignalRelation(NamedTuple):
    """A linear model of `signal` on its `partners`, regressing the SQL expression `reading` on `predictors`."""

    signal: str
    partners: str
    reading: str
    predictors: tuple[str, ...]


# Ignore zero RPM: a hybrid's engine is often off, and RPM then doesn't predict speed.
_RUNNING_RPM = "nullif(rpm, 0)"
_ROAD_LOAD = (
    "speed_kmh",
    "pow(speed_kmh / 10, 3)",
    "speed_kmh * acceleration",
    "speed_kmh * abs(acceleration)",
)
_SIGNAL_RELATIONS = (
    _SignalRelation("speed_kmh", "lat,lon", "stretch_kmh", ("stretch_gps_kmh",)),
    _SignalRelation("speed_kmh", "rpm", "speed_kmh", (_RUNNING_RPM,)),
    _SignalRelation("speed_kmh", "maf_g_s,rpm", "speed_kmh", (_RUNNING_RPM, "maf_g_s")),
    _SignalRelation(
        "rpm",
        "speed_kmh",
        _RUNNING_RPM,
        (*_ROAD_LOAD[::2], "acceleration + abs(acceleration)", _ROAD_LOAD[3]),
    ),
    _SignalRelation(
        "maf_g_s",
        "abs_load_pct,rpm",
        "maf_g_s",
        (_RUNNING_RPM, "abs_load_pct", "rpm * abs_load_pct / 1000"),
    ),
    _SignalRelation("maf_g_s", "fuel_rate_lph", "maf_g_s", ("fuel_rate_lph",)),
    _SignalRelation("maf_g_s", "speed_kmh", "maf_g_s", _ROAD_LOAD),
    _SignalRelation(
        "abs_load_pct", "maf_g_s,rpm", "abs_load_pct", (_RUNNING_RPM, "maf_g_s")
    ),
    _SignalRelation("abs_load_pct", "speed_kmh", "abs_load_pct", _ROAD_LOAD),
    _SignalRelation("fuel_rate_lph", "maf_g_s", "fuel_rate_lph", ("maf_g_s",)),
    _SignalRelation(
        "fuel_rate_lph", "speed_kmh", "nullif(fuel_rate_lph, 0)", _ROAD_LOAD
    ),
    _SignalRelation(
        "hv_current_a",
        "hv_soc_pct,hv_voltage_v",
        "hv_current_a",
        ("hv_soc_pct", "hv_voltage_v"),
    ),
    _SignalRelation("hv_current_a", "speed_kmh", "hv_current_a", _ROAD_LOAD),
    _SignalRelation("hv_voltage_v", "hv_current_a", "hv_voltage_v", ("hv_current_a",)),
)
_PREDICTORS = ("x0", "x1", "x2", "x3")

# The GPS position only updates every few pings, so it is compared with the speedometer over this many pings.
_SEGMENT_PINGS = 8
_MAX_STEP_MS = 20_000
_MAX_GPS_KMH = 300

# Minimum fraction of the signal's variance that a relation must explain to be used for a trip.
_MIN_EXPLAINED_VARIANCE = 0.6
# A gain that more than doubles indicates a spike rather than drift. Gain estimates are accurate to 1% at best.
_MAX_GAIN_CHANGE, _LEAST_GAIN_ERROR = 0.7, 0.01
# Vehicles with fewer trips than this fall back to the drivetrain-level fit.
_MIN_VEHICLE_TRIPS = 8
# A constant reading is a fault only if the signal is constant on less than this fraction of comparable trips.
_MAX_BASELINE_FLAT_RATE = 0.05
# Robust standard deviations estimated from the interquartile range. The trend's is floored at its standard error,
# and the level error's is inflated because vehicles differ systematically.
_ROBUST_STDDEV_TEMPLATES = {
    "trend": "greatest({} / 1.349, 1)",
    "level_error": "greatest({} / 0.9, 0.001)",
}


def assess_sensors(
    pings: DataFrame,
    vehicles: DataFrame,
    rules: Sequence[RangeRule],
    min_pings: int = 20,
    max_score: float = 4,
    min_error: float = 0.2,
) -> DataFrame:
    """Return a `verdict` per trip and monitored signal: 'stuck', 'drifting', 'normal', or 'unchecked' with a `reason`.

    Each signal is evaluated with the best-fitting relation for the trip. It is drifting if its `gain_change` over
    the trip, or its `level_error` against other trips, exceeds the relative threshold `min_error` and has a robust
    z-score (`drift_score`) above `max_score`. Readings that violate any of `rules` are ignored.
    """
    cleaned = nullify_out_of_range(pings, rules)
    drivetrains = Lookup(get_unambiguous_drivetrains(vehicles), ["veh_id"])

    def with_drivetrain(trips: DataFrame) -> DataFrame:
        joined = drivetrains.join(trips, "left").withColumnRenamed(
            "listed_type", "drivetrain"
        )
        return materialize(joined.fillna({"drivetrain": "unknown"}))

    readings = _with_flat_rates(
        with_drivetrain(_aggregate_trip_readings(cleaned)), min_pings
    )
    moments = with_drivetrain(
        _compute_trip_moments(cleaned.dropna(subset=[*TRIP_KEY, "ts_ms"])).filter(
            f"n_pings >= {min_pings}"
        )
    )
    reason = f"""
        CASE WHEN veh_id IS NULL OR trip IS NULL THEN 'no_trip'
             WHEN n_readings = 0 THEN 'no_readings'
             WHEN n_readings < {min_pings} THEN 'too_few_readings'
             WHEN is_flat THEN IF(flat_share < {_MAX_BASELINE_FLAT_RATE}, NULL, 'often_flat')
             WHEN compared_with IS NULL THEN 'no_close_partner' END
    """
    verdict = f"""
        CASE WHEN reason IS NOT NULL THEN 'unchecked' WHEN is_flat THEN 'stuck'
             WHEN drift_score > {max_score} THEN 'drifting' ELSE 'normal' END
    """
    assessed = readings.join(
        _select_best_fits(moments, min_error), [*TRIP_KEY, "signal"], "left"
    )
    metric_columns = (
        "n_readings",
        "compared_with",
        "gain_change",
        "level_error",
        "drift_score",
    )
    return assessed.select(
        *TRIP_KEY,
        "drivetrain",
        "signal",
        *metric_columns,
        *to_aliased_columns({"reason": reason, "verdict": verdict}),
    )


def _aggregate_trip_readings(pings: DataFrame) -> DataFrame:
    signal_aggs = (
        (text(name), f"count({name})", f"min({name}) = max({name})", f"max({name}) = 0")
        for name in MONITORED_SIGNALS
    )
    signal_stats = unpivot_records(
        "signal string, n_readings bigint, is_flat boolean, is_zero boolean",
        signal_aggs,
    )
    return pings.groupBy(*TRIP_KEY).agg(signal_stats)


def _with_flat_rates(readings: DataFrame, min_pings: int) -> DataFrame:
    """Add the rate at which each signal is constant on trips of the same drivetrain and length class.

    Components that are switched off read zero, so constant zeros don't count towards the baseline for non-zero values.
    """
    peer_keys = ["drivetrain", "signal", "is_long"]
    classified = readings.selectExpr("*", f"n_readings >= {6 * min_pings} AS is_long")
    rate_aggs = {
        "anywhere": "avg(int(is_flat))",
        "off_zero": "avg(int(is_flat AND NOT is_zero))",
    }
    # Every table broadcast in this module is bounded by five drivetrains times a fixed list of signals or relations.
    baselines = F.broadcast(
        classified.filter(f"n_readings >= {min_pings}")
        .groupBy(peer_keys)
        .agg(*to_aliased_columns(rate_aggs))
    )
    return classified.join(baselines, peer_keys, "left").selectExpr(
        "*", "IF(is_zero, anywhere, off_zero) AS flat_share"
    )


def _compute_trip_moments(pings: DataFrame) -> DataFrame:
    """Compute the moments of the predictors, the reading `y` and `yt` (`y * minute`) per trip and `relation`."""

    def build_record(index: int, relation: _SignalRelation) -> list[str]:
        return [
            str(index),
            relation.reading,
            *(*relation.predictors, "0", "0", "0")[: len(_PREDICTORS)],
        ]

    variable_schema = ", ".join(f"{name} double" for name in ("y", *_PREDICTORS))
    observations = unpivot_records(
        f"relation int, {variable_schema}",
        (build_record(*item) for item in enumerate(_SIGNAL_RELATIONS)),
    )
    trip_aggs = {
        "n_pings": "count(*)",
        "middle": "avg(minute)",
        "minutes": "max(minute) - min(minute)",
    }

    def aggregate_moments(df: DataFrame, windows: Windows) -> DataFrame:
        unpivoted = (
            _with_motion_features(df, windows)
            .select(*TRIP_KEY, F.expr("ts_ms / 6e4 AS minute"), observations)
            .dropna()
        )
        per_relation = unpivoted.selectExpr("*", "y * minute AS yt").groupBy(
            *TRIP_KEY, "relation"
        )
        return per_relation.agg(
            *to_aliased_columns(trip_aggs | moment_aggs([*_PREDICTORS, "y", "yt"]))
        )

    projected = pings.select(
        *TRIP_KEY, "ts_ms", "load_seq", "lat", "lon", *MONITORED_SIGNALS
    )
    return deduplicate_and_apply(
        Series(TRIP_KEY, ("ts_ms", "load_seq")), projected, aggregate_moments
    )


def _with_motion_features(df: DataFrame, windows: Windows) -> DataFrame:
    """Add the `acceleration` to the next ping and the trailing segment's mean speedometer and GPS speeds."""
    window_exprs = {"next_ms": lead("double(ts_ms)"), "next_kmh": lead("speed_kmh")}
    window_exprs |= {
        f"{name}_back": lag(name, _SEGMENT_PINGS) for name in ("lat", "lon")
    }
    for n in range(_SEGMENT_PINGS + 1):
        window_exprs |= {
            f"ms_{n}": lag("double(ts_ms)", n),
            f"kmh_{n}": lag("speed_kmh", n),
        }

    def step_ms_sql(earlier: str, later: str) -> str:
        return f"IF({later} - {earlier} BETWEEN 1 AND {_MAX_STEP_MS}, {later} - {earlier}, NULL)"

    step_distances = (
        f"{step_ms_sql(f'ms_{n + 1}', f'ms_{n}')} * (kmh_{n + 1} + kmh_{n}) / 2"
        for n in range(_SEGMENT_PINGS)
    )
    duration = f"nullif(ms_0 - ms_{_SEGMENT_PINGS}, 0)"
    gps_kmh = (
        f"{haversine_km('lat_back', 'lon_back', 'lat', 'lon')} * {HOUR_MS} / {duration}"
    )
    motion_exprs = {
        "acceleration": f"(next_kmh - speed_kmh) * 1000 / {step_ms_sql('ms_0', 'next_ms')}",
        "stretch_kmh": f"({' + '.join(step_distances)}) / {duration}",
        "stretch_gps_kmh": f"IF({gps_kmh} < {_MAX_GPS_KMH}, {gps_kmh}, NULL)",
    }
    return windows.add(df, window_exprs).select("*", *to_aliased_columns(motion_exprs))


def _select_best_fits(moments: DataFrame, min_error: float) -> DataFrame:
    """Return the drift metrics of the relation with the highest explained variance per trip and signal."""
    join_keys = [*TRIP_KEY, "relation"]
    peer_keys = ["drivetrain", "relation"]
    is_good_fit = f"explained >= {_MIN_EXPLAINED_VARIANCE} AND abs(gain_change) < {_MAX_GAIN_CHANGE}"
    good_fits = materialize(
        _estimate_gain_changes(moments).join(_compute_level_errors(moments), join_keys)
    ).filter(is_good_fit)
    quartiles = {
        f"{name}_usual": f"percentile_approx({name}, array(0.25, 0.5, 0.75))"
        for name in _ROBUST_STDDEV_TEMPLATES
    }
    with_quartiles = good_fits.join(
        F.broadcast(good_fits.groupBy(peer_keys).agg(*to_aliased_columns(quartiles))),
        peer_keys,
    )

    def z_score_sql(metric: str, effect_size: str) -> str:
        stddev = _ROBUST_STDDEV_TEMPLATES[metric].format(
            f"({metric}_usual[2] - {metric}_usual[0])"
        )
        return f"IF(abs({effect_size}) > {min_error}, abs({metric} - {metric}_usual[1]) / {stddev}, 0)"

    def relation_field_sql(field: str) -> str:
        return f"array({', '.join(text(getattr(relation, field)) for relation in _SIGNAL_RELATIONS)})[relation]"

    drift_score = f"greatest({z_score_sql('trend', 'gain_change')}, {z_score_sql('level_error', 'level_error')})"
    result_fields = f"{relation_field_sql('partners')} AS compared_with, gain_change, level_error, {drift_score} AS drift_score"
    per_signal = with_quartiles.groupBy(
        *TRIP_KEY, *to_aliased_columns({"signal": relation_field_sql("signal")})
    )
    return per_signal.agg(
        *to_aliased_columns({"best": f"max(struct(explained, {result_fields}))"})
    ).select(*TRIP_KEY, "signal", "best.*")


def _estimate_gain_changes(moments: DataFrame) -> DataFrame:
    """Fit y = predictors + rate * y * (minute - middle) within each trip.

    `gain_change` is the rate times the trip duration, and `trend` is `gain_change` divided by its standard error.
    """
    centred_exprs = {
        f"cov_{name}_yt": f"cov_{name}_yt - middle * cov_{name}_y"
        for name in (*_PREDICTORS, "y")
    }
    centred_exprs |= {
        "cov_yt_yt": "cov_yt_yt - 2 * middle * cov_y_yt + middle * middle * cov_y_y",
        "variance": "cov_y_y",
    }
    moments = moments.withColumns(
        {name: F.expr(expr) for name, expr in centred_exprs.items()}
    )
    residuals = partial_out(moments, _PREDICTORS, ["y", "yt"])
    metric_exprs = {
        "rate": "try_divide(cov_y_yt, cov_yt_yt)",
        "noise": "greatest(cov_y_y - rate * cov_y_yt, 1e-9 * variance)",
        "explained": "1 - try_divide(noise, variance)",
        "gain_change": "rate * minutes",
        "gain_error": "minutes * sqrt(try_divide(noise, n_pings * abs(cov_yt_yt)))",
        "trend": f"gain_change / hypot(gain_error, {_LEAST_GAIN_ERROR})",
    }
    return residuals.select(
        *TRIP_KEY, "relation", "drivetrain", *to_aliased_columns(metric_exprs)
    )


def _compute_level_errors(moments: DataFrame) -> DataFrame:
    """Compute each trip's mean residual under its vehicle's fit (or else its drivetrain's), scaled by the signal's RMS."""
    variables = [*_PREDICTORS, "y"]
    peer_keys = ["drivetrain", "relation"]
    pooled_aggs = pooled_moment_aggs(variables)
    model = F.struct(*to_aliased_columns(pooled_aggs))
    per_vehicle = moments.groupBy("veh_id", "relation").agg(
        model.alias("own"), F.count("*").alias("n_trips")
    )
    vehicle_models = Lookup(
        per_vehicle.filter(f"n_trips >= {_MIN_VEHICLE_TRIPS}"), ["veh_id", "relation"]
    )
    drivetrain_models = F.broadcast(
        moments.groupBy(peer_keys).agg(model.alias("shared"))
    )
    with_models = vehicle_models.join(moments, "left", is_stored=True).join(
        drivetrain_models, peer_keys
    )

    moment_exprs = {name: f"coalesce(own, shared).{name}" for name in pooled_aggs}
    moment_exprs |= {
        f"mean_{name}": f"mean_{name} - {moment_exprs[f'mean_{name}']}"
        for name in variables
    }
    moment_exprs["size"] = "sqrt(pow(shared.mean_y, 2) + shared.cov_y_y)"
    residuals = partial_out(
        with_models.select(*TRIP_KEY, "relation", *to_aliased_columns(moment_exprs)),
        _PREDICTORS,
        ["y"],
    )
    return residuals.selectExpr(
        *TRIP_KEY, "relation", "try_divide(mean_y, size) AS level_error"
    )
