"""Predict electric range and per-drive energy consumption."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from voltrail.functions.rows import double, to_aliased_columns
from voltrail.operators.battery import IS_PLAUSIBLE
from voltrail.scaling.joins import Lookup
from voltrail.sources.scratch import materialize

RANGE_TEMPERATURES_C = (-10.0, 0.0, 10.0, 20.0, 30.0)

# Energy consumption terms: rolling resistance, mass, aerodynamic drag, standby load, and cabin heating or cooling.
# Temperatures are clamped to a realistic range so that a sensor spike can't cause an extreme prediction.
_HEATING_DEGREES = "(18 - least(greatest(avg_oat_c, -40), 18))"
_COOLING_DEGREES = "(greatest(least(avg_oat_c, 50), 22) - 22)"
_FEATURE_EXPRS = {
    "rolling": "distance_km",
    "mass": "distance_km * extra_weight",
    "drag": "distance_km * pow(avg_speed_kmh, 2)",
    "cold_pack": f"distance_km * {_HEATING_DEGREES}",
    "moving": "moving_s",
    "standby": "duration_s",
    "heating": f"duration_s * {_HEATING_DEGREES}",
    "cooling": f"duration_s * {_COOLING_DEGREES}",
}


def estimate_range_by_temperature(
    energy: DataFrame, temperatures: Sequence[float] = RANGE_TEMPERATURES_C
) -> DataFrame:
    """Estimate range at `temperatures` for each plug-in type from a quadratic least-squares fit of SOC used per km.

    With two predictors, the fit has a closed-form solution in their covariances, which need only one aggregation.
    """
    drives = energy.filter(
        f"{IS_PLAUSIBLE} AND avg_oat_c IS NOT NULL AND soc_pct_per_km IS NOT NULL"
    )
    points = drives.selectExpr(
        "engine_type",
        "avg_oat_c AS t",
        "avg_oat_c * avg_oat_c AS q",
        "soc_pct_per_km AS y",
    )
    moments = {"n_sessions": "count(*)", "n_temperatures": "count(DISTINCT t)"}
    moments |= {f"mean_{name}": f"avg({name})" for name in "tqy"}
    moments |= {
        pair: f"covar_pop({pair[0]}, {pair[1]})"
        for pair in ("tt", "tq", "qq", "ty", "qy")
    }
    type_stats = (
        points.groupBy("engine_type")
        .agg(*to_aliased_columns(moments))
        .filter("n_temperatures >= 3")
    )

    numerator = "(ty * qq - qy * tq) * (oat_c - mean_t) + (qy * tt - ty * tq) * (oat_c * oat_c - mean_q)"
    fitted = type_stats.selectExpr(
        "*", f"explode(array({', '.join(map(double, temperatures))})) AS oat_c"
    ).selectExpr(
        "engine_type",
        "oat_c",
        "n_sessions",
        f"mean_y + try_divide({numerator}, tt * qq - tq * tq) AS soc_pct_per_km",
    )
    return fitted.selectExpr(
        "*", "IF(soc_pct_per_km > 0, 100 / soc_pct_per_km, NULL) AS range_km"
    )


def forecast_energy(
    energy: DataFrame, vehicles: DataFrame, is_held_out: str
) -> DataFrame:
    """Fit an energy consumption model on the training drives and predict consumption for the held-out drives.

    The model is linear in physics-based features, has separate coefficients for EVs, and uses no battery or cabin
    readings as features. `baseline_wh` is the distance times the training set's overall consumption per km.
    """
    vehicle_weights = vehicles.groupBy("veh_id").agg(
        *to_aliased_columns({"weight": "avg(weight)"})
    )
    drives = energy.filter(f"{IS_PLAUSIBLE} AND avg_oat_c IS NOT NULL")
    drives = materialize(Lookup(vehicle_weights, ["veh_id"]).join(drives, "left"))
    train_df = drives.filter(f"NOT ({is_held_out})")
    held_out_df = drives.filter(is_held_out)
    wh_per_km, mean_weight = train_df.selectExpr(
        "sum(net_consumed_wh) / sum(distance_km)", "nvl(avg(weight), 0)"
    ).first()

    def select_output(
        df: DataFrame, baseline_expr: str, prediction_expr: str
    ) -> DataFrame:
        estimate_cols = to_aliased_columns(
            {"baseline_wh": baseline_expr, "predicted_wh": prediction_expr}
        )
        return df.select(
            "session_key", "source_file", "net_consumed_wh", *estimate_cols
        )

    if wh_per_km is None:
        return select_output(held_out_df.limit(0), "0d", "0d")

    features = {name: f"coalesce({expr}, 0)" for name, expr in _FEATURE_EXPRS.items()}
    features |= {
        f"ev_{name}": f"IF(engine_type = 'EV', {expr}, 0)"
        for name, expr in features.items()
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")

    def with_features(df: DataFrame) -> DataFrame:
        centered_df = df.selectExpr(
            "*", f"weight - {double(mean_weight)} AS extra_weight"
        )
        return assembler.transform(
            centered_df.select("*", *to_aliased_columns(features))
        )

    # Weight by inverse distance because errors grow with distance. Downweight sessions that span multiple files,
    # since each file's row reports the whole session's energy for only part of its distance.
    weighted_df = with_features(train_df).selectExpr(
        "*", "IF(n_files = 1, 1, 1e-3) / distance_km AS trust"
    )
    model = LinearRegression(
        labelCol="net_consumed_wh", weightCol="trust", solver="normal", regParam=1.0
    ).fit(weighted_df)
    return select_output(
        model.transform(with_features(held_out_df)),
        f"distance_km * {double(wh_per_km)}",
        "greatest(prediction, 0)",
    )
