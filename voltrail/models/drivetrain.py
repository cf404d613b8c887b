"""Classify a vehicle's drivetrain from its telemetry."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from voltrail.functions.rows import to_aliased_columns, text
from voltrail.operators.fleet import get_unambiguous_drivetrains
from voltrail.schema import DRIVETRAINS
from voltrail.sources.scratch import materialize

# Each feature is a fraction of a vehicle's pings. Coalescing several sensors guards against a single sensor dropout.
_FEATURE_AGGS = {
    "has_pack": "avg(int(coalesce(hv_soc_pct, hv_voltage_v, hv_current_a) IS NOT NULL))",
    "has_engine": "avg(int(coalesce(rpm, maf_g_s, abs_load_pct, fuel_rate_lph) IS NOT NULL))",
    "has_heater": "avg(int(heater_w IS NOT NULL))",
    "engine_off": "coalesce(avg(int(coalesce(rpm, maf_g_s, fuel_rate_lph) = 0)), 0)",
    "glides": "coalesce(avg(int(coalesce(rpm, maf_g_s, fuel_rate_lph) = 0)) FILTER (WHERE speed_kmh > 10), 0)",
}
_DRIVETRAINS_SQL = f"array({', '.join(map(text, DRIVETRAINS))})"


def predict_drivetrains(
    pings: DataFrame, vehicles: DataFrame, is_held_out: str = "false"
) -> DataFrame:
    """Train on vehicles with an unambiguous drivetrain label and predict the type of unknown and held-out vehicles."""
    features = (
        pings.filter("veh_id IS NOT NULL")
        .groupBy("veh_id")
        .agg(*to_aliased_columns(_FEATURE_AGGS))
    )
    role = f"CASE WHEN listed_type IS NULL THEN 'unknown' WHEN {is_held_out} THEN 'held_out' ELSE 'training' END"
    fleet = materialize(
        features.join(
            get_unambiguous_drivetrains(vehicles), "veh_id", "left"
        ).selectExpr("*", f"{role} AS role")
    )
    fleet = VectorAssembler(
        inputCols=list(_FEATURE_AGGS), outputCol="features"
    ).transform(fleet)

    train_df = fleet.filter("role = 'training'").selectExpr(
        "*", f"array_position({_DRIVETRAINS_SQL}, listed_type) - 1 AS label"
    )
    inference_df = fleet.filter("role != 'training'")
    if train_df.isEmpty():
        predictions = inference_df.limit(0).selectExpr("*", "0 AS prediction")
    else:
        predictions = (
            DecisionTreeClassifier(maxDepth=4, maxBins=128, seed=0)
            .fit(train_df)
            .transform(inference_df)
        )
    return predictions.selectExpr(
        "veh_id",
        "role",
        "listed_type",
        f"{_DRIVETRAINS_SQL}[int(prediction)] AS predicted_type",
    )
