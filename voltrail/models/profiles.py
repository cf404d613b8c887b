"""Cluster sessions into driving profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from voltrail.operators.energy import HAS_MIN_DISTANCE
from voltrail.sources.scratch import materialize


def cluster_drive_profiles(sessions: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each valid drive to one of `k` profiles using k-means on speed, idle share and log distance.

    Profiles are numbered by ascending centroid speed so that labels are stable across runs.
    """
    is_drive = f"{HAS_MIN_DISTANCE} AND distance_km <= 200 AND moving_s + idle_s > 0"
    idle_share = "idle_s / (moving_s + idle_s) AS idle_share"
    columns = ("session_key", "source_file", "avg_speed_kmh", idle_share, "distance_km")
    drives = materialize(
        sessions.dropna(subset=["session_key", "avg_speed_kmh"])
        .filter(is_drive)
        .selectExpr(*columns)
    )
    if drives.isEmpty():
        return drives.selectExpr("*", "0 AS profile")

    assembler = VectorAssembler(
        inputCols=["avg_speed_kmh", "idle_share", "log_km"], outputCol="measures"
    )
    assembled = assembler.transform(drives.selectExpr("*", "ln(distance_km) AS log_km"))
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(scaled)

    centroids = model.clusterCenters()
    clusters_by_speed = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    profile = f"int(array_position(array({', '.join(map(str, clusters_by_speed))}), prediction) - 1) AS profile"
    return model.transform(scaled).selectExpr(*drives.columns, profile)
