"""Validate the models against brute-force references, held-out data and injected faults."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    WEEK_1,
    WEEK_2,
    assert_same_rows,
    configured,
    parametrize_queries,
    pings,
    run_duckdb_sql,
    values,
    vehicles,
)
from voltrail.models import consumption, drivetrain, limits, routes, sensors
from voltrail.operators.fleet import plugin_vehicles
from voltrail.operators.sessions import silver_pings
from voltrail.queries import models
from voltrail.queries.energy import PLAUSIBLE_DRIVES_SQL, plan_session_energy
from voltrail.queries.sessions import SILVER_PINGS_SQL
from voltrail.schema import GAUGES
from voltrail.sources.inputs import read_vehicles
from voltrail.sources.rules import RangeRule, default_rules, collect_rules_for_columns
from voltrail.sources.scratch import materialize

_DYNAMIC_SIGNALS = ("speed_kmh", "rpm", "maf_g_s", "hv_current_a", "hv_voltage_v")
MIN_RECALL = {("stuck", name): 0.8 for name in (*_DYNAMIC_SIGNALS, "hv_soc_pct")}
MIN_RECALL |= {("drifting", name): 0.6 for name in _DYNAMIC_SIGNALS}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return data_root / "sf0.01" if request.param == "sample" else odd_dir


def compute_clipping_stats(readings):
    inliers, n_rounds = readings, 0
    while (is_outlier := abs(inliers - inliers.mean()) > 5 * inliers.std()).any():
        inliers = inliers[~is_outlier]
        n_rounds = n_rounds + 1
    return (
        len(readings),
        n_rounds,
        len(readings) - len(inliers),
        inliers.min(),
        inliers.max(),
    )


def test_suggested_rules_match_reference_sigma_clipping(spark, data_dir):
    readings = pq.read_table(data_dir / "pings.parquet")
    expected = [
        (name, *compute_clipping_stats(readings[name].drop_null().to_numpy()))
        for name in GAUGES
    ]
    assert_same_rows(models.suggested_range_rules(spark, str(data_dir)), expected)


def test_clipping_handles_constant_signals_and_extreme_outliers(spark):
    rows = [{"rpm": 0.1, "oat_c": 1e9 + i % 3} for i in range(99)]
    rows += [
        {"oat_c": spike} for spike in (1e300, 1e9 + 500, float("inf"), float("nan"))
    ]
    assert values(limits.suggest_range_rules(pings(spark, *rows))) == [
        ("oat_c", 101, 2, 2, 1e9, 1e9 + 2),
        ("rpm", 99, 0, 0, 0.1, 0.1),
    ]


def test_range_curve_matches_quadratic_least_squares_fit(spark, data_dir):
    _, drives = run_duckdb_sql(
        f"SELECT engine_type, avg_oat_c, soc_pct_per_km FROM ({PLAUSIBLE_DRIVES_SQL})",
        data_dir,
    )
    fitted = models.range_by_temperature(spark, str(data_dir)).collect()
    assert len(fitted) == 10
    for row in fitted:
        points = [
            drive[1:]
            for drive in drives
            if drive[0] == row.engine_type and None not in drive
        ]
        soc_per_km = np.polyval(np.polyfit(*zip(*points), 2), row.oat_c)
        assert_same_rows(
            [row[2:]],
            [(len(points), soc_per_km, 100 / soc_per_km if soc_per_km > 0 else None)],
        )


def test_forecast_beats_baseline_without_target_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    energy_df = materialize(plan_session_energy(spark, data_dir))
    vehicles_df = read_vehicles(spark, data_dir)
    forecast_df = consumption.forecast_energy(energy_df, vehicles_df, "trip % 5 = 0")
    mae_exprs = (
        f"avg(abs({prediction_col} - net_consumed_wh))"
        for prediction_col in ("predicted_wh", "baseline_wh")
    )
    n_drives, model_mae, baseline_mae = forecast_df.selectExpr(
        "count(*)", *mae_exprs
    ).first()
    assert n_drives >= 200 and model_mae < 0.7 * baseline_mae

    halved_target_expr = "IF(trip % 5 = 0 AND net_consumed_wh <= 8000, 0.5, 1) * net_consumed_wh AS net_consumed_wh"
    perturbed_df = energy_df.selectExpr(
        "* EXCEPT (net_consumed_wh)", halved_target_expr
    )
    perturbed_forecast_df = consumption.forecast_energy(
        perturbed_df, vehicles_df, "trip % 5 = 0"
    )
    assert_same_rows(
        perturbed_forecast_df.drop("net_consumed_wh"),
        forecast_df.drop("net_consumed_wh"),
    )


def test_every_held_out_drive_has_finite_forecast(spark, odd_dir):
    held_out_sql = f"FROM ({PLAUSIBLE_DRIVES_SQL}) WHERE avg_oat_c IS NOT NULL AND split(session_key, '-')[2]::INT % 5 = 0"
    forecast = models.energy_forecast(spark, str(odd_dir)).collect()
    assert_same_rows(
        (row[:2] for row in forecast),
        run_duckdb_sql(f"SELECT session_key, source_file {held_out_sql}", odd_dir)[1],
    )
    assert forecast and all(np.isfinite(row.predicted_wh) for row in forecast)


def test_drive_profiles_are_compact_clusters_ordered_by_speed(spark, data_root):
    drives_pdf = models.drive_profiles(spark, str(data_root / "sf0.01")).toPandas()
    features = np.column_stack(
        [
            drives_pdf.avg_speed_kmh,
            drives_pdf.idle_share,
            np.log(drives_pdf.distance_km),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[drives_pdf.profile == profile].mean(axis=0) for profile in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == drives_pdf.profile).mean() >= 0.95
    assert ((features - centroids[drives_pdf.profile]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_drivetrain_classifier_is_accurate_on_held_out_vehicles(spark, data_root):
    held_out = (
        models.drivetrain_guess(spark, str(data_root / "sf0.1"))
        .where("role = 'held_out'")
        .collect()
    )
    assert len(held_out) >= 50
    assert np.mean([row.predicted_type == row.listed_type for row in held_out]) >= 0.95


def test_predicts_drivetrain_for_vehicles_with_missing_or_conflicting_labels(spark):
    engine = {"rpm": 900.0}
    battery = {"hv_soc_pct": 50.0}
    readings = {1: engine, 2: battery, 3: battery, 4: engine, 5: battery, None: battery}
    vehicles_df = vehicles(
        spark, (1, "ICE"), (1, "hev"), (2, "EV"), (3, "EV"), (3, "ICE"), (4, "ev")
    )
    pings_df = pings(
        spark, *({"veh_id": veh_id, **row} for veh_id, row in readings.items())
    )
    predictions_df = drivetrain.predict_drivetrains(pings_df, vehicles_df)
    assert values(predictions_df) == [
        (3, "unknown", None, "EV"),
        (4, "unknown", None, "ICE"),
        (5, "unknown", None, "EV"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "salted"]
)
def test_different_routes_with_same_endpoints_form_separate_families(spark, settings):
    rng, rows = Random(0), []
    for trip in range(46):
        detour, current = (
            [(0.05, -40.0), (-0.05, -20.0), (-0.05, -20.0)][trip % 3]
            if trip < 45
            else (0, -99.0)
        )
        for i in range(101):
            position = {
                "lat": 48 + i / 1000,
                "lon": 9 + detour * min(i, 100 - i) / 50 + rng.gauss(0, 5e-5),
            }
            fields = {
                "hv_voltage_v": 360.0,
                "hv_current_a": current,
                "hv_soc_pct": 90 - i / 10,
            }
            fields["source_file"] = WEEK_2 if trip == 0 and i > 50 else WEEK_1
            rows.append(
                {
                    "trip": trip,
                    "ts_ms": 5_000 * i,
                    **fields,
                    **(position if rng.random() < 0.95 else {}),
                }
            )
    silver_df = silver_pings(pings(spark, *rows))
    plugins_df = plugin_vehicles(vehicles(spark, (1, "EV")))
    with configured(spark, settings):
        actual = values(
            routes.cluster_route_families(silver_df, plugins_df),
            "session_key",
            "family_position",
            "family_sessions",
        )
    expected_ranked = [
        (f"1-{trip}-0", *((2, 30) if trip % 3 else (1, 15))) for trip in range(45)
    ]
    assert actual == sorted([*expected_ranked, ("1-45-0", None, 1)])


def test_route_families_agree_with_exact_pairwise_jaccard_similarity(spark, data_root):
    data_dir = data_root / "sf0.1"
    family_by_session = dict(
        values(models.route_families(spark, str(data_dir)), "session_key", "family")
    )
    cells_sql = f"SELECT session_key, list(hash(floor(lat * 256), floor(lon * 256))) FROM ({SILVER_PINGS_SQL})"
    tracks = {
        key: set(track)
        for key, track in run_duckdb_sql(
            f"{cells_sql} WHERE lat + lon NOTNULL GROUP BY 1", data_dir
        )[1]
    }
    pairs = [
        (
            len(tracks[a] & tracks[b]) / len(tracks[a] | tracks[b]),
            family_by_session[a] == family_by_session[b],
        )
        for a, b in combinations(family_by_session, 2)
    ]
    assert all(
        family_by_session[representative] == representative
        for representative in family_by_session.values()
    )
    assert (
        np.mean(
            [
                is_same_family
                for similarity, is_same_family in pairs
                if similarity >= 0.8
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                similarity >= 0.4
                for similarity, is_same_family in pairs
                if is_same_family
            ]
        )
        >= 0.95
    )


def test_detects_injected_sensor_faults_without_flagging_healthy_trips(spark):
    rng, rows = Random(0), []
    for trip in range(200):
        for i in range(25):
            speed = rng.uniform(0, 100)
            row = {
                "speed_kmh": speed,
                "rpm": rng.gauss(800 + 25 * speed, 60),
                "maf_g_s": rng.gauss(speed / 4, 1),
            }
            faults = {
                0: {"rpm": 2_000.0},
                1: {"maf_g_s": row["maf_g_s"] + 9},
                2: {"rpm": None},
                3: {"rpm": 65_535.0},
            }
            rows.append(
                {"trip": trip, "ts_ms": 1_000 * i, **row, **faults.get(trip, {})}
            )
    assessed_df = sensors.assess_sensors(
        pings(spark, *rows, {"trip": None}),
        vehicles(spark),
        [RangeRule("rpm", 0, 8_000)],
    )
    flagged = values(
        assessed_df.where("verdict IN ('stuck', 'drifting')"),
        "trip",
        "signal",
        "verdict",
    )
    assert flagged == [(0, "rpm", "stuck"), (1, "maf_g_s", "drifting")]
    unchecked = values(
        assessed_df.where("verdict = 'unchecked' AND signal = 'rpm'"), "trip", "reason"
    )
    assert unchecked == [(2, "no_readings"), (3, "no_readings"), (None, "no_trip")]
    assert assessed_df.count() == 201 * len(sensors.MONITORED_SIGNALS)


def inject_faults(pings_pdf):
    """Inject each fault type into 30 trips in place: hold a signal at its median, or ramp its gain by 50% over the trip."""
    trips = pings_pdf.groupby(["veh_id", "trip"])
    injected = {}
    for fault, signal in MIN_RECALL:
        eligible_trips = (
            trips[signal]
            .agg(["count", "nunique"])
            .query("count >= 20 and nunique > 1")
            .index
        )
        for key in Random(0).sample(
            [key for key in eligible_trips if key not in injected], 30
        ):
            times = trips.get_group(key)["ts_ms"]
            readings = trips.get_group(key)[signal]
            drifting = readings * (
                1 + 0.5 * (times - times.min()) / (times.max() - times.min())
            )
            pings_pdf.loc[times.index, signal] = (
                drifting if fault == "drifting" else readings * 0 + readings.median()
            )
            injected[key] = fault, signal
    return injected


def test_detects_faults_injected_into_sample_pings_with_few_false_positives(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    rules = collect_rules_for_columns(default_rules(spark), sensors.MONITORED_SIGNALS)
    pings_pdf = pq.read_table(data_dir / "pings.parquet").to_pandas()
    injected = inject_faults(pings_pdf)
    faulty_df = spark.createDataFrame(
        pa.Table.from_pandas(pings_pdf, pq.read_schema(data_dir / "pings.parquet"))
    )
    assessed_df = sensors.assess_sensors(
        materialize(faulty_df), read_vehicles(spark, str(data_dir)), rules
    )

    flagged = set(
        values(
            assessed_df.where("verdict IN ('stuck', 'drifting')"),
            "veh_id",
            "trip",
            "verdict",
            "signal",
        )
    )
    for fault_type, min_recall in MIN_RECALL.items():
        assert (
            np.mean(
                [
                    (*key, *fault) in flagged
                    for key, fault in injected.items()
                    if fault == fault_type
                ]
            )
            >= min_recall
        ), fault_type
    n_unmodified = pings_pdf.groupby(["veh_id", "trip"]).ngroups - len(injected)
    false_positives = [row for row in flagged if row[:2] not in injected]
    assert len({row[:2] for row in false_positives}) < 0.02 * n_unmodified
    assert (
        max(Counter(signal for *_, signal in false_positives).values(), default=0)
        < 0.01 * n_unmodified
    )


@parametrize_queries(
    models.drive_profiles,
    models.drivetrain_guess,
    models.route_families,
    models.in_range_anomalies,
)
def test_output_keys_are_unique_on_edge_case_data(spark, odd_dir, query):
    rows = query(spark, str(odd_dir)).collect()
    assert len({row[:4] for row in rows}) == len(rows)


@parametrize_queries(
    models.suggested_range_rules,
    models.range_by_temperature,
    models.energy_forecast,
    models.drive_profiles,
    models.drivetrain_guess,
    models.route_families,
    models.in_range_anomalies,
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []
