import pytest

from tests.support import WEEK_1, WEEK_2, pings, create_df, values, vehicles
from voltrail.operators import battery, energy, fleet, reports
from voltrail.operators.serving import denormalise_sessions
from voltrail.operators.sessions import silver_pings, summarise_sessions

DRIVES_SCHEMA = (
    "veh_id bigint, engine_type string, avg_oat_c double, distance_km double, soc_drop_pct double, "
    "net_consumed_wh double, soc_pct_per_km double, wh_per_km double, n_files bigint, start_day double"
)


def make_drive_pings(*currents, **overrides):
    """Build pings 10 s and about 1.1 km apart. At the default 360 V, 1 A equals 1 Wh per interval."""
    common = {"lon": 0.0, "hv_voltage_v": 360.0, **overrides}
    return [
        {
            "ts_ms": 10_000 * i,
            "lat": i / 100,
            "hv_current_a": current,
            "hv_soc_pct": 90.0 - i,
            **common,
        }
        for i, current in enumerate(currents)
    ]


def build_plugin_sessions(spark, rows, vehicle_rows=((1, "EV"),)):
    return energy.aggregate_plugin_sessions(
        silver_pings(pings(spark, *rows)),
        fleet.plugin_vehicles(vehicles(spark, *vehicle_rows)),
    )


def make_drives_df(spark, *rows):
    defaults = {
        "veh_id": 1,
        "engine_type": "EV",
        "distance_km": 10.0,
        "soc_drop_pct": 5.0,
        "n_files": 1,
    }
    return create_df(spark, DRIVES_SCHEMA, (defaults | row for row in rows))


def test_energy_integrates_power_until_next_ping_and_excludes_last_ping(spark):
    energy_df = energy.compute_session_energy(
        build_plugin_sessions(spark, make_drive_pings(-300.0, None, 0.0, 40.0, -999.0))
    )
    metric_cols = (
        "distance_km",
        "discharge_wh",
        "regen_wh",
        "net_consumed_wh",
        "wh_per_km",
        "soc_pct_per_km",
    )
    assert values(energy_df, *metric_cols) == [(4.448, 300.0, 40.0, 260.0, 58.5, 0.899)]


def test_energy_requires_power_readings_and_exact_plugin_type_and_deduplicates_vehicles(
    spark,
):
    rows = [
        row
        for veh_id in (1, 2, 3, 4, None)
        for row in make_drive_pings(-1.0, -1.0, veh_id=veh_id)
    ] + make_drive_pings(None, trip=2)
    vehicle_rows = [
        (1, "PHEV"),
        (1, "EV"),
        (1, "ICE"),
        (2, "ev"),
        (3, "PHEV"),
        (None, "EV"),
    ]
    energy_df = energy.compute_session_energy(
        build_plugin_sessions(spark, rows, vehicle_rows)
    )
    assert values(energy_df, "session_key", "engine_type", "discharge_wh") == [
        ("1-1-0", "EV", 1),
        ("3-1-0", "PHEV", 1),
    ]


def test_session_spanning_two_files_repeats_energy_and_fans_out_in_export(spark):
    rows = make_drive_pings(-10.0, -20.0, 0.0)
    rows[-1]["source_file"] = WEEK_2
    energy_df = energy.compute_session_energy(build_plugin_sessions(spark, rows))
    assert values(energy_df, "source_file", "discharge_wh") == [
        (WEEK_1, 30.0),
        (WEEK_2, 30.0),
    ]

    sessions_df = summarise_sessions(
        silver_pings(pings(spark, *rows, {"veh_id": None}))
    )
    denormalised_df = denormalise_sessions(
        sessions_df, vehicles(spark, (1, "EV"), (1, "ev"), (None, "ICE")), energy_df
    )
    assert values(denormalised_df.groupBy("engine_type").count()) == [
        ("EV", 4),
        ("ev", 4),
        (None, 1),
    ]


def test_efficiency_filters_on_distance_and_soc_drop_and_supports_unknown_band(spark):
    drives_df = make_drives_df(
        spark,
        {"avg_oat_c": 0.0},
        {"avg_oat_c": 5.0, "distance_km": 0.5},
        {"soc_drop_pct": 0.0},
        {},
    )
    assert values(energy.efficiency_by_temp(drives_df), "temp_band", "n_sessions") == [
        ("2. 0-10C", 1),
        ("5. 30C+", 1),
    ]
    assert values(energy.efficiency_by_temp(drives_df, "unknown"), "temp_band") == [
        "2. 0-10C",
        "unknown",
    ]


def test_hvac_by_temp_weights_sessions_equally(spark):
    rows = make_drive_pings(
        None, None, None, oat_c=-1.0, heater_w=3000.0
    ) + make_drive_pings(None, trip=2, oat_c=-9.0, heater_w=1000.0)
    assert values(energy.hvac_by_temp(build_plugin_sessions(spark, rows))) == [
        ("1. < 0C", 2, 2.0, None)
    ]


def test_cold_weather_penalty(spark):
    rates = [(-0.1, 200.0), (0.0, 999.0), (20.0, 125.0), (30.0, 999.0), (None, 999.0)]
    penalty_df = battery.compute_cold_weather_penalty(
        make_drives_df(
            spark, *({"avg_oat_c": temp, "wh_per_km": wh} for temp, wh in rates)
        )
    )
    expected = (1, 1, 200.0, 125.0, pytest.approx(60), 37.5)
    assert values(penalty_df) == [
        ("ALL", *expected),
        ("EV", *expected),
        ("PHEV", 0, 0, None, None, None, None),
    ]


def test_drivetrain_efficiency_includes_drivetrains_and_bands_without_drives(spark):
    report_df = reports.drivetrain_efficiency(
        make_drives_df(spark, {"avg_oat_c": 10.0, "wh_per_km": 150.0})
    )
    assert report_df.count() == 10
    assert values(report_df.dropna()) == [("EV", "10-20", 3, 150.0)]


def test_power_sign_check_requires_nonzero_variance(spark):
    rows = [{"net_consumed_wh": 100.0 * i, "soc_drop_pct": 1.0 * i} for i in (1, 2, 3)]
    rows += [
        {"engine_type": "PHEV", "net_consumed_wh": 0.1, "soc_drop_pct": 1.0 * i}
        for i in (1, 2, 3)
    ]
    result_df = battery.check_power_sign(make_drives_df(spark, *rows)).filter(
        "scope != 'ALL'"
    )
    assert values(result_df) == [
        ("EV", 3, pytest.approx(-1), True),
        ("PHEV", 3, None, None),
    ]


def test_battery_degradation_is_flagged_after_minimum_observation_period(spark):
    rows = [
        {
            "veh_id": veh_id,
            "start_day": 1.0 * interval_days * i,
            "net_consumed_wh": 1000.0 - loss_wh * i,
        }
        for veh_id, interval_days, loss_wh in ((1, 30, 30), (2, 30, 0), (3, 29, 30))
        for i in range(4)
    ]
    trends_df = battery.estimate_battery_degradation(make_drives_df(spark, *rows))
    flags = values(trends_df, "veh_id", "slope_wh_per_day", "is_degrading")
    assert flags == [(1, pytest.approx(-20), True), (2, 0, False)]


def test_inefficient_vehicle_ranking_controls_for_temperature(spark):
    usage = [(1, -5.0, 3000.0), (2, 25.0, 1500.0), (3, 25.0, 500.0)]
    drives_df = make_drives_df(
        spark,
        *(
            {"veh_id": veh_id, "avg_oat_c": temp, "net_consumed_wh": wh}
            for veh_id, temp, wh in usage
        ),
    )
    ranking_df = battery.rank_inefficient_vehicles(drives_df)
    assert values(ranking_df, "position", "veh_id", "excess_pct") == [
        (1, 2, 50.0),
        (2, 1, 0.0),
        (3, 3, -50.0),
    ]
