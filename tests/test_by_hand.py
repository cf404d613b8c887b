"""Test reports against hand-calculated results on small inputs, covering ties, boundary values and nulls."""

from pytest import approx, fixture

from tests.support import (
    WEEK_1,
    WEEK_2,
    at,
    message,
    pings,
    create_df,
    values,
    vehicles,
    write_tables,
)
from tests.test_energy import make_drive_pings, make_drives_df
from voltrail.operators import (
    battery,
    energy,
    fleet,
    quality,
    reports,
    scooters,
    sessions,
)
from voltrail.queries.landing import first_files_run
from voltrail.schema import MESSAGE_SCHEMA

CHECKS_SCHEMA = (
    "source_file string, check_category string, check_name string, flagged_pct double"
)
RIDE_ENERGY_SCHEMA = (
    "scooter_id bigint, ride_start timestamp_ntz, avg_oat_c double, distance_km double, soc_drop_pct double, "
    "net_consumed_wh double, wh_per_km double"
)


@fixture
def plugins(spark):
    return fleet.plugin_vehicles(vehicles(spark, (1, "EV"), (2, "EV")))


@fixture
def card(spark):
    null_rates = [
        ("a", "rpm", 10.0),
        ("b", "rpm", 20.1),
        ("a", "lat", 15.05),
        ("a", "lon", 0.0),
    ]
    violations = [
        ("a", "rpm", 1.0),
        ("b", "rpm", 2.0),
        ("c", "rpm", None),
        ("a", "oat_c", None),
    ]
    rows = [(file, "null_rate", *rest) for file, *rest in null_rates]
    return create_df(
        spark,
        CHECKS_SCHEMA,
        rows + [(file, "range_violation", *rest) for file, *rest in violations],
    )


def silver(spark, *rows):
    return sessions.silver_pings(pings(spark, *rows))


def test_flagged_pct_rounds_half_up(spark):
    cases = {
        ("null_rate", 201, 20_000): 1.01,
        ("null_rate", 57, 20_000): 0.29,
        ("null_rate", 2**62 - 1, 2**62 - 1): 100.0,
        ("null_rate", 1, 3): 33.33,
        ("range_violation", 57, 80_000): 0.0713,
        ("range_violation", 0, 0): None,
    }
    rates_df = quality.with_flagged_pct(
        create_df(
            spark, "check_category string, n_flagged bigint, n_total bigint", cases
        )
    )
    assert {row[:3]: row[3] for row in values(rates_df)} == cases


def test_top_null_columns_breaks_ties_by_name(card):
    assert values(reports.top_null_columns(card, k=2)) == [
        (1, "lat", 15.1),
        (2, "rpm", 15.1),
    ]


def test_violation_rates_skip_files_without_readings(card):
    assert values(reports.violation_rates(card)) == [("oat_c", None), ("rpm", 1.5)]


def test_null_rate_matrix_returns_null_for_missing_columns(card):
    assert values(reports.null_rate_matrix(card, ["rpm", "lat"])) == [
        ("a", 10.0, 15.05),
        ("b", 20.1, None),
    ]


def test_overall_score_per_firmware_uses_only_validity_checks(spark):
    rows = [
        ("1.0", "duplicate_key", 1.0),
        ("1.0", "out_of_order", 0.01),
        ("1.0", "null_rate", 99.0),
    ]
    checks_df = create_df(
        spark,
        "firmware string, check_category string, flagged_pct double",
        [*rows, (None, *rows[0][1:])],
    )
    assert values(quality.overall_score(checks_df, by=["firmware"])) == [
        ("1.0", 99.5),
        (None, 99.0),
    ]


def test_groups_trips_by_session_count(spark):
    trips_df = create_df(
        spark, "n_sessions bigint", ((n,) for n in [1] * 13 + [4, 5, 9])
    )
    assert values(reports.sessions_per_trip(trips_df)) == [(1, 13), (4, 1), (5, 2)]
    assert values(sessions.rebuild_report(trips_df)) == [(31, 16, 3, 18.8)]


def test_hvac_energy_share_counts_only_metered_intervals(spark, plugins):
    rows = make_drive_pings(
        -10.0, -30.0, None, -99.0, oat_c=0.0, heater_w=1_800.0
    ) + make_drive_pings(5.0, 5.0, veh_id=2, oat_c=30.0)
    assert values(energy.compute_hvac_energy_share(silver(spark, *rows), plugins)) == [
        ("EV", "2. 0-10C", approx(20 / 3_600), approx(40), approx(10), 0, approx(25)),
        ("EV", "5. 30C+", approx(10 / 3_600), approx(-5), 0, 0, None),
    ]


def test_inefficient_routes_require_5_km_and_break_ties_by_grid_cell(spark, plugins):
    currents = [-100.0] * 6
    rows = (
        make_drive_pings(*currents, lon=1.0)
        + make_drive_pings(*currents, trip=2)
        + make_drive_pings(*currents[:5], trip=3, lon=2.0)
    )
    assert values(battery.find_inefficient_routes(silver(spark, *rows), plugins)) == [
        (1, 0, 0, 6, 0, 1, 5.56, 89.928),
        (2, 0, 128, 6, 128, 1, 5.56, 89.928),
    ]


def test_standard_error_is_across_vehicles_and_merges_sessions_spanning_files(
    spark, plugins
):
    rows = make_drive_pings(-100.0, -100.0, 0.0, oat_c=5.0) + make_drive_pings(
        -300.0, -300.0, 0.0, oat_c=5.0, veh_id=2
    )
    rows[-1]["source_file"] = WEEK_2
    energy_df = energy.compute_whole_session_energy(
        silver(spark, *rows, *make_drive_pings(-50.0, 0.0, trip=2, oat_c=-1.0)), plugins
    )
    assert values(battery.compute_efficiency_confidence(energy_df)) == [
        ("1. < 0C", 1, 1, 1.112, approx(50 / 1.112), None),
        ("2. 0-10C", 2, 2, 4.448, approx(800 / 4.448), approx(200 / 2.224)),
    ]


def test_efficiency_with_hvac_keeps_unmatched_bands_from_both_sides(spark):
    efficiency_df = create_df(
        spark,
        "temp_band string, n_sessions int, avg_soc_pct_per_km int, avg_wh_per_km int",
        [("a", 1, 2, 3)],
    )
    hvac_df = create_df(
        spark, "temp_band string, n_sessions int, avg_heater_kw int", [("b", 4, 5)]
    )
    assert values(reports.efficiency_with_hvac(efficiency_df, hvac_df)) == [
        ("a", 1, 2, 3, None, None),
        ("b", *[None] * 3, 4, 5),
    ]


def test_drive_plausibility_bounds_are_inclusive(spark):
    cases = [
        (0.5, 0.0, 0.1),
        (40.0, 8_000.0, 5.0),
        (0.499, 9.0, 5.0),
        (40.001, 9.0, 5.0),
        (9.0, 8_000.1, 5.0),
    ]
    cases += [(9.0, -0.1, 5.0), (9.0, 9.0, 0.0), (9.0, 9.0, None)]
    drives_df = make_drives_df(
        spark,
        *(
            dict(zip(("distance_km", "net_consumed_wh", "soc_drop_pct"), case))
            for case in cases
        ),
    )
    points_df = reports.energy_vs_distance(
        drives_df.selectExpr("*", "'' AS session_key", "'' AS source_file")
    )
    assert values(points_df, "distance_km") == [0.5, 40.0]


def test_soc_curve_selects_first_drive_with_most_pings(spark, plugins):
    rows = [
        row
        for trip, n_pings in ((1, 3), (3, 4), (2, 4))
        for row in make_drive_pings(*[-1.0] * n_pings, trip=trip)
    ]
    rows[-2]["hv_soc_pct"] = None
    silver_df = silver(spark, *rows)
    energy_df = energy.compute_session_energy(
        energy.aggregate_plugin_sessions(silver_df, plugins)
    )
    curve = values(
        reports.soc_curve(silver_df, energy_df, 1, 1, 2),
        "session_key",
        "minutes",
        "hv_soc_pct",
    )
    assert curve == [("1-2-0", 0, 90), ("1-2-0", approx(1 / 6), 89), ("1-2-0", 0.5, 87)]
    assert reports.soc_curve(silver_df, energy_df, 1, 1, 4).isEmpty()


def test_coverage_and_reconciliation_handle_unmatched_vehicles(spark):
    pings_df = pings(
        spark, {"rpm": 1.0}, {}, {"veh_id": 3, "rpm": 1.0}, {"veh_id": None, "rpm": 1.0}
    )
    vehicles_df = vehicles(
        spark, (1, "ICE"), (1, "HEV"), (1, None), (2, "EV"), (None, "EV")
    )
    coverage_df = (
        fleet.compute_signal_coverage(pings_df, vehicles_df)
        .filter("signal = 'rpm'")
        .drop("signal")
    )
    assert values(coverage_df) == [("HEV", 2, 1, 50.0, 1), (None, 2, 2, 100.0, 1)]
    expected_statuses = [
        (1, 2, 3, 2, "matched"),
        (2, 0, 1, 1, "silent"),
        (3, 1, 0, 0, "unlisted"),
    ]
    assert values(fleet.reconcile_fleet(pings_df, vehicles_df)) == expected_statuses


def test_rollup_counts_distinct_vehicles_and_separates_subtotals_from_null_type(spark):
    schema = "source_file string, veh_id bigint, distance_km double, moving_s double, idle_s double"
    usage_df = create_df(
        spark,
        schema,
        [("a", 1, 1.0, 30.0, 10.0), ("b", 1, 2.0, 10.0, 30.0), ("a", 9, 4.0, 0.0, 0.0)],
    )
    assert values(fleet.roll_up_usage(usage_df, vehicles(spark, (1, "EV")))) == [
        ("all", None, None, 3, 2, 7, 40, 40, 50),
        ("file_type", "a", "EV", 1, 1, 1, 30, 10, 25),
        ("file_type", "a", None, 1, 1, 4, 0, 0, None),
        ("file_type", "b", "EV", 1, 1, 2, 10, 30, 75),
        ("type", None, "EV", 2, 1, 3, 40, 40, 50),
        ("type", None, None, 1, 1, 4, 0, 0, None),
    ]


def test_first_files_run_skips_tmp_files_and_includes_empty_files(spark, tmp_path):
    csv_lines = [f"1,{veh_id},1,0{',NaN' * 18}" for veh_id in ("1", "1", "NaN")]
    files = {
        f"a/{WEEK_1}.tmp": csv_lines,
        f"a/{WEEK_2}": [],
        f"b/{WEEK_1}": [*csv_lines, ""],
        f"c/{WEEK_1}": csv_lines,
    }
    log_lines = [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(["header", *lines], 1)
    ]
    report_df = first_files_run(
        spark, str(write_tables(tmp_path, log_lines=log_lines)), n_files=2
    )
    assert values(report_df) == [
        (f"a/{WEEK_2}", WEEK_2, 0, 0, 0),
        (f"b/{WEEK_1}", WEEK_1, 3, 1, 2),
    ]


def test_scooter_range_loss_is_relative_to_mild_temp_band(spark):
    rides = [
        (-1.0, 1.0, 20.0),
        (20.0, 1.0, 10.0),
        (29.9, 2.0, 20.0),
        (25.0, 0.5, 99.0),
        (None, 1.0, 99.0),
    ]
    energy_df = create_df(
        spark,
        RIDE_ENERGY_SCHEMA,
        (
            (1, at(0), temp_c, km, 4.0, 0.0, wh_per_km)
            for temp_c, km, wh_per_km in rides
        ),
    )
    assert values(scooters.compute_ride_efficiency_by_temp(energy_df)) == [
        ("1. < 0C", 1, 20, 4, 25),
        ("4. 20-30C", 2, 15, 3, 0),
    ]


def test_estimates_pack_degradation_of_one_wh_per_day(spark):
    rides = [
        (1, at(30 * 86_400 * n), 9.0, 3.0, 2.0, (500 - 30 * n) / 50, 9.0)
        for n in range(4)
    ]
    low_soc_drop_ride = (1, at(0), 9.0, 3.0, 1.9, 99.0, 9.0)
    trend = values(
        scooters.estimate_pack_degradation(
            create_df(spark, RIDE_ENERGY_SCHEMA, [*rides, low_soc_drop_ride])
        )
    )
    assert trend == [(1, 4, approx(455), approx(-1), approx(36_500 / 455), True)]


def test_inefficient_scooter_routes_include_route_with_two_short_rides(spark):
    battery_readings = {"hv_voltage_v": 36.0, "hv_current_a": -100.0}
    messages = [
        message(
            2 * ride + n,
            900 * ride + 10 * n,
            lat=n / 100,
            lon=lon,
            hv_soc_pct=50.0 - n,
            **battery_readings,
        )
        for ride, lon in enumerate((0.0, 0.0, 1.0))
        for n in range(2)
    ]
    routes_df = scooters.find_inefficient_ride_routes(
        scooters.build_ride_pings(create_df(spark, MESSAGE_SCHEMA, messages))
    )
    assert values(routes_df) == [(1, 0, 0, 1, 0, 2, 2.224, 8.993)]


def test_dropout_ends_only_on_reading_from_same_scooter(spark):
    readings = [(1, None), (2, 5.0), (1, None), (1, 5.0), (1, None)]
    messages = [
        message(n, n, scooter_id=scooter_id, speed_kmh=speed)
        for n, (scooter_id, speed) in enumerate(readings)
    ]
    dropouts_df = scooters.summarise_scooter_dropouts(
        create_df(spark, MESSAGE_SCHEMA, messages)
    ).filter("signal = 'speed_kmh'")
    assert values(dropouts_df, "firmware", "max_null_run", "avg_null_run") == [
        (None, 2, 1.5)
    ]
