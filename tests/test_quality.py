import math

from tests.support import (
    WEEK_1,
    WEEK_2,
    collect_in_load_order,
    pings,
    create_df,
    values,
)
from voltrail.operators import dropouts, quality
from voltrail.operators.cleaning import nullify_out_of_range, deduplicate_by_key
from voltrail.schema import PING_KEY
from voltrail.sources.rules import RangeRule

SPEED_RULE = RangeRule("speed_kmh", 0, 200)
SCORECARD_SCHEMA = (
    "source_file string, check_category string, check_name string, flagged_pct double"
)


def make_speed_pings(spark, *readings):
    return pings(
        spark,
        *({"ts_ms": 1000 * n, "speed_kmh": speed} for n, speed in enumerate(readings)),
    )


def test_range_check_accepts_bounds_flags_nan_and_skips_nulls(spark):
    df = make_speed_pings(spark, 0.0, 200.0, 200.1, math.nan, None, -0.1, 5.0)
    checks = quality.run_column_checks(
        df, ["speed_kmh"], [SPEED_RULE, RangeRule("rpm", 0, 1)]
    ).drop("source_file")
    assert values(checks) == [
        ("null_rate", "speed_kmh", 7, 1, 14.29),
        ("range_violation", "rpm", 0, 0, None),
        ("range_violation", "speed_kmh", 6, 3, 50.0),
    ]


def test_new_column_is_profiled_automatically(spark):
    df = pings(spark, {}).selectExpr("*", "double(NULL) AS `tyre.bar`")
    checks = quality.run_column_checks(df, quality.get_columns_to_profile(df))
    assert values(checks.filter("check_name = 'tyre.bar'"), "flagged_pct") == [100.0]


def test_duplicates_are_detected_per_file_and_out_of_order_pings_across_files(spark):
    first_week = [{"ts_ms": ts_ms} for ts_ms in (5, 5, None, 1, None, 9)]
    second_week = [
        {"ts_ms": 5, "source_file": WEEK_2},
        {"ts_ms": 0, "trip": None, "source_file": WEEK_2},
    ]
    checks = quality.structural_checks(pings(spark, *first_week, *second_week))
    assert values(checks) == [(WEEK_1, 6, 2, 0), (WEEK_2, 2, 0, 1)]


def test_overall_score_weights_checks_equally_and_excludes_null_rates(spark):
    rows = [("a", "range_violation", "rpm", 3.0), ("b", "range_violation", "rpm", None)]
    rows += [
        ("a", "duplicate_key", "key", 0.0),
        ("a", "null_rate", "rpm", 90.0),
        ("a", "out_of_order", "late", 0.0001),
    ]
    scorecard = create_df(spark, SCORECARD_SCHEMA, rows)
    assert values(quality.overall_score(scorecard)) == [(99.0,)]
    assert values(quality.worst_checks(scorecard)) == [
        (1, "range_violation", "rpm", 3.0),
        (2, "out_of_order", "late", 0.0),
    ]


def test_drift_alert_requires_four_prior_values_and_skips_nulls(spark):
    metrics = enumerate([9.0, 30.0, 1.0, None, 2.0, 1.0, 1.0, 4.0, 8.1])
    scorecard = create_df(
        spark,
        SCORECARD_SCHEMA,
        ((f"week {n}", "null_rate", "rpm", value) for n, value in metrics),
    )
    drift = quality.detect_scorecard_drift(
        scorecard.withColumnRenamed("flagged_pct", "metric_value")
    )
    assert [
        row[1:] for row in values(drift, "source_file", "recent_max", "is_alert")
    ] == [
        *(
            (recent_max, False)
            for recent_max in (None, 9.0, 30.0, 30.0, 30.0, 30.0, 2.0)
        ),
        (4.0, True),
    ]


def test_spike_summary_reports_worst_vehicle_with_non_null_id(spark):
    readings = [(None, 999.0)] * 3 + [
        (8, -1.0),
        (8, 201.0),
        (7, 300.0),
        (7, 301.0),
        (6, 250.0),
        (5, 50.0),
    ]
    df = pings(
        spark, *({"veh_id": veh_id, "speed_kmh": speed} for veh_id, speed in readings)
    )
    assert values(quality.summarise_sensor_spikes(df, [SPEED_RULE])) == [
        ("speed_kmh", 9, 1, 7, -1.0, 999.0, 3, 7)
    ]


def test_nullify_out_of_range_is_idempotent_on_readings(spark):
    once = nullify_out_of_range(
        make_speed_pings(spark, 200.0, 201.0, math.nan, None), [SPEED_RULE]
    )
    twice = nullify_out_of_range(once, [SPEED_RULE])
    assert (
        collect_in_load_order(once, "speed_kmh")
        == collect_in_load_order(twice, "speed_kmh")
        == [200.0, None, None, None]
    )
    assert (
        collect_in_load_order(once, "n_nulled"),
        collect_in_load_order(twice, "n_nulled"),
    ) == ([0, 1, 1, 0], [0, 0, 0, 0])


def test_deduplication_keeps_first_row_even_if_duplicate_is_more_complete(spark):
    deduped = deduplicate_by_key(
        pings(spark, {}, {"rpm": 1.0}, {"ts_ms": 0, "rpm": 2.0}), PING_KEY, "load_seq"
    )
    assert values(deduped, "load_seq", "rpm", "n_copies") == [(0, None, 2), (2, 2.0, 1)]
    assert values(
        deduplicate_by_key(deduped, PING_KEY, "load_seq"), "load_seq", "n_copies"
    ) == [(0, 1), (2, 1)]


def test_dropout_run_ends_at_file_boundary_but_not_at_interleaved_trip(spark):
    df = pings(
        spark,
        {},
        {"trip": 2, "rpm": 1.0},
        {},
        {"rpm": -5.0},
        {},
        {"source_file": WEEK_2},
    )
    assert values(dropouts.dropout_runs(df, ["rpm", "trip"])) == [
        (WEEK_1, "rpm", 2, 1.5),
        (WEEK_2, "rpm", 1, 1.0),
    ]


def test_dropout_episodes_distinguish_absent_from_intermittent_sensors(spark):
    episodes = dropouts.find_dropout_episodes(
        make_speed_pings(spark, None, None, 1.0, None),
        ["speed_kmh", "rpm"],
        min_pings=2,
    )
    assert values(
        episodes, "signal", "n_pings", "from_ts_ms", "to_ts_ms", "never_reported"
    ) == [
        ("rpm", 4, 0, 3000, True),
        ("speed_kmh", 2, 0, 1000, False),
    ]


def test_forward_fill_applies_only_to_short_dropouts_after_a_reading(spark):
    df = make_speed_pings(
        spark, None, 1.0, None, 999.0, 2.0, None, None, None, 3.0, None
    )
    filled = dropouts.fill_short_dropouts(df, max_pings=2)
    assert collect_in_load_order(filled, "speed_kmh") == [
        None,
        1.0,
        1.0,
        1.0,
        2.0,
        None,
        None,
        None,
        3.0,
        3.0,
    ]
    assert collect_in_load_order(filled, "n_filled") == [0, 0, 1, 1, 0, 0, 0, 0, 0, 1]


def test_forward_fill_stops_at_session_boundary(spark):
    df = pings(
        spark,
        {"ts_ms": 0, "rpm": 7.0},
        *({"ts_ms": ts_ms} for ts_ms in (1, 2, 40_000, 40_001)),
    )
    assert collect_in_load_order(
        dropouts.fill_short_dropouts(df, max_pings=2), "rpm"
    ) == [7.0, 7.0, 7.0, None, None]
