import pytest

from tests.support import (
    WEEK_1,
    WEEK_2,
    assert_same_rows,
    configured,
    collect_in_load_order,
    pings,
    create_df,
    values,
)
from voltrail.operators import reports, sessions
from voltrail.sources.inputs import read_table


def make_pings_at_times(spark, *timestamps):
    return pings(spark, *({"ts_ms": ts_ms} for ts_ms in timestamps))


def test_new_session_starts_only_when_gap_exceeds_threshold(spark):
    silver = sessions.silver_pings(
        make_pings_at_times(spark, 30_000, 0, 60_001, None, 0, None)
    )
    assert collect_in_load_order(silver, "session_key") == [
        "1-1-0",
        "1-1-0",
        "1-1-1",
        "1-1-1",
    ]
    assert collect_in_load_order(silver, "dt_ms") == [None, 30_000, None, None]


def test_gap_threshold_is_configurable_and_must_be_non_negative(spark):
    assert collect_in_load_order(
        sessions.silver_pings(make_pings_at_times(spark, 0, 10, 21), gap_ms=10),
        "session_idx",
    ) == [0, 0, 1]
    with pytest.raises(ValueError, match="negative"):
        sessions.silver_pings(make_pings_at_times(spark), gap_ms=-1)


def test_corrupt_timestamps_at_int64_limits_do_not_overflow(spark):
    silver = sessions.silver_pings(
        make_pings_at_times(spark, -(2**63), 2**63 - 2, 2**63 - 1)
    )
    assert values(sessions.summarise_sessions(silver), "session_idx", "duration_s") == [
        (0, 0.0),
        (1, 0.001),
    ]


def test_null_vehicle_id_produces_null_session_key(spark):
    silver = sessions.silver_pings(
        pings(spark, {"veh_id": None, "ts_ms": 0}, {"veh_id": None, "ts_ms": 99_000})
    )
    assert values(silver, "session_idx", "session_key") == [(0, None), (1, None)]


def test_segment_distance_is_null_when_either_gps_fix_is_missing_or_invalid(spark):
    fixes = [(0.0, 0.0), (0.0, 1.0), (91.0, 2.0), (0.0, 3.0), (0.0, 3.0)]
    silver = sessions.silver_pings(
        pings(
            spark, *({"ts_ms": n, "lat": y, "lon": x} for n, (y, x) in enumerate(fixes))
        )
    )
    assert collect_in_load_order(silver, "seg_km") == [
        None,
        pytest.approx(111.195, abs=1e-3),
        None,
        None,
        0.0,
    ]


def test_session_summary_counts_low_speed_as_idle_and_skips_null_soc(spark):
    readings = [
        (0, 3.0, None),
        (1_000, None, 80.0),
        (3_000, 3.1, 79.0),
        (15_350, 50.0, None),
        (None, None, 5.0),
    ]
    df = pings(
        spark,
        *(
            {"ts_ms": t, "speed_kmh": speed, "hv_soc_pct": soc}
            for t, speed, soc in readings
        ),
    )
    summary = sessions.summarise_sessions(sessions.silver_pings(df))
    metric_columns = (
        "n_pings",
        "duration_s",
        "idle_s",
        "moving_s",
        "avg_speed_kmh",
        "soc_start",
        "soc_end",
    )
    assert values(summary, *metric_columns) == [(5, 15.35, 3.0, 12.4, 18.7, 80.0, 79.0)]


def test_session_spanning_two_files_yields_two_rows_and_split_trip(spark):
    first_ping = {"ts_ms": 0, "lat": 0.0, "lon": 0.0}
    df = pings(
        spark, first_ping, {**first_ping, "ts_ms": 9, "lon": 1.0, "source_file": WEEK_2}
    )
    summary = sessions.summarise_sessions(sessions.silver_pings(df))
    assert values(summary, "source_file", "distance_km") == [
        (WEEK_1, 0.0),
        (WEEK_2, 111.195),
    ]
    assert values(sessions.validate_trips(summary)) == [(1, 1, 2, "trip_split_by_gap")]


def test_gap_sweep_counts_sessions_per_threshold(spark):
    result = sessions.sweep_gap_thresholds(
        make_pings_at_times(spark, 0, 0, 10, 30, 100, None), [9, 10, 20, 70]
    )
    assert values(result) == [
        (9, 1, 4, 1, 4),
        (10, 1, 3, 1, 2),
        (20, 1, 2, 1, 1),
        (70, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("durations", "expected"),
    [
        (
            [0.0, 59.999, 60.0, 120.0, 7200.001, None],
            [(0, 0.0, 1.0, 2), (1, 1.0, 2.0, 2)],
        ),
        ([60.0, 60.0], [(0, 0.5, 1.0, 0), (1, 1.0, 1.5, 2)]),
    ],
)
def test_histogram_bins_are_half_open_and_last_bin_is_closed(
    spark, durations, expected
):
    df = create_df(spark, "duration_s double", ((seconds,) for seconds in durations))
    assert values(reports.duration_histogram(df, bins=2)) == expected


def test_sessions_are_independent_of_partitioning(spark, odd_dir):
    df = read_table(spark, str(odd_dir), "pings")
    expected = sessions.summarise_sessions(sessions.silver_pings(df)).collect()
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": 31, "spark.sql.adaptive.enabled": "false"},
    ):
        repartitioned = sessions.silver_pings(df.repartition(13)).repartition(17)
        assert_same_rows(sessions.summarise_sessions(repartitioned), expected)
