from tests.support import WEEK_1, pings, values
from voltrail.operators import audits
from voltrail.operators.sessions import silver_pings


def test_counts_conflicts_and_readings_lost_to_deduplication(spark):
    readings = [
        (0, 1.0),
        (0, 2.0),
        (1, None),
        (1, 3.0),
        (2, 4.0),
        (2, None),
        (2, 4.0),
        (3, 5.0),
    ]
    pings_df = pings(spark, *({"ts_ms": ts_ms, "rpm": rpm} for ts_ms, rpm in readings))
    assert values(audits.count_duplicate_conflicts(pings_df, ["rpm"])) == [
        ("rpm", 3, 1, 1)
    ]


def test_delivery_audit_counts_late_pings_by_category(spark):
    loaded_df = pings(
        spark, {"ts_ms": 0}, {"ts_ms": 0, "rpm": 9.0}, {"ts_ms": None, "rpm": 1.0}
    )
    late_df = pings(
        spark,
        {"ts_ms": 0, "rpm": 5.0},
        {"ts_ms": 0},
        {"ts_ms": None},
        {"ts_ms": 7},
        {"trip": None},
    )
    assert values(audits.audit_delivery(loaded_df, late_df)) == [
        (WEEK_1, 4, 1, 1, 1, 1)
    ]


def test_distance_cross_check_assigns_each_verdict(spark):
    rows = [
        {
            "trip": trip,
            "ts_ms": 10_000 * n,
            "lat": n / 1000,
            "lon": 0.0,
            "speed_kmh": speed,
        }
        for trip, speed in enumerate((40.0, 20.0, 80.0, None))
        for n in range(10)
    ]
    result_df = audits.cross_check_distances(silver_pings(pings(spark, *rows)))
    expected_verdicts = ["agrees", "gps_longer", "speedometer_longer", "too_sparse"]
    assert values(result_df, "trip", "verdict") == list(enumerate(expected_verdicts))
