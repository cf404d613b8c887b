import pytest

from tests.support import at, message, most_rows_of_any_step, create_df, values
from voltrail.operators import bookings, scooters
from voltrail.schema import BOOKING_SCHEMA, MESSAGE_SCHEMA

RIDES_SCHEMA = (
    "scooter_id bigint, ride_start timestamp_ntz, ride_end timestamp_ntz, n_pings bigint, distance_km double, "
    "soc_drop_pct double, net_consumed_wh double"
)


def messages(spark, *rows):
    return create_df(spark, MESSAGE_SCHEMA, rows)


def rides(spark, *intervals):
    """Build a DataFrame with one 3 km, 45 Wh ride on scooter 1 per (start, end) interval."""
    return create_df(
        spark,
        RIDES_SCHEMA,
        ((1, at(start), at(end), 9, 3.0, 5.0, 45.0) for start, end in intervals),
    )


def make_bookings_df(spark, *rows):
    """Build a DataFrame of bookings for scooter 1 from (ride_id, rider_id, start, end) tuples."""
    return create_df(
        spark,
        BOOKING_SCHEMA,
        ((n, 1, rider, at(a), None if b is None else at(b)) for n, rider, a, b in rows),
    )


def test_ride_ends_only_when_gap_exceeds_thirty_seconds(spark):
    rows = [
        message(1, 0, speed_kmh=9.0),
        message(2, 30),
        message(3, 0, speed_kmh=0.0),
        message(4, 60.000001),
    ]
    rides_df = scooters.summarise_rides(
        scooters.build_ride_pings(messages(spark, *rows, message(5, None)))
    )
    actual = values(rides_df, "ride_end", "n_pings", "moving_s", "idle_s")
    assert actual == [(at(30), 2, 30, 0), (at(60.000001), 1, 0, 0)]


def test_ride_energy_excludes_invalid_voltage_and_rides_without_readings(spark):
    readings = [
        (0, 36.0, -10.0),
        (10, 501.0, -10.0),
        (20, 36.0, 5.0),
        (30, 36.0, -99.0),
        (900, None, -1.0),
    ]
    rows = (
        message(n, t, hv_voltage_v=volts, hv_current_a=amps)
        for n, (t, volts, amps) in enumerate(readings)
    )
    energy = scooters.compute_ride_energy(
        scooters.build_ride_pings(messages(spark, *rows))
    )
    assert values(energy, "discharge_wh", "regen_wh", "wh_per_km") == [
        (pytest.approx(1), pytest.approx(0.5), None)
    ]


def test_out_of_order_message_is_attributed_to_its_own_firmware(spark):
    health = scooters.scooter_health(
        messages(spark, message(1, 9, firmware="old"), message(2, 5)), []
    )
    assert values(
        health.filter("check_category = 'out_of_order'"), "firmware", "n_flagged"
    ) == [("old", 0), (None, 1)]


def test_booking_validation_assigns_each_verdict(spark):
    intervals = [
        (10, 20),
        (10, 20),
        (30, 99),
        (100, 200),
        (300, 305),
        (305, 310),
        (0, None),
        (9, 1),
    ]
    rows = [(max(n, 1), None, *interval) for n, interval in enumerate(intervals)]
    rides_df = rides(spark, (0, 10), (100, 110), (200, 210), (300, 310))
    validated = bookings.validate_bookings(
        bookings.match_rides(rides_df, make_bookings_df(spark, *rows)),
        make_bookings_df(spark, *rows),
    )
    assert values(validated, "ride_id", "matched_km", "verdict") == [
        (1, 3.0, "matches_ride"),
        (2, 0.0, "no_telemetry"),
        (3, 6.0, "split_by_gap"),
        (4, 3.0, "shared_ride"),
        (5, 3.0, "shared_ride"),
        (6, 0.0, "unusable"),
        (7, 0.0, "unusable"),
    ]


def test_open_ended_booking_matches_no_rides(spark):
    unbooked = bookings.find_unbooked_rides(
        rides(spark, (0, 10), (100, 110)),
        make_bookings_df(spark, (1, 1, 10, 10), (2, 1, 90, None)),
    )
    assert values(unbooked, "ride_start") == [at(100)]


def test_ride_is_assigned_to_booking_with_longest_overlap_even_if_rider_is_null(spark):
    bookings_df = make_bookings_df(
        spark,
        (1, 7, 0, 4),
        (3, 9, 5, 99),
        (2, 8, 5, 10),
        (4, None, 100, 109),
        (5, 7, 108, 110),
    )
    rides_df = rides(spark, (0, 10), (100, 110))
    owners = bookings.assign_ride_owners(
        bookings.match_rides(rides_df, bookings_df), bookings_df
    )
    assert values(bookings.inefficient_riders(rides_df, owners)) == [
        (1, 8, 1, 3.0, 15.0)
    ]


def test_booking_matching_avoids_quadratic_row_growth_for_hot_key(spark):
    def measure_peak_rows(n):
        bookings_df = make_bookings_df(
            spark, *((key, key, key, key + 43_200) for key in range(n))
        )
        matches = bookings.match_rides(
            rides(spark, *((9_000 + 9 * k, 9_005 + 9 * k) for k in range(n // 4))),
            bookings_df,
        )
        validated = bookings.validate_bookings(matches, bookings_df)
        assert values(validated.select("n_matches").distinct()) == [(n // 4,)]
        return max(
            map(
                most_rows_of_any_step,
                (validated, bookings.assign_ride_owners(matches, bookings_df)),
            )
        )

    small_peak = measure_peak_rows(1_000)
    large_peak = measure_peak_rows(8_000)
    assert large_peak < 12 * small_peak and large_peak < 25 * 8_000


def test_booking_aggregation_deduplicates_pings_and_includes_both_bounds(spark):
    rows = [message(2, 0, speed_kmh=99.0), message(1, 0, speed_kmh=5.0)]
    rows += [message(3, 10, speed_kmh=201.0), message(4, 11)]
    result = bookings.aggregate_booking_pings(
        messages(spark, *rows),
        make_bookings_df(spark, (1, 7, 0, 10), (1, 7, 0, 10), (2, 7, 3, 3)),
    )
    assert values(result) == [
        (1, 1, 7, 2, at(0), at(10), 5.0),
        (2, 1, 7, 0, None, None, None),
    ]
