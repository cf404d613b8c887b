import math
from datetime import date

import pytest

from tests.support import configured
from voltrail.functions import bands, geo, limits, numbers, rows, times


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_round_half_up_uses_stored_double_and_rounds_ties_away_from_zero(spark):
    cases = [
        ("2.5d", 0),
        ("-2.5d", 0),
        ("0.125d", 2),
        ("0.285d", 2),
        ("double(NULL)", 1),
    ]
    assert evaluate(spark, *(numbers.round_half_up(*case) for case in cases)) == [
        3.0,
        -3.0,
        0.13,
        0.28,
        None,
    ]


def test_round_total_is_independent_of_summation_order(spark):
    sums = ("0.05d + 0.1d + 0.3d", "0.3d + 0.05d + 0.1d")
    assert len(set(evaluate(spark, *sums))) == 2
    assert evaluate(spark, *(numbers.round_total(total, 1) for total in sums)) == [
        0.5,
        0.5,
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, numbers.percent("1", "8"), numbers.percent("0", "0")) == [
        12.5,
        None,
    ]


def test_temp_band_includes_lower_bound_and_defaults_null_to_last_band(spark):
    temperatures = ("-0.1d", "0d", "10d", "29.9d", "30d", "double(NULL)")
    labels = evaluate(
        spark,
        *map(bands.temp_band, temperatures),
        bands.temp_band("double(NULL)", "unknown")
    )
    assert labels == [
        "1. < 0C",
        "2. 0-10C",
        "3. 10-20C",
        "4. 20-30C",
        "5. 30C+",
        "5. 30C+",
        "unknown",
    ]


def test_assign_band_requires_one_more_label_than_edges():
    with pytest.raises(ValueError, match="need 2 labels"):
        bands.assign_band("x", [1.0], ["only"])


def test_haversine(spark):
    cases = [("0d", "0d", "0d", "1d"), ("48d", "9d", "48d", "9d")]
    cases += [("8d", "0d", "-8d", "180d"), ("0d", "NULL", "0d", "1d")]
    distances = evaluate(spark, *(geo.haversine_km(*case) for case in cases))
    assert distances == [
        pytest.approx(111.195, abs=1e-3),
        0.0,
        pytest.approx(math.pi * 6371),
        None,
    ]


def test_packed_cells_preserve_order_and_round_down(spark):
    points = [("-0.001d", "-179.9d"), ("-0.001d", "0d"), ("0d", "-0.001d")]
    packed = [geo.to_packed_cell(*point) for point in points]
    assert evaluate(spark, *packed) == sorted(evaluate(spark, *packed))
    assert [evaluate(spark, *geo.unpack_cell(cell)) for cell in packed] == [
        [-1, -23028],
        [-1, 0],
        [0, -1],
    ]


def test_physical_limits_are_inclusive_and_reject_nan(spark):
    speeds_df = spark.sql(
        "SELECT explode(array(0d, 200d, 200.1d, -1d, double('nan'))) AS speed_kmh"
    )
    assert [
        row[0]
        for row in speeds_df.selectExpr(
            limits.null_if_out_of_range("speed_kmh")
        ).collect()
    ] == [0, 200, None, None, None]


def test_week_start_parses_first_six_digit_sequence(spark):
    file_names = (
        "FLT_230102_week.csv",
        "a_1234567_991231_",
        "a_230230_240101_",
        "a_２３０１０２_",
        "week.csv",
    )
    weeks = evaluate(spark, *(times.week_start(rows.text(name)) for name in file_names))
    assert weeks == [date(2023, 1, 2), date(2099, 12, 31), None, None, None]


def test_elapsed_time_ignores_dst_in_session_time_zone(spark):
    timestamps = (
        "timestamp_ntz '2023-03-26 01:00:00'",
        "timestamp_ntz '2023-03-26 04:00:00.000001'",
    )
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert evaluate(spark, times.elapsed_us(*timestamps)) == [3 * times.HOUR_US + 1]


def test_sql_identifiers_and_literals_preserve_special_characters(spark):
    raw_text = "it's a `b`.c \\n"
    assert spark.range(1).select(
        rows.to_aliased_columns({raw_text: rows.text(raw_text)})
    ).first().asDict() == {raw_text: raw_text}
