"""Compare approximate aggregates and samples with exact results."""

from collections import Counter, defaultdict
from math import floor, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import pings, values
from voltrail.operators.positions import sample_positions
from voltrail.queries import positions, quality
from voltrail.schema import GAUGES


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"sample": data_root / "sf0.1", "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def read_ping_rows(data_dir, *columns):
    return list(
        zip(
            *pq.read_table(data_dir / "pings.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def group_by_file_and_overall(rows):
    groups = defaultdict(list, {None: []})
    for source_file, *row in rows:
        groups[source_file].append(tuple(row))
        groups[None].append(tuple(row))
    return groups


def is_valid_position(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = group_by_file_and_overall(
        read_ping_rows(data_dir, "source_file", "veh_id", "trip", "ts_ms")
    )
    estimates = quality.approx_distinct_counts(spark, str(data_dir)).collect()
    assert len(estimates) == len(groups)
    for source_file, n_pings, *estimated in estimates:
        keys = groups[source_file]
        exact = [
            len({key[0] for key in keys} - {None}),
            len({key[:2] for key in keys}),
            len(set(keys)),
        ]
        assert n_pings == len(keys)
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        (source_file, signal): np.sort(non_null)
        for source_file, rows in group_by_file_and_overall(
            read_ping_rows(data_dir, "source_file", *GAUGES)
        ).items()
        for signal, readings in zip(GAUGES, zip(*rows))
        if (non_null := [reading for reading in readings if reading is not None])
    }
    estimates = quality.approx_signal_quantiles(spark, str(data_dir)).collect()
    assert len(estimates) == len(exact)
    for source_file, signal, n, *quantiles in estimates:
        readings = exact[source_file, signal]
        assert n == len(readings)
        for prob, estimate in zip((0.01, 0.5, 0.99), quantiles):
            low_rank, high_rank = (
                np.searchsorted(readings, estimate, side) for side in ("left", "right")
            )
            assert (
                low_rank < high_rank
                and low_rank <= (prob + 0.002) * n + 1
                and high_rank >= (prob - 0.002) * n - 1
            )


def test_approx_busy_cells_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    points = [
        point
        for point in read_ping_rows(data_dir, "lat", "lon")
        if is_valid_position(*point)
    ]
    exact = Counter((floor(lat * 128), floor(lon * 128)) for lat, lon in points)
    estimates = {
        (y, x): count
        for y, x, count in positions.approx_busy_cells(spark, str(data_dir)).collect()
    }
    assert {
        cell for cell, count in exact.items() if count >= 0.002 * len(points)
    } <= estimates.keys()
    for cell, estimate in estimates.items():
        assert exact[cell] >= 0.001 * len(points)
        assert abs(estimate - exact[cell]) <= 0.0005 * len(points) + 1


def test_sample_represents_files_and_vehicles_proportionally(spark, data_dir):
    rows = read_ping_rows(data_dir, "load_seq", "lon", "lat", "source_file", "veh_id")
    groups_by_ping = {
        row[:3]: ("all", *row[3:]) for row in rows if is_valid_position(row[2], row[1])
    }
    sample = values(positions.gps_sample(spark, str(data_dir)))
    assert len(set(sample)) == len(sample) <= 60_000
    assert len(rows) > 60_000 or len(sample) == len(groups_by_ping)
    sample_counts = Counter(group for row in sample for group in groups_by_ping[row])
    for group, count in Counter(
        group for groups in groups_by_ping.values() for group in groups
    ).items():
        expected = count * min(1, 60_000 / len(rows))
        assert expected < 100 or abs(sample_counts[group] - expected) <= 6 * sqrt(
            expected
        )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = pings(spark, *[{"lat": 1.0, "lon": 2.0}] * 2_000)
    sample = values(sample_positions(df, 100))
    assert len(sample) == 100
    assert (
        sample
        == values(sample_positions(df.repartition(7), 100))
        != values(sample_positions(df, 100, seed=1))
    )
