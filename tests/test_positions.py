from tests.support import pings, values
from voltrail.operators import positions
from voltrail.operators.sessions import silver_pings


def make_pings_at_latitudes(spark, *latitudes):
    return pings(
        spark,
        *(
            {"ts_ms": 10_000 * i, "lat": lat, "lon": 0.0}
            for i, lat in enumerate(latitudes)
        ),
    )


def test_single_gps_outlier_yields_two_jumps_and_missing_fixes_are_skipped(spark):
    jumps_df = positions.detect_gps_jumps(
        make_pings_at_latitudes(spark, 48.0, None, 0.0, 91.0, 48.0, 48.001)
    )
    assert values(jumps_df, "prev_ts_ms", "ts_ms") == [(0, 20_000), (20_000, 40_000)]


def test_coverage_grid_rounds_down_and_counts_only_non_null_ids(spark):
    readings = [
        {"speed_kmh": 10.0},
        {"speed_kmh": 999.0, "trip": None},
        {"veh_id": None},
    ]
    pings_df = pings(spark, *({"lat": -0.001, "lon": 0.001, **row} for row in readings))
    assert values(positions.build_coverage_grid(pings_df)) == [(-1, 0, 3, 1, 1, 10.0)]


def test_stop_clusters_connect_diagonally_across_tiles_but_not_through_sparse_cells(
    spark,
):
    diagonal = [(i, -i) for i in range(-300, 300)]
    cells = 2 * diagonal + [(300, -300)] + 2 * [(301, -301)]
    stops = (
        {"trip": i, "ts_ms": 0, "lat": y / 1024, "lon": x / 1024}
        for i, (y, x) in enumerate(cells)
    )
    clusters_df = positions.cluster_stop_locations(silver_pings(pings(spark, *stops)))
    assert values(clusters_df, "anchor_y", "anchor_x", "n_cells", "n_stops") == [
        (-300, 300, 600, 1_200),
        (301, -301, 1, 2),
    ]
