"""GPS position analysis: sampling, map coverage, stop clustering and implausible jump detection."""

import math

from pyspark.sql import DataFrame

from voltrail.functions.geo import (
    HAS_GPS_FIX,
    to_cell_index,
    haversine_km,
    pack_cell,
    to_packed_cell,
    packed_cell_offset,
    unpack_cell,
)
from voltrail.functions.limits import null_if_out_of_range
from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.functions.times import HOUR_MS
from voltrail.operators.sessions import DEFAULT_GAP_MS, silver_pings
from voltrail.scaling.components import connected_components
from voltrail.scaling.joins import Lookup
from voltrail.scaling.windows import Windows, lag
from voltrail.schema import SESSION_KEY_COLUMNS, TRIP_KEY
from voltrail.sources.scratch import materialize

# Matches silver pings with a non-null trip key, timestamp and coordinates.
HAS_KEY_AND_POSITION = " AND ".join(
    f"{name} IS NOT NULL" for name in (*TRIP_KEY, "ts_ms", "lat", "lon")
)

# Grid cells per degree for stop clustering; a cell spans about 100 m north to south.
_STOP_CELLS = 1024
# Tile width in cells. Adjacent cells are first merged within square tiles, which bounds the work per task.
_TILE_CELLS = 256
_SAMPLE_HASH_RANGE = 2**62


def sample_positions(
    pings: DataFrame, size: int = 60_000, seed: int = 0, n_pings: int | None = None
) -> DataFrame:
    """Sample `size` pings uniformly without replacement and keep the valid positions. Pass `n_pings` to skip a count.

    The pings with the lowest hashes of `load_seq` are selected, so the sample is deterministic across
    partitionings and retries. Hashes above a threshold are filtered out during the scan; a margin of ten
    standard deviations makes it practically certain that enough rows remain.
    """
    sampled = pings.select("load_seq", "lon", "lat")
    n_pings = pings.count() if n_pings is None else n_pings
    if n_pings > size:
        hash_expr = f"pmod(xxhash64(load_seq, {seed}), {_SAMPLE_HASH_RANGE})"
        fraction = min(1.0, (size + 10 * math.sqrt(size) + 50) / n_pings)
        candidates = sampled.selectExpr("*", f"{hash_expr} AS lot").filter(
            f"lot <= {int(fraction * _SAMPLE_HASH_RANGE)}"
        )
        sampled = candidates.orderBy("lot", "load_seq").limit(size).drop("lot")
    return sampled.filter(HAS_GPS_FIX)


def build_coverage_grid(pings: DataFrame) -> DataFrame:
    """Compute ping, vehicle and trip counts and mean speed per grid cell."""
    cell_exprs = {"cell_y": to_cell_index("lat"), "cell_x": to_cell_index("lon")}
    valid_speed = null_if_out_of_range("speed_kmh")
    trip_aggs = {
        "n_pings": "count(*)",
        "speed_sum": f"sum({valid_speed})",
        "n_speeds": f"count({valid_speed})",
    }
    per_cell_trip = (
        pings.filter(HAS_GPS_FIX)
        .groupBy(*to_aliased_columns(cell_exprs), *TRIP_KEY)
        .agg(*to_aliased_columns(trip_aggs))
    )
    cell_aggs = {
        "n_pings": "sum(n_pings)",
        "n_vehicles": "count(DISTINCT veh_id)",
        "n_trips": "count(veh_id, trip)",
        "avg_speed_kmh": "try_divide(sum(speed_sum), sum(n_speeds))",
    }
    return per_cell_trip.groupBy(*cell_exprs).agg(*to_aliased_columns(cell_aggs))


def detect_gps_jumps(
    pings: DataFrame,
    min_km: float = 1,
    min_kmh: float = 200,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Find GPS fixes more than `min_km` from the session's previous fix, with an implied speed above `min_kmh`."""

    def with_previous_fix(df: DataFrame, windows: Windows) -> DataFrame:
        lag_exprs = {
            f"prev_{name}": lag(name) for name in ("session_idx", "ts_ms", "lat", "lon")
        }
        return windows.add(df.filter(HAS_KEY_AND_POSITION), lag_exprs).filter(
            "prev_session_idx = session_idx"
        )

    segments = silver_pings(
        pings.dropna(subset=TRIP_KEY), gap_ms, with_previous_fix
    ).selectExpr(
        "load_seq",
        "session_key",
        "ts_ms",
        "prev_ts_ms",
        f"{haversine_km('prev_lat', 'prev_lon', 'lat', 'lon')} AS jump_km",
    )
    with_speed = segments.selectExpr(
        "*", f"jump_km / ((ts_ms - prev_ts_ms) / {HOUR_MS}) AS implied_kmh"
    )
    return with_speed.filter(f"jump_km > {min_km} AND implied_kmh > {min_kmh}")


def cluster_stop_locations(silver: DataFrame, min_stops: int = 2) -> DataFrame:
    """Cluster session end positions into groups of adjacent grid cells with at least `min_stops` stops per cell."""
    last_fix_aggs = {"lat": "max_by(lat, ts_ms)", "lon": "max_by(lon, ts_ms)"}
    stops = (
        silver.filter(HAS_KEY_AND_POSITION)
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(*to_aliased_columns(last_fix_aggs))
    )
    stop_aggs = {"n_stops": "count(*)", "lat_sum": "sum(lat)", "lon_sum": "sum(lon)"}
    by_cell_vehicle = stops.groupBy(
        *to_aliased_columns({"node": to_packed_cell("lat", "lon", _STOP_CELLS)}),
        "veh_id",
    )
    stop_stats = materialize(by_cell_vehicle.agg(*to_aliased_columns(stop_aggs)))
    cell_counts = stop_stats.groupBy("node").agg(
        *to_aliased_columns({"n_stops": "sum(n_stops)"})
    )
    dense_cells = cell_counts.filter(f"n_stops >= {min_stops}").select("node")

    # Generate each pair of adjacent cells once, from its lower cell.
    offsets = ", ".join(
        f"{packed_cell_offset(north, east)}L"
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    candidate_edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({offsets})) AS step"
    ).selectExpr("a", "a + step AS b")
    tile = pack_cell(*(f"floor({index} / {_TILE_CELLS})" for index in unpack_cell("a")))
    edges = candidate_edges.join(dense_cells.toDF("b"), "b", "left_semi").selectExpr(
        "a", "b", f"{tile} AS block"
    )
    component_lookup = Lookup.computed_once(connected_components(edges), ["node"])

    # A cell below `min_stops` has no edges or marker row, so its cluster has n_cells = 0 and is filtered out.
    members = union_by_name(
        stop_stats, dense_cells.selectExpr("node", "true AS is_cell")
    )
    cluster_aggs = {
        "n_cells": "count(is_cell)",
        "n_stops": "sum(n_stops)",
        "n_vehicles": "count(DISTINCT veh_id)",
        "centre_lat": "sum(lat_sum) / sum(n_stops)",
        "centre_lon": "sum(lon_sum) / sum(n_stops)",
    }
    by_cluster = component_lookup.join(members, "left", is_stored=True).groupBy(
        *to_aliased_columns({"anchor": "coalesce(component, node)"})
    )
    anchor_y, anchor_x = unpack_cell("anchor")
    clusters = by_cluster.agg(*to_aliased_columns(cluster_aggs)).filter("n_cells > 0")
    return clusters.selectExpr(
        f"{anchor_y} AS anchor_y", f"{anchor_x} AS anchor_x", *cluster_aggs
    )
