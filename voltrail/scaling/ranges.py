"""Aggregation of events over many time intervals, without a range join.

When intervals overlap heavily, as the bookings of a hot key do, a range join grows quadratically. Instead, the
interval endpoints split each key's timeline into disjoint segments, and each event is assigned to exactly one.
An interval covers a range of segments, which a segment tree aggregates from a few nodes per level.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltrail.functions.rows import to_aliased_columns
from voltrail.scaling.joins import Lookup
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows, running_sum
from voltrail.sources.scratch import materialize


@dataclass(frozen=True)
class Intervals:
    """Closed time intervals, bounded by the timestamp columns `start` and `end`."""

    rows: DataFrame
    start: str
    end: str


@dataclass(frozen=True)
class Events:
    """Events with timestamp column `time`. Among duplicates by key and time, only the lowest `arrival` is used."""

    rows: DataFrame
    time: str
    arrival: str


def aggregate_within_intervals(
    intervals: Intervals,
    interval_id: str,
    events: Events,
    key: str,
    metrics: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute `metrics` per unique `interval_id` over the same-`key` events in the interval; null if there are none.

    Each metric is a pair of an aggregate function (`sum`, `min` or `max`) and an SQL expression over the events.
    """
    agg_cols = to_aliased_columns(
        {name: f"{function}({name})" for name, (function, _) in metrics.items()}
    )
    timeline = _build_timeline(
        intervals,
        interval_id,
        events,
        key,
        {name: expr for name, (_, expr) in metrics.items()},
    )
    boundary_id = to_aliased_columns({interval_id: "max(IF(_edge = 0, NULL, _id))"})
    segments = materialize(
        timeline.filter("_stretch > 0")
        .groupBy(key, "_stretch")
        .agg(*boundary_id, *agg_cols)
    )
    ranges = segments.groupBy(key, interval_id).agg(
        *to_aliased_columns({"_first": "min(_stretch)", "_end": "max(_stretch)"})
    )

    n_intervals, max_length = ranges.selectExpr(
        "count(*)", "coalesce(max(_end - _first), 1)"
    ).first()
    levels = f"explode(sequence(0, {max_length.bit_length() - 1})) AS _level"
    nodes = segments.selectExpr("*", levels).groupBy(
        key, "_level", *to_aliased_columns({"_node": "shiftright(_stretch, _level)"})
    )
    tree = Lookup(
        nodes.agg(*agg_cols),
        [key, "_level", "_node"],
        2 * n_intervals * max_length.bit_length(),
    )
    return (
        tree.join(_find_covering_nodes(ranges.selectExpr("*", levels)), is_stored=True)
        .groupBy(interval_id)
        .agg(*agg_cols)
    )


def join_covering_minima(
    points: DataFrame, index_col: str, ranges: DataFrame, value_col: str, key: str
) -> DataFrame:
    """Join `points` to the segment tree nodes that cover `index_col`, adding each node's minimum `value_col`.

    The materialized `ranges` cover indices `[_first, _end)` within a key and assign their value to a few nodes
    per level. The minimum over a point's output rows is therefore the minimum over all ranges that cover it.
    """
    n_ranges, max_length = ranges.selectExpr(
        "count(*)", "coalesce(max(_end - _first), 1)"
    ).first()
    levels = f"explode(sequence(0, {max_length.bit_length() - 1})) AS _level"
    nodes = _find_covering_nodes(ranges.selectExpr("*", levels)).groupBy(
        key, "_level", "_node"
    )
    node_minima = nodes.agg(*to_aliased_columns({value_col: f"min({value_col})"}))
    ancestors = points.selectExpr("*", levels).selectExpr(
        "*", f"shiftright({index_col}, _level) AS _node"
    )
    tree = Lookup(
        node_minima, [key, "_level", "_node"], 2 * n_ranges * max_length.bit_length()
    )
    return tree.join(ancestors, is_stored=True).drop("_level", "_node")


def _build_timeline(
    intervals: Intervals,
    interval_id: str,
    events: Events,
    key: str,
    values: Mapping[str, str],
) -> DataFrame:
    """Union events with interval endpoints, labelling each with the segment (`_stretch`) it falls in or starts."""

    def assign_segments(df: DataFrame, windows: Windows) -> DataFrame:
        deduplicated = df.filter("_edge != 0 OR NOT _time <=> _event_before")
        return windows.add(deduplicated, {"_stretch": running_sum("abs(_edge)")})

    # At the same timestamp, starts sort before events and ends after them, so both endpoints are inclusive.
    endpoints = f"stack(2, {intervals.start}, -1, {intervals.end}, 1) AS (_time, _edge)"
    events_df = events.rows.select(
        key,
        *to_aliased_columns(
            {"_id": events.arrival, "_time": events.time, "_edge": "0", **values}
        ),
    )
    timeline = events_df.unionByName(
        intervals.rows.selectExpr(key, f"{interval_id} AS _id", endpoints),
        allowMissingColumns=True,
    )
    series = Series((key,), ("_time", "_edge", "_id"))
    return series.apply(
        timeline,
        assign_segments,
        previous={"_event_before": "IF(_edge = 0, _time, NULL)"},
    )


def _find_covering_nodes(ranges: DataFrame) -> DataFrame:
    """Return the nodes, at most two per `_level`, that lie fully within a range while their parents don't."""
    bounds = ranges.selectExpr(
        "*",
        "-shiftright(-_first, _level) AS _low",
        "shiftright(_end, _level) - 1 AS _high",
    )
    boundary_nodes = "stack(2, IF(_low % 2 = 1, _low, NULL), IF(_high % 2 = 0, _high, NULL)) AS _node"
    return (
        bounds.filter("_low <= _high")
        .selectExpr("*", boundary_nodes)
        .filter("_node IS NOT NULL")
    )
