"""Interval overlaps computed with a sweep line instead of a pairwise range join.

The intervals on one side are disjoint, so they can be indexed in time order, and each interval on the other side
overlaps a contiguous range of those indices. An interval's overlap count is the number of opposite intervals that
start by its end, minus those that end before its start. Running counts of starts and ends therefore give the
result for all intervals at once, however heavily the other side overlaps itself.
"""

from pyspark.sql import DataFrame

from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.functions.times import elapsed_us, epoch_us
from voltrail.scaling.joins import Lookup
from voltrail.scaling.ranges import Intervals, join_covering_minima
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows, running_sum
from voltrail.sources.scratch import materialize

# Decimals keep differences of running sums exact; doubles would lose small amounts to rounding.
_EXACT_DECIMAL_TYPE = "decimal(24,15)"


class IntervalOverlaps:
    """Overlaps between `spans` and `others` with the same `key`, endpoints inclusive.

    `spans` must be disjoint within a key and may have an `amount`. `others` must have a unique `other_id`.
    """

    def __init__(
        self,
        spans: Intervals,
        others: Intervals,
        key: str,
        other_id: str,
        amount: str = "0",
    ):
        self._key = key
        self._start = spans.start
        self._other_id = other_id
        endpoint_dfs = (
            self._edges(
                spans,
                "true",
                epoch_us(spans.start),
                f"coalesce(try_cast({amount} AS {_EXACT_DECIMAL_TYPE}), 0)",
            ),
            self._edges(others, "false", other_id, "0"),
        )
        timeline = Series((key,), ("_time", "_is_end", "_is_span", "_id"))
        counts = materialize(timeline.apply(union_by_name(*endpoint_dfs), self._count))
        self._spans = counts.filter("_is_span")
        self._others = counts.filter("NOT _is_span")

    def per_span(self) -> DataFrame:
        """Return the key, start and `n_overlaps` of each span."""
        return self._spans.selectExpr(
            self._key, f"_from AS {self._start}", "_end - _first AS n_overlaps"
        )

    def per_other(self) -> DataFrame:
        """Return each id in `others` with its `n_overlaps` and the total `amount` of the spans it overlaps.

        `is_one_to_one` is true if it overlaps exactly one span and that span overlaps nothing else.
        """
        single_match_spans = self._spans.filter("_end - _first = 1").selectExpr(
            self._key, "_number AS _first"
        )
        candidates = (
            self._others.filter("_end - _first = 1")
            .groupBy(self._key, "_first")
            .agg(*to_aliased_columns({"_id": "min(_id)"}))
        )
        one_to_one = candidates.join(
            single_match_spans, [self._key, "_first"]
        ).selectExpr("_id", "true AS _is_couple")
        metrics = {
            "n_overlaps": "_end - _first",
            "amount": "double(_amount)",
            "is_one_to_one": "_is_couple <=> true",
        }
        return self._others.join(one_to_one, "_id", "left").select(
            *to_aliased_columns({self._other_id: "_id", **metrics})
        )

    def longest(self) -> DataFrame:
        """Return each overlapped span's key and start, with the id in `others` that overlaps it longest.

        Ties go to the lowest id. An interval is joined directly to only its first and last span, since it fully
        contains those in between.
        """
        key = self._key
        spans = self._spans.select(self._key, "_number", "_from", "_to")
        boundary_matches = self._others.filter("_end > _first").selectExpr(
            key,
            "_id",
            "_from AS _since",
            "_to AS _until",
            "explode(array(_first, _end - 1)) AS _number",
        )
        with_interior = self._others.filter("_end - _first > 2")
        interior_ranges = with_interior.selectExpr(
            key, "_id", "_first + 1 AS _first", "_end - 1 AS _end"
        )
        candidates = union_by_name(
            Lookup(spans, [key, "_number"]).join(boundary_matches, is_stored=True),
            join_covering_minima(spans, "_number", interior_ranges, "_id", key),
        )
        overlap_us = elapsed_us("greatest(_from, _since)", "least(_to, _until)")
        best_match = {self._other_id: f"min(struct(-{overlap_us}, _id))._id"}
        return candidates.groupBy(key, *to_aliased_columns({self._start: "_from"})).agg(
            *to_aliased_columns(best_match)
        )

    def _edges(
        self, intervals: Intervals, is_span: str, id_expr: str, amount: str
    ) -> DataFrame:
        # Starts sort before ends at the same timestamp, so intervals that only touch count as overlapping.
        endpoints = f"stack(2, {intervals.start}, false, {intervals.end}, true) AS (_time, _is_end)"
        columns = {
            "_is_span": is_span,
            "_id": f"bigint({id_expr})",
            "_amount": f"CAST({amount} AS {_EXACT_DECIMAL_TYPE})",
        }
        return intervals.rows.selectExpr(
            self._key,
            *(f"{expr} AS {name}" for name, expr in columns.items()),
            endpoints,
        )

    def _count(self, endpoints: DataFrame, windows: Windows) -> DataFrame:
        """Per interval, count opposite-side intervals that end before it (`_first`) and start by its end (`_end`)."""
        sums = {}
        for suffix, condition in (("started", "NOT _is_end"), ("ended", "_is_end")):
            sums[f"_spans_{suffix}"] = running_sum(f"int({condition} AND _is_span)")
            sums[f"_others_{suffix}"] = running_sum(
                f"int({condition} AND NOT _is_span)"
            )
            sums[f"_amount_{suffix}"] = running_sum(f"IF({condition}, _amount, 0)")
        at_start = "FILTER (WHERE NOT _is_end)"
        at_end = "FILTER (WHERE _is_end)"
        aggregations = {
            "_from": "min(_time)",
            "_to": "max(_time)",
            "_number": f"max(_spans_ended) {at_start}",
            "_first": f"max(IF(_is_span, _others_ended, _spans_ended)) {at_start}",
            "_end": f"max(IF(_is_span, _others_started, _spans_started)) {at_end}",
            "_amount": f"max(_amount_started) {at_end} - max(_amount_ended) {at_start}",
        }
        return (
            windows.add(endpoints, sums)
            .groupBy(self._key, "_is_span", "_id")
            .agg(*to_aliased_columns(aggregations))
        )
