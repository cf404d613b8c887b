"""Test the skew-handling utilities against pure Python reference implementations."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_CONF,
    SKEWED_TABLE_CONF,
    assert_same_rows,
    at,
    configured,
    get_physical_plan,
    create_df,
    values,
)
from voltrail.scaling.components import connected_components
from voltrail.scaling.hot_keys import find_hot_keys
from voltrail.scaling.intervals import IntervalOverlaps
from voltrail.scaling.joins import Lookup, with_group_totals
from voltrail.scaling.prefix_sums import with_running_total
from voltrail.scaling.pruning import build_range_predicate
from voltrail.scaling.ranges import Events, Intervals, aggregate_within_intervals
from voltrail.scaling.ranking import rank_within_groups, get_top_k
from voltrail.scaling.series import Series
from voltrail.scaling.windows import lag, lead, running_sum

# Disable partition coalescing and auto-broadcast so tests can inspect the row distribution.
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

SKEWED_FACT_ROWS = [
    ((1, None, 10 + n % 50)[n % 3], n, n * 7 % 5 or None) for n in range(900)
]


@pytest.fixture
def facts(spark):
    return create_df(
        spark,
        "key bigint, n bigint, value bigint",
        Random(0).sample(SKEWED_FACT_ROWS, len(SKEWED_FACT_ROWS)),
    )


def max_partition_fraction(partition_ids):
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_highly_compressed_file_is_not_broadcast_and_has_hot_keys(spark, tmp_path):
    spark.range(0, 5_000_000, 1, 1).selectExpr("id div 2500000 AS key").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert not Lookup(df, ["key"]).is_small and values(
        find_hot_keys(df, ["key"]).keys, "key"
    ) == [0, 1]


def test_find_hot_keys_returns_keys_above_row_threshold(spark, facts):
    assert find_hot_keys(facts, ["key"]) is None
    with configured(spark, SKEWED_TABLE_CONF):
        assert values(find_hot_keys(facts, ["key"]).keys, "key") == [1, None]
        assert find_hot_keys(facts, ["n"]) is None


@pytest.mark.parametrize(
    "limits", [{}, SKEWED_TABLE_CONF, LARGE_TABLE_CONF], ids=["plain", "skewed", "huge"]
)
def test_series_windows_match_reference(spark, facts, limits):
    def transform(df, windows):
        non_null_df = windows.add(df, {"later": lead("n", 12)}).filter(
            "value IS NOT NULL"
        )
        return windows.add(
            non_null_df, {"so_far": running_sum("value"), "last_present": lag("n")}
        )

    expected = []
    for key in {row[0] for row in SKEWED_FACT_ROWS}:
        rows = [row for row in SKEWED_FACT_ROWS if row[0] == key]
        lags, leads = [None] + [row[2] for row in rows], [
            row[1] for row in rows[12:]
        ] + [None] * 12
        non_null_rows = [
            (*row, *lag_lead)
            for row, *lag_lead in zip(rows, lags, leads)
            if row[2] is not None
        ]
        sums, non_null_lags = accumulate(row[2] for row in non_null_rows), [None] + [
            row[1] for row in non_null_rows
        ]
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(non_null_rows, sums, non_null_lags)
        ]
    with configured(spark, limits):
        assert_same_rows(
            Series(("key",), ("n",)).apply(
                facts, transform, previous={"before": "value"}
            ),
            expected,
        )


def test_hot_key_window_is_distributed_across_tasks(spark, facts):
    def transform(df, windows):
        return windows.add(df, {"before": lag("n")}).withColumn(
            "task", F.spark_partition_id()
        )

    with configured(spark, SKEWED_TABLE_CONF | NO_COALESCE_OR_BROADCAST_CONF):
        windowed = Series(("key",), ("n",)).apply(facts, transform).collect()
    assert max_partition_fraction([row.task for row in windowed if row.key == 1]) < 0.4


def test_boundary_correction_applies_only_to_hot_keys_without_extra_scans(
    spark, facts, tmp_path
):
    def transform(df, windows):
        return windows.add(
            windows.add(df, {"before": lag("n")}), {"so_far": running_sum("n")}
        )

    facts.write.parquet(str(tmp_path / "facts"))
    with configured(spark, SKEWED_TABLE_CONF):
        plan = get_physical_plan(
            Series(("key",), ("n",)).apply(
                spark.read.parquet(str(tmp_path / "facts")), transform
            )
        )
    cold_plan, hot_plan = plan.split("/facts]")
    assert (
        cold_plan.count("Join") == 1 and "LeftAnti" in cold_plan and "_mend" in hot_plan
    )


@pytest.mark.parametrize(
    "keys", [[], [None], [7], [-(2**63), 0, 2**63 - 1, None], range(0, 9_000, 7)]
)
def test_range_predicate_covers_all_keys_with_bounded_size(spark, keys):
    df = create_df(spark, "key bigint", ((key,) for key in keys))
    predicate = build_range_predicate(df, "key")
    assert df.filter(predicate).count() == len(keys) and predicate.count(" OR ") <= 34
    assert create_df(spark, "key bigint", [(-5,)]).filter(predicate).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_broadcast_join(spark, facts, how):
    labels = create_df(
        spark,
        "key bigint, label string",
        [(1, "a"), (1, "b"), (None, "c"), (12, "d"), (999, "e")],
    )
    expected = Lookup(labels, ["key"]).join(facts, how).collect()
    with configured(spark, LARGE_TABLE_CONF | NO_COALESCE_OR_BROADCAST_CONF):
        joined = Lookup(labels, ["key"]).join(facts, how)
        assert "SortMergeJoin" in get_physical_plan(joined)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows((row[:-1] for row in rows), expected)
    assert (
        how == "left_anti"
        or max_partition_fraction([row.task for row in rows if row.key == 1]) < 0.4
    )


def test_group_totals_are_added_to_every_row_without_partition_skew(spark, facts):
    group_sizes = Counter(key for key, *_ in SKEWED_FACT_ROWS)
    with configured(spark, NO_COALESCE_OR_BROADCAST_CONF):
        result = with_group_totals(facts, ["key"], {"size": "count(*)"}, spread_by="n")
        rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        (row[:-1] for row in rows),
        ((*row, group_sizes[row[0]]) for row in SKEWED_FACT_ROWS),
    )
    assert max_partition_fraction([row.task for row in rows if row.key == 1]) < 0.4


def test_running_total_accumulates_across_partitions(facts):
    result = with_running_total(
        facts.selectExpr("n", "n div 70 AS part"), "part", ["n"], "n", "total"
    )
    assert values(result, "n", "total") == list(
        enumerate(accumulate(range(len(SKEWED_FACT_ROWS))))
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_ranks_within_large_groups_match_reference(spark, facts, groups):
    counts, expected = Counter(), []
    for row in sorted(
        SKEWED_FACT_ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    ):
        counts[row[: len(groups)]] += 1
        expected.append((*row, counts[row[: len(groups)]]))
    with configured(spark, SKEWED_TABLE_CONF):
        assert_same_rows(rank_within_groups(facts, groups, ["-value", "n"]), expected)


def test_top_k_avoids_full_sort(facts):
    top_k = get_top_k(facts, [F.desc("n")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_k)
    assert values(top_k, "position", "n") == [(1, 899), (2, 898)]


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF], ids=["plain", "huge"])
def test_interval_overlaps_match_brute_force_for_varying_lengths(spark, limits):
    rng = Random(0)
    spans = [
        (n % 2, 10 * n, 10 * n + rng.choice((0, 5, 19)), n / 8) for n in range(150)
    ]
    starts = (rng.randrange(-50, 1_600) for _ in range(70))
    others = [
        (n % 3, n - 9, start, start + rng.choice((0, 0, 7, 7, 40, 300)))
        for n, start in enumerate(starts)
    ]
    pairs = [
        (key, start, amount, other_id, min(end, other_end) - max(start, other_start))
        for key, start, end, amount in spans
        for other_key, other_id, other_start, other_end in others
        if other_key == key and start <= other_end and other_start <= end
    ]
    by_span = {
        start: [
            (-overlap, n)
            for _, span_start, _, n, overlap in pairs
            if span_start == start
        ]
        for _, start, *_ in spans
    }
    by_other = {
        n: [(start, amount) for _, start, amount, other_id, _ in pairs if other_id == n]
        for _, n, *_ in others
    }

    bounds_schema = "a timestamp_ntz, b timestamp_ntz"
    spans_df = create_df(
        spark,
        f"key int, {bounds_schema}, km double",
        ((key, at(a), at(b), km) for key, a, b, km in spans),
    )
    others_df = create_df(
        spark,
        f"key int, n bigint, {bounds_schema}",
        ((key, n, at(a), at(b)) for key, n, a, b in others),
    )
    with configured(spark, limits):
        overlaps = IntervalOverlaps(
            Intervals(spans_df, "a", "b"),
            Intervals(others_df, "a", "b"),
            "key",
            "n",
            amount="km",
        )
        assert_same_rows(
            overlaps.per_span(), ((key, at(a), len(by_span[a])) for key, a, *_ in spans)
        )
        assert_same_rows(
            overlaps.longest(),
            ((key, at(a), min(by_span[a])[1]) for key, a, *_ in spans if by_span[a]),
        )
        expected_per_other = (
            (
                n,
                len(matches),
                float(sum(km for _, km in matches)),
                len(matches) == 1 == len(by_span[matches[0][0]]),
            )
            for n, matches in by_other.items()
        )
        assert_same_rows(overlaps.per_other(), expected_per_other)


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF], ids=["plain", "huge"])
def test_aggregates_within_heavily_overlapping_intervals(spark, limits):
    rng = Random(0)
    spans = [
        (n % 3, n, *sorted(at(rng.randrange(200)) for _ in range(2)))
        for n in range(400)
    ]
    events = [(n % 2, n, at(rng.randrange(-9, 209)), rng.random()) for n in range(500)]
    deduped = {(key, time): value for key, _, time, value in reversed(events)}
    expected = []
    for key, span_id, start, end in spans:
        matches = [
            value
            for (event_key, time), value in deduped.items()
            if event_key == key and start <= time <= end
        ]
        expected.append((span_id, len(matches) or None, max(matches, default=None)))
    with configured(spark, limits):
        result = aggregate_within_intervals(
            Intervals(
                create_df(
                    spark, "key int, span int, a timestamp_ntz, b timestamp_ntz", spans
                ),
                "a",
                "b",
            ),
            "span",
            Events(
                create_df(
                    spark, "key int, n int, time timestamp_ntz, value double", events
                ),
                "time",
                "n",
            ),
            "key",
            {"n_events": ("sum", "1"), "greatest": ("max", "value")},
        )
        assert_same_rows(result, expected)


def test_connected_components_resolve_long_chains_across_blocks(spark):
    nodes = Random(0).sample(range(-500, 500), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [
        (a, b, n // 6)
        for chain in chains
        for n, (a, b) in enumerate(zip(chain, chain[1:]))
    ]
    components = connected_components(
        create_df(spark, "a bigint, b bigint, block bigint", edges)
    )
    assert_same_rows(
        components, ((node, min(chain)) for chain in chains for node in chain)
    )
