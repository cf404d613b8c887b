"""Test that larger inputs increase the task count rather than the task size, without affecting results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    WEEK_1,
    WEEK_2,
    assert_same_rows,
    configured,
    parametrize_queries,
    get_physical_plan,
    pings,
    write_tables,
)
from voltrail import settings
from voltrail.operators import sessions, tallies
from voltrail.queries import jobs, quality
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows

TASK_ROWS = 100
SMALL_TASK_CONF = {"spark.voltrail.taskRows": TASK_ROWS}


def make_short_trips(spark, n_pings):
    """Build five-ping trips across two files, including duplicates, late arrivals and dropouts."""
    keys = (
        {"trip": n // 5, "ts_ms": n % 3, "source_file": WEEK_1 if n % 7 else WEEK_2}
        for n in range(n_pings)
    )
    return pings(
        spark, *({**key, "rpm": float(n % 4) or None} for n, key in enumerate(keys))
    )


def with_partition_id(df):
    return df.withColumn("task", F.spark_partition_id())


@pytest.mark.parametrize("n_pings", [500, 3_000])
def test_pings_per_task_stay_bounded_as_table_grows(spark, n_pings):
    with configured(spark, SMALL_TASK_CONF):
        counts = tallies.trip_counts(make_short_trips(spark, n_pings)).filter(
            f"kind = {len(tallies.MONITORED_SIGNALS)}"
        )
        assert (
            max(
                n
                for _, n in with_partition_id(counts)
                .groupBy("task")
                .sum("n_pings")
                .collect()
            )
            <= 2 * TASK_ROWS
        )


@parametrize_queries(tallies.trip_counts, sessions.silver_pings)
def test_smaller_tasks_preserve_results_without_extra_shuffles(spark, query):
    df = make_short_trips(spark, 1_200)
    expected = query(df).collect()
    with configured(spark, SMALL_TASK_CONF):
        result = query(df)
        assert (
            get_physical_plan(result).count("Exchange") == 1
            and result.rdd.getNumPartitions() == 12
        )
        assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "n_series", [1, 8], ids=["one long series", "more long series than partitions"]
)
def test_long_series_are_sliced_into_bounded_tasks(spark, n_series):
    df = spark.range(4_000).selectExpr(f"id % {n_series} AS key", "id AS n")
    with configured(
        spark,
        SMALL_TASK_CONF
        | {settings.HOT_KEY_ROWS: 2 * TASK_ROWS, "spark.sql.shuffle.partitions": 2},
    ):
        lagged = Series(("key",), ("n",)).apply(df, previous={"before": "n"})
        rows = with_partition_id(lagged).collect()
    assert max(Counter(row.task for row in rows).values()) <= 3 * TASK_ROWS
    assert_same_rows(
        (row[1:3] for row in rows),
        ((n, n - n_series if n >= n_series else None) for n in range(4_000)),
    )


@parametrize_queries(
    quality.quality_scorecard,
    quality.structural_checks,
    jobs.layer_rerun,
    jobs.refresh_scorecard,
    jobs.refresh_serving,
    jobs.report_datasets,
    jobs.sessions_export,
    quality.scorecard_drift,
    quality.quality_score,
    quality.worst_checks,
)
def test_all_query_windows_run_in_bounded_tasks(spark, tmp_path, monkeypatch, query):
    original_add, task_sizes = Windows.add, []

    def spy_add(*args):
        windowed = original_add(*args)
        task_sizes.append(
            Counter(row.task for row in with_partition_id(windowed).collect())
        )
        return windowed

    monkeypatch.setattr(Windows, "add", spy_add)
    rows = make_short_trips(spark, 1_210).collect()
    data_dir = write_tables(tmp_path, pings=rows[:1_200], resent_pings=rows[1_200:])
    with configured(spark, SMALL_TASK_CONF):
        query(spark, str(data_dir)).collect()
    assert max(sizes.total() for sizes in task_sizes) == 1_200
    assert max(size for sizes in task_sizes for size in sizes.values()) <= 2 * TASK_ROWS
