"""Mergeable check counts that back the quality tables and can be updated incrementally with late-arriving pings.

A tally has one row per file and check, with `n_total` and `n_flagged`. For a dropout check these count the null
runs and the pings in them, and `max_null_run` is populated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltrail.functions.rows import (
    unpivot_records,
    to_aliased_columns,
    union_by_name,
    text,
)
from voltrail.operators import quality
from voltrail.operators.dropouts import MONITORED_SIGNALS, compute_run_lengths
from voltrail.operators.quality import CHECK_KEY, FILE_KEY
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows, running_sum
from voltrail.schema import PING_KEY, TRIP_KEY
from voltrail.sources.rules import RangeRule

# Columns required by the checks that depend on ping order within a trip.
SEQUENCE_COLUMNS = ("load_seq", *FILE_KEY, *PING_KEY, *MONITORED_SIGNALS)

_IS_DROPOUT = "check_category = 'dropout_run'"
# The `kind` of duplicate-key groups. Lower values identify null runs by their index in MONITORED_SIGNALS.
_COPIES = len(MONITORED_SIGNALS)


def trip_counts(pings: DataFrame) -> DataFrame:
    """Count ping groups per trip, file and `kind`. A group is either the pings sharing a key or a signal's null run.

    All order-dependent checks share one shuffle of the pings by trip. Each row has `n_groups`, their total
    `n_pings`, the `largest` group size, and `n_late`, the number of out-of-order pings.
    """
    null_runs = (
        (str(i), f"readings_{signal}", f"NOT has_{signal}")
        for i, signal in enumerate(MONITORED_SIGNALS)
    )
    memberships = unpivot_records(
        "kind int, label bigint, is_member boolean",
        [*null_runs, (str(_COPIES), "ts_ms", "true")],
    )
    group_keys = (*FILE_KEY, *TRIP_KEY, "kind")

    def count_groups(df: DataFrame, windows: Windows) -> DataFrame:
        running_counts = {
            f"readings_{signal}": running_sum(f"int(has_{signal})")
            for signal in MONITORED_SIGNALS
        }
        members = (
            windows.within(*FILE_KEY)
            .add(df, running_counts)
            .select("*", memberships)
            .filter("is_member")
        )
        groups = members.groupBy(*group_keys, "label").agg(
            *to_aliased_columns(
                {"n": "count(*)", "late": "count_if(ts_ms < time_before)"}
            )
        )
        aggs = {
            "n_groups": "count(*)",
            "n_pings": "sum(n)",
            "largest": "max(n)",
            "n_late": "sum(late)",
        }
        return groups.groupBy(*group_keys).agg(*to_aliased_columns(aggs))

    not_null_flags = to_aliased_columns(
        {f"has_{signal}": f"{signal} IS NOT NULL" for signal in MONITORED_SIGNALS}
    )
    with_flags = pings.select("load_seq", *FILE_KEY, *PING_KEY, *not_null_flags)
    return Series(TRIP_KEY, ("load_seq",)).apply(
        with_flags, count_groups, previous={"time_before": "ts_ms"}
    )


def compute_check_counts(
    pings: DataFrame,
    per_trip: DataFrame,
    columns: Sequence[str],
    rules: Sequence[RangeRule],
) -> DataFrame:
    """Count nulls in `columns` and violations of `rules`, and derive the sequence checks from `trip_counts` output."""
    return union_by_name(
        _compute_column_counts(pings, columns, rules),
        _compute_sequence_counts(per_trip),
    )


def compute_delivery_delta(
    delivery: DataFrame,
    prior_pings: DataFrame,
    columns: Sequence[str],
    rules: Sequence[RangeRule],
) -> DataFrame:
    """Compute a delivery's change to the check counts, given the `SEQUENCE_COLUMNS` of its trips' `prior_pings`."""
    updated_counts = _compute_sequence_counts(
        trip_counts(prior_pings.unionByName(delivery.select(*SEQUENCE_COLUMNS)))
    )
    negated_columns = to_aliased_columns(
        {"n_total": "-n_total", "n_flagged": "-n_flagged"}
    )
    retractions = _compute_sequence_counts(trip_counts(prior_pings)).select(
        *FILE_KEY, *CHECK_KEY, *negated_columns
    )
    return merge_check_counts(
        _compute_column_counts(delivery, columns, rules), updated_counts, retractions
    )


def merge_check_counts(*partial_counts: DataFrame) -> DataFrame:
    """Sum counts per file and check. Taking the max of `max_null_run` is safe as later pings can only extend a run."""
    aggs = {
        "n_total": "sum(n_total)",
        "n_flagged": "sum(n_flagged)",
        "max_null_run": "max(max_null_run)",
    }
    return (
        union_by_name(*partial_counts)
        .groupBy(*FILE_KEY, *CHECK_KEY)
        .agg(*to_aliased_columns(aggs))
    )


def to_scorecard(counts: DataFrame) -> DataFrame:
    """Return each check with a `metric_value`: its failure rate, or the longest null run for a dropout check."""
    rates = quality.with_flagged_pct(
        counts.filter(f"NOT {_IS_DROPOUT}").drop("max_null_run")
    )
    null_runs = counts.filter(_IS_DROPOUT).selectExpr(
        *FILE_KEY, *CHECK_KEY, "double(max_null_run) AS metric_value"
    )
    return union_by_name(
        rates.selectExpr("*", "flagged_pct AS metric_value"), null_runs
    )


def to_structural_checks(counts: DataFrame) -> DataFrame:
    aggs = {
        "n_rows": "max(n_total) FILTER (WHERE check_category = 'duplicate_key')",
        "n_dup_key": "max(n_flagged) FILTER (WHERE check_category = 'duplicate_key')",
        "n_out_of_order": "max(n_flagged) FILTER (WHERE check_category = 'out_of_order')",
    }
    return counts.groupBy(*FILE_KEY).agg(*to_aliased_columns(aggs))


def to_dropout_runs(counts: DataFrame) -> DataFrame:
    renames = {"check_name": "signal", "n_total": "n_runs", "n_flagged": "n_missing"}
    return compute_run_lengths(counts.filter(_IS_DROPOUT).withColumnsRenamed(renames))


def _compute_column_counts(
    pings: DataFrame, columns: Sequence[str], rules: Sequence[RangeRule]
) -> DataFrame:
    return quality.run_column_checks(pings, columns, rules).drop("flagged_pct")


def _compute_sequence_counts(per_trip: DataFrame) -> DataFrame:
    aggs = {name: f"sum({name})" for name in ("n_groups", "n_pings", "n_late")} | {
        "largest": "max(largest)"
    }
    signal = f"get(array({', '.join(map(text, MONITORED_SIGNALS))}), kind)"
    checks = unpivot_records(
        "check_category string, check_name string, n_total bigint, n_flagged bigint, max_null_run bigint",
        [
            (
                "'duplicate_key'",
                "'natural_key_dup'",
                "n_pings",
                "n_pings - n_groups",
                "NULL",
            ),
            ("'out_of_order'", "'late_timestamp'", "n_pings", "n_late", "NULL"),
            ("'dropout_run'", signal, "n_groups", "n_pings", "largest"),
        ],
    )
    per_file = (
        per_trip.groupBy(*FILE_KEY, "kind")
        .agg(*to_aliased_columns(aggs))
        .select(*FILE_KEY, "kind", checks)
    )
    return per_file.filter(f"({_IS_DROPOUT}) = (kind < {_COPIES})").drop("kind")
