"""Data quality scorecard: a long-format table with one row per ping group and check.

The checks take column names as arguments, so they can score car pings per file as well as scooter
messages per firmware and region.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import rounded_mean, rounded_percent, round_total
from voltrail.functions.rows import unpivot_records, to_aliased_columns, quoted, text
from voltrail.scaling.ranking import get_top_k
from voltrail.scaling.series import Series
from voltrail.scaling.windows import lag
from voltrail.schema import PROVENANCE_COLUMNS, TRIP_KEY
from voltrail.sources.rules import RangeRule

FILE_KEY = ("source_file",)
CHECK_KEY = ("check_category", "check_name")

# Null rates are reported but not scored, since most vehicles lack some sensors by design.
_IS_SCORED = "check_category IN ('range_violation', 'duplicate_key', 'out_of_order')"
_CHECK_COUNTS_SCHEMA = (
    "check_category string, check_name string, n_total bigint, n_flagged bigint"
)


def get_columns_to_profile(pings: DataFrame) -> list[str]:
    """Return all column names except the provenance columns."""
    return [name for name in pings.columns if name not in PROVENANCE_COLUMNS]


def run_column_checks(
    df: DataFrame,
    columns: Sequence[str] = (),
    rules: Sequence[RangeRule] = (),
    by: Sequence[str] = FILE_KEY,
) -> DataFrame:
    """Compute null rates for `columns` and violation rates for `rules` in one pass. Supports streaming DataFrames."""
    count_aliases = {
        name: f"present_{n}"
        for n, name in enumerate([*columns, *(rule.column for rule in rules)])
    }
    count_aggs = {"n_rows": "count(*)"}
    count_aggs |= {
        alias: f"count({quoted(name)})" for name, alias in count_aliases.items()
    }
    count_aggs |= {
        f"broken_{n}": f"count_if({rule.is_broken})" for n, rule in enumerate(rules)
    }

    checks = [
        ("'null_rate'", text(name), "n_rows", f"n_rows - {count_aliases[name]}")
        for name in columns
    ]
    checks += [
        (
            "'range_violation'",
            text(rule.column),
            count_aliases[rule.column],
            f"broken_{n}",
        )
        for n, rule in enumerate(rules)
    ]
    return with_flagged_pct(
        df.groupBy(*by)
        .agg(*to_aliased_columns(count_aggs))
        .select(*by, unpivot_records(_CHECK_COUNTS_SCHEMA, checks))
    )


def structural_checks(
    df: DataFrame,
    by: Sequence[str] = FILE_KEY,
    series_keys: Sequence[str] = TRIP_KEY,
    time_col: str = "ts_ms",
    arrival_col: str = "load_seq",
) -> DataFrame:
    """Count each group's rows, duplicates of a (series, time) key within the group, and out-of-order rows.

    A row is out of order if its timestamp is earlier than that of the previous row of its series in arrival
    order, even if that row belongs to another group.
    """
    projected = df.select(*by, *series_keys, time_col, arrival_col)
    with_previous_time = Series(tuple(series_keys), (arrival_col,)).apply(
        projected, previous={"_time_before": time_col}
    )
    key_aggs = {"n_rows": "count(*)", "n_late": f"count_if({time_col} < _time_before)"}
    key_counts = with_previous_time.groupBy(*by, *series_keys, time_col).agg(
        *to_aliased_columns(key_aggs)
    )
    group_aggs = {
        "n_rows": "sum(n_rows)",
        "n_dup_key": "sum(n_rows - 1)",
        "n_out_of_order": "sum(n_late)",
    }
    return key_counts.groupBy(*by).agg(*to_aliased_columns(group_aggs))


def unpivot_structural_checks(
    structural_counts: DataFrame, by: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Unpivot the output of `structural_checks` into scorecard rows."""
    checks = [
        ("'duplicate_key'", "'natural_key_dup'", "n_rows", "n_dup_key"),
        ("'out_of_order'", "'late_timestamp'", "n_rows", "n_out_of_order"),
    ]
    return with_flagged_pct(
        structural_counts.select(*by, unpivot_records(_CHECK_COUNTS_SCHEMA, checks))
    )


def with_flagged_pct(counts: DataFrame) -> DataFrame:
    """Add `flagged_pct`, rounded to two decimals for null rates and four for the rarer validity failures."""
    null_pct, failure_pct = (
        rounded_percent("n_flagged", "n_total", digits) for digits in (2, 4)
    )
    return counts.selectExpr(
        "*",
        f"IF(check_category = 'null_rate', {null_pct}, {failure_pct}) AS flagged_pct",
    )


def overall_score(checks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return 100 minus the mean failure rate of the validity checks, weighting scorecard rows equally."""
    score_aggs = {"overall_score": round_total("100 - avg(flagged_pct)", 2)}
    return checks.filter(_IS_SCORED).groupBy(*by).agg(*to_aliased_columns(score_aggs))


def worst_checks(checks: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` validity checks with the highest mean failure rate, excluding checks that never fail."""
    failure_aggs = {
        "pct": rounded_mean("flagged_pct", 3),
        "fails": "max(flagged_pct) > 0",
    }
    failing_checks = (
        checks.filter(_IS_SCORED)
        .groupBy(*CHECK_KEY)
        .agg(*to_aliased_columns(failure_aggs))
        .filter("fails")
        .drop("fails")
    )
    return get_top_k(failing_checks, [F.desc("pct"), *CHECK_KEY], k)


def detect_scorecard_drift(
    scorecard: DataFrame, lookback_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Flag check metrics that exceed `factor` times their maximum over the previous `lookback_weeks` files."""
    lag_exprs = {
        f"_earlier_{n}": lag("metric_value", n) for n in range(1, lookback_weeks + 1)
    }
    recent_max = f"array_max(array({', '.join(lag_exprs)}))"
    metrics = scorecard.filter("metric_value IS NOT NULL").select(
        *FILE_KEY, *CHECK_KEY, "metric_value"
    )
    with_history = Series(CHECK_KEY, FILE_KEY).apply(
        metrics, lambda df, windows: windows.add(df, lag_exprs)
    )
    return with_history.selectExpr(
        *metrics.columns,
        f"{recent_max} AS recent_max",
        f"_earlier_{lookback_weeks} IS NOT NULL AND metric_value > {factor} * {recent_max} AS is_alert",
    )


def summarise_sensor_spikes(pings: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Report each rule's violation counts, minimum and maximum readings, and the vehicle with the most violations."""
    vehicle_aggs = {"n_rows": "count(*)"}
    overall_aggs = {"n_rows": "sum(n_rows)"}
    rule_records = []
    for n, rule in enumerate(rules):
        column = quoted(rule.column)
        n_violations = f"(below_{n} + above_{n})"
        has_violations = f"veh_id IS NOT NULL AND {n_violations} > 0"
        vehicle_aggs |= {
            f"values_{n}": f"count({column})",
            f"below_{n}": f"count_if({rule.is_below})",
            f"above_{n}": f"count_if({rule.is_above})",
            f"lowest_{n}": f"min({column})",
            f"highest_{n}": f"max({column})",
        }
        rule_aggs = {
            f"{metric}_{n}": f"coalesce(sum({metric}_{n}), 0)"
            for metric in ("values", "below", "above")
        } | {
            f"lowest_{n}": f"double(min(lowest_{n}))",
            f"highest_{n}": f"double(max(highest_{n}))",
            f"vehicles_{n}": f"count_if({has_violations})",
            f"worst_{n}": f"min_by(veh_id, struct(-{n_violations}, veh_id)) FILTER (WHERE {has_violations})",
        }
        overall_aggs |= rule_aggs
        rule_records.append((text(rule.column), *rule_aggs))
    schema = (
        "column_name string, n_values bigint, n_below bigint, n_above bigint, lowest double, highest double, "
        "n_vehicles bigint, worst_veh_id bigint"
    )
    return (
        pings.groupBy("veh_id")
        .agg(*to_aliased_columns(vehicle_aggs))
        .agg(*to_aliased_columns(overall_aggs))
        .select(unpivot_records(schema, rule_records))
    )
