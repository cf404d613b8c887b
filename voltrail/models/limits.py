"""Infer range rules from sensor readings using iterative sigma clipping."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from voltrail.functions.numbers import is_finite
from voltrail.functions.rows import double, to_aliased_columns
from voltrail.schema import GAUGES
from voltrail.sources.scratch import materialize

_SUGGESTION_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "n_values": pa.int64(),
        "n_rounds": pa.int32(),
        "n_removed": pa.int64(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
    }
)


def suggest_range_rules(
    pings: DataFrame, signals: Sequence[str] = GAUGES, n_sigma: float = 5
) -> DataFrame:
    """Suggest a range per signal by iteratively removing values over `n_sigma` standard deviations from the mean.

    The pings are scanned once to count each distinct reading. The result is small because sensor values are
    quantized. A signal's retained values always form one interval, so each iteration only needs its two bounds.
    """
    readings = pings.selectExpr(
        f"posexplode(array({', '.join(signals)})) AS (signal, value)"
    )
    value_counts = materialize(
        readings.filter(is_finite("value")).groupBy("signal", "value").count()
    )

    intervals = {signal: (-math.inf, math.inf) for signal in range(len(signals))}
    suggestions: dict[int, dict] = {}
    n_rounds = 0
    while intervals:
        lower_sql, upper_sql = (
            _case_by_signal_sql(
                {signal: bounds[i] for signal, bounds in intervals.items()}
            )
            for i in (0, 1)
        )
        intervals = {}
        for stats, stddev in _compute_signal_stats(
            value_counts.filter(f"value >= {lower_sql} AND value <= {upper_sql}")
        ):
            suggestion = suggestions.setdefault(
                stats.signal,
                {"column_name": signals[stats.signal], "n_values": stats.n},
            )
            n_removed = suggestion["n_values"] - stats.n
            suggestion.update(
                n_rounds=n_rounds,
                n_removed=n_removed,
                min_value=stats.least,
                max_value=stats.greatest,
            )
            lower_bound = stats.mean - n_sigma * stddev
            upper_bound = stats.mean + n_sigma * stddev
            if stddev > 0 and (
                stats.least < lower_bound or stats.greatest > upper_bound
            ):
                intervals[stats.signal] = (
                    max(stats.least, lower_bound),
                    min(stats.greatest, upper_bound),
                )
        n_rounds += 1
    return pings.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(suggestions.values()), _SUGGESTION_SCHEMA)
    )


def _compute_signal_stats(value_counts: DataFrame) -> list[tuple[Row, float]]:
    """Return each signal's count, mean, min and max, paired with its standard deviation.

    The standard deviation is computed in a second pass, centred on the mean and scaled by the range, so that
    extreme outliers cause neither overflow nor catastrophic cancellation.
    """
    aggs = {
        "n": "sum(count)",
        "mean": _weighted_mean_sql("value"),
        "least": "min(value)",
        "greatest": "max(value)",
    }
    stats = value_counts.groupBy("signal").agg(*to_aliased_columns(aggs)).collect()
    if not stats:
        return []
    mean = _case_by_signal_sql({row.signal: row.mean for row in stats})
    scale = _case_by_signal_sql({row.signal: row.greatest - row.least for row in stats})
    stddev = f"coalesce({scale} * sqrt({_weighted_mean_sql(f'pow(try_divide(value - {mean}, {scale}), 2)')}), 0)"
    stddev_by_signal = dict(
        value_counts.groupBy("signal")
        .agg(*to_aliased_columns({"deviation": stddev}))
        .collect()
    )
    return [(row, stddev_by_signal[row.signal]) for row in stats]


def _weighted_mean_sql(value: str) -> str:
    return f"sum(count * {value}) / sum(count)"


def _case_by_signal_sql(values: Mapping[int, float]) -> str:
    return f"CASE signal {' '.join(f'WHEN {signal} THEN {double(value)}' for signal, value in values.items())} END"
