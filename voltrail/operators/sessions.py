"""Gap-based sessionization of pings and session-level aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voltrail.functions.geo import haversine_km
from voltrail.functions.limits import null_if_out_of_range
from voltrail.functions.numbers import (
    round_half_up,
    rounded_mean,
    rounded_percent,
    round_total,
    total,
)
from voltrail.functions.rows import unpivot_records, to_aliased_columns
from voltrail.scaling.series import Series, WindowTransform
from voltrail.scaling.windows import Windows, lag, lead, running_sum
from voltrail.schema import PING_KEY, SESSION_KEY_COLUMNS, TRIP_KEY

# A gap longer than this starts a new session.
DEFAULT_GAP_MS = 30_000
CANDIDATE_GAPS_MS = (5_000, 10_000, 30_000, 60_000, 300_000, 900_000)

# Above this speed a vehicle counts as moving.
IS_MOVING = "speed_kmh > 3"

SESSION_KEY = "concat(veh_id, '-', trip, '-', session_idx)"

# Ping columns retained in silver. Air flow, fuel trims and the second air-conditioning signal are unused there.
SILVER_COLUMNS = (
    *(
        "load_seq",
        "source_file",
        "day_num",
        *PING_KEY,
        "lat",
        "lon",
        "speed_kmh",
        "rpm",
        "abs_load_pct",
        "oat_c",
    ),
    *(
        "fuel_rate_lph",
        "ac_kw",
        "heater_w",
        "hv_current_a",
        "hv_soc_pct",
        "hv_voltage_v",
    ),
)

_TRIP_SERIES = Series(TRIP_KEY, ("ts_ms", "load_seq"))
# min_by and max_by ignore rows with a null sort key, which excludes pings without a state-of-charge reading.
_SOC_READING_TIME = "IF(hv_soc_pct IS NULL, NULL, ts_ms)"

_SESSION_AGGS = {
    "start_day": "min(day_num)",
    "end_day": "max(day_num)",
    # Cast to decimal because the difference between corrupt timestamps can overflow a bigint.
    "duration_s": "double(CAST(max(ts_ms) AS decimal(20,0)) - min(ts_ms)) / 1000",
    "n_pings": "count(*)",
    "distance_km": round_half_up(total("seg_km"), 3),
    "moving_s": round_total(total(f"IF({IS_MOVING}, double(dt_ms), 0)") + " / 1000", 1),
    "idle_s": round_total(total(f"IF({IS_MOVING}, 0, double(dt_ms))") + " / 1000", 1),
    "avg_speed_kmh": rounded_mean("speed_kmh", 1),
    "avg_oat_c": rounded_mean("oat_c", 1),
    "soc_start": f"min_by(hv_soc_pct, {_SOC_READING_TIME})",
    "soc_end": f"max_by(hv_soc_pct, {_SOC_READING_TIME})",
}


def deduplicate_and_apply(
    series: Series, df: DataFrame, *transforms: WindowTransform
) -> DataFrame:
    """Keep the first row per timestamp in each series, then apply `transforms`.

    `series` must be ordered by timestamp, then by arrival. The transforms can read `time_before`, the timestamp
    of the previous retained row.
    """
    time_col = series.order[0]

    def drop_duplicates(series_df: DataFrame, _: Windows) -> DataFrame:
        return series_df.filter(
            f"_has_before IS NULL OR NOT {time_col} <=> time_before"
        ).drop("_has_before")

    return series.apply(
        df,
        drop_duplicates,
        *transforms,
        previous={"time_before": time_col, "_has_before": "true"},
    )


def label_sessions(time_col: str, gap: int, dt_col: str) -> WindowTransform:
    """Return a transform for `deduplicate_and_apply` that splits a series where `time_col` advances by over `gap`.

    It adds the zero-based `session_idx`; `dt_col`, the time until the session's next row; and `seg_km`, the
    distance from the session's previous row. A null timestamp never starts a session.
    """
    if gap < 0:
        raise ValueError(f"the session gap can't be negative, got {gap}")

    def sessionize(df: DataFrame, windows: Windows) -> DataFrame:
        is_session_start = _is_gap("time_before", time_col, gap)
        lag_lead_columns = {
            "_time_after": lead(time_col),
            "_lat_before": lag("lat"),
            "_lon_before": lag("lon"),
        }
        labelled = windows.add(
            df,
            {
                "session_idx": running_sum(f"IF({is_session_start}, 1, 0)"),
                **lag_lead_columns,
            },
        ).selectExpr(
            "*",
            f"IF({_is_gap(time_col, '_time_after', gap)}, NULL, _time_after - {time_col}) AS {dt_col}",
            f"IF({is_session_start}, NULL, {haversine_km('_lat_before', '_lon_before', 'lat', 'lon')}) AS seg_km",
        )
        return labelled.drop("time_before", *lag_lead_columns)

    return sessionize


def silver_pings(
    pings: DataFrame, gap_ms: int = DEFAULT_GAP_MS, *extra_transforms: WindowTransform
) -> DataFrame:
    """Deduplicate pings, set out-of-range readings to null and label each ping with its session.

    This takes one shuffle and one sort, including any `extra_transforms`. `seg_km` is computed in the same
    pass, so downstream steps only need plain aggregations.
    """
    cleaned = pings.selectExpr(
        *(f"{null_if_out_of_range(name)} AS {name}" for name in SILVER_COLUMNS)
    )
    labelled = deduplicate_and_apply(
        _TRIP_SERIES,
        cleaned,
        label_sessions("ts_ms", gap_ms, "dt_ms"),
        *extra_transforms,
    )
    added_columns = labelled.drop(*SILVER_COLUMNS, "session_idx").columns
    return labelled.selectExpr(
        *SILVER_COLUMNS, "session_idx", f"{SESSION_KEY} AS session_key", *added_columns
    )


def summarise_sessions(
    silver: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate pings to one row per session and source file, including any `extra_aggs`."""
    aggs = _SESSION_AGGS | dict(extra_aggs or {})
    sessions = silver.groupBy("source_file", *SESSION_KEY_COLUMNS).agg(
        *to_aliased_columns(aggs)
    )
    return sessions.selectExpr(f"{SESSION_KEY} AS session_key", "*")


def validate_trips(sessions: DataFrame) -> DataFrame:
    """Check whether each recorded trip maps to exactly one session row."""
    verdict = "IF(count(*) = 1, 'matches_trip', 'trip_split_by_gap')"
    return sessions.groupBy(*TRIP_KEY).agg(
        *to_aliased_columns({"n_sessions": "count(*)", "verdict": verdict})
    )


def rebuild_report(validation: DataFrame) -> DataFrame:
    """Return one row with the session and trip counts and the percentage of trips that were split."""
    n_split = "count_if(n_sessions > 1)"
    counts = {
        "n_sessions": total("n_sessions"),
        "n_trips": "count(*)",
        "n_split_trips": n_split,
    }
    return validation.agg(
        *to_aliased_columns(
            {**counts, "split_pct": rounded_percent(n_split, "count(*)", 1)}
        )
    )


def sweep_gap_thresholds(
    pings: DataFrame, gaps_ms: Sequence[int] = CANDIDATE_GAPS_MS
) -> DataFrame:
    """Compute sessionization statistics for each gap threshold using a single sort."""
    trip_aggs, overall_aggs = {}, {"n_trips": "count(*)"}
    for gap in gaps_ms:
        is_session_start = f"coalesce({_is_gap('time_before', 'ts_ms', gap)}, true)"
        is_session_end = f"coalesce({_is_gap('ts_ms', 'time_after', gap)}, true)"
        trip_aggs |= {
            f"sessions_{gap}": f"count_if({is_session_start})",
            f"lone_{gap}": f"count_if({is_session_start} AND {is_session_end})",
        }
        overall_aggs |= {
            f"{metric}_{gap}": total(f"{metric}_{gap}")
            for metric in ("sessions", "lone")
        }
        overall_aggs[f"split_{gap}"] = f"count_if(sessions_{gap} > 1)"

    def count_sessions(df: DataFrame, windows: Windows) -> DataFrame:
        return (
            windows.add(df, {"time_after": lead("ts_ms")})
            .groupBy(*TRIP_KEY)
            .agg(*to_aliased_columns(trip_aggs))
        )

    keys = pings.select(*PING_KEY, "load_seq").filter(
        " AND ".join(f"{name} IS NOT NULL" for name in PING_KEY)
    )
    per_threshold = unpivot_records(
        "gap_ms bigint, n_trips bigint, n_sessions bigint, n_split_trips bigint, n_single_ping bigint",
        (
            (f"{gap}L", "n_trips", f"sessions_{gap}", f"split_{gap}", f"lone_{gap}")
            for gap in gaps_ms
        ),
    )
    return (
        deduplicate_and_apply(_TRIP_SERIES, keys, count_sessions)
        .agg(*to_aliased_columns(overall_aggs))
        .select(per_threshold)
    )


def _is_gap(earlier: str, later: str, gap: int) -> str:
    """Return a SQL predicate for `later - earlier > gap` that can't overflow on corrupt timestamps. Nulls propagate."""
    return f"({later} > {earlier} + least({gap}, {2**63 - 1} - greatest({earlier}, 0)))"
