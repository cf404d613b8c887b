"""Sensor dropouts: runs of consecutive pings in which a signal is null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voltrail.functions.numbers import round_total
from voltrail.functions.rows import unpivot_records, bit_mask, to_aliased_columns, text
from voltrail.operators.quality import FILE_KEY
from voltrail.operators.sessions import DEFAULT_GAP_MS, silver_pings
from voltrail.scaling.series import Series
from voltrail.scaling.windows import (
    WindowFunction,
    Windows,
    lag,
    last_non_null,
    lead,
    running_sum,
)
from voltrail.schema import TRIP_KEY

MONITORED_SIGNALS = ("speed_kmh", "rpm", "oat_c", "hv_soc_pct")

_FILE_TRIP_SERIES = Series((*FILE_KEY, *TRIP_KEY), ("load_seq",))


def count_null_runs(
    df: DataFrame,
    signals: Sequence[str] = MONITORED_SIGNALS,
    by: Sequence[str] = FILE_KEY,
    series_keys: Sequence[str] = TRIP_KEY,
    arrival_col: str = "load_seq",
) -> DataFrame:
    """Return the run count, null count and longest run per group and signal with nulls. Runs never span series."""
    run_aggs = {
        "n_runs": "count(*)",
        "n_missing": "sum(n_pings)",
        "max_null_run": "max(n_pings)",
    }
    return (
        _find_null_runs(df, Series((*by, *series_keys), (arrival_col,)), signals)
        .groupBy(*by, "signal")
        .agg(*to_aliased_columns(run_aggs))
    )


def compute_run_lengths(
    run_counts: DataFrame, by: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Compute the maximum and mean run length, in rows, from the output of `count_null_runs`."""
    return run_counts.selectExpr(
        *by,
        "signal",
        "max_null_run",
        f"{round_total('n_missing / n_runs', 1)} AS avg_null_run",
    )


def dropout_runs(
    pings: DataFrame, signals: Sequence[str] = MONITORED_SIGNALS
) -> DataFrame:
    """Compute the maximum and mean length of null runs within trips, per file and signal with nulls."""
    return compute_run_lengths(count_null_runs(pings, signals))


def find_dropout_episodes(
    pings: DataFrame, signals: Sequence[str] = MONITORED_SIGNALS, min_pings: int = 20
) -> DataFrame:
    """Find null runs of at least `min_pings` pings. `never_reported` distinguishes absent sensors from failing ones."""
    episode_aggs = {
        "first_load_seq": "min(load_seq)",
        "last_load_seq": "max(load_seq)",
        "from_ts_ms": "min(ts_ms)",
        "to_ts_ms": "max(ts_ms)",
        "never_reported": "readings_before = 0 AND bool_or(_has_next IS NULL)",
    }
    runs = _find_null_runs(
        pings,
        _FILE_TRIP_SERIES,
        signals,
        episode_aggs,
        ["ts_ms"],
        {"_has_next": lead("true")},
    )
    id_columns = ("signal", "first_load_seq", "last_load_seq", *_FILE_TRIP_SERIES.keys)
    return runs.filter(f"n_pings >= {min_pings}").select(
        *id_columns, "n_pings", "from_ts_ms", "to_ts_ms", "never_reported"
    )


def fill_short_dropouts(
    pings: DataFrame,
    signals: Sequence[str] = MONITORED_SIGNALS,
    max_pings: int = 5,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """Return silver pings with null runs of at most `max_pings` pings forward-filled within each session."""
    # Encode nulls as one bit per signal, so bitwise operators can track the runs of all signals at once.
    null_mask = bit_mask(f"{signal} IS NULL" for signal in signals)
    packed_state = f"shiftleft(session_idx, {len(signals)}) | {null_mask}"
    offsets = range(1, max_pings + 1)
    window_exprs = {f"_back_{n}": lag("_state", n) for n in offsets} | {
        f"_ahead_{n}": lead("_state", n) for n in offsets
    }
    window_exprs |= {
        f"_last_{signal}": last_non_null(signal, max_pings) for signal in signals
    }

    def same_session_mask(state_col: str, mask: str) -> str:
        return f"IF(shiftright({state_col}, {len(signals)}) = session_idx, {mask}, 0)"

    def all_null_mask(direction: str, n_rows: int) -> str:
        return " & ".join(
            [
                "_state",
                *(
                    same_session_mask(f"_{direction}_{n}", f"_{direction}_{n}")
                    for n in range(1, n_rows + 1)
                ),
            ]
        )

    def short_run_mask(position: int) -> str:
        has_reading_before = same_session_mask(
            f"_back_{position}", f"~_back_{position}"
        )
        return f"({all_null_mask('back', position - 1)} & {has_reading_before} & ~({all_null_mask('ahead', max_pings - position + 1)}))"

    def with_fillable_mask(df: DataFrame, windows: Windows) -> DataFrame:
        windowed = windows.add(
            df.selectExpr("*", f"{packed_state} AS _state"), window_exprs
        )
        return windowed.selectExpr(
            "*",
            f"({' | '.join(map(short_run_mask, offsets))}) & {null_mask} AS _fillable",
        )

    fill_exprs = {
        name: f"IF(bit_get(_fillable, {n}) = 1, _last_{name}, {name})"
        for n, name in enumerate(signals)
    }
    output_columns = to_aliased_columns(
        {**fill_exprs, "n_filled": "bit_count(_fillable)"}
    )
    return silver_pings(pings, gap_ms, with_fillable_mask).select(
        "load_seq", "session_key", "ts_ms", *output_columns
    )


def _find_null_runs(
    pings: DataFrame,
    series: Series,
    signals: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
    extra_columns: Sequence[str] = (),
    window_exprs: Mapping[str, WindowFunction] | None = None,
) -> DataFrame:
    """Return one row per null run, with `n_pings` and any `extra_aggs` over `extra_columns` and `window_exprs`.

    The running count of non-null readings is constant within a run and differs between runs, so it serves as
    the run ID. This lets all signals share a single sort.
    """
    run_ids = unpivot_records(
        "signal_no int, readings_before bigint",
        (
            (str(n), f"IF(has_{signal}, NULL, readings_{signal})")
            for n, signal in enumerate(signals)
        ),
    )

    def aggregate_runs(df: DataFrame, windows: Windows) -> DataFrame:
        running_counts = {
            f"readings_{signal}": running_sum(f"int(has_{signal})")
            for signal in signals
        }
        windowed = windows.add(df, {**running_counts, **(window_exprs or {})})
        null_rows = windowed.filter(
            " OR ".join(f"NOT has_{signal}" for signal in signals)
        ).select("*", run_ids)
        runs = null_rows.filter("readings_before IS NOT NULL").groupBy(
            *series.keys, "signal_no", "readings_before"
        )
        return runs.agg(
            *to_aliased_columns({"n_pings": "count(*)", **(extra_aggs or {})})
        )

    presence_flags = to_aliased_columns(
        {f"has_{signal}": f"{signal} IS NOT NULL" for signal in signals}
    )
    flagged_pings = pings.select(
        *series.keys, *series.order, *extra_columns, *presence_flags
    )
    runs = series.apply(flagged_pings, aggregate_runs)
    return runs.selectExpr(
        "*", f"array({', '.join(map(text, signals))})[signal_no] AS signal"
    )
