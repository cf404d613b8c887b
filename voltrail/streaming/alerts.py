"""Streaming alerts for scooter sensor dropouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.functions.rows import unpivot_records, bit_mask, text
from voltrail.scaling.series import Series
from voltrail.scaling.windows import Windows, lag, lead
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import BatchState, build_foreach_batch_writer

ALERTS = "live_dropout_alerts"
ALERTED_SIGNALS = ("speed_kmh", "oat_c", "hv_soc_pct")

_SCOOTER_BY_ARRIVAL = Series(("scooter_id",), ("ingest_seq",))


def write_dropout_alerts(
    messages_df: DataFrame,
    warehouse: Warehouse,
    signals: Sequence[str] = ALERTED_SIGNALS,
    run_length: int = 5,
) -> DataStreamWriter:
    """Append one alert per run of `run_length` or more consecutive messages from a scooter in which a signal is null.

    Each scooter's messages must arrive in `ingest_seq` order across batches. Only the last `run_length`
    messages of open runs are kept as state between batches.
    """
    state = BatchState(warehouse, ALERTS)
    signal_bits = unpivot_records(
        "signal string, bit int",
        ((text(name), str(1 << n)) for n, name in enumerate(signals)),
    )

    def flag_dropout_runs(df: DataFrame, windows: Windows) -> DataFrame:
        # The `silent` column has one bit per null signal, so a bitwise AND tracks runs for all signals at once.
        window_exprs = {"first_ingest_seq": lag("ingest_seq", run_length - 1)}
        for n in range(1, run_length + 1):
            window_exprs |= {
                f"back_{n}": lag("silent", n),
                f"ahead_{n}": lead("silent", n),
            }
        lookback_mask = " & ".join(
            ["silent", *(f"back_{n}" for n in range(1, run_length))]
        )
        lookahead_mask = " & ".join(
            ["silent", *(f"coalesce(ahead_{n}, -1)" for n in range(1, run_length))]
        )
        return windows.add(df, window_exprs).selectExpr(
            *df.columns,
            "first_ingest_seq",
            f"IF(is_new, {lookback_mask} & ~coalesce(back_{run_length}, 0), 0) AS raised",
            f"ahead_{run_length} IS NULL AND ({lookahead_mask}) != 0 AS is_open",
        )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        runs_df = _SCOOTER_BY_ARRIVAL.apply(
            state.before(batch_df, batch_id), flag_dropout_runs
        )
        raised_or_open_df = materialize(runs_df.filter("raised != 0 OR is_open"))
        raised_df = raised_or_open_df.select("*", signal_bits).filter(
            "(raised & bit) != 0"
        )
        alerts_df = raised_df.selectExpr(
            "scooter_id",
            "signal",
            "first_ingest_seq",
            "ingest_seq AS alert_ingest_seq",
            "received_at AS alerted_at",
            "firmware",
        )
        warehouse.append(ALERTS, alerts_df, batch_id)
        state.hand_on(
            raised_or_open_df.filter("is_open").selectExpr(
                *batch_df.drop("is_new").columns, "false AS is_new"
            ),
            batch_id,
        )

    null_mask = bit_mask(f"{name} IS NULL" for name in signals)
    flagged_df = messages_df.selectExpr(
        "scooter_id",
        "ingest_seq",
        "received_at",
        "firmware",
        f"{null_mask} AS silent",
        "true AS is_new",
    )
    return build_foreach_batch_writer(flagged_df, warehouse, ALERTS, append_alerts)
