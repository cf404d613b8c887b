"""Sessionize a stream of out-of-order scooter messages into rides.

Messages arrive in `received_at` order and may be late by up to a configured delay. This defines an event-time
watermark before which no more pings can arrive. Pings older than the watermark are merged into segments: a
segment holds its last ping plus running totals, so even a ride that never ends takes one row of state.
A segment that ends more than the session gap before the watermark is a finished ride.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns
from voltrail.functions.times import SECOND_US, elapsed_us, epoch_us
from voltrail.operators.scooters import aggregate_rides, clean_messages, label_rides
from voltrail.operators.sessions import DEFAULT_GAP_MS, IS_MOVING
from voltrail.plans.concurrency import run_concurrently
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import BatchState, build_foreach_batch_writer

FINISHED_RIDES = "live_finished_rides"
OPEN_RIDES = "live_open_rides"
REJECTED_MESSAGES = "live_set_aside"

_LAST_PING_COLUMNS = ("event_time", "ingest_seq", "lat", "lon", "speed_kmh")

# Initial running totals for a single-ping segment.
_INITIAL_TOTALS = {
    "n_pings": "1L",
    "distance_km": "0d",
    "moving_us": "0L",
    "speed_sum": "speed_kmh",
    "n_speeds": "bigint(speed_kmh IS NOT NULL)",
    "oat_sum": "oat_c",
    "n_oats": "bigint(oat_c IS NOT NULL)",
}


def maintain_rides(
    messages_df: DataFrame,
    warehouse: Warehouse,
    max_delay_s: int = 3600,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataStreamWriter:
    """Append finished rides and overwrite the open ones. Quarantine messages that are too late or lack an event time."""
    state = BatchState(warehouse, OPEN_RIDES)
    is_on_time = (
        f"{elapsed_us('event_time', 'received_at')} <= {max_delay_s * SECOND_US}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (max_received_us,) = batch_df.selectExpr(epoch_us("max(received_at)")).first()

        def is_before_watermark(margin_us: int) -> str:
            if max_received_us is None:
                return "false"
            return f"{epoch_us('event_time')} < {max_received_us - max_delay_s * SECOND_US - margin_us}"

        is_mergeable = is_before_watermark(0)
        is_finished = is_before_watermark(gap_ms * 1000)
        segments_df = state.before(
            _messages_to_segments(batch_df.filter(is_on_time)), batch_id
        )
        merged_df = materialize(
            _merge_segments(segments_df.filter(is_mergeable), gap_ms)
        )
        open_segments_df = merged_df.filter(f"NOT {is_finished}").unionByName(
            segments_df.filter(f"NOT {is_mergeable}")
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                REJECTED_MESSAGES,
                batch_df.filter(f"({is_on_time}) IS NOT TRUE"),
                batch_id,
            ),
            lambda: warehouse.append(
                FINISHED_RIDES,
                _segments_to_rides(merged_df.filter(is_finished)),
                batch_id,
            ),
            lambda: warehouse.write(
                OPEN_RIDES,
                _segments_to_rides(
                    _merge_segments(state.hand_on(open_segments_df, batch_id), gap_ms)
                ),
            ),
        )

    return build_foreach_batch_writer(
        messages_df, warehouse, FINISHED_RIDES, process_batch
    )


def read_rides(warehouse: Warehouse) -> DataFrame:
    """Return all finished and open rides as of the last completed batch."""
    return warehouse.read(FINISHED_RIDES).unionByName(warehouse.read(OPEN_RIDES))


def _messages_to_segments(messages_df: DataFrame) -> DataFrame:
    return clean_messages(messages_df).select(
        "scooter_id",
        *_LAST_PING_COLUMNS,
        *to_aliased_columns({"ride_start": "event_time", **_INITIAL_TOTALS}),
    )


def _merge_segments(segments_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge segments of the same ride, adding the distance and moving time between them."""
    agg_exprs = {name: f"max_by({name}, event_us)" for name in _LAST_PING_COLUMNS}
    agg_exprs |= {
        "ride_start": "min(ride_start)",
        **{name: f"sum({name})" for name in _INITIAL_TOTALS},
    }
    agg_exprs["distance_km"] += f" + {total('seg_km')}"
    agg_exprs["moving_us"] += f" + {total(f'IF({IS_MOVING}, dt_us, 0)')}"
    return aggregate_rides(label_rides(segments_df, gap_ms), agg_exprs)


def _segments_to_rides(segments_df: DataFrame) -> DataFrame:
    return segments_df.selectExpr(
        "scooter_id",
        "ride_start",
        "event_time AS ride_end",
        "n_pings",
        "distance_km",
        f"moving_us / {SECOND_US} AS moving_s",
        f"({elapsed_us('ride_start', 'event_time')} - moving_us) / {SECOND_US} AS idle_s",
        "try_divide(speed_sum, n_speeds) AS avg_speed_kmh",
        "try_divide(oat_sum, n_oats) AS avg_oat_c",
    )
