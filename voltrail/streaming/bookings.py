"""Join streaming scooter messages to bookings by time range, regardless of which side arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.functions.rows import to_aliased_columns
from voltrail.operators.bookings import IS_VALID_BOOKING, aggregate_booking_pings
from voltrail.plans.concurrency import run_concurrently
from voltrail.scaling.intervals import IntervalOverlaps
from voltrail.scaling.joins import Lookup
from voltrail.scaling.ranges import Intervals
from voltrail.schema import MESSAGE_KEY
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import build_foreach_batch_writer

BOOKING_PINGS = "live_booking_pings"

_PINGS_STATE = "state/pings_for_bookings"
_BOOKINGS_STATE = "state/usable_bookings"


def maintain_booking_pings(
    messages_df: DataFrame, bookings_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the ping count, time span and maximum speed for every valid booking.

    Late data must not be dropped, so a stream-stream join would keep both inputs in its state store
    indefinitely. They are appended to tables instead, and each batch recomputes only the bookings it may affect.
    Both tables are partitioned by day, and reads are pruned to the days those bookings cover.
    """
    pings_df = messages_df.filter("event_time IS NOT NULL").selectExpr(
        *MESSAGE_KEY,
        "ingest_seq",
        "speed_kmh",
        f"{_epoch_day_sql('event_time')} AS event_day",
    )
    valid_bookings_df = bookings_df.filter(IS_VALID_BOOKING).selectExpr(
        "*", f"{_epoch_day_sql('ended_at')} AS end_day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        new_pings_df = incoming_df.filter("ride_id IS NULL").select(pings_df.columns)
        new_bookings_df = incoming_df.filter("ride_id IS NOT NULL").select(
            valid_bookings_df.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                _PINGS_STATE, new_pings_df, batch_id, partition_by="event_day"
            ),
            lambda: warehouse.append(
                _BOOKINGS_STATE, new_bookings_df, batch_id, partition_by="end_day"
            ),
        )
        if batch_id == 0:
            warehouse.write(
                BOOKING_PINGS, aggregate_booking_pings(new_pings_df, new_bookings_df)
            )
        else:
            _recompute_booking_pings(
                warehouse,
                materialize(
                    new_bookings_df.unionByName(
                        _find_overlapping_bookings(warehouse, new_pings_df, batch_id)
                    )
                ),
            )

    return build_foreach_batch_writer(
        pings_df.unionByName(valid_bookings_df, allowMissingColumns=True),
        warehouse,
        BOOKING_PINGS,
        process_batch,
    )


def _find_overlapping_bookings(
    warehouse: Warehouse, pings_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return bookings from earlier batches that overlap any of their scooter's daily time ranges in `pings_df`."""
    (first_day,) = pings_df.selectExpr("min(event_day)").first()
    existing_df = warehouse.read(
        _BOOKINGS_STATE,
        batch_id,
        partitions=lambda day: first_day is not None and int(day) >= first_day,
    )
    time_bounds = {"first_ping": "min(event_time)", "last_ping": "max(event_time)"}
    daily_intervals = Intervals(
        materialize(
            pings_df.groupBy("scooter_id", "event_day").agg(
                *to_aliased_columns(time_bounds)
            )
        ),
        *time_bounds,
    )
    overlaps = IntervalOverlaps(
        daily_intervals,
        Intervals(existing_df.distinct(), "started_at", "ended_at"),
        "scooter_id",
        "ride_id",
    )
    return existing_df.join(
        overlaps.per_other().filter("n_overlaps > 0"), "ride_id", "left_semi"
    )


def _recompute_booking_pings(warehouse: Warehouse, bookings_df: DataFrame) -> None:
    day_ranges = (
        bookings_df.groupBy(
            *to_aliased_columns({"start_day": _epoch_day_sql("started_at")})
        )
        .max("end_day")
        .collect()
    )
    pings_df = warehouse.read(
        _PINGS_STATE,
        partitions=lambda day: any(
            start <= int(day) <= end for start, end in day_ranges
        ),
    )
    candidate_pings_df = Lookup.of_keys(bookings_df, ["scooter_id"]).matching(pings_df)
    warehouse.compact(BOOKING_PINGS, if_due=True)
    warehouse.patch(
        BOOKING_PINGS,
        aggregate_booking_pings(candidate_pings_df, bookings_df),
        Lookup.of_keys(bookings_df, ["ride_id"]),
    )


def _epoch_day_sql(timestamp_column: str) -> str:
    return f"unix_date(date({timestamp_column}))"
