"""Deduplicate at-least-once scooter messages into a table with one row per ping."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.operators.cleaning import deduplicate_by_key
from voltrail.scaling.joins import Lookup
from voltrail.schema import MESSAGE_KEY
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import build_foreach_batch_writer

DEDUPLICATED_PINGS = "live_scooter_pings"


def deduplicate_messages(
    messages_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the first occurrence of every message with a non-null `event_time`, adding its `event_day`.

    Duplicates may arrive days later, so no watermark could safely expire a key. The output table serves as
    the state instead: each batch looks up its keys there, reading only the partitions for its event days.
    """

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_by_key(batch_df, MESSAGE_KEY, "ingest_seq")
        if batch_id > 0:
            n_messages, event_days = batch_df.selectExpr(
                "count(*)", "collect_set(string(event_day))"
            ).first()
            existing_df = warehouse.read(
                DEDUPLICATED_PINGS,
                before_batch=batch_id,
                partitions=lambda day: day in event_days,
            )
            duplicates_df = Lookup(
                batch_df.select(*MESSAGE_KEY), MESSAGE_KEY, n_messages
            ).matching(existing_df)
            new_df = new_df.join(duplicates_df, list(MESSAGE_KEY), "left_anti")
        warehouse.append(
            DEDUPLICATED_PINGS,
            new_df.select(batch_df.columns),
            batch_id,
            partition_by="event_day",
        )

    timestamped_df = messages_df.filter("event_time IS NOT NULL").selectExpr(
        "*", "date(event_time) AS event_day"
    )
    return build_foreach_batch_writer(
        timestamped_df, warehouse, DEDUPLICATED_PINGS, append_new_messages
    )
