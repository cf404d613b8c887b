"""Streaming sinks that write micro-batches to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.scaling.joins import Lookup
from voltrail.sources.scratch import materialize, scratch_scope
from voltrail.sources.warehouse import Warehouse


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID to `process_batch`, with a checkpoint named after the main `table`."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch, batch_id)

    checkpoint_path = warehouse.path(f"checkpoints/{table}")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_with_cleanup)


def upsert(
    aggregated_df: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that keeps `table` in sync with a streaming aggregation by upserting each batch's changed rows."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            warehouse.write(table, batch)
        else:
            updates_df = materialize(batch)
            warehouse.compact(table, if_due=True)
            warehouse.patch(table, updates_df, Lookup(updates_df.select(*keys), keys))

    return build_foreach_batch_writer(
        aggregated_df, warehouse, table, upsert_batch
    ).outputMode("update")


class BatchState:
    """Table-backed state carried from one micro-batch to the next.

    Used by jobs that need ordered rows. Storing state as a table lets it use the same skew-resistant windows
    as the batch jobs, whereas per-key state would send all rows of a high-volume scooter to one task. Writes
    alternate between two tables, so a retried batch reads the same state as its first attempt.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._tables = [f"state/{name}_{slot}" for slot in range(2)]

    def before(self, df: DataFrame, batch: int) -> DataFrame:
        """Return the union of the previous batch's state and `df`."""
        return (
            df
            if batch == 0
            else self._warehouse.read(self._tables[(batch - 1) % 2]).unionByName(df)
        )

    def hand_on(self, df: DataFrame, batch: int) -> DataFrame:
        return self._warehouse.write(self._tables[batch % 2], df)
