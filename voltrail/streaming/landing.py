"""Ingest weekly log files into the bronze layer as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltrail.operators import landing
from voltrail.plans.concurrency import run_concurrently
from voltrail.plans.tables import BRONZE, HEADERS, QUARANTINE
from voltrail.schema import TRIP_KEY
from voltrail.sources.logs import number_lines, filter_weekly_files
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.sinks import build_foreach_batch_writer


def land_files(
    raw_df: DataFrame, warehouse: Warehouse, match_by_header: bool = False
) -> DataStreamWriter:
    """Append text files from `read_log_stream` to bronze, quarantining malformed lines and recording header checks.

    Fields are mapped by position, or by name with `match_by_header`. Each file arrives in a single batch, so its
    header is always available.
    """

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = number_lines(batch_df).lines
        run_concurrently(
            warehouse.spark,
            lambda: _append_to_bronze(
                warehouse,
                landing.by_title(lines_df) if match_by_header else lines_df,
                batch_id,
            ),
            lambda: warehouse.append(
                HEADERS, landing.check_headers(lines_df), batch_id
            ),
        )

    return build_foreach_batch_writer(raw_df, warehouse, BRONZE, land_batch)


def land_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append numbered lines, in any order, to the bronze and quarantine tables. Fields are mapped by position."""
    return build_foreach_batch_writer(
        filter_weekly_files(lines_df),
        warehouse,
        BRONZE,
        lambda batch_df, batch_id: _append_to_bronze(warehouse, batch_df, batch_id),
    )


def _append_to_bronze(warehouse: Warehouse, lines_df: DataFrame, batch_id: int) -> None:
    sorted_df = landing.land(lines_df).sortWithinPartitions("source_file", *TRIP_KEY)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            BRONZE, sorted_df, batch_id, partition_by="source_file"
        ),
        lambda: warehouse.append(
            QUARANTINE, landing.quarantine_malformed_lines(lines_df), batch_id
        ),
    )
