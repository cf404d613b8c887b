"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from voltrail.schema import INPUT_SCHEMAS
from voltrail.settings import max_batch_bytes
from voltrail.sources.logs import WEEKLY_FILES, with_file_metadata


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, *, in_order: bool = False
) -> DataFrame:
    """Stream an input table with its declared schema, picking up files as they are added.

    A backlog is split into batches of `max_batch_bytes`. The split is by file and doesn't guarantee row order,
    so with `in_order` all pending files are read in a single batch.
    """
    reader = spark.readStream if in_order else _build_rate_limited_reader(spark)
    # Use a glob so the path can be either a single file or a folder.
    return reader.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def read_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of weekly text files as they arrive under `folder`, without line numbers."""
    return with_file_metadata(
        _build_rate_limited_reader(spark).options(**WEEKLY_FILES).text(folder)
    )


def _build_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes(spark))
