"""Performance tuning settings, read from the Spark session and configurable with `--conf`. None affects results."""

import math

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.voltrail.hotKeyRows"
TASK_ROWS = "spark.voltrail.taskRows"
MAX_BROADCAST_ROWS = "spark.voltrail.maxBroadcastRows"
MAX_PATCHES = "spark.voltrail.maxPatches"
MAX_BATCH_BYTES = "spark.voltrail.maxBatchBytes"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split across tasks.

    At the default, a single task takes seconds, which is faster than splitting the key.
    """
    return max(1, int(spark.conf.get(HOT_KEY_ROWS, "1000000")))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort and group `n_rows`. By default each uses a few hundred megabytes."""
    return math.ceil(n_rows / max(1, int(spark.conf.get(TASK_ROWS, "500000"))))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def max_patches(spark: SparkSession) -> int:
    """Return the number of patches a stored table may accumulate before the next update compacts them."""
    return int(spark.conf.get(MAX_PATCHES, "32"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of pending files that a stream reads in one micro-batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(2**40)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
