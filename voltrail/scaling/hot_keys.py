"""Skew detection: find keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.settings import hot_key_rows, shuffle_partitions

# Key sizes are estimated by sampling. This is the expected sample count for a key at the hot-key threshold.
_SAMPLES_AT_THRESHOLD = 400


@dataclass(frozen=True)
class HotKeys:
    """A table's hot `keys`, with a broadcast hint, and their estimated total row count."""

    keys: DataFrame
    n_rows: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> HotKeys | None:
    """Return the keys that exceed `hot_key_rows` and would each fill more than half a shuffle partition.

    There are at most twice as many such keys as partitions, which bounds the collect and the broadcast.
    The result only selects the execution strategy for a key; every row is processed either way.
    Set `min_partitions` when shuffling into more partitions than the session is configured for.
    """
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    max_keys = 2 * max(min_partitions, shuffle_partitions(spark))
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    candidates = (
        sample.groupBy(*keys)
        .agg(F.expr("count(*) AS _hits"))
        .filter(f"_hits > {threshold * fraction}")
    )
    hot_counts = candidates.orderBy(F.desc("_hits")).limit(max_keys).toArrow()
    if hot_counts.num_rows:
        hot_counts = hot_counts.filter(pc.field("_hits") > sample.count() // max_keys)
    if not hot_counts.num_rows:
        return None
    hot_keys_df = spark.createDataFrame(hot_counts, candidates.schema).drop("_hits")
    return HotKeys(
        F.broadcast(hot_keys_df), round(pc.sum(hot_counts["_hits"]).as_py() / fraction)
    )
