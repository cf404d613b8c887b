"""Running totals over a whole table, without a single-partition window."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    partition_col: str,
    order: Sequence[str],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of the integer `amount`, ordered by `partition_col`, then `order`.

    `partition_col` must split the sort order into ranges that each fit in a task. One total per range is collected
    and broadcast, so use only a few ranges per task. `df` is scanned twice and must not change between scans.
    """
    totals = df.groupBy(partition_col).agg(F.expr(f"sum({amount}) AS _before"))
    subtotals = totals.toArrow().sort_by(partition_col)
    prefix_sums = subtotals.set_column(
        1,
        "_before",
        pc.subtract(pc.cumulative_sum(subtotals["_before"]), subtotals["_before"]),
    )
    offsets = F.broadcast(df.sparkSession.createDataFrame(prefix_sums, totals.schema))
    local_sum = f"sum({amount}) OVER (PARTITION BY {partition_col} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    return df.join(offsets, partition_col).select(
        *df.columns, F.expr(f"_before + {local_sum}").alias(output_col)
    )
