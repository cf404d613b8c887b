"""Ranking that avoids sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns
from voltrail.scaling.series import Series
from voltrail.scaling.windows import running_sum
from voltrail.sources.scratch import materialize


def get_top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows by a total `order`, with a 1-based `position`. Each task emits at most `k` rows."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based `position` within each group, sorted by the SQL expressions in `order`, ascending, nulls last."""
    sort_keys = {f"_order_{i}": expr for i, expr in enumerate(order)}
    materialized = materialize(df.select("*", *to_aliased_columns(sort_keys)))
    series = Series(tuple(group_cols), tuple(sort_keys))
    position = {"position": running_sum("1")}
    return series.apply(
        materialized, lambda series_df, windows: windows.add(series_df, position)
    ).drop(*sort_keys)
