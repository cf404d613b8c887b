"""Bounded-size pushdown predicates that let Parquet skip data that can't match a set of keys."""

from pyspark.sql import DataFrame

from voltrail.functions.rows import double, to_aliased_columns

_MAX_RANGES = 32


def build_range_predicate(df: DataFrame, column: str) -> str:
    """Build an SQL predicate of a few ranges that matches every value in an integer `column`, including null."""
    bounds = {"low": f"min({column})", "high": f"max({column})"}
    low, high = df.agg(*to_aliased_columns(bounds)).first()
    bucket = f"width_bucket({column}, {double(low or 0)}, {double(high or 0)}, {_MAX_RANGES})"
    ranges = (
        df.groupBy(
            *to_aliased_columns({"is_null": f"{column} IS NULL", "bucket": bucket})
        )
        .agg(*to_aliased_columns(bounds))
        .collect()
    )
    predicates = (
        (
            f"{column} IS NULL"
            if row.is_null
            else f"{column} BETWEEN {row.low} AND {row.high}"
        )
        for row in ranges
    )
    return " OR ".join(["false", *predicates])
