"""Helpers for building columns and reshaping rows.

Expressions are built as SQL strings so that each reaches Spark in a single call, whereas the Column API needs a
JVM round trip for every operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a number as a SQL double. A bare `0.5` would be parsed as a decimal, and infinity has no literal."""
    return f"double('{float(value)!r}')"


def bit_mask(conditions: Iterable[str]) -> str:
    """Build an integer bitmask whose n-th lowest bit is set when the n-th condition is true."""
    return f"({' | '.join(f'IF({condition}, {1 << n}, 0)' for n, condition in enumerate(conditions))})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of aliases to SQL expressions into aliased columns."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def unpivot_records(schema: str, records: Iterable[Sequence[str]]) -> Column:
    """Return a generator column that expands each input row into one row of `schema` per record of SQL expressions.

    Computing many metrics in one aggregation and then unpivoting scans the input once, whereas a union of
    separate aggregations would scan it once per metric.
    """
    structs = ", ".join(
        f"CAST(struct({', '.join(record)}) AS struct<{schema}>)" for record in records
    )
    return F.expr(f"inline(CAST(array({structs}) AS array<struct<{schema}>>))")


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
