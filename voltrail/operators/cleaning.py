"""Deduplicate rows and nullify out-of-range readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, quoted
from voltrail.scaling.joins import Lookup
from voltrail.sources.rules import RangeRule


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_column: str, *, latest: bool = False
) -> DataFrame:
    """Keep the first (or `latest`) row per key by `order_column`, and add the key's row count as `n_copies`.

    `df` should be materialized, and `order_column` must be unique. Duplicate keys are rare and are found without
    reading the payload columns, with partial aggregation before the shuffle. As long as those keys can be
    broadcast, the wide rows are never shuffled.
    """
    key_aggs = {
        "_winner": f"{'max' if latest else 'min'}({quoted(order_column)})",
        "_n_copies": "count(*)",
    }
    duplicate_keys = Lookup.computed_once(
        df.groupBy(*keys).agg(*to_aliased_columns(key_aggs)).filter("_n_copies > 1"),
        keys,
    )
    deduplicated = duplicate_keys.join(df, "left", is_stored=True).filter(
        f"_winner IS NULL OR _winner = {quoted(order_column)}"
    )
    return deduplicated.withColumn("n_copies", F.expr("coalesce(_n_copies, 1)")).drop(
        *key_aggs
    )


def nullify_out_of_range(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Set readings that violate their range rule to null, and count them per row in `n_nulled`."""
    columns = {name: quoted(name) for name in df.columns}
    columns |= {
        rule.column: f"IF({rule.is_broken}, NULL, {quoted(rule.column)})"
        for rule in rules
    }
    columns["n_nulled"] = " + ".join(
        ["0", *(f"IF({rule.is_broken}, 1, 0)" for rule in rules)]
    )
    return df.select(to_aliased_columns(columns))
