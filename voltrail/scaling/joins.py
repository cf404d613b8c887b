"""Equi-joins that broadcast only after a size check and otherwise salt hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, quoted
from voltrail.scaling.hot_keys import HotKeys, find_hot_keys
from voltrail.settings import max_broadcast_rows, shuffle_partitions
from voltrail.sources.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `left` only."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str], spread_by: str
) -> DataFrame:
    """Add group-level SQL `aggregations` to every row, as a skew-safe alternative to a window aggregate.

    Rows are salted on the `spread_by` column, and a group's aggregates are replicated only to the salts it uses,
    so small groups add no overhead. `df` is scanned twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), 4 * shuffle_partitions(df.sparkSession))
    )
    group_totals = salted.groupBy(*keys).agg(
        *to_aliased_columns({**aggregations, "_salt": "collect_set(_salt)"})
    )
    return join_null_safe(
        salted, group_totals.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


class Lookup:
    """A narrow lookup table of unknown size, joined on `keys` to a fact table that may be skewed.

    The table is counted once, unless the caller supplies an upper bound in `max_rows`. A small table is
    broadcast. A large one uses a shuffle join with hot keys salted. Both strategies are null-safe and return
    the same rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], max_rows: int | None = None):
        self.rows = df
        self.keys = tuple(keys)
        self.is_small = (
            df.count() if max_rows is None else max_rows
        ) <= max_broadcast_rows(df.sparkSession)

    @classmethod
    def computed_once(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from an expensive DataFrame, materializing it so that the count doesn't recompute it."""
        return cls(materialize(df), keys)

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup of the distinct `keys` in `df`."""
        return cls.computed_once(df.select(*keys).distinct(), keys)

    def join(
        self, facts: DataFrame, how: str = "inner", *, is_stored: bool = False
    ) -> DataFrame:
        """Join `facts` to the lookup table; `how` is inner, left, left_semi or left_anti.

        Hot-key detection needs an extra scan of `facts`, so it is materialized first unless `is_stored` is set.
        """
        if self.is_small:
            return join_null_safe(facts, F.broadcast(self.rows), self.keys, how)
        facts = facts if is_stored else materialize(facts)
        hot_keys = find_hot_keys(facts, self.keys)
        return (
            join_null_safe(facts, self.rows, self.keys, how)
            if hot_keys is None
            else self._salted_join(facts, hot_keys, how)
        )

    def matching(self, facts: DataFrame) -> DataFrame:
        """Semi-join `facts` to the lookup table. The key columns of `facts` should be cheap to scan twice."""
        return self.join(facts, "left_semi", is_stored=True)

    def _salted_join(self, facts: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        salt_counts = hot_keys.keys.withColumn(
            "_salts", F.lit(4 * shuffle_partitions(facts.sparkSession)).cast("bigint")
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                join_null_safe(df, salt_counts, self.keys, "left")
                .withColumn("_salt", F.expr(salt_expr))
                .drop("_salts")
            )

        # Hash the row's content for a deterministic salt, so a retried task sends each row to the same partition.
        salted_facts = add_salt(
            facts,
            f"pmod(xxhash64({', '.join(map(quoted, facts.columns))}), coalesce(_salts, 1))",
        )
        replicated_lookup = add_salt(
            self.rows, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return join_null_safe(
            salted_facts, replicated_lookup, [*self.keys, "_salt"], how
        ).drop("_salt")
