"""Skew-safe window transforms over ordered series of any length, such as the pings of a trip.

A regular window processes a whole series in one task. That is the cheapest plan, and `Series.apply` uses it for
all but hot keys, such as a trip the logger never ends, null ids or mass duplicates. Hot series are materialized
separately, once, and split at sampled boundaries into slices that are windowed in parallel. Sampling only affects
where the boundaries fall, never the result.

The task count scales with the row count. On its own, Spark never exceeds the session's shuffle partitions and
coalesces them by compressed size, but narrow rows need dozens of times that size once sorted and grouped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, quoted
from voltrail.scaling.hot_keys import find_hot_keys
from voltrail.scaling.joins import join_null_safe
from voltrail.scaling.windows import SLICE_COLUMN, SlicedWindows, Windows, lag
from voltrail.settings import hot_key_rows, shuffle_partitions, estimate_task_count
from voltrail.sources.scratch import materialize

# Hashing several slices to each shuffle partition balances partition sizes.
_SLICES_PER_PARTITION = 8
# Using only every nth sampled row as a boundary balances slice sizes.
_SAMPLES_PER_SLICE = 8

WindowTransform = Callable[[DataFrame, Windows], DataFrame]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` (null-safe) and totally ordered by the `order` columns, nulls last."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def apply(
        self,
        df: DataFrame,
        *transforms: WindowTransform,
        previous: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Apply `transforms` in order, passing each the current DataFrame and the `Windows` to use on it.

        `previous` maps column names to SQL expressions evaluated on the preceding row; these columns are added
        before the first transform. A transform must process each series independently and preserve unknown
        columns until the last window has run. All transforms share one shuffle and one sort. `df` is scanned
        more than once, so it should be cheap to read.
        """
        if not self.keys:
            # Spark would constant-fold a literal key and turn the joins on it into nested loop joins.
            keyed = df.withColumn(
                "_all", F.expr(f"pmod(hash({quoted(self.order[0])}), 1)")
            )
            return (
                Series(("_all",), self.order)
                .apply(keyed, *transforms, previous=previous)
                .drop("_all")
            )
        previous = previous or {}
        spark, n_rows = df.sparkSession, df.count()
        hot_keys = (
            find_hot_keys(df, self.keys, estimate_task_count(spark, n_rows))
            if n_rows > hot_key_rows(spark)
            else None
        )
        if hot_keys is None:
            return self._whole(df, n_rows, transforms, previous)
        unsliced = self._whole(
            join_null_safe(df, hot_keys.keys, self.keys, "left_anti"),
            n_rows,
            transforms,
            previous,
        )
        sliced = self._sliced(
            materialize(join_null_safe(df, hot_keys.keys, self.keys, "left_semi")),
            hot_keys.n_rows,
            previous,
        )
        return unsliced.unionByName(
            _run(transforms, sliced, SlicedWindows(self.keys, self.order)).drop(
                SLICE_COLUMN
            )
        )

    def _whole(
        self,
        df: DataFrame,
        n_rows: int,
        transforms: Sequence[WindowTransform],
        previous: Mapping[str, str],
    ) -> DataFrame:
        df = _repartition_if_large(df, n_rows, self.keys)
        windows = Windows(self.keys, self.order)
        return _run(
            transforms,
            windows.add(df, {name: lag(expr) for name, expr in previous.items()}),
            windows,
        )

    def _sliced(
        self, df: DataFrame, n_rows: int, previous: Mapping[str, str]
    ) -> DataFrame:
        """Add the `previous` columns and `_slice`, the number of boundaries that precede the row in its series."""
        spark = df.sparkSession
        slice_keys = (*self.keys, SLICE_COLUMN)
        n_slices = _SLICES_PER_PARTITION * max(
            shuffle_partitions(spark), estimate_task_count(spark, n_rows)
        )
        boundaries = self._cuts(df, n_rows, previous, n_slices)
        # Cast to the materialized type once to avoid a cast in every comparison.
        sort_key = F.expr(self._place).cast(
            boundaries.schema["_cuts"].dataType.elementType["place"].dataType
        )
        assigned = join_null_safe(df, boundaries, self.keys, "left").withColumns(
            {"_place": sort_key, SLICE_COLUMN: F.lit(0)}
        )
        # Unroll the binary search to keep it in generated code, which reads the boundaries without copying them.
        for stride in (2**power for power in range(n_slices.bit_length(), -1, -1)):
            is_past_boundary = f"get(_cuts, _slice + {stride - 1}).place < _place"
            assigned = assigned.withColumn(
                "_slice", F.expr(f"_slice + IF({is_past_boundary}, {stride}, 0)")
            )

        # A boundary is the last row of its slice, so it supplies the lag values for the first row of the next.
        boundary_cols = to_aliased_columns(
            {f"_cut_{name}": f"get(_cuts, _slice - 1).{name}" for name in previous}
        )
        columns = (*map(quoted, df.columns), SLICE_COLUMN)
        slice_lags = {
            "_is_inner": lag("true"),
            **{name: lag(expr) for name, expr in previous.items()},
        }
        slices = _repartition_if_large(
            assigned.select(*columns, *boundary_cols), n_rows, slice_keys
        )
        lagged = Windows(slice_keys, self.order).add(slices, slice_lags)
        return lagged.select(
            *columns,
            *to_aliased_columns(
                {name: f"IF(_is_inner, {name}, _cut_{name})" for name in previous}
            ),
        )

    def _cuts(
        self, df: DataFrame, n_rows: int, previous: Mapping[str, str], n_slices: int
    ) -> DataFrame:
        """Sample sorted boundaries (`_cuts`) per hot key, about `n_slices` in total, which bounds the broadcast."""
        sample = df.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
        boundary = F.struct(*to_aliased_columns({"place": self._place, **previous}))
        boundaries = F.filter(
            F.sort_array(F.collect_list(boundary)),
            lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
        )
        boundaries_by_key = sample.groupBy(*self.keys).agg(boundaries.alias("_cuts"))
        # Materialize so that the boundaries stay the same across passes and task retries.
        return F.broadcast(materialize(boundaries_by_key))

    @property
    def _place(self) -> str:
        return f"struct({', '.join(f'{quoted(name)} IS NULL, {quoted(name)}' for name in self.order)})"


def _repartition_if_large(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` if `df` is too large for one task. Windows over `keys` then need no further shuffle."""
    spark = df.sparkSession
    n_tasks = estimate_task_count(spark, n_rows)
    if n_tasks <= 1:
        return df
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(n_tasks, min_partitions), *map(quoted, keys))


def _run(
    transforms: Sequence[WindowTransform], df: DataFrame, windows: Windows
) -> DataFrame:
    for transform in transforms:
        df = transform(df, windows)
    return df
