"""Window functions over ordered series, either whole or split into slices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, quoted
from voltrail.scaling.joins import Lookup
from voltrail.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """An SQL `call` and its window `frame`. `reach` is the maximum row offset it reads, or None for a running sum."""

    call: str
    reach: int | None
    frame: str = ""


def lag(expr: str, offset: int = 1) -> WindowFunction:
    return WindowFunction(f"lag({expr}, {offset})", offset)


def lead(expr: str, offset: int = 1) -> WindowFunction:
    return WindowFunction(f"lead({expr}, {offset})", offset)


def last_non_null(expr: str, max_lookback: int) -> WindowFunction:
    """Return the last non-null `expr`. The result is defined only if it is at most `max_lookback` rows back."""
    return WindowFunction(f"last({expr}, true)", max_lookback, _CUMULATIVE_FRAME)


def running_sum(expr: str) -> WindowFunction:
    """Return the running sum of a non-null integer expression over the series, including the current row."""
    return WindowFunction(f"sum({expr})", None, _CUMULATIVE_FRAME)


class Windows:
    """Windows over series that each fit in a single task. Nulls sort last."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        order_by = ", ".join(f"{quoted(name)} NULLS LAST" for name in order)
        self._window = (
            f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}"
        )
        self._keys, self._order = keys, order

    def within(self, *keys: str) -> "Windows":
        """Return windows that subpartition each series by additional `keys`, without another shuffle."""
        return type(self)((*self._keys, *keys), self._order)

    def add(self, df: DataFrame, functions: Mapping[str, WindowFunction]) -> DataFrame:
        """Add a column for each of `functions`."""
        window_exprs = {
            name: f"{func.call} OVER ({self._window} {func.frame})"
            for name, func in functions.items()
        }
        return df.select("*", *to_aliased_columns(window_exprs))


class SlicedWindows(Windows):
    """Windows over series that are partitioned across tasks by an increasing `_slice` number.

    Each slice is windowed independently. This only affects rows near slice boundaries and leaves running sums
    off by a constant, so one extra pass over the sliced series computes the corrections. These amount to a few
    rows per slice, with a few slices per task.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        super().__init__((*keys, SLICE_COLUMN), order)
        self._keys = keys
        self._whole = Windows(keys, order)
        self._slice = (*keys, SLICE_COLUMN)
        self._row = (*keys, *order)

    def add(self, df: DataFrame, functions: Mapping[str, WindowFunction]) -> DataFrame:
        sums = {name: func for name, func in functions.items() if func.reach is None}
        shifts = {name: func for name, func in functions.items() if name not in sums}
        boundary_rows = materialize(self._mend_ends(df, shifts, sums))
        n_boundary_rows = boundary_rows.count()
        df = super().add(df, functions)
        if shifts:
            corrections = Lookup(
                boundary_rows.select(*self._row, F.struct(*shifts).alias("_mend")),
                self._row,
                n_boundary_rows,
            )
            corrected_shifts = {
                name: F.expr(f"IF(_mend IS NULL, {name}, _mend.{name})")
                for name in shifts
            }
            df = (
                corrections.join(df, "left").withColumns(corrected_shifts).drop("_mend")
            )
        if sums:
            offsets_df = boundary_rows.filter("_is_last").select(
                *self._slice, F.struct(*sums).alias("_offset")
            )
            offsets = Lookup(offsets_df, self._slice, n_boundary_rows)
            corrected_sums = {
                name: F.expr(f"{name} + coalesce(_offset.{name}, 0)") for name in sums
            }
            df = offsets.join(df, "left").withColumns(corrected_sums).drop("_offset")
        return df

    def _mend_ends(
        self,
        df: DataFrame,
        shifts: Mapping[str, WindowFunction],
        sums: Mapping[str, WindowFunction],
    ) -> DataFrame:
        """Return boundary rows with corrected `shifts`. Each slice's last row holds the `sums` of earlier slices."""
        # A row within `max_offset` of a boundary depends on other slices. Every row it can depend on is within
        # twice that distance of a boundary, so windowing only those rows as one series gives the correct values.
        max_offset = max((func.reach for func in shifts.values()), default=1)
        slice_functions = {f"_own_{name}": func for name, func in sums.items()}
        slice_functions |= {
            f"_has_back_{n}": lag("true", n) for n in (max_offset, 2 * max_offset)
        }
        slice_functions |= {
            f"_has_ahead_{n}": lead("true", n) for n in (1, max_offset, 2 * max_offset)
        }

        def is_near_boundary(offset: int) -> str:
            return f"_has_back_{offset} IS NULL OR _has_ahead_{offset} IS NULL"

        context_rows = (
            super()
            .add(df, slice_functions)
            .filter(is_near_boundary(2 * max_offset))
            .selectExpr("*", "_has_ahead_1 IS NULL AS _is_last")
        )
        cumulative_sums = {
            name: running_sum(f"IF(_is_last, _own_{name}, 0)") for name in sums
        }
        boundary_rows = self._whole.add(
            context_rows, {**shifts, **cumulative_sums}
        ).filter(is_near_boundary(max_offset))
        prefix_sums = to_aliased_columns(
            {name: f"{name} - _own_{name}" for name in sums}
        )
        return boundary_rows.select(
            *self._row, SLICE_COLUMN, "_is_last", *shifts, *prefix_sums
        )
