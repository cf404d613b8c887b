"""Rounding and ratios."""


def round_half_up(value: str, digits: int) -> str:
    """Round a double to `digits` decimal places, with ties rounded away from zero."""
    return f"(round(({value}) * 1e{digits}) / 1e{digits})"


def round_total(value: str, digits: int) -> str:
    """Round a sum of decimal values deterministically.

    Such sums often land exactly on a rounding tie, where summation order would decide the last digit.
    Removing the floating-point error first makes the result independent of partitioning.
    """
    return f"(round(round(({value}) * 1e{digits}, 7)) / 1e{digits})"


def rounded_mean(value: str, digits: int) -> str:
    """Return the mean of decimal values, ignoring nulls, rounded with `round_total`."""
    return round_total(f"avg({value})", digits)


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`; null when `denominator` is 0."""
    return f"try_divide(1e2 * ({numerator}), {denominator})"


def rounded_percent(count: str, total_count: str, digits: int) -> str:
    """Return `count` as a percentage of `total_count`, using integer arithmetic so that ties always round up."""
    numerator = (
        f"CAST({count} AS decimal(20,0)) * {2 * 10 ** (digits + 2)} + ({total_count})"
    )
    return f"((({numerator}) div nullif(2 * ({total_count}), 0)) / 1e{digits})"


def is_finite(value: str) -> str:
    """Check whether a value is finite; false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def total(value: str) -> str:
    """Sum an expression, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"
