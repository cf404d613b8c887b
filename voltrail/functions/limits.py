"""Range checks against the physical limits of each signal."""

from voltrail.functions.rows import double
from voltrail.schema import PHYSICAL_LIMITS


def is_within_limits(signal: str) -> str:
    """Check whether a reading is within its physical limits; null for null and false for NaN."""
    low, high = PHYSICAL_LIMITS[signal]
    return f"({signal} >= {double(low)} AND {signal} <= {double(high)})"


def null_if_out_of_range(signal: str) -> str:
    """Replace readings outside their physical limits with null. Columns without limits are unchanged."""
    return (
        f"IF({is_within_limits(signal)}, {signal}, NULL)"
        if signal in PHYSICAL_LIMITS
        else signal
    )
