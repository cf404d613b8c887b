"""Timestamp arithmetic and date parsing from file names, all independent of the session time zone."""

SECOND_US = 1_000_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
HOUR_US = 3_600 * SECOND_US


def elapsed_us(start: str, end: str) -> str:
    """Return the microseconds elapsed between two `timestamp_ntz` values."""
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def epoch_us(timestamp: str) -> str:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return elapsed_us("timestamp_ntz '1970-01-01 00:00:00'", timestamp)


def file_name(path: str) -> str:
    """Return the part of a path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def week_start(name: str) -> str:
    """Parse the date from the first `_yymmdd_` in a weekly file name; null if it is missing or invalid."""
    digits = f"regexp_extract({name}, '_([0-9]{{6}})_', 1)"
    return f"try_cast(regexp_replace({digits}, '(..)(..)(..)', '20$1-$2-$3') AS date)"
