"""Parse the CSV cells of a log line into typed values without failing on malformed input."""

from collections.abc import Mapping

from voltrail.functions.numbers import is_finite
from voltrail.functions.rows import text

# Tokens the loggers write for a missing reading.
MISSING_TOKENS = ("", "NaN")

# Characters allowed in numbers, padding and the missing-value token. Java regexes match a list faster than a range.
_NUMERIC_CHARS = "-+0123456789.eE Na"


def has_cells(line: str, count: int) -> str:
    """Check whether a line has at least `count` cells, scanning only up to the last comma needed."""
    return f"(octet_length(substring_index({line}, ',', {count - 1})) < octet_length({line}))"


def count_cells(line: str) -> str:
    return f"(octet_length({line}) - octet_length(replace({line}, ',', '')) + 1)"


def sanitize_cells(line: str, count: int) -> str:
    """Return the first `count` cells of a line, blanking any that contain non-numeric characters.

    The JVM parses more than plain numbers ('1.5f', hexadecimal, tab padding), but all such forms need characters
    outside `_NUMERIC_CHARS`. A single check per line lets nearly all lines skip the regex replacement.
    """
    truncated = f"substring_index({line}, ',', {count})"
    sanitized = (
        f"regexp_replace({truncated}, '(?<![^,])[{_NUMERIC_CHARS}]*+[^,]++', '')"
    )
    return f"IF({line} RLIKE r'\\A[{_NUMERIC_CHARS},]*\\z', {truncated}, {sanitized})"


def parse_cells(line: str, column_types: Mapping[str, str]) -> str:
    """Parse a line's leading cells into a struct with the given names and types. Malformed cells become null."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return f"from_csv({sanitize_cells(line, len(column_types))}, '{schema}', map('nullValue', 'NaN'))"


def finite_or_null(number: str) -> str:
    return f"IF({is_finite(number)}, {number}, NULL)"


def to_bigint(cell: str) -> str:
    """Cast a sanitized cell to bigint, rounding half away from zero; null if it is non-numeric or overflows."""
    # Decimal preserves every digit but can't handle extreme exponents, so check the magnitude as a double first.
    magnitude = "abs(try_cast(cell AS double))"
    via_decimal = "try_cast(try_cast(cell AS decimal(20,0)) AS bigint)"
    bigint_expr = f"coalesce(try_cast(cell AS bigint), CASE WHEN {magnitude} < 0.25 THEN 0 WHEN {magnitude} < 1e19 THEN {via_decimal} END)"
    # The lambda stops whole-stage codegen from fusing a line's casts and the scan into a method too large to compile.
    return f"transform(array({cell}), cell -> {bigint_expr})[0]"


def is_missing(cell: str) -> str:
    """Check whether a cell holds a missing-value token, as opposed to a malformed value."""
    return f"(trim({cell}) IN ({', '.join(map(text, MISSING_TOKENS))}))"
