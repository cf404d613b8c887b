"""SQL fragments shared by the plain SQL versions of the queries."""

from collections.abc import Iterable

from voltrail.schema import LOG_COLUMNS

IS_VALID_GPS_FIX = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


def decimal_round(expr: str, scale: int) -> str:
    """Build SQL that rounds a sum or mean of decimal values as a DECIMAL, avoiding floating-point rounding errors."""
    return f"round(({expr})::DECIMAL(38, 10), {scale})::DOUBLE"


def exact_percent(count: str, total: str, scale: int) -> str:
    """Build SQL for `count` as a percentage of `total`, rounded half up using integer arithmetic."""
    return f"(({count}::HUGEINT * {10 ** (scale + 3)} // nullif({total}, 0) + 5) // 10) / 1e{scale}"


def within(column: str, min_value: int, max_value: int) -> str:
    return f"if({column} >= {min_value} AND {column} <= {max_value}, {column}, NULL) AS {column}"


def temp_band_number(temp_c: str) -> str:
    return f"coalesce(1 + {' + '.join(f'({temp_c} >= {edge})::INT' for edge in (0, 10, 20, 30))}, 5)"


def temp_band_label(temp_c: str) -> str:
    return f"['1. < 0C', '2. 0-10C', '3. 10-20C', '4. 20-30C', '5. 30C+'][{temp_band_number(temp_c)}]"


def km_from_previous(window: str) -> str:
    """Build SQL for the haversine distance in kilometres from the previous row of a named window."""
    prev_lat = f"lag(lat) OVER {window}"
    prev_lon = f"lag(lon) OVER {window}"
    lat_term = f"sin((lat - {prev_lat}) * pi() / 360)"
    lon_term = f"sin((lon - {prev_lon}) * pi() / 360)"
    return f"12742 * asin(sqrt({lat_term} ** 2 + {lon_term} ** 2 * cos(lat * pi() / 180) * cos({prev_lat} * pi() / 180)))"


def unpivot_readings(
    table: str, id_columns: str, value_columns: Iterable[str] = LOG_COLUMNS
) -> str:
    """Build a subquery that unpivots `value_columns` into (`name`, `reading`) rows, retaining `id_columns`."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS name, {name}::DOUBLE AS reading FROM {table}"
        for name in value_columns
    )
    return f"({' UNION ALL '.join(selects)})"
