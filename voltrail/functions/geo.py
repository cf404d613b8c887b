"""Geospatial distances and grid cells."""

from voltrail.functions.limits import is_within_limits

EARTH_RADIUS_KM = 6371

# Grid resolution of the coverage map; a cell spans just under a kilometre north to south.
MAP_CELLS_PER_DEGREE = 128

# True if a row's `lat` and `lon` are valid coordinates.
HAS_GPS_FIX = f"({is_within_limits('lat')} AND {is_within_limits('lon')})"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance in km between two points given in degrees; null if any coordinate is null."""

    def haversine(start: str, end: str) -> str:
        return f"pow(sin(radians({end} - {start}) / 2), 2)"

    cos_lat_product = f"cos(radians({lat_a})) * cos(radians({lat_b}))"
    half_chord = f"sqrt({haversine(lat_a, lat_b)} + {cos_lat_product} * {haversine(lon_a, lon_b)})"
    # Rounding error can push the half chord of antipodal points just past 1, outside the domain of asin.
    distance = f"{2 * EARTH_RADIUS_KM} * asin(least({half_chord}, 1e0))"
    return f"IF({lat_a} + {lon_a} + {lat_b} + {lon_b} IS NULL, NULL, {distance})"


def to_cell_index(degrees: str, cells_per_degree: int = MAP_CELLS_PER_DEGREE) -> str:
    """Return the grid cell index for a latitude or longitude."""
    return f"floor(({degrees}) * {cells_per_degree})"


def pack_cell(y: str, x: str) -> str:
    """Pack two cell indices into one bigint that sorts by `y`, then `x`."""
    return f"(({y}) * {2**32} + ({x}) + {2**31})"


def to_packed_cell(
    lat: str, lon: str, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> str:
    """Return the packed grid cell containing a position."""
    return pack_cell(
        to_cell_index(lat, cells_per_degree), to_cell_index(lon, cells_per_degree)
    )


def packed_cell_offset(north: int, east: int) -> int:
    """Return the offset to add to a packed cell to shift it by the given number of cells north and east."""
    return north * 2**32 + east


def unpack_cell(packed: str) -> tuple[str, str]:
    """Return the `y` and `x` indices of a packed cell."""
    return f"shiftright({packed}, 32)", f"(pmod({packed}, {2**32}) - {2**31})"
