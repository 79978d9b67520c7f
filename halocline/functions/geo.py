"""Geospatial helpers for coordinates and distances on a spherical Earth."""

import math

EARTH_RADIUS_KM = 6371.0088


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that latitude and longitude are in range. Fill values and NaN are invalid."""
    return f"({latitude} >= -90 AND {latitude} <= 90 AND {longitude} >= -180 AND {longitude} <= 180)"


def distance_m(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> str:
    """Return the great-circle distance in whole metres, so sums and ties are exact; null if any coordinate is null."""
    haversine = f"""(pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({to_latitude}))
        * pow(sin(radians({to_longitude} - {longitude}) / 2), 2))"""
    # For antipodal points, floating-point error can push the haversine above 1.
    half_angle = f"nanvl(asin(sqrt({haversine})), pi() / 2)"
    return f"floor({2000 * EARTH_RADIUS_KM}D * {half_angle} + 0.5D)"


def distance_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> str:
    """Return the great-circle distance in kilometres, rounded to the nearest metre."""
    return f"({distance_m(latitude, longitude, to_latitude, to_longitude)} / 1000D)"


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> tuple[str, str, str]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding special cases at the date line and poles."""
    return (
        f"cos(radians({latitude})) * cos(radians({longitude}))",
        f"cos(radians({latitude})) * sin(radians({longitude}))",
        f"sin(radians({latitude}))",
    )


def chord_length(kilometres: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)


def band(value: str, width: int) -> str:
    """Bin a value by rounding it down to a multiple of ``width``."""
    return f"int(floor({value} / {width:d}) * {width:d})"


def grid_cell_labels() -> str:
    """Return the 10-degree and 2-degree grid cells as tokens such as "10S170Ex10"; null if the position is missing."""

    def format_cell_label(degrees: int) -> str:
        south = band("latitude", degrees)
        west = band("longitude", degrees)
        return f"concat(abs({south}), if({south} < 0, 'S', 'N'), abs({west}), if({west} < 0, 'W', 'E'), 'x{degrees}')"

    return f"concat({format_cell_label(10)}, ' ', {format_cell_label(2)})"
