"""Coordinate and distance expressions using a spherical Earth model."""

EARTH_RADIUS_M = 6_371_000


def is_valid_position(lat: str, lon: str) -> str:
    """Check whether both coordinates are non-null and in range. Never evaluates to null."""
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180, false)"


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle (haversine) distance in metres; null if either point is invalid."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return f"""CASE WHEN {is_valid_position(lat1, lon1)} AND {is_valid_position(lat2, lon2)}
        THEN {2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D))) END"""


def to_cartesian_m(lat: str, lon: str) -> dict[str, str]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"({EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon})))",
        "y": f"({EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon})))",
        "z": f"({EARTH_RADIUS_M} * sin(radians({lat})))",
    }
