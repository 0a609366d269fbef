"""Geospatial functions on unit vectors, which avoid edge cases at the antimeridian and poles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

Vector = Sequence[Column]


def unit_vector(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude in degrees to the x, y and z columns of a unit vector."""
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def vector_columns(prefix: str = "") -> Vector:
    """Return the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z`` as a vector."""
    return [F.col(prefix + axis) for axis in AXES]


def norm(vector: Vector) -> Column:
    """Compute the Euclidean norm of a vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def chord_length(a: Vector, b: Vector) -> Column:
    """Compute the Euclidean distance between two points."""
    return norm([p - q for p, q in zip(a, b)])


def great_circle_km(a: Vector, b: Vector) -> Column:
    """Compute great-circle distance between unit vectors, stable for close and antipodal points."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(chord_length(a, b), norm([p + q for p, q in zip(a, b)]))
    )
