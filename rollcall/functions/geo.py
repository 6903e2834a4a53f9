"""Geospatial expressions for latitude and longitude coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check coordinate bounds: false if either value is NaN or out of range, otherwise null if either is null."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def degree_cell(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Return the south and west edges of a point's one-degree grid cell, clamping 90N and 180E to the last cell."""
    south = F.least(F.floor(latitude), F.lit(89)).cast("int")
    west = F.least(F.floor(longitude), F.lit(179)).cast("int")
    return south, west


def coarsen_cell_edge(edge: Column, degrees: Column | int) -> Column:
    """Round a one-degree cell edge down to the edge of its enclosing cell in a coarser grid."""
    return edge - F.pmod(edge, F.lit(degrees))


def to_unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to an (x, y, z) unit vector, normalizing equivalent pole and antimeridian coordinates."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == 180, -180.0)
        .otherwise(longitude)
    )
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def great_circle_km(squared_chord: Column) -> Column:
    """Compute the great-circle distance in km from the squared chord length between two unit vectors."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0)))
