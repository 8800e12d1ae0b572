"""Great-circle distances between cities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two non-null ``(latitude, longitude)`` structs."""
    sin_half_dlat = F.sin(F.radians(destination.latitude - origin.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(destination.longitude - origin.longitude) / 2)
    cos_lat_product = F.cos(F.radians(origin.latitude)) * F.cos(
        F.radians(destination.latitude)
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.abs(haversine))))
