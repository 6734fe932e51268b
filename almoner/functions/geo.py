"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that latitude and longitude are in range. NaN is invalid, and nulls propagate."""
    return F.expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine great-circle distance, which stays accurate for nearby points."""
    haversine = f"""pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({other_lon} - {lon}) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt({haversine}))")
