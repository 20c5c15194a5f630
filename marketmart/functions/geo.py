"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

ROUTE_COLUMNS = (
    "seller_latitude",
    "seller_longitude",
    "customer_latitude",
    "customer_longitude",
)


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance between points given in degrees: exactly 0 if equal, null if any input is null."""
    lat_haversine = F.pow(sin(radians(latitude_b - latitude_a) / 2), 2)
    lng_haversine = F.pow(sin(radians(longitude_b - longitude_a) / 2), 2)
    half_chord = sqrt(
        F.abs(
            lat_haversine
            + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lng_haversine
        )
    )
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of asin.
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)


def route_distance_km() -> Column:
    """Return the seller-to-customer distance. Requires the ``ROUTE_COLUMNS``."""
    return great_circle_km(*map(col, ROUTE_COLUMNS))
