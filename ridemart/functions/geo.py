"""Great-circle geometry on station coordinates, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlam = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere, for chord-distance bounds."""
    phi, lam = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
