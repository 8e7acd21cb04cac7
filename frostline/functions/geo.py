"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.parsing import col_of

# Mean Earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(col_of(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    root = F.sqrt(a)
    # Clamp rounding above 1 without ``least``, which would turn NULL into 1.
    return 2 * radius * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(col_of(lat)), F.radians(col_of(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line length, on the unit sphere, of a great-circle distance."""
    return 2 * math.sin(min(km / radius, math.pi) / 2)


def cell(lat, lon, size: float) -> Column:
    """The cube of edge ``size`` that holds a point of the unit sphere."""
    return F.struct(*[F.floor(c / size).alias(n) for n, c in zip("xyz", unit_vector(lat, lon))])


def cells_within(lat, lon, km: float, size: float) -> Column:
    """All cubes of edge ``size`` that can hold points at most ``km`` away.

    Joining one side's ``cell`` with the other's ``cells_within`` finds every
    such pair once, also near the poles and across the 180th meridian.
    """
    reach = chord(km) * (1 + 1e-9) + 1e-12
    x, y, z = (F.sequence(F.floor((c - reach) / size), F.floor((c + reach) / size))
               for c in unit_vector(lat, lon))
    return F.flatten(F.transform(x, lambda a: F.flatten(F.transform(y, lambda b: F.transform(
        z, lambda c: F.struct(a.alias("x"), b.alias("y"), c.alias("z")))))))
