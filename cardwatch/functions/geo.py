"""Distances to a reference point in column arithmetic (no Python UDF)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used by the scoring distance, km.
EARTH_RADIUS_KM = 6371.0

# WGS-84 ellipsoid: semi-major axis (km) and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
# Half a meridian: the geodesic between two antipodal points on the equator, km.
WGS84_HALF_MERIDIAN_KM = 20003.931458625


def haversine_km(lat: Column, lon: Column, lat2: float = 0.0, lon2: float = 0.0) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, in the atan2 form.

    NULL in gives NULL out. The haversine term is clamped to [0, 1] because
    rounding can push it just past 1 for antipodal points.
    """
    phi1, phi2 = F.radians(lat), F.radians(F.lit(lat2))
    dphi = F.radians(F.lit(lat2) - lat)
    dlmb = F.radians(F.lit(lon2) - lon)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def geodesic_to_origin_km(lat: Column, lon: Column) -> Column:
    """WGS-84 ellipsoid distance to latitude 0, longitude 0, by Lambert's formula.

    Lambert's long-line formula is within about 0.2% of the exact geodesic
    everywhere and within metres below 10,000 km. It divides by zero at the
    origin and at its antipode, which are answered exactly. A missing or NaN
    coordinate gives 0; a latitude outside [-90, 90] gives NULL.
    """
    f = WGS84_F
    # Reduced latitudes; the second point is the origin (beta2 = 0).
    beta1 = F.atan((1 - f) * F.tan(F.radians(lat)))
    lmb = F.radians(lon)
    # Central angle between (beta1, lmb) and (0, 0) on the auxiliary sphere.
    cos_sigma = F.cos(beta1) * F.cos(lmb)
    cos_sigma = F.when(cos_sigma > 1.0, F.lit(1.0)).when(cos_sigma < -1.0, F.lit(-1.0)).otherwise(cos_sigma)
    sigma = F.acos(cos_sigma)
    p = beta1 / 2
    q = -beta1 / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    lambert = F.lit(WGS84_A_KM) * (sigma - F.lit(f / 2) * (x + y))
    eps = 1e-12
    return (
        F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), F.lit(0.0))
        .when((lat < -90) | (lat > 90), F.lit(None).cast("double"))
        .when(sigma < eps, F.lit(0.0))
        .when(sigma > math.pi - eps, F.lit(WGS84_HALF_MERIDIAN_KM))
        .otherwise(lambert)
    )
