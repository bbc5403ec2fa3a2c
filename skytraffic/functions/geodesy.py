"""Distances on the WGS-84 ellipsoid and on a sphere.

Route distance between airports is the WGS-84 geodesic, computed with the
inverse method of Vincenty (1975) in NumPy inside an Arrow-batched pandas UDF.
Vincenty's iteration does not converge for nearly antipodal points; those
pairs are solved by finding the starting azimuth by bisection and integrating
the longitude and distance integrals by Gauss-Legendre quadrature (the method
of Karney 2013, "Algorithms for geodesics", J. Geodesy 87).

Expressed with built-in functions, the iteration needs dozens of staged
projections; building and planning that tree costs seconds per query, while
the analyses only need a distance once per distinct route. The UDF keeps the
plan small and runs after the routes are aggregated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: equatorial radius (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Mean Earth radius (m) used for great-circle (haversine) distances.
MEAN_EARTH_RADIUS_M = 6371008.8

# A longitude term still moving by more than this after the last round marks a
# route that Vincenty cannot solve (near-antipodal); it goes to the fallback.
CONVERGENCE_TOL = 1e-12


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_m(lat1, lon1, lat2, lon2, radius: float = MEAN_EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere; inputs in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius) * F.asin(F.sqrt(h))


def add_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                          out: str = "surface_m") -> DataFrame:
    """Append the WGS-84 geodesic distance in metres between two points.

    Coordinates are DOUBLE degrees; a NULL coordinate gives a NULL distance.
    Callers apply it after reducing flights to distinct routes wherever the
    answer allows, so it runs once per route rather than once per flight.
    """
    return df.withColumn(out, geodesic_distance(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))


def vincenty_numpy(lat1, lon1, lat2, lon2, max_rounds: int = 30):
    """Vincenty's inverse method, vectorized. Returns (distance, converged)."""
    f = WGS84_F
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dl = np.radians(lon2 - lon1)
    L = np.arctan2(np.sin(dl), np.cos(dl))
    u1 = np.arctan2((1 - f) * np.sin(p1), np.cos(p1))
    u2 = np.arctan2((1 - f) * np.sin(p2), np.cos(p2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = L.copy()
    moving = np.ones_like(L, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_rounds):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1.0, ss))
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
            C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
            moving = np.abs(new - lam) > CONVERGENCE_TOL
            lam = new
            if not moving.any():
                break
        usq = c2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
        A = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        B = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        dsig = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                         - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
        dist = WGS84_B * A * (sig - dsig)
    converged = ~moving & (np.abs(lam) <= np.pi)
    return dist, converged


# --- near-antipodal fallback -------------------------------------------------

_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(48)
_EP2 = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2


def _integrals(sig1, sig2, k2):
    """Longitude and distance integrals over [sig1, sig2] on the auxiliary sphere."""
    half = (sig2 - sig1) / 2
    mid = (sig2 + sig1) / 2
    s = mid[:, None] + half[:, None] * _GL_NODES[None, :]
    root = np.sqrt(1 + k2[:, None] * np.sin(s) ** 2)
    f = WGS84_F
    lon_term = ((2 - f) / (1 + (1 - f) * root)) @ _GL_WEIGHTS * half
    dist_term = root @ _GL_WEIGHTS * half
    return lon_term, dist_term


def _trace(alpha1, sb1, cb1, sb2, cb2):
    """Longitude reached and distance run when a geodesic leaves point 1 with
    azimuth alpha1 and first climbs through the latitude of point 2."""
    sa1, ca1 = np.sin(alpha1), np.cos(alpha1)
    sa0 = sa1 * cb1
    ca0sq = np.maximum(1 - sa0 * sa0, 0.0)
    sig1 = np.arctan2(sb1, ca1 * cb1)
    om1 = np.arctan2(sa0 * sb1, ca1 * cb1)
    ca2cb2 = np.sqrt(np.maximum(ca1 * ca1 * cb1 * cb1 + (cb2 * cb2 - cb1 * cb1), 0.0))
    sig2 = np.arctan2(sb2, ca2cb2)
    om2 = np.arctan2(sa0 * sb2, ca2cb2)
    sig2 = sig1 + np.mod(sig2 - sig1, 2 * np.pi)
    om12 = np.mod(om2 - om1, 2 * np.pi)
    lon_term, dist_term = _integrals(sig1, sig2, _EP2 * ca0sq)
    lam12 = om12 - WGS84_F * sa0 * lon_term
    return lam12, WGS84_B * dist_term


def geodesic_distance_numpy(lat1, lon1, lat2, lon2, steps: int = 64) -> np.ndarray:
    """WGS-84 geodesic distance in metres by azimuth bisection (any pair)."""
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=float) for v in (lat1, lon1, lat2, lon2))
    bad = ~(np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2))
    p1, p2 = np.radians(np.where(bad, 0.0, lat1)), np.radians(np.where(bad, 0.0, lat2))
    dl = np.radians(np.where(bad, 0.0, lon2 - lon1))
    lam12 = np.abs(np.arctan2(np.sin(dl), np.cos(dl)))
    # Canonical order: |lat1| >= |lat2| and lat1 <= 0; distance is unchanged.
    swap = np.abs(p1) < np.abs(p2)
    p1, p2 = np.where(swap, p2, p1), np.where(swap, p1, p2)
    flip = p1 > 0
    p1, p2 = np.where(flip, -p1, p1), np.where(flip, -p2, p2)
    b1 = np.arctan2((1 - WGS84_F) * np.sin(p1), np.cos(p1))
    b2 = np.arctan2((1 - WGS84_F) * np.sin(p2), np.cos(p2))
    sb1, cb1, sb2, cb2 = np.sin(b1), np.cos(b1), np.sin(b2), np.cos(b2)
    lo, hi = np.zeros_like(p1), np.full_like(p1, np.pi)
    for _ in range(steps):
        mid = (lo + hi) / 2
        reached, _ = _trace(mid, sb1, cb1, sb2, cb2)
        beyond = reached > lam12
        hi = np.where(beyond, mid, hi)
        lo = np.where(beyond, lo, mid)
    _, dist = _trace((lo + hi) / 2, sb1, cb1, sb2, cb2)
    return np.where(bad, np.nan, dist)


def geodesic_numpy(lat1, lon1, lat2, lon2) -> np.ndarray:
    """WGS-84 geodesic distance in metres; NaN where any input is missing.

    Vincenty for every pair, then azimuth bisection for the pairs on which it
    did not converge (nearly antipodal points).
    """
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=float) for v in (lat1, lon1, lat2, lon2))
    ok = np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2)
    out = np.full(lat1.shape, np.nan)
    if not ok.any():
        return out
    a, b, c, d = lat1[ok], lon1[ok], lat2[ok], lon2[ok]
    dist, converged = vincenty_numpy(a, b, c, d)
    if not converged.all():
        hard = ~converged
        dist[hard] = geodesic_distance_numpy(a[hard], b[hard], c[hard], d[hard])
    out[ok] = dist
    return out


def _geodesic(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(geodesic_numpy(lat1.to_numpy(dtype=float, na_value=np.nan),
                                    lon1.to_numpy(dtype=float, na_value=np.nan),
                                    lat2.to_numpy(dtype=float, na_value=np.nan),
                                    lon2.to_numpy(dtype=float, na_value=np.nan)))


# Arrow-batched: each task hands whole column batches to NumPy.
geodesic_distance = F.pandas_udf(_geodesic, T.DoubleType())
