"""Great-circle distance and the cell keys that turn radius searches into equi-joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0
HALF_CIRCUMFERENCE_KM = EARTH_RADIUS_KM * math.pi


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def unit_vector(lat, lon) -> Column:
    """The point on the unit sphere, so that a join compares pairs without trigonometry per side."""
    north, east = F.radians(_c(lat)), F.radians(_c(lon))
    return F.struct(
        (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z"))


def arc_km(one: Column, other: Column) -> Column:
    """Great-circle distance of two unit vectors, from the straight line between them."""
    gap = [one[axis] - other[axis] for axis in "xyz"]
    half = F.sqrt(sum((d * d for d in gap[1:]), gap[0] * gap[0])) / 2
    return F.asin(F.least(half, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


class RadiusGrid:
    """Latitude bands and per-band longitude cells sized so that any two points closer
    than ``radius_km`` sit in the same or neighbouring cells.

    A band is ``radius / km-per-degree`` high, so a partner is at most one band away.
    Within band ``b`` both points lie in bands ``b-1 .. b+1``; with ``c`` the smallest
    cosine of latitude there, the distance formula gives ``sin(dlon/2) < sin(r/2) / c``, which bounds
    the longitude gap. Cells at least that wide make a partner at most one cell away
    (cells wrap at the date line). Near the poles a band has one cell.
    """

    def __init__(self, radius_km: float):
        self.radius_km = float(radius_km)
        r = min(self.radius_km, HALF_CIRCUMFERENCE_KM) / EARTH_RADIUS_KM
        self.band_deg = min(180.0, max(self.radius_km / KM_PER_DEGREE, 1e-6)) * (1 + 1e-9)
        self.n_bands = max(1, math.ceil(180.0 / self.band_deg))
        self.sin_half_r = math.sin(r / 2)

    def band(self, lat) -> Column:
        b = F.floor((_c(lat) + F.lit(90.0)) / F.lit(self.band_deg)).cast("long")
        return F.least(F.greatest(b, F.lit(0)), F.lit(self.n_bands - 1))

    def cells_in_band(self, band: Column) -> Column:
        lo = F.greatest(F.lit(-90.0), (band - 1) * F.lit(self.band_deg) - F.lit(90.0))
        hi = F.least(F.lit(90.0), (band + 2) * F.lit(self.band_deg) - F.lit(90.0))
        cmin = F.least(F.cos(F.radians(lo)), F.cos(F.radians(hi)))
        ratio = F.lit(self.sin_half_r) / cmin
        width = F.degrees(F.lit(2.0) * F.asin(F.least(F.lit(1.0), ratio))) * F.lit(1 + 1e-9) + F.lit(1e-9)
        n = F.floor(F.lit(360.0) / width).cast("long")
        return F.when((cmin <= F.lit(self.sin_half_r)) | (n < 3), F.lit(1)).otherwise(n)

    def cell(self, lon, band: Column, n_cells: Column) -> Column:
        """Longitude cell of ``lon`` within ``band`` split into ``n_cells`` (wraps)."""
        return F.pmod(F.floor((_c(lon) + F.lit(180.0)) * n_cells / F.lit(360.0)).cast("long"), n_cells)
