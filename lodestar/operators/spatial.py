"""Distance joins between located rows without a cartesian product.

Each left row gets its one grid cell; each right row is copied to the at most nine
cells within reach; an equi-join on the cell then meets every pair that could be
within the radius, and the exact distance test keeps the true ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geo import RadiusGrid, arc_km, unit_vector


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_latlon: tuple[str, str] = ("store_lat", "store_lon"),
    right_latlon: tuple[str, str] = ("event_lat", "event_lon"),
    distance_col: str = "distance_km",
) -> DataFrame:
    """All (left, right) row pairs with great-circle distance strictly below ``radius_km``.

    Rows with a null coordinate never pair. Output carries all columns of both sides
    plus ``distance_col``.
    """
    grid = RadiusGrid(radius_km)
    llat, llon = left_latlon
    rlat, rlon = right_latlon
    # Each step is its own column so the generated code stays small.
    lk = (
        left.where(F.col(llat).isNotNull() & F.col(llon).isNotNull())
        .withColumn("_band", grid.band(llat))
        .withColumn("_n", grid.cells_in_band(F.col("_band")))
        .withColumn("_cell", grid.cell(llon, F.col("_band"), F.col("_n")))
        .withColumn("_from", unit_vector(llat, llon))
        .drop("_n")
    )
    b0 = grid.band(rlat)
    rk = (
        right.where(F.col(rlat).isNotNull() & F.col(rlon).isNotNull())
        .withColumn("_to", unit_vector(rlat, rlon))
        .withColumn("_band", F.explode(F.array(b0 - 1, b0, b0 + 1)))
        .where((F.col("_band") >= 0) & (F.col("_band") < F.lit(grid.n_bands)))
        .withColumn("_n", grid.cells_in_band(F.col("_band")))
        .withColumn("_c", grid.cell(rlon, F.col("_band"), F.col("_n")))
        .withColumn(
            "_cell",
            F.explode(F.array_distinct(F.array(F.pmod(F.col("_c") - 1, F.col("_n")), F.col("_c"),
                                               F.pmod(F.col("_c") + 1, F.col("_n"))))),
        )
        .drop("_n", "_c")
    )
    joined = lk.join(rk, ["_band", "_cell"]).drop("_band", "_cell")
    return joined.withColumn(distance_col, arc_km(F.col("_from"), F.col("_to"))).drop("_from", "_to").where(F.col(distance_col) < F.lit(float(radius_km)))


def inside_ring(ring: str, lat: str, lon: str) -> Column:
    """Whether a point lies in or on the edge of the closed ring of points ``ring``, with edges straight in degrees.

    A line from the point outwards crosses the ring an odd number of times. Direction and first point of the ring don't matter.
    """
    y, x = F.col(lat), F.col(lon)
    after = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    edges = F.zip_with(ring, after, lambda a, b: F.struct(a["lat"].alias("y1"), a["lon"].alias("x1"), b["lat"].alias("y2"), b["lon"].alias("x2")))

    def on_edge(e: Column) -> Column:
        straight = (x - e["x1"]) * (e["y2"] - e["y1"]) == (y - e["y1"]) * (e["x2"] - e["x1"])
        return straight & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))

    def crossed(e: Column) -> Column:
        spans = (e["y1"] > y) != (e["y2"] > y)
        return F.when(spans, x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])).otherwise(False)

    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def points_in_rings(points: DataFrame, rings: DataFrame, latlon: tuple[str, str] = ("store_lat", "store_lon"), ring: str = "area", degrees: float = 1.0) -> DataFrame:
    """All pairs of a point and a ring around it, with the columns of both sides.

    A ring is copied to the map cells of its bounding box, so only points in those cells are tested.
    """
    def cell(value: Column) -> Column:
        return F.floor(value / degrees)

    def cells(axis: str) -> Column:
        values = F.transform(ring, lambda p: p[axis])
        return F.explode(F.sequence(cell(F.array_min(values)), cell(F.array_max(values))))

    placed = points.withColumns({"_row": cell(F.col(latlon[0])), "_column": cell(F.col(latlon[1]))})
    spread = rings.withColumn("_row", cells("lat")).withColumn("_column", cells("lon"))
    return placed.join(spread, ["_row", "_column"]).where(inside_ring(ring, *latlon)).drop("_row", "_column")
