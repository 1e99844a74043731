"""Store-to-hazard joins: exposure windows, what-if uplift and alert features.

Distances are computed once per store-event pair that the radius grid brings
together (see ``spatial.pairs_within``), never per sales row. Per-day features are
computed per store and day, not per store, product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import arc_km, unit_vector
from lodestar.operators.spatial import pairs_within, points_in_rings
from lodestar.session import cut_lineage

RELEVANT_CATEGORIES = ("water", "battery", "medicine")  # products whose demand hazards lift
NO_ALERT_DISTANCE = 9999.0  # reported when no alert has been issued yet
ALERT_CELLS = (30.0, 3.75, 0.46875)  # degrees, from coarse to fine
ROUNDING_KM = 0.01  # more than the rounding error of a distance


def store_points(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_lat", "store_lon")


def event_points(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", "event_lat", "event_lon", "event_start_date", "event_end_date", "alert_time", "severity"
    )


def stores_near_events(stores: DataFrame, events: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Every (store, event) pair closer than ``radius_km``, whatever the event dates."""
    return pairs_within(store_points(stores), event_points(events), radius_km).select(
        "store_id", "event_id", "distance_km"
    )


def event_exposure(sales: DataFrame, stores: DataFrame, skus: DataFrame, events: DataFrame,
                   radius_km: float = 400.0, categories=RELEVANT_CATEGORIES) -> DataFrame:
    """Sales rows of relevant products inside an active event within ``radius_km``.

    The near pairs are expanded to the event's inclusive day range (open events never
    match), giving a small (store, day, event) table that the sales join on equality.
    """
    near = pairs_within(store_points(stores), event_points(events), radius_km)
    pair_days = near.where(F.col("event_end_date").isNotNull()).select(
        "store_id", "event_id", "distance_km",
        F.explode(F.sequence("event_start_date", "event_end_date")).alias("sale_date"),
    )
    relevant = skus.where(F.col("category").isin(*categories)).select("sku_id")
    exposed_sales = sales.select("store_id", "sku_id", "sale_date").join(relevant, "sku_id", "left_semi")
    return exposed_sales.join(pair_days, ["store_id", "sale_date"]).select(
        "store_id", "sku_id", "sale_date", "event_id", "distance_km"
    )


def event_uplift(sales: DataFrame, exposure: DataFrame, factor: float = 2.5,
                 factors: DataFrame | None = None) -> DataFrame:
    """What-if units: per exposing event in ascending event_id, ``floor(units * factor)``.

    ``factors`` (event_id, factor) overrides the constant factor per event. Truncation
    after each event makes the order matter, so the events are folded in order.
    """
    exp = exposure.select("store_id", "sku_id", "sale_date", "event_id")
    if factors is not None:
        exp = exp.join(factors.select("event_id", "factor"), "event_id", "left")
        exp = exp.withColumn("factor", F.coalesce(F.col("factor"), F.lit(float(factor))))
    else:
        exp = exp.withColumn("factor", F.lit(float(factor)))
    per_row = exp.groupBy("store_id", "sku_id", "sale_date").agg(
        F.array_sort(F.collect_list(F.struct("event_id", "factor"))).alias("_events")
    )
    out = sales.select("store_id", "sku_id", "sale_date", "units_sold").join(
        per_row, ["store_id", "sku_id", "sale_date"], "left"
    )
    folded = F.aggregate(
        F.col("_events"),
        F.col("units_sold"),
        lambda acc, e: F.floor(acc * e["factor"]).cast("long"),
    )
    return out.select(
        "store_id", "sku_id", "sale_date", "units_sold",
        F.coalesce(F.size("_events"), F.lit(0)).cast("int").alias("n_events"),
        F.when(F.col("_events").isNull(), F.col("units_sold")).otherwise(folded).alias("uplifted_units"),
    )


def event_impact_summary(events: DataFrame, exposure: DataFrame, sales: DataFrame) -> DataFrame:
    """Per current event: stores and sales rows exposed, and their units (0 when none)."""
    units = exposure.join(
        sales.select("store_id", "sku_id", "sale_date", "units_sold"), ["store_id", "sku_id", "sale_date"]
    )
    agg = units.groupBy("event_id").agg(
        F.countDistinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("exposed_rows"),
        F.sum("units_sold").alias("exposed_units"),
    )
    return events.select("event_id", "event_type", "severity").join(agg, "event_id", "left").select(
        "event_id", "event_type", "severity",
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        F.coalesce("exposed_rows", F.lit(0)).cast("long").alias("exposed_rows"),
        F.coalesce("exposed_units", F.lit(0)).cast("long").alias("exposed_units"),
    )


# ------------------------------------------------------------------ published areas
def current_areas(areas: DataFrame) -> DataFrame:
    """(event_id, area): the latest published area of each event that is a ring of three different points or more, none of them missing."""
    whole = ~F.exists("area", lambda p: p.isNull() | p["lat"].isNull() | p["lon"].isNull())
    usable = areas.where(F.col("area").isNotNull()).where(whole & (F.size(F.array_distinct("area")) >= 3))
    return usable.groupBy("event_id").agg(F.max_by("area", "published_at").alias("area"))


def stores_in_areas(stores: DataFrame, events: DataFrame, areas: DataFrame) -> DataFrame:
    """(event_id, store_id, event_start_date, event_end_date): stores inside the area of an event with known days."""
    dated = events.where("event_end_date is not null").select("event_id", "event_start_date", "event_end_date")
    return points_in_rings(store_points(stores), dated.join(current_areas(areas), "event_id")).select(
        "event_id", "store_id", "event_start_date", "event_end_date")


def area_uplift(labels: DataFrame, inside: DataFrame) -> DataFrame:
    """Units of each series during an event in its store's area, against its usual demand on the event's first day."""
    days = inside.select("event_id", "store_id", "event_start_date", F.explode(F.sequence("event_start_date", "event_end_date")).alias("sale_date"))
    at_start = F.max(F.when(F.col("sale_date") == F.col("event_start_date"), F.col("baseline")))
    sold = labels.join(days, ["store_id", "sale_date"]).groupBy("event_id", "store_id", "sku_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("units_sold").alias("units_sold"), at_start.alias("baseline"))
    return sold.withColumn("usual_units", F.col("days") * F.col("baseline")).select(
        "event_id", "store_id", "sku_id", "days", "units_sold", "usual_units",
        F.try_divide("units_sold", "usual_units").alias("uplift"))


# ------------------------------------------------------------------ alert features
def active_severity_days(stores: DataFrame, events: DataFrame, radius_km: float = 500.0,
                         max_age_days: int = 7) -> DataFrame:
    """(store_id, sale_date, active_severity) for days with an alert 0..max_age days old
    within ``radius_km``; days without one are absent (callers fill 0.0)."""
    near = pairs_within(store_points(stores), event_points(events), radius_km)
    days = near.select(
        "store_id", "severity",
        F.explode(F.sequence(F.col("alert_time"), F.date_add("alert_time", max_age_days))).alias("sale_date"),
    )
    return days.groupBy("store_id", "sale_date").agg(F.max("severity").cast("double").alias("active_severity"))


def _map_cell(lat: str, lon: str, degrees: float) -> Column:
    return F.struct(F.floor((F.col(lat) + 90) / degrees).alias("row"), F.floor((F.col(lon) + 180) / degrees).alias("column"))


def nearest_alert_pairs(stores: DataFrame, events: DataFrame, cells: tuple[float, ...] = ALERT_CELLS) -> DataFrame:
    """Store-event pairs (store_id, alert_time, distance_km) that can set a store's nearest-alert distance.

    An event matters to a store only if it is nearer than all alerted before it. That is first
    decided for all stores of a coarse map cell at once, from the distance to the cell's centre and
    the reach of its stores around it, then for the smaller cells within. Each step passes on few events
    per cell, and stores meet only those left for their smallest cell.
    """
    located = stores.where("store_lat is not null and store_lon is not null")
    columns = [f"cell_{i}" for i in range(len(cells))]
    points = cut_lineage(located.select(
        "store_id", unit_vector("store_lat", "store_lon").alias("at"), F.lit(0).alias("earth"),
        *[_map_cell("store_lat", "store_lon", d).alias(c) for d, c in zip(cells, columns)]))
    left = events.where("event_lat is not null and event_lon is not null and alert_time is not null").select(
        F.lit(0).alias("earth"), "alert_time", unit_vector("event_lat", "event_lon").alias("to"))
    for degrees, outer, inner in zip(cells, ["earth", *columns], columns):
        centre = unit_vector((F.col(f"{inner}.row") + 0.5) * degrees - 90, (F.col(f"{inner}.column") + 0.5) * degrees - 180)
        parts = points.select(outer, inner, "at", centre.alias("centre")).groupBy(outer, inner, "centre").agg(
            F.max(arc_km(F.col("centre"), F.col("at"))).alias("reach"))
        if outer == "earth":
            parts = F.broadcast(parts)  # no more rows than the earth has coarse cells
        met = left.join(parts, outer).select(inner, "alert_time", "to", "reach", arc_km(F.col("centre"), F.col("to")).alias("gap"))
        days = met.groupBy(inner, "alert_time").agg(F.min(F.col("gap") + F.col("reach")).alias("within"))
        so_far = F.min("within").over(Window.partitionBy(inner).orderBy("alert_time"))
        left = cut_lineage(
            met.join(days.select(inner, "alert_time", so_far.alias("within")), [inner, "alert_time"])
            .where(F.col("gap") - F.col("reach") <= F.col("within") + ROUNDING_KM).select(inner, "alert_time", "to"))
    return points.join(left, columns[-1]).select("store_id", "alert_time", arc_km(F.col("at"), F.col("to")).alias("distance_km"))


def nearest_alert_distance(store_days: DataFrame, stores: DataFrame, events: DataFrame) -> DataFrame:
    """Per (store_id, sale_date): distance to the nearest event alerted on or before the day.

    Per store and alert day the minimum distance is kept, then a running minimum over
    days (a range frame per store) carries it forward; alerts before the first panel
    day count. ``NO_ALERT_DISTANCE`` when nothing has been alerted yet.
    """
    pairs = nearest_alert_pairs(stores, events)
    per_alert_day = pairs.groupBy("store_id", F.col("alert_time").alias("sale_date")).agg(
        F.min("distance_km").alias("_d")
    )
    marks = store_days.select("store_id", "sale_date", F.lit(None).cast("double").alias("_d"),
                              F.lit(True).alias("_keep"))
    alerts = per_alert_day.select("store_id", "sale_date", "_d", F.lit(False).alias("_keep"))
    w = Window.partitionBy("store_id").orderBy("sale_date", "_keep").rowsBetween(Window.unboundedPreceding, 0)
    both = marks.unionByName(alerts).withColumn("_run", F.min("_d").over(w))
    return both.where("_keep").select(
        "store_id", "sale_date", F.coalesce("_run", F.lit(NO_ALERT_DISTANCE)).alias("min_disaster_dist")
    )


def active_alert_severity(store_days: DataFrame, stores: DataFrame, events: DataFrame,
                          radius_km: float = 500.0, max_age_days: int = 7) -> DataFrame:
    """Per (store_id, sale_date): highest severity of alerts 0..7 days old within 500 km, else 0."""
    sev = active_severity_days(stores, events, radius_km, max_age_days)
    return store_days.select("store_id", "sale_date").join(sev, ["store_id", "sale_date"], "left").select(
        "store_id", "sale_date", F.coalesce("active_severity", F.lit(0.0)).alias("active_severity")
    )
