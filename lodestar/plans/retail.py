"""Retail demand jobs: curated loads, the dense panel, labels, features and hazard joins.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the raw Parquet tables,
and returns a lazy DataFrame (jobs whose purpose is to write a table write it under the
session's shared folder and return a scan of what they wrote).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import DAY_MICROS, utc_date
from lodestar.operators import hazards, series
from lodestar.operators.panel import SERIES, cluster_by_series, date_span, expand_days, series_days
from lodestar.session import cut_lineage, job_dir, run_dir
from lodestar.sources import curated as cur
from lodestar.sources.sinks import write_snapshot
from lodestar.sources.tables import read_raw
from lodestar.streaming.feeds import curated_sales_table, merge_sales_batch

NUMERIC_FEATURES = [
    "dow", "units_lag1", "units_lag7", "roll7_mean", "roll7_std", "trend", "promo_flag", "price",
    "on_hand_units", "incoming_units", "stockouts", "stock_cover_days", "store_size",
    "lead_time_days", "unit_size", "min_disaster_dist", "active_severity",
]
CATEGORICAL_FEATURES = ["store_type", "region", "urban_rural", "category", "brand"]


@dataclass
class RetailInputs:
    """Curated retail tables over one folder of raw feeds (all lazy).

    With ``last_days`` the panel covers only the latest days, of every series, and the scans of
    sales and stock read no others. With ``series`` it covers only these store-product series, over
    the same days as the whole panel.
    """

    spark: SparkSession
    base_dir: str
    last_days: int | None = None
    series: DataFrame | None = None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)

    def in_span(self, name: str, day: str) -> DataFrame:
        raw = self.raw(name)
        if self.series is not None:
            raw = raw.join(self.series, SERIES, "left_semi")
        return raw if self.last_days is None else raw.where(F.col(day).between(*[F.lit(x).cast("date") for x in self.span]))

    @cached_property
    def sales(self) -> DataFrame:
        return cur.curate_sales(self.raw("daily_sales"))[0]

    @cached_property
    def stock(self) -> DataFrame:
        return cur.curate_stock(self.raw("stock_levels"))[0]

    def sales_by_series(self, values: tuple[str, ...] = ()) -> DataFrame:
        """Curated units (and ``values``), clustered by series with a single shuffle."""
        return cur.current_sales(cluster_by_series(self.in_span("daily_sales", "sale_date")), ["units_sold", *values])

    @cached_property
    def stock_by_series(self) -> DataFrame:
        return cur.curate_stock(cluster_by_series(self.in_span("stock_levels", "snapshot_date")))[0]

    @cached_property
    def events(self) -> DataFrame:
        return cur.curate_hazards(self.raw("hazard_alerts"))[0]

    @cached_property
    def stores(self) -> DataFrame:
        return cur.curate_stores(self.raw("store_sites"))

    @cached_property
    def skus(self) -> DataFrame:
        return cur.curate_skus(self.raw("sku_catalog"))

    @cached_property
    def span(self):
        # Bounds of the curated table equal those of the valid raw rows: de-duplication
        # never removes a (key, day), so no shuffle is needed to find them.
        start, end = date_span(self.valid_sales())
        if self.last_days is not None and end is not None:
            start = max(start, end - dt.timedelta(days=self.last_days - 1))
        return start, end

    def valid_sales(self) -> DataFrame:
        raw = self.raw("daily_sales")
        return raw.where(~cur.sales_is_bad(raw))

    def store_days(self) -> DataFrame:
        """Every (store, day) of the panel: stores with a curated sale, every span day."""
        stores = (self.valid_sales() if self.series is None else self.series).select("store_id").distinct()
        start, end = self.span
        return stores.select("store_id", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("sale_date"))

    def stores_with_location(self) -> DataFrame:
        return self.stores.select("store_id", "store_lat", "store_lon")


def panel_frame(inp: RetailInputs, *, sales_values=(), stock: bool = False, hazards_: bool = False,
                dims: bool = False, only: tuple[DataFrame, ...] = ()) -> DataFrame:
    """The dense panel, with per-day stock, hazard features and dimensions attached.

    Everything that is not per series and day is joined per series (one row per
    store-product, each carrying its days in arrays) before the days are expanded, so the
    joins move series, not panel rows. The panel keeps the (store, sku) clustering that
    the window features need. ``only`` are tables of stores or products whose series are wanted.
    """
    start, end = inp.span
    s = series_days(inp.sales_by_series(tuple(sales_values)), "sale_date", ["units_sold", *sales_values], "_sales", inp.span)
    for keys in only:
        s = s.join(keys.distinct(), keys.columns, "left_semi")
    if inp.last_days is not None:  # series that sold nothing in these days belong to the panel, too
        s = inp.valid_sales().select(*SERIES).distinct().join(s, SERIES, "left")
    if stock:
        st = series_days(inp.stock_by_series, "snapshot_date", ["on_hand_units", "incoming_units", "stockouts"], "_stock", inp.span)
        s = s.join(st, SERIES, "left")
    if hazards_:
        sd = inp.store_days()
        near = hazards.nearest_alert_distance(sd, inp.stores_with_location(), inp.events)
        sev = hazards.active_alert_severity(sd, inp.stores_with_location(), inp.events)
        per_store = series_days(
            near.join(sev, ["store_id", "sale_date"]), "sale_date", ["min_disaster_dist", "active_severity"], "_haz", inp.span, ["store_id"])
        s = s.join(per_store, "store_id", "left")
    if dims:
        s = s.join(
            inp.stores.select("store_id", "store_size", "store_type", "region", "urban_rural"), "store_id", "left"
        ).join(inp.skus.select("sku_id", "category", "brand", "unit_size", "lead_time_days"), "sku_id", "left")
    rows = expand_days(s, start, end, tuple(c for c in ("_sales", "_stock", "_haz") if c in s.columns))
    units = F.col("_sales.units_sold")
    cols = [
        *SERIES, "sale_date", "position",
        F.coalesce(units, F.lit(0).cast("long")).alias("units_sold"),
        units.isNull().alias("is_filled"),
        *[F.col(f"_sales.{v}").alias(v) for v in sales_values],
    ]
    if stock:
        cols += [F.col(f"_stock.{v}").alias(v) for v in ("on_hand_units", "incoming_units", "stockouts")]
    if hazards_:
        cols += [
            F.coalesce(F.col("_haz.min_disaster_dist"), F.lit(hazards.NO_ALERT_DISTANCE)).alias("min_disaster_dist"),
            F.coalesce(F.col("_haz.active_severity"), F.lit(0.0)).alias("active_severity"),
        ]
    if dims:
        cols += ["store_size", "store_type", "region", "urban_rural", "category", "brand", "unit_size", "lead_time_days"]
    return rows.select(*cols)


# ====================================================================== curated loads
def load_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the sales feed into the lasting curated table (latest valid row per key).

    Loading the same or newer files again, also after a stop, leaves the same table.
    """
    raw = read_raw(spark, base_dir, "daily_sales")
    bad, out = cur.sales_is_bad(raw), job_dir(spark, "load_daily_sales", base_dir)
    write_snapshot(raw.where(bad), out + "/quarantine")
    merge_sales_batch(spark, out + "/daily_sales", raw.where(~bad))
    return curated_sales_table(spark, out + "/daily_sales")


def load_stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    curated, quarantine = cur.curate_stock(read_raw(spark, base_dir, "stock_levels"))
    out = run_dir(spark, "load_stock_levels")
    write_snapshot(quarantine, out + "/quarantine")
    return write_snapshot(curated, out + "/stock_levels")


def load_hazard_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    curated, quarantine = cur.curate_hazards(read_raw(spark, base_dir, "hazard_alerts"))
    out = run_dir(spark, "load_hazard_alerts")
    write_snapshot(quarantine, out + "/quarantine")
    return write_snapshot(curated, out + "/hazard_events")


def load_store_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return cur.curate_stores(read_raw(spark, base_dir, "store_sites"))


def load_sku_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return cur.curate_skus(read_raw(spark, base_dir, "sku_catalog"))


def sales_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day (UTC date of loaded_at): rows, repeats, corrections, late and bad rows.

    One shuffle on the sales key: identical rows (which share the key) collapse with
    their multiplicity, and the first load of each key is a window over the same
    clustering; the per-day counts are partial aggregates.
    """
    raw = read_raw(spark, base_dir, "daily_sales")
    copies = raw.repartition(*cur.SALES_KEY).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("loaded_at").over(Window.partitionBy(*cur.SALES_KEY))
    rows = copies.withColumn("_first", first)
    late = F.unix_micros("loaded_at") > (F.unix_date("sale_date").cast("long") + 2) * DAY_MICROS
    return rows.groupBy(utc_date("loaded_at").alias("arrival_day")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeats"),
        F.count_if(F.col("loaded_at") > F.col("_first")).cast("long").alias("corrections"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(cur.sales_is_bad(rows), F.col("_n")).otherwise(0)).cast("long").alias("bad"),
    )


# ====================================================================== panel and labels
def dense_sales_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_frame(RetailInputs(spark, base_dir)).select(
        "store_id", "sku_id", "sale_date", "position", "units_sold", "is_filled"
    )


def surge_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    p = series.with_surge_labels(panel_frame(RetailInputs(spark, base_dir)))
    return p.select("store_id", "sku_id", "sale_date", "units_sold", "baseline", "demand_next_7", "surge_flag")


def _latest_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored scores, one per series and day: those of the latest run."""
    return read_raw(spark, base_dir, "surge_alert_log").groupBy(*SERIES, "sale_date").agg(
        F.max(F.struct("scored_at", "alert"))["alert"].alias("alert"))


def surge_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scoring day, how the stored alerts turned out once the following week was known.

    Of a series scored twice for a day the latest run counts. ``precision`` and ``recall`` are null
    where nothing could be hit; alerts without a known outcome count as neither.
    """
    log = _latest_alerts(spark, base_dir)
    known = surge_labels(spark, base_dir).select(*SERIES, "sale_date", "surge_flag").where("surge_flag is not null")
    alert, surge = F.col("alert"), F.col("surge_flag")
    days = log.join(known, [*SERIES, "sale_date"], "left").groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(alert).alias("alerts"),
        F.count_if(alert & (surge == 1)).alias("hits"), F.count_if(alert & (surge == 0)).alias("false_alarms"),
        F.count_if(~alert & (surge == 1)).alias("missed"))
    hits = F.col("hits")
    return days.withColumns({
        "precision": F.try_divide(hits, hits + F.col("false_alarms")), "recall": F.try_divide(hits, hits + F.col("missed"))})


def surge_restock_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units to order for every stored surge alert, and the day they would arrive.

    The order fills the stock last reported by the alert's day up to the demand above which a week
    counts as a surge. Each alert finds its snapshot in one pass over its series, in day order.
    """
    inp = RetailInputs(spark, base_dir)
    stock = inp.stock.select(*SERIES, F.col("snapshot_date").alias("sale_date"), F.struct("on_hand_units", "incoming_units").alias("stock"))
    alerts = _latest_alerts(spark, base_dir).where("alert").drop("alert")
    marks = alerts.withColumns({"stock": F.lit(None).cast(stock.schema["stock"].dataType), "is_alert": F.lit(True)})
    upto = Window.partitionBy(*SERIES).orderBy("sale_date", "is_alert").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        marks.unionByName(stock.withColumn("is_alert", F.lit(False)))
        .withColumn("stock", F.last("stock", ignorenulls=True).over(upto)).where("is_alert")
    )
    baseline = surge_labels(spark, base_dir).select(*SERIES, "sale_date", "baseline")
    missing = F.col("surge_units") - F.col("on_hand_units") - F.col("incoming_units")
    return (
        found.join(baseline, [*SERIES, "sale_date"], "left").join(inp.skus.select("sku_id", "lead_time_days"), "sku_id", "left")
        .select(*SERIES, "sale_date", "stock.*", (F.col("baseline") * series.SURGE_RATIO * series.HORIZON_DAYS).alias("surge_units"), "lead_time_days")
        .select(
            *SERIES, "sale_date", "on_hand_units", "incoming_units", "surge_units",
            F.when(missing.isNotNull(), F.greatest(F.ceil(missing), F.lit(0))).cast("long").alias("order_units"),
            F.date_add("sale_date", F.col("lead_time_days").cast("int")).alias("arrives_on"))
    )


def surge_labels_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    p = series.with_surge_labels_as_coded(panel_frame(RetailInputs(spark, base_dir)))
    return p.select("store_id", "sku_id", "sale_date", "baseline", "demand_coded", "surge_flag")


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = series.with_lags(panel_frame(RetailInputs(spark, base_dir)))
    return p.select("store_id", "sku_id", "sale_date", "dow", "units_lag1", "units_lag7")


def rolling_mean_std(spark: SparkSession, base_dir: str) -> DataFrame:
    p = series.with_rolling(panel_frame(RetailInputs(spark, base_dir)))
    return p.select("store_id", "sku_id", "sale_date", "roll7_mean", "roll7_std")


def demand_trend_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    p = panel_frame(RetailInputs(spark, base_dir), stock=True)
    p = series.with_trend_cover(series.with_rolling(series.with_surge_labels(p)))
    return p.select("store_id", "sku_id", "sale_date", "on_hand_units", "trend", "stock_cover_days")


def labelled_frame(inp: RetailInputs) -> DataFrame:
    """Labels, rolling features and trend on the dense panel (no stock or hazards)."""
    p = series.with_rolling(series.with_surge_labels(panel_frame(inp)))
    return p.withColumn("trend", F.col("roll7_mean") / (F.col("baseline") + F.lit(1e-6)))


def surge_frame(inp: RetailInputs) -> DataFrame:
    """Label plus all 22 features per store-product-day, in one lazy plan."""
    p = panel_frame(inp, sales_values=("price", "promo_flag"), stock=True, hazards_=True, dims=True)
    p = series.with_trend_cover(series.with_rolling(series.with_lags(series.with_surge_labels(p))))
    return p.select(
        "store_id", "sku_id", "sale_date", "surge_flag", "baseline", "demand_next_7", "units_sold",
        *[F.col(c).cast("int").alias(c) if c == "promo_flag" else F.col(c) for c in NUMERIC_FEATURES],
        *CATEGORICAL_FEATURES,
    )


def surge_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return surge_frame(RetailInputs(spark, base_dir))


# ====================================================================== hazards
def stores_near_events(spark: SparkSession, base_dir: str, radius_km: float = 500.0) -> DataFrame:
    inp = RetailInputs(spark, base_dir)
    return hazards.stores_near_events(inp.stores, inp.events, radius_km)


def _exposure(inp: RetailInputs) -> DataFrame:
    return hazards.event_exposure(inp.sales, inp.stores, inp.skus, inp.events)


def event_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return _exposure(RetailInputs(spark, base_dir))


def event_uplift(spark: SparkSession, base_dir: str, factor: float = 2.5) -> DataFrame:
    inp = RetailInputs(spark, base_dir)
    return hazards.event_uplift(inp.sales, _exposure(inp), factor)


def event_impact_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = RetailInputs(spark, base_dir)
    return hazards.event_impact_summary(inp.events, _exposure(inp), inp.sales)


def nearest_alert_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = RetailInputs(spark, base_dir)
    return hazards.nearest_alert_distance(inp.store_days(), inp.stores_with_location(), inp.events)


def active_alert_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = RetailInputs(spark, base_dir)
    return hazards.active_alert_severity(inp.store_days(), inp.stores_with_location(), inp.events)


def hazard_stockout_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-out rate of relevant products with and without an active nearby alert, by region."""
    inp = RetailInputs(spark, base_dir)
    sev = hazards.active_severity_days(inp.stores_with_location(), inp.events)
    relevant = inp.skus.where(F.col("category").isin(*hazards.RELEVANT_CATEGORIES)).select("sku_id")
    rows = (
        inp.stock.join(relevant, "sku_id", "left_semi")
        .join(inp.stores.select("store_id", "region"), "store_id", "left")
        .join(sev.withColumnRenamed("sale_date", "snapshot_date"), ["store_id", "snapshot_date"], "left")
        .withColumn("exposed", F.coalesce(F.col("active_severity") > 0, F.lit(False)))
    )
    return rows.groupBy("region", "exposed").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("stockouts").cast("long").alias("stockouts")
    ).withColumn("stockout_rate", F.col("stockouts") / F.col("snapshots"))


def hazard_surge_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surge rate of labelled days with and without an active nearby alert, by category."""
    inp = RetailInputs(spark, base_dir)
    labels = series.with_surge_labels(panel_frame(inp)).where(F.col("surge_flag").isNotNull())
    sev = hazards.active_severity_days(inp.stores_with_location(), inp.events)
    rows = (
        labels.select("store_id", "sku_id", "sale_date", "surge_flag")
        .join(inp.skus.select("sku_id", "category"), "sku_id", "left")
        .join(sev, ["store_id", "sale_date"], "left")
        .withColumn("exposed", F.coalesce(F.col("active_severity") > 0, F.lit(False)))
    )
    return rows.groupBy("category", "exposed").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("surge_flag").cast("long").alias("n_surges")
    ).withColumn("surge_rate", F.col("n_surges") / F.col("n_rows"))


def hazard_area_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more of each disaster-relevant product the stores inside a hazard's published area sold while it was active.

    Only series of those stores and products are expanded to days.
    """
    inp = RetailInputs(spark, base_dir)
    inside = cut_lineage(hazards.stores_in_areas(inp.stores, inp.events, inp.raw("hazard_areas")))
    relevant = inp.skus.where(F.col("category").isin(*hazards.RELEVANT_CATEGORIES)).select("sku_id")
    panel = panel_frame(inp, only=(inside.select("store_id"), relevant))
    return hazards.area_uplift(series.with_surge_labels(panel), inside)
