"""Curation of the raw feeds: validation, quarantine, de-duplication, normalisation.

Each ``curate_*`` function is a pure DataFrame transform returning ``(curated, quarantine)``
or just the curated frame. De-duplication is a keyed aggregation (partial aggregation on
the map side, one shuffle on the key), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES_KEY = ["store_id", "sku_id", "sale_date"]
STOCK_KEY = ["store_id", "sku_id", "snapshot_date"]
SALES_COLUMNS = [
    "store_id", "sku_id", "sale_date", "units_sold", "price", "promo_flag", "revenue", "loaded_at",
]
HAZARD_COLUMNS = [
    "event_id", "issued_at", "event_type", "event_start_date", "event_end_date", "alert_time",
    "event_lat", "event_lon", "severity",
]


def norm_label(c: Column | str) -> Column:
    """Trim spaces and lower-case a label ('  Water ' -> 'water')."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def latest_per_key(df: DataFrame, key: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the largest ``order_col``.

    Rows tied on key and order column are identical copies, so any of them may win.
    ``max_by`` aggregates partially before the shuffle, so repeats collapse map-side.
    """
    payload = [c for c in columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_row")
    )
    return picked.select(*key, *[F.col("_row." + c).alias(c) for c in payload])


# ---------------------------------------------------------------- sales
def sales_is_bad(df: DataFrame) -> Column:
    return F.col("units_sold").isNull() | (F.col("units_sold") < 0)


def with_recomputed_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.round(F.col("units_sold") * F.col("price"), 2))


def current_sales(raw: DataFrame, values: list[str]) -> DataFrame:
    """The curated (latest valid) row per sales key, carrying only ``values``; reading
    fewer columns lets the scan skip the rest."""
    valid = raw.where(~sales_is_bad(raw))
    return latest_per_key(valid, SALES_KEY, "loaded_at", [*SALES_KEY, *values, "loaded_at"]).select(*SALES_KEY, *values)


def curate_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current sales per (store, sku, day): latest valid ``loaded_at`` wins.

    Returns ``(curated, quarantine)``; quarantine holds rows with null or negative units.
    The result does not depend on row order or on how the feed was split into files.
    """
    bad = sales_is_bad(raw)
    quarantine = raw.where(bad)
    valid = raw.where(~bad)
    curated = latest_per_key(
        valid, SALES_KEY, "loaded_at",
        ["store_id", "sku_id", "sale_date", "units_sold", "price", "promo_flag", "loaded_at"],
    )
    curated = with_recomputed_revenue(curated).select(*SALES_COLUMNS)
    return curated, quarantine


# ---------------------------------------------------------------- stock
def curate_stock(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One snapshot per (store, sku, day) with the stock-out flag recomputed (< 5 on hand)."""
    bad = F.col("on_hand_units").isNull() | (F.col("on_hand_units") < 0)
    quarantine = raw.where(bad)
    valid = raw.where(~bad).select(*STOCK_KEY, "on_hand_units", "incoming_units")
    curated = valid.dropDuplicates(STOCK_KEY).withColumn(
        "stockouts", (F.col("on_hand_units") < 5).cast("int")
    )
    return curated, quarantine


# ---------------------------------------------------------------- hazards
def hazard_is_bad(df: DataFrame) -> Column:
    return (
        F.col("event_lat").isNull()
        | F.col("event_lon").isNull()
        | F.col("severity").isNull()
        | (F.col("event_end_date") < F.col("event_start_date"))
    )


def curate_hazards(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current version of each hazard event: latest valid issue per ``event_id``."""
    bad = F.coalesce(hazard_is_bad(raw), F.lit(False))
    quarantine = raw.where(bad)
    valid = raw.where(~bad).withColumn("event_type", norm_label("event_type"))
    curated = latest_per_key(valid, ["event_id"], "issued_at", HAZARD_COLUMNS)
    return curated.select(*HAZARD_COLUMNS), quarantine


# ---------------------------------------------------------------- dimensions
def curate_stores(raw: DataFrame) -> DataFrame:
    """One row per store (copies collapse); ``store_type`` normalised."""
    return raw.dropDuplicates(["store_id"]).withColumn("store_type", norm_label("store_type"))


def curate_skus(raw: DataFrame) -> DataFrame:
    """One row per product; ``category`` normalised."""
    return raw.dropDuplicates(["sku_id"]).withColumn("category", norm_label("category"))


# ---------------------------------------------------------------- assistant
def curate_turns(raw: DataFrame) -> DataFrame:
    """One row per (conv_id, turn_no); exact repeats collapse, values untouched."""
    return raw.dropDuplicates(["conv_id", "turn_no"]).select(
        "conv_id", "turn_no", "ts", "role", "text", "event", "csat"
    )


# ---------------------------------------------------------------- topic sheet
def parse_sheet_dates(raw: DataFrame) -> DataFrame:
    """Parse typed day-first dates; ``date_valid`` is false only for unparseable text."""
    text = F.col("updated_date")
    strict = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    parsed = F.when(strict, F.try_to_date(text, "dd/MM/yyyy"))
    return raw.select(
        "row_index",
        "category",
        "topic",
        parsed.alias("updated_date"),
        (text.isNull() | parsed.isNotNull()).alias("date_valid"),
        "blog_link",
    )
