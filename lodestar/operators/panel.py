"""The gap-free daily panel: one row per store-product series and day.

Series are built with one shuffle on (store_id, sku_id): every curated row of a series
lands in one task, is gathered into an array with a place for each day (bounded by the number of days
in the span, never by the data volume), and is expanded over the global date span.
Later window functions partition on the same keys, so they reuse that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store_id", "sku_id"]


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("sale_date")


def date_span(curated_sales: DataFrame) -> tuple[dt.date, dt.date]:
    """(earliest, latest) sale_date of the curated table: a one-row aggregate."""
    row = curated_sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    return row["lo"], row["hi"]


def series_days(df: DataFrame, date_col: str, values: list[str], name: str, span: tuple[dt.date, dt.date],
                keys: list[str] = SERIES) -> DataFrame:
    """Per series (or other ``keys``), an array ``name`` with a struct of ``values`` in the place of each day of ``span``.

    Days without a row are null, and the array ends with the last row. A day has one row at most.
    Needs the rows clustered by series; input already hash-partitioned on
    (store_id, sku_id) (see ``cluster_by_series``) is not shuffled again.
    """
    start, end = [F.lit(day).cast("date") for day in span]
    by_day = F.map_from_entries(F.collect_list(F.struct(F.col(date_col), F.struct(*[F.col(v) for v in values]))))
    found = df.groupBy(*keys).agg(by_day.alias("_days")).select(
        *keys, F.sort_array(F.filter(F.map_entries("_days"), lambda day: day["key"].between(start, end))).alias("_days"))
    nothing = F.lit(None).cast(f"struct<{', '.join(f'`{v}`: {df.schema[v].dataType.simpleString()}' for v in values)}>")

    def with_gap(day: Column, place: Column) -> Column:
        following = F.coalesce(F.get("_days", place + 1)["key"], F.date_add(day["key"], 1))
        return F.concat(F.array(day["value"]), F.array_repeat(nothing, F.datediff(following, day["key"]) - 1))

    before = F.array_repeat(nothing, F.datediff(F.get("_days", F.lit(0))["key"], start))
    return found.select(*keys, F.concat(before, F.flatten(F.transform("_days", with_gap))).alias(name))


def cluster_by_series(raw: DataFrame) -> DataFrame:
    """Hash-partition raw rows on (store_id, sku_id) before curation, so the keyed
    de-duplication, the series gathering and every window share this one shuffle."""
    return raw.repartition(*SERIES)


def expand_days(series: DataFrame, start: dt.date, end: dt.date, arrays: tuple[str, ...] = ("_sales",)) -> DataFrame:
    """One row per series and day of [start, end]; ``position`` counts days from start.

    ``arrays`` are columns made by ``series_days``: each row gets its own day's struct of them (or null), not the whole array.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))  # both null for an empty feed
    each = F.arrays_zip(days, *[F.coalesce(F.col(a), F.array()) for a in arrays])
    return series.select(*[c for c in series.columns if c not in arrays], F.inline(each).alias("sale_date", *arrays)).withColumn(
        "position", F.datediff(F.col("sale_date"), F.lit(start).cast("date")).cast("int")
    )


def dense_panel(curated_sales: DataFrame, span: tuple[dt.date, dt.date] | None = None,
                extra_values: tuple[str, ...] = ()) -> DataFrame:
    """Gap-free panel of ``units_sold`` (0 where a series has no row that day).

    A series is a (store, sku) with at least one curated row; every series covers the
    same span, the curated table's earliest to latest sale_date.
    Columns: store_id, sku_id, sale_date, position, units_sold, is_filled, *extra_values.
    """
    start, end = span or date_span(curated_sales)
    sold = series_days(curated_sales, "sale_date", ["units_sold", *extra_values], "_sales", (start, end))
    rows = expand_days(sold, start, end)
    units = F.col("_sales.units_sold")
    return rows.select(
        *SERIES,
        "sale_date",
        "position",
        F.coalesce(units, F.lit(0).cast("long")).alias("units_sold"),
        units.isNull().alias("is_filled"),
        *[F.col(f"_sales.{v}").alias(v) for v in extra_values],
    )
