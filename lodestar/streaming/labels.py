"""Surge labels kept current while late sales and corrections stream in.

Each micro-batch is first merged into the curated sales table (see ``feeds``). A
changed sale on day d can only change its series' labels on days d-7 .. d+28 (the
forward window and the trailing median), so only those series-days are recomputed,
from curated rows of d-35 .. d+35. The label table is partitioned by sale_date and
only the dates in play are rewritten; other series' rows on those dates are kept.
When the panel's first day moves or a new series appears every series is recomputed;
when its last day moves the last week of every series is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import series
from lodestar.operators.panel import SERIES, dense_panel
from lodestar.session import cut_lineage
from lodestar.sources import curated as cur
from lodestar.sources.versioned import read_table, replace_partitions, table_exists
from lodestar.streaming.feeds import curated_sales_table, merge_sales_batch
from lodestar.streaming.merge import run_stream

LABEL_COLUMNS = ["store_id", "sku_id", "sale_date", "units_sold", "baseline", "demand_next_7", "surge_flag"]
BACK, AHEAD = 7, 28  # a sale on day d moves labels on d-7 .. d+28
CONTEXT = 28 + 7  # rows needed around a recomputed day (trailing median, forward sum)


def _span(spark: SparkSession, table_path: str) -> tuple[dt.date, dt.date]:
    row = read_table(spark, table_path).agg(F.min("sale_date"), F.max("sale_date")).first()
    return row[0], row[1]


def _labels(curated: DataFrame, span) -> DataFrame:
    return series.with_surge_labels(dense_panel(curated, span)).select(*LABEL_COLUMNS)


def label_batch_handler(spark: SparkSession, sales_path: str, labels_path: str, quarantine_path: str,
                        store_buckets: int = 1):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = cur.sales_is_bad(batch)
        batch.where(bad).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        valid = batch.where(~bad)
        # What the labels were built for, not what the sales table holds: after a stop between
        # the two writes the replayed batch still sees the new days and series.
        had_labels = table_exists(spark, labels_path)
        old_span = _span(spark, labels_path) if had_labels else None
        if not merge_sales_batch(spark, sales_path, valid, store_buckets):
            return
        curated = curated_sales_table(spark, sales_path)
        span = _span(spark, sales_path)
        changed = valid.select(*SERIES, "sale_date").distinct()
        new_series = changed.select(*SERIES).distinct()
        if had_labels:  # every labelled series has a row on the last day
            known = read_table(spark, labels_path).where(F.col("sale_date") == F.lit(old_span[1])).select(*SERIES)
            new_series = new_series.join(known, SERIES, "left_anti")
        if not had_labels or span[0] != old_span[0] or not new_series.isEmpty():
            # the whole panel changes shape: rebuild every label
            replace_partitions(_labels(curated, span), labels_path, ["sale_date"], whole=True)
            return
        # series-day windows in play
        windows = changed.groupBy(*SERIES).agg(
            F.date_sub(F.min("sale_date"), BACK).alias("lo"), F.date_add(F.max("sale_date"), AHEAD).alias("hi")
        )
        if span[1] != old_span[1]:
            # new last days: every series' final week (its forward sums) changes
            tail = curated.select(*SERIES).distinct().select(
                *SERIES, F.date_sub(F.lit(old_span[1]), BACK - 1).alias("lo"), F.lit(span[1]).alias("hi")
            )
            windows = windows.unionByName(tail).groupBy(*SERIES).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        windows = cut_lineage(windows)
        lo_all, hi_all = windows.agg(F.min("lo"), F.max("hi")).first()
        near = F.col("sale_date").between(*(F.lit(day) for day in (lo_all - dt.timedelta(CONTEXT), hi_all + dt.timedelta(CONTEXT))))
        ctx = curated.where(near).join(windows, SERIES).where(  # reads the partitions of these days only
            F.col("sale_date").between(F.date_sub("lo", CONTEXT), F.date_add("hi", CONTEXT))
        ).select(*cur.SALES_COLUMNS)
        # a series that sold nothing around its window still has labels there: it enters with a day without sales
        silent = windows.join(ctx.select(*SERIES).distinct(), SERIES, "left_anti").select(
            *[F.col(c) if c in SERIES else F.greatest("lo", F.lit(span[0])).alias(c) if c == "sale_date"
              else F.lit(0 if c == "units_sold" else None).cast(ctx.schema[c].dataType).alias(c) for c in cur.SALES_COLUMNS])
        fresh = _labels(ctx.unionByName(silent), span).join(windows, SERIES).where(F.col("sale_date").between(F.col("lo"), F.col("hi")))
        fresh = fresh.select(*LABEL_COLUMNS)
        # The recomputed frame covers only dates near the windows, but its panel spans
        # the whole table; rows outside a series' window are dropped above.
        lo_all, hi_all = max(lo_all, span[0]), min(hi_all, span[1])
        kept = read_table(spark, labels_path).where(F.col("sale_date").between(F.lit(lo_all), F.lit(hi_all)))
        kept = kept.join(windows, SERIES, "left").where(
            F.col("lo").isNull() | ~F.col("sale_date").between(F.col("lo"), F.col("hi"))
        ).select(*LABEL_COLUMNS)
        replace_partitions(kept.unionByName(fresh), labels_path, ["sale_date"])

    return handle


def incremental_surge_labels(spark: SparkSession, stream: DataFrame, sales_path: str, labels_path: str,
                             quarantine_path: str, checkpoint: str, store_buckets: int = 1) -> DataFrame:
    run_stream(stream, label_batch_handler(spark, sales_path, labels_path, quarantine_path, store_buckets), checkpoint)
    return read_table(spark, labels_path).select(*LABEL_COLUMNS)
