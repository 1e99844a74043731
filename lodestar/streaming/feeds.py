"""Streaming merges of the sales feed, the hazard alert feed and conversation turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas
from lodestar.functions.dates import utc_date
from lodestar.operators import assistant
from lodestar.sources import curated as cur
from lodestar.sources.versioned import read_table, replace_partitions
from lodestar.streaming.merge import run_stream, upsert


def feed_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's landing folder as a file stream."""
    r = spark.readStream.schema(schemas.RAW[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _quarantine(batch: DataFrame, bad, path: str, batch_id: int) -> None:
    # one folder per batch id: a replayed batch overwrites its own folder only
    batch.where(bad).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ---------------------------------------------------------------- sales
SALES_STATE_COLUMNS = ["store_id", "sku_id", "sale_date", "units_sold", "price", "promo_flag", "loaded_at"]


def sales_partitioning(store_buckets: int) -> list[str]:
    """Partition columns of the curated sales table: the sale day, and with
    ``store_buckets`` > 1 a store bucket under it, so a late row rewrites one
    (day, bucket) file group instead of the whole day."""
    return ["sale_date"] if store_buckets <= 1 else ["sale_date", "_store_bucket"]


def merge_sales_batch(spark: SparkSession, table_path: str, valid: DataFrame, store_buckets: int = 1) -> list:
    """Upsert valid raw sales rows into the curated table; returns touched partitions."""
    rows = valid.select(*SALES_STATE_COLUMNS)
    if store_buckets > 1:
        rows = rows.withColumn("_store_bucket", F.pmod(F.col("store_id"), F.lit(store_buckets)))
    keep = rows.columns
    return upsert(spark, table_path, rows, sales_partitioning(store_buckets),
                  lambda r: cur.latest_per_key(r, cur.SALES_KEY, "loaded_at", keep))


def sales_batch_handler(spark: SparkSession, table_path: str, quarantine_path: str, store_buckets: int = 1):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = cur.sales_is_bad(batch)
        _quarantine(batch, bad, quarantine_path, batch_id)
        merge_sales_batch(spark, table_path, batch.where(~bad), store_buckets)

    return handle


def merge_sales_stream(spark: SparkSession, stream: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint: str, store_buckets: int = 1) -> DataFrame:
    """Keep the curated sales table at ``table_path`` current from a raw sales stream.

    The table is partitioned by sale_date (and optionally a store bucket), so a batch
    rewrites only the partitions its rows fall on: late rows and corrections touch old
    days, never the whole table. Returns the curated table with revenue recomputed.
    """
    run_stream(stream, sales_batch_handler(spark, table_path, quarantine_path, store_buckets), checkpoint)
    return curated_sales_table(spark, table_path)


def curated_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    t = read_table(spark, table_path)
    return cur.with_recomputed_revenue(t).select(*cur.SALES_COLUMNS)


# ---------------------------------------------------------------- hazard alerts
def merge_hazard_stream(spark: SparkSession, stream: DataFrame, table_path: str, quarantine_path: str,
                        checkpoint: str, buckets: int = 16) -> DataFrame:
    """Current-event table from a stream of alert issues (latest valid issue wins).

    Partitioned by an event-id bucket, so a batch rewrites only buckets it touches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = F.coalesce(cur.hazard_is_bad(batch), F.lit(False))
        _quarantine(batch, bad, quarantine_path, batch_id)
        valid = batch.where(~bad).withColumn("event_type", cur.norm_label("event_type")).select(
            *cur.HAZARD_COLUMNS, F.pmod(F.col("event_id"), F.lit(buckets)).alias("_bucket")
        )
        upsert(spark, table_path, valid, "_bucket",
               lambda rows: cur.latest_per_key(rows, ["event_id"], "issued_at", [*cur.HAZARD_COLUMNS, "_bucket"]))

    run_stream(stream, handle, checkpoint)
    return read_table(spark, table_path).select(*cur.HAZARD_COLUMNS)


# ---------------------------------------------------------------- conversations
def merge_conversation_stream(spark: SparkSession, stream: DataFrame, state_path: str, daily_path: str,
                              checkpoint: str, buckets: int = 16) -> DataFrame:
    """Daily conversation counts kept current as turns stream in, late ones included.

    Per-conversation state (start = least ts, confirmed, hand-off) is merged by
    conversation bucket with min / max, which ignores repeats and arrival order. The
    per-bucket daily counts of each touched bucket are then recomputed from its state,
    and the daily table is the sum over buckets, so a late turn that moves a
    conversation to an earlier day is counted on that day and no longer on the old one.
    """

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("conv_id", "_bucket").agg(
            F.min("started_at").alias("started_at"), F.max("confirmed").alias("confirmed"),
            F.max("handoff").alias("handoff"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        convs = assistant.per_conversation(batch.dropDuplicates(["conv_id", "turn_no"])).select(
            "conv_id", F.pmod(F.col("conv_id"), F.lit(buckets)).alias("_bucket"),
            "started_at", "confirmed", "handoff",
        )
        parts = upsert(spark, state_path, convs, "_bucket", combine)
        if parts:
            state = read_table(spark, state_path).where(F.col("_bucket").isin(parts))
            per_bucket = state.groupBy("_bucket", utc_date("started_at").alias("day")).agg(
                    F.count(F.lit(1)).alias("conversations"),
                    F.sum("confirmed").cast("long").alias("confirmed"),
                    F.sum("handoff").cast("long").alias("handoffs"),
                )
            rows = per_bucket.select("day", "conversations", "confirmed", "handoffs", "_bucket")
            replace_partitions(rows, daily_path, ["_bucket"])

    run_stream(stream, handle, checkpoint)
    return daily_totals(spark, daily_path)


def daily_totals(spark: SparkSession, daily_path: str) -> DataFrame:
    return read_table(spark, daily_path).groupBy("day").agg(
        F.sum("conversations").cast("long").alias("conversations"),
        F.sum("confirmed").cast("long").alias("confirmed"),
        F.sum("handoffs").cast("long").alias("handoffs"),
    )
