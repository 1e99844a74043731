"""Streaming merges: many micro-batches, a stop and resume, and replays give the batch result."""

import os
import tempfile

import pyspark.sql.functions as F
import pytest

from lodestar.plans import retail, streams
from lodestar.sources.curated import curate_sales
from lodestar.sources.tables import read_raw
from lodestar.sources.versioned import read_table
from tests.oracle import assert_same, duck, sql_for
from lodestar.streaming import feeds, labels


def _land(spark, raw, folder, groups):
    """Write the feed into ``groups`` arrival-ordered files under ``folder``."""
    lo, hi = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    span = (hi - lo).total_seconds() + 1
    secs = F.unix_micros("loaded_at") / 1e6 - F.lit(lo.timestamp())
    g = F.least(F.floor(secs / F.lit(span / groups)).cast("int"), F.lit(groups - 1))
    files = []
    for i in range(groups):
        path = os.path.join(folder, f"part-{i:03d}")
        raw.where(g == i).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


@pytest.mark.parametrize("buckets", [1, 3])
def test_sales_stream_with_restart_equals_batch(spark, data_dir, buckets):
    base = os.path.join(data_dir, "odd")
    raw = read_raw(spark, base, "daily_sales")
    work = tempfile.mkdtemp(prefix="run-")
    staged = _land(spark, raw, os.path.join(work, "staged"), 6)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table, quarantine, ck = (os.path.join(work, x) for x in ("table", "quarantine", "ck"))
    # first three arrival files, then a stop; the rest arrive; resume from the checkpoint
    for p in staged[:3]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    stream = lambda: feeds.feed_stream(spark, landing + "/*/*.parquet", "daily_sales", max_files_per_trigger=1)
    feeds.merge_sales_stream(spark, stream(), table, quarantine, ck, store_buckets=buckets)
    for p in staged[3:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    got = feeds.merge_sales_stream(spark, stream(), table, quarantine, ck, store_buckets=buckets)
    want, _ = curate_sales(raw)
    key = ["store_id", "sku_id", "sale_date"]
    assert _rows(got, key) == _rows(want, key)
    # replaying a batch changes nothing
    handler = feeds.sales_batch_handler(spark, table, quarantine, buckets)
    handler(spark.read.schema(raw.schema).parquet(os.path.join(landing, "part-004")), 99)
    assert _rows(feeds.curated_sales_table(spark, table), key) == _rows(want, key)


def test_incremental_labels_equal_batch_labels(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = read_raw(spark, base, "daily_sales")
    work = tempfile.mkdtemp(prefix="run-")
    _land(spark, raw, os.path.join(work, "landing"), 4)
    stream = feeds.feed_stream(spark, os.path.join(work, "landing") + "/*/*.parquet", "daily_sales", max_files_per_trigger=1)
    got = labels.incremental_surge_labels(
        spark, stream, *(os.path.join(work, x) for x in ("sales", "labels", "quarantine", "ck"))
    )
    want = retail.surge_labels(spark, base)
    key = ["store_id", "sku_id", "sale_date"]
    assert _rows(got.select(*want.columns), key) == _rows(want, key)


def test_conversation_counts_follow_late_turns(spark):
    # made-up conversation turns; the second batch brings an earlier turn of conversation 1
    schema = "conv_id long, turn_no int, ts timestamp, role string, text string, event string, csat int"
    import datetime as dt

    day = lambda d, h=9: dt.datetime(2025, 3, d, h, 0, 0)
    first = [(1, 2, day(5), "bot", "hi", None, None), (1, 3, day(5, 10), "system", None, "booking_confirmed", None),
             (2, 1, day(5), "patient", "help", None, None), (2, 2, day(5, 11), "system", None, "handoff", None)]
    second = [(1, 1, day(4, 23), "patient", "book me", None, None), (2, 2, day(5, 11), "system", None, "handoff", None),
              (3, 1, day(6), "patient", "hello", None, None)]
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "b0"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    stream = feeds.feed_stream(spark, landing + "/*/*.parquet", "chat_turns", max_files_per_trigger=1)
    got = feeds.merge_conversation_stream(spark, stream, *(os.path.join(work, x) for x in ("state", "daily", "ck")), buckets=2)
    rows = {r["day"]: (r["conversations"], r["confirmed"], r["handoffs"]) for r in got.collect()}
    assert rows == {dt.date(2025, 3, 4): (1, 1, 0), dt.date(2025, 3, 5): (1, 0, 1), dt.date(2025, 3, 6): (1, 0, 0)}


def test_labels_survive_a_silent_series_new_days_and_a_stop_between_writes(spark):
    """Made-up sales: series 2 stops selling long before the new day, series 3 is new."""
    import datetime as dt

    from lodestar import schemas

    def sale(sku, day, units):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return (1, sku, at.date(), units, 1.0, False, float(units), at)

    first = [sale(1, d, 2 + d % 5) for d in range(100)] + [sale(2, d, 3) for d in range(20)]
    later = [sale(1, 101, 50), sale(1, 40, 9), sale(3, 101, 1)]
    for second in (later[:2], later):
        base = tempfile.mkdtemp(prefix="run-")
        frames = [spark.createDataFrame(x, schemas.RAW["daily_sales"]) for x in (first, second)]
        frames[0].unionByName(frames[1]).write.parquet(base + "/daily_sales.parquet")
        sales, out = base + "/sales", base + "/labels"
        handle = labels.label_batch_handler(spark, sales, out, base + "/quarantine")
        handle(frames[0], 0)
        feeds.merge_sales_batch(spark, sales, frames[1])  # written, then stopped before the labels
        handle(frames[1], 1)
        want = retail.surge_labels(spark, base)
        key = ["store_id", "sku_id", "sale_date"]
        assert _rows(read_table(spark, out).select(*want.columns), key) == _rows(want, key)


def test_stream_job_reads_folders_and_carries_on(spark, data_dir):
    base = tempfile.mkdtemp(prefix="run-")
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "chat_turns")
    early, late = raw.where("conv_id % 2 = 0"), raw.where("conv_id % 2 = 1")
    early.repartition(2).write.parquet(base + "/chat_turns.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        before = streams.daily_conversation_stream(spark, base).agg({"conversations": "sum"}).first()[0]
        late.write.mode("append").parquet(base + "/chat_turns.parquet")
        got = streams.daily_conversation_stream(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert 0 < before < got.conversations.sum()
    assert_same(got, duck(os.path.join(data_dir, "odd"), sql_for("daily_conversation_stream")), ["day"])
