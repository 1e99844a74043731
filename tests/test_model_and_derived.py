"""Jobs without a fixed output: the classifier (held-out accuracy), the feature frame
(round trip against its component jobs), vectors, the FAQ index refresh, re-ranking and
the entity graph (brute force)."""

import datetime as dt
import hashlib
import math
import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lodestar.operators import graph
from lodestar.plans import faq, retail
from lodestar.sources.tables import read_raw
from lodestar.streaming import faq_index


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_feature_frame_agrees_with_component_jobs(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    key = ["store_id", "sku_id", "sale_date"]
    frame = retail.surge_features(spark, base)
    parts = [
        (retail.surge_labels(spark, base), ["baseline", "demand_next_7", "surge_flag"]),
        (retail.lag_features(spark, base), ["dow", "units_lag1", "units_lag7"]),
        (retail.rolling_mean_std(spark, base), ["roll7_mean", "roll7_std"]),
        (retail.demand_trend_cover(spark, base), ["on_hand_units", "trend", "stock_cover_days"]),
    ]
    for part, cols in parts:
        j = frame.select(*key, *[F.col(c).alias("f_" + c) for c in cols]).join(part.select(*key, *cols), key, "full")
        for c in cols:
            assert j.where(~F.col("f_" + c).eqNullSafe(F.col(c))).count() == 0, c
    for part, c in [(retail.nearest_alert_distance(spark, base), "min_disaster_dist"),
                    (retail.active_alert_severity(spark, base), "active_severity")]:
        j = frame.select("store_id", "sale_date", F.col(c).alias("f")).join(part, ["store_id", "sale_date"])
        assert j.where(F.abs(F.col("f") - F.col(c)) > 1e-9).count() == 0
        assert j.count() == frame.count()


def _vec(text):
    v = [0.0] * 256
    for t in re.findall(r"[^\W_]+", text or ""):
        v[int(hashlib.md5(t.lower().encode()).hexdigest()[:8], 16) % 256] += 1
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v] if n else v


def test_vectors_match_plain_python(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    texts = {(r["faq_id"], r["pair_no"]): r["text"] for r in faq.faq_chunks(spark, base).collect()}
    for r in faq.embed_chunks(spark, base).collect():
        assert r["vector"] == pytest.approx(_vec(texts[(r["faq_id"], r["pair_no"])]))


def test_index_refresh_equals_fresh_build(spark, data_dir):
    docs = read_raw(spark, os.path.join(data_dir, "odd"), "faq_entries")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "index")
    faq_index.build_or_refresh(spark, docs, path, buckets=4)
    ids = sorted(r["faq_id"] for r in docs.select("faq_id").collect())
    # made-up edit: one document rewritten, one removed
    changed = docs.where(F.col("faq_id") != ids[-1]).withColumn(
        "body", F.when(F.col("faq_id") == ids[0], F.lit("Q: How do I book?\nA: Use the app.")).otherwise(F.col("body"))
    )
    refreshed = faq_index.build_or_refresh(spark, changed, path, buckets=4)
    fresh = faq_index.build_or_refresh(spark, changed, os.path.join(tempfile.mkdtemp(prefix="run-"), "index"), buckets=4)
    key = ["faq_id", "pair_no"]
    as_rows = lambda df: sorted((r["faq_id"], r["pair_no"], r["question"], r["answer"], tuple(r["vector"])) for r in df.collect())
    assert as_rows(refreshed) == as_rows(fresh)
    again = faq_index.build_or_refresh(spark, changed, path, buckets=4)
    assert as_rows(again) == as_rows(fresh)
    assert refreshed.select(*key).distinct().count() == refreshed.count()


def test_entity_graph_matches_brute_force(spark):
    # made-up chunk texts
    texts = {
        (1, 1): "alpha bravo charlie delta", (1, 2): "alpha bravo echo", (2, 1): "charlie delta foxtrot",
        (2, 2): "bravo charlie golf", (3, 1): "hotel india", (3, 2): "hotel india juliet",
        (4, 1): "kilo lima", (4, 2): "mike november", (5, 1): "oscar papa", (5, 2): "quebec romeo",
    }
    chunks = spark.createDataFrame([(a, b, t) for (a, b), t in texts.items()], "faq_id long, pair_no int, text string")
    keys = ["faq_id", "pair_no"]
    mentions = graph.entity_mentions(chunks, keys, min_len=4)
    edges = {(r["src"], r["dst"]): r["weight"] for r in graph.entity_graph(mentions, keys).collect()}
    toks = {k: [w for w in t.split() if len(w) >= 4] for k, t in texts.items()}
    df = defaultdict(int)
    for ws in toks.values():
        for w in set(ws):
            df[w] += 1
    keep = {w for w, n in df.items() if n >= 2}
    want = defaultdict(int)
    for ws in toks.values():
        seq = [w for w in ws if w in keep]
        pairs = {tuple(sorted((seq[i], seq[j]))) for i in range(len(seq)) for j in range(i + 1, len(seq))
                 if seq[i] != seq[j]}
        for p in pairs:
            want[p] += 1
    assert edges == dict(want)


def test_last_day_needs_only_the_baseline_days(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    recent = retail.RetailInputs(spark, base, last_days=29)
    whole = retail.surge_frame(retail.RetailInputs(spark, base))
    last = F.col("sale_date") == F.lit(recent.span[1])
    assert (recent.span[1] - recent.span[0]).days == 28
    rows = lambda df: sorted(map(repr, df.where(last).collect()))
    assert rows(retail.surge_frame(recent)) == rows(whole)
    plan = retail.surge_frame(recent)._jdf.queryExecution().optimizedPlan().toString()
    assert str(recent.span[0]) in plan
