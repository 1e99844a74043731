"""Hand-worked cases: frame edges, label direction, alert distance and age, compounded
uplift, tied-score metrics, class weights."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.operators import hazards, metrics, series
from lodestar.operators.panel import dense_panel

D0 = dt.date(2025, 1, 1)


def _sales(spark, units):
    rows = [(1, 1, D0 + dt.timedelta(days=t), int(u)) for t, u in enumerate(units)]
    return spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, units_sold long")


def _by_t(df):
    return {(r["sale_date"] - D0).days: r for r in df.collect()}


def test_frame_edges(spark):
    p = dense_panel(_sales(spark, [t + 1 for t in range(40)]))
    p = series.with_rolling(series.with_surge_labels(p))
    p = p.join(series.with_surge_labels_as_coded(dense_panel(_sales(spark, [t + 1 for t in range(40)])))
               .select("sale_date", "demand_coded"), "sale_date")
    got = _by_t(p)
    # t: baseline, forward, as coded, roll7_mean. The coded sum covers t-5 .. t+1 and
    # never counts the first day, so it exists from t = 6 on.
    expected = {
        4: (None, 63, None, None), 5: (None, 70, None, None), 6: (None, 77, 35, None), 13: (None, 126, 84, 10),
        14: (7.5, 133, 91, 11), 29: (15.5, 238, 196, 26), 32: (18.5, 259, 217, 29),
        33: (19.5, None, 224, 30), 39: (25.5, None, None, 36),
    }
    for t, (base, fwd, coded, mean) in expected.items():
        r = got[t]
        assert r["baseline"] == base and r["demand_next_7"] == fwd and r["demand_coded"] == coded, t
        assert r["roll7_mean"] == mean, t
        if mean is not None:
            assert r["roll7_std"] == pytest.approx(2.160247, abs=1e-6)


@pytest.mark.parametrize("spike,documented,coded", [
    (60, set(range(18, 25)), set(range(24, 31))),
    (45, set(), set()),
])
def test_label_direction(spark, spike, documented, coded):
    units = [10] * 40
    units[25] = spike
    doc = _by_t(series.with_surge_labels(dense_panel(_sales(spark, units))))
    cod = _by_t(series.with_surge_labels_as_coded(dense_panel(_sales(spark, units))))
    assert {t for t, r in doc.items() if r["surge_flag"] == 1} == documented
    assert {t for t, r in cod.items() if r["surge_flag"] == 1} == coded


def test_alert_distance_and_age(spark):
    stores = spark.createDataFrame([(1, 0.0, 0.0)], "store_id long, store_lat double, store_lon double")
    events = spark.createDataFrame(
        [(10, 4.0, 0.0, D0 + dt.timedelta(days=10), 3), (11, 4.5, 0.0, D0 + dt.timedelta(days=8), 5)],
        "event_id long, event_lat double, event_lon double, alert_time date, severity long",
    ).withColumn("event_start_date", F.col("alert_time")).withColumn("event_end_date", F.col("alert_time"))
    days = spark.createDataFrame([(1, D0 + dt.timedelta(days=d)) for d in (7, 8, 10, 17, 18)],
                                 "store_id long, sale_date date")
    near = _by_t(hazards.nearest_alert_distance(days, stores, events))
    sev = _by_t(hazards.active_alert_severity(days, stores, events))
    assert near[7]["min_disaster_dist"] == 9999.0 and sev[7]["active_severity"] == 0
    assert near[8]["min_disaster_dist"] == pytest.approx(500.377170, abs=1e-5) and sev[8]["active_severity"] == 0
    for d in (10, 17):
        assert near[d]["min_disaster_dist"] == pytest.approx(444.779707, abs=1e-5)
        assert sev[d]["active_severity"] == 3
    assert near[18]["min_disaster_dist"] == pytest.approx(444.779707, abs=1e-5) and sev[18]["active_severity"] == 0


def test_compounded_uplift(spark):
    sales = spark.createDataFrame([(1, 1, D0, 7), (1, 2, D0, 7)], "store_id long, sku_id long, sale_date date, units_sold long")
    exposure = spark.createDataFrame([(1, 1, D0, 5), (1, 1, D0, 9)], "store_id long, sku_id long, sale_date date, event_id long")
    got = {r["sku_id"]: r for r in hazards.event_uplift(sales, exposure, 2.5).collect()}
    assert got[1]["uplifted_units"] == 42 and got[1]["n_events"] == 2
    assert got[2]["uplifted_units"] == 7 and got[2]["n_events"] == 0


def test_metrics_with_tie(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.2, 1), (0.1, 0)], "score double, label int"
    )
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.611111, abs=1e-6)
    assert metrics.average_precision(scored).first()["average_precision"] == pytest.approx(0.7)
    pred = scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    c = metrics.binary_counts(pred).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 2, 1, 1)


def test_metrics_buckets_do_not_matter(spark):
    rows = [((i * 37) % 101 / 100.0, int(i % 3 == 0)) for i in range(300)]
    scored = spark.createDataFrame(rows, "score double, label int")
    one = metrics.score_steps(scored, buckets=1).orderBy("score").collect()
    many = metrics.score_steps(scored, buckets=13).orderBy("score").collect()
    assert [(r["score"], r["tp"], r["fp"]) for r in one] == [(r["score"], r["tp"], r["fp"]) for r in many]


def test_balanced_weights(spark):
    train = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "surge_flag int")
    got = {r["surge_flag"]: r["weight"] for r in metrics.balanced_class_weights(train).collect()}
    assert got == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}
