"""Properties of the series features: no look-ahead, no look-back for the forward sum,
and results independent of partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar.operators import series
from lodestar.operators.panel import dense_panel

D0 = dt.date(2025, 1, 1)
COLS = ["baseline", "demand_next_7", "units_lag1", "units_lag7", "roll7_mean", "roll7_std"]


def _features(spark, units):
    rows = [(1, 1, D0 + dt.timedelta(days=t), int(u)) for t, u in enumerate(units)]
    df = spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, units_sold long")
    p = series.with_rolling(series.with_lags(series.with_surge_labels(dense_panel(df))))
    return {(r["sale_date"] - D0).days: r for r in p.collect()}


@settings(max_examples=4, deadline=None)
@given(units=st.lists(st.integers(0, 50), min_size=45, max_size=45), t=st.integers(20, 35),
       bump=st.integers(1, 30))
def test_no_look_ahead_and_no_look_back(spark, units, t, bump):
    base = _features(spark, units)
    later = list(units)
    for i in range(t + 1, len(later)):
        later[i] += bump
    after = _features(spark, later)
    for c in ("baseline", "units_lag1", "units_lag7", "roll7_mean", "roll7_std"):
        assert after[t][c] == base[t][c], c
    earlier = list(units)
    for i in range(0, t + 1):
        earlier[i] += bump
    before = _features(spark, earlier)
    assert before[t]["demand_next_7"] == base[t]["demand_next_7"]


def test_results_ignore_partitioning(spark):
    units = [(t * 7) % 23 for t in range(60)]
    rows = [(s, k, D0 + dt.timedelta(days=t), int(u) + s + k) for s in range(3) for k in range(4)
            for t, u in enumerate(units) if (t + s + k) % 11]
    out = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        df = spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, units_sold long").repartition(int(n))
        p = series.with_rolling(series.with_surge_labels(dense_panel(df)))
        out.append(sorted(tuple(r) for r in p.select("store_id", "sku_id", "sale_date", *COLS[:2], "roll7_mean").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert out[0] == out[1]


def test_coded_label_never_counts_the_first_day(spark):
    def coded(first):
        rows = [(1, 1, D0 + dt.timedelta(days=t), first if t == 0 else 5 + t % 4) for t in range(12)]
        panel = dense_panel(spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, units_sold long"))
        return [r.demand_coded for r in series.with_surge_labels_as_coded(panel).orderBy("sale_date").collect()]

    assert coded(3) == coded(900)
    assert [i for i, demand in enumerate(coded(3)) if demand is None] == [0, 1, 2, 3, 4, 5, 11]
