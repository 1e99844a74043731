"""Per-series window features over the dense panel.

All frames count rows, which equal days because the panel has no gaps. Every
expression uses the same partitioning and ordering, so Spark evaluates them in one
Window operator after one sort, on the partitioning the panel already has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.panel import series_window

U = "units_sold"
SURGE_RATIO, HORIZON_DAYS = 1.5, 7  # a surge: more than 1.5 times the usual demand over a week
BASELINE_DAYS, BASELINE_MIN_DAYS = 28, 14


def _frame(lo: int, hi: int):
    return series_window().rowsBetween(lo, hi)


def trailing_median(n: int = 28, min_periods: int = 14, col: str = U) -> Column:
    """Exact median of the ``n`` rows before the current one; null with < min_periods."""
    f = _frame(-n, -1)
    return F.when(F.count(col).over(f) >= min_periods, F.percentile(F.col(col), F.lit(0.5)).over(f)).cast("double")


def guarded_sum(lo: int, hi: int, col: str = U) -> Column:
    """Sum over rows lo..hi relative to the current row; null unless all exist."""
    f = _frame(lo, hi)
    return F.when(F.count(col).over(f) == (hi - lo + 1), F.sum(col).over(f))


def trailing_mean(n: int = 7, col: str = U) -> Column:
    f = _frame(-n, -1)
    return F.when(F.count(col).over(f) == n, F.avg(col).over(f))


def trailing_std(n: int = 7, col: str = U) -> Column:
    f = _frame(-n, -1)
    return F.when(F.count(col).over(f) == n, F.stddev_samp(col).over(f))


def surge_flag(demand: Column, baseline: Column, ratio: float = SURGE_RATIO, horizon: int = HORIZON_DAYS) -> Column:
    """1 when demand > ratio * horizon * baseline (strict); null when either is null."""
    return (demand > F.lit(ratio * horizon) * baseline).cast("int")


def with_surge_labels(panel: DataFrame, ratio: float = SURGE_RATIO, horizon: int = HORIZON_DAYS,
                      baseline_days: int = BASELINE_DAYS, min_periods: int = BASELINE_MIN_DAYS) -> DataFrame:
    """Documented label: next ``horizon`` days of demand against the trailing median."""
    return (
        panel.withColumn("baseline", trailing_median(baseline_days, min_periods))
        .withColumn("demand_next_7", guarded_sum(1, horizon))
        .withColumn("surge_flag", surge_flag(F.col("demand_next_7"), F.col("baseline"), ratio, horizon))
    )


def with_surge_labels_as_coded(panel: DataFrame, ratio: float = SURGE_RATIO, horizon: int = HORIZON_DAYS,
                               baseline_days: int = BASELINE_DAYS, min_periods: int = BASELINE_MIN_DAYS) -> DataFrame:
    """The label over rows t-(horizon-2) .. t+1, missing labels counted as 0.

    The sum stays null until the row before its window exists as well: a series' first day is never counted.
    """
    full = F.count(U).over(_frame(-(horizon - 1), 1)) == horizon + 1
    return (
        panel.withColumn("baseline", trailing_median(baseline_days, min_periods))
        .withColumn("demand_coded", F.when(full, guarded_sum(-(horizon - 2), 1)))
        .withColumn(
            "surge_flag",
            F.coalesce(surge_flag(F.col("demand_coded"), F.col("baseline"), ratio, horizon), F.lit(0)),
        )
    )


def with_lags(panel: DataFrame, lags: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Weekday (Monday 0 .. Sunday 6) and units ``k`` days earlier."""
    out = panel.withColumn("dow", F.weekday("sale_date").cast("int"))
    for k in lags:
        out = out.withColumn(f"units_lag{k}", F.lag(U, k).over(series_window()))
    return out


def with_rolling(panel: DataFrame, n: int = 7) -> DataFrame:
    """Mean and sample standard deviation of the previous ``n`` days (current day excluded)."""
    return panel.withColumn("roll7_mean", trailing_mean(n)).withColumn("roll7_std", trailing_std(n))


def with_trend_cover(df: DataFrame) -> DataFrame:
    """Recent demand over baseline, and days of stock cover at recent demand."""
    return df.withColumn("trend", F.col("roll7_mean") / (F.col("baseline") + F.lit(1e-6))).withColumn(
        "stock_cover_days", F.col("on_hand_units") / (F.col("roll7_mean") + F.lit(1e-6))
    )
