"""Evaluation metrics of a score against a 0/1 label, exact and distributed.

Curve metrics need counts of rows scoring at or above each distinct score, i.e. a
prefix sum in score order. Rows are first collapsed to distinct scores (partial
aggregation), then cut into score buckets at approximate quantiles; each bucket is
summed in its own task and the bucket totals (one row per bucket) give the offsets.
No step puts all rows, or all distinct scores, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_steps(scored: DataFrame, score: str = "score", label: str = "label",
                buckets: int | None = None) -> DataFrame:
    """One row per distinct score with pos, neg at that score and cumulative counts.

    Columns: score, pos, neg, tp (label 1 with score >= s), fp (label 0 with score >= s),
    n_pos, n_neg (totals).
    """
    spark = scored.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = scored.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = g.agg(F.percentile_approx("score", probs, 10000)).first()[0] if probs else []
    cuts = sorted(set(c for c in (cuts or []) if c is not None))
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    # bucket 0 holds the highest scores
    g = g.withColumn("_bucket", F.size(F.filter(cut_arr, lambda c: c > F.col("score"))))
    totals = g.groupBy("_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(everything).alias("n_pos"),
        F.sum("_bn").over(everything).alias("n_neg"),
    )
    within = Window.partitionBy("_bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    local = g.withColumn("_lp", F.sum("pos").over(within)).withColumn("_ln", F.sum("neg").over(within))
    # one row per bucket: a broadcast bounded by the bucket count
    return local.join(F.broadcast(offsets), "_bucket").select(
        "score", "pos", "neg",
        (F.col("_lp") + F.col("_op")).cast("long").alias("tp"),
        (F.col("_ln") + F.col("_on")).cast("long").alias("fp"),
        F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: n_pos, n_neg, roc_auc (ties count one half; null if a class is empty)."""
    steps = score_steps(scored, score, label)
    agg = steps.agg(
        F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)).alias("_u"),
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"),
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / F.col("n_pos") / F.col("n_neg")).alias("roc_auc"),
    )


def average_precision(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: n_pos, step-wise average precision (tied rows share one step)."""
    steps = score_steps(scored, score, label)
    agg = steps.agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
        F.max("n_pos").alias("n_pos"),
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).alias("average_precision"),
    )


def tune_threshold(scored: DataFrame, miss_cost: float = 10.0, overstock_cost: float = 1.0,
                   score: str = "score", label: str = "label") -> DataFrame:
    """The distinct-score threshold with least cost; ties go to the highest threshold."""
    steps = score_steps(scored, score, label).select(
        F.col("score").alias("threshold"), "tp", "fp",
        (F.col("n_pos") - F.col("tp")).alias("fn"), (F.col("n_neg") - F.col("fp")).alias("tn"),
    )
    costed = steps.withColumn(
        "cost", F.lit(float(miss_cost)) * F.col("fn") + F.lit(float(overstock_cost)) * F.col("fp")
    )
    return costed.orderBy(F.col("cost").asc(), F.col("threshold").desc()).limit(1).select(
        F.col("threshold").cast("double"), F.col("cost").cast("double"), "tp", "fp", "fn", "tn"
    )


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                          undefined: float | None = 0.0) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    A zero divisor gives ``undefined``. Rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    c = pred.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def div(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(undefined).cast("double"))

    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
            div(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(F.inline(rows))


def binary_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of confusion counts tp, fp, fn, tn."""
    return pred.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
    )


# ---------------------------------------------------------------- split and weights
def time_split(frame: DataFrame, q: float = 0.75, date_col: str = "sale_date", embargo_days: int = 0,
               cut: float | None = None) -> DataFrame:
    """Adds ``is_train``: date <= the interpolated ``q`` quantile of dates over rows.

    The exact percentile's buffer holds one count per distinct day, so it stays small
    however many rows there are. ``embargo_days`` drops test rows that close to the cutoff.
    ``cut`` is the quantile, in days since 1970, where it is already known.
    """
    day = F.unix_date(F.col(date_col))
    cut_value = frame.agg(F.percentile(day, F.lit(q)).alias("_cut")).first()["_cut"] if cut is None else cut
    out = frame.withColumn("is_train", day <= F.lit(cut_value))
    if embargo_days:
        out = out.where(F.col("is_train") | (day > F.lit(cut_value + embargo_days)))
    return out


def balanced_class_weights(train: DataFrame, label: str = "surge_flag") -> DataFrame:
    """Per class present: n and weight = rows / (classes present x n)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        label, "n",
        (F.sum("n").over(every) / (F.count(F.lit(1)).over(every) * F.col("n"))).cast("double").alias("weight"),
    )
