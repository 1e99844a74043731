"""The surge classifier: categorical encoding, gradient-boosted trees, scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0  # stands in for a missing numeric feature; trees split it off


def prepare(frame: DataFrame, numeric: list[str], label: str = "surge_flag") -> DataFrame:
    """Numeric features as doubles with nulls (and NaN) set to ``MISSING``; label as double."""
    cols = [
        F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(MISSING))
        .otherwise(F.col(c).cast("double")).alias(c)
        for c in numeric
    ]
    keep = [c for c in frame.columns if c not in numeric]
    return frame.select(*keep, *cols).withColumn("label", F.col(label).cast("double"))


def surge_pipeline(numeric: list[str], categorical: list[str], max_iter: int = 300, step_size: float = 0.05,
                   max_depth: int = 6, seed: int = 42, max_bins: int = 32,
                   weight_col: str | None = "weight") -> Pipeline:
    """String indexers (categories kept as native categorical splits) and boosted trees."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_idx" for c in categorical], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, stepSize=step_size, maxDepth=max_depth,
        seed=seed, maxBins=max_bins, cacheNodeIds=True,
    )
    if weight_col:
        gbt.setWeightCol(weight_col)
    return Pipeline(stages=[*indexers, assembler, gbt])


def score(model: PipelineModel, frame: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``probability`` (of surge) and ``prediction`` (probability >= threshold)."""
    out = model.transform(frame)
    p = vector_to_array(F.col("probability"))[1]
    drop = [c for c in out.columns if c.endswith("_idx")] + ["features", "rawPrediction", "probability", "prediction"]
    return out.withColumn("_p", p).drop(*drop).withColumnRenamed("_p", "probability").withColumn(
        "prediction", (F.col("probability") >= F.lit(threshold)).cast("int")
    )


def feature_importances(model: PipelineModel, numeric: list[str], categorical: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) for each assembled feature, in assembly order."""
    imp = model.stages[-1].featureImportances.toArray()
    names = numeric + categorical
    return [(n, float(v)) for n, v in zip(names, imp)]
