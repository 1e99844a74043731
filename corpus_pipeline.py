"""The corpus pipeline: raw ``documents`` to balanced training shards.

``STAGES`` names the stages in their order. Each takes ``(spark, docs, sf_dir)``, works on all that the
stage before kept, and returns a DataFrame; ``run`` writes each result to the shared folder
and reads it back for the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontaminate, jobs, mixing, near_copies, quality, reshard
from lodestar.session import cut_lineage
from lodestar.sources.tables import table_path

MIXTURE = {"clean": 0.98, "toxic": 0.02}  # the quality rules have removed the noise


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects. Null, empty and short texts are rejected."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-copy group. A repeated row stays once."""
    return near_copies.keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents free of benchmark passages. Null texts have none."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.drop_contaminated(docs, benchmark)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the domains' tokens meet the target weights."""
    labelled = jobs.domain_labels(spark, sf_dir).where("domain <> 'noise'")
    return mixing.mixed_documents(docs, labelled, MIXTURE, "clean")


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ``shard`` (0 to 15) they move to and the ``old_shard`` they lay in.

    Columns of these names that ``docs`` already has are replaced. Null texts count one byte.
    """
    placed = reshard.reshard(docs, jobs.source_shard(), jobs.OLD_SHARDS, jobs.NEW_SHARDS)
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "old_shard")]
    return placed.select(*own, "shard", "old_shard")


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage applied to the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
