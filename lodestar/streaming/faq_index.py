"""The stored FAQ chunk-and-vector index, built once and refreshed incrementally.

A table of documents keeps a fingerprint of each (SHA-256 of its body and update time), also of those without pairs. A refresh
compares fingerprints and rewrites only the index buckets that hold a changed, new or
removed document; the refreshed index equals a fresh build, and a refresh with no
change writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import retrieval
from lodestar.sources.versioned import read_table, replace_partitions, table_exists

INDEX_COLUMNS = ["faq_id", "pair_no", "question", "answer", "vector", "updated_at"]


def _fingerprint(docs: DataFrame, buckets: int) -> DataFrame:
    fp = F.sha2(F.concat_ws("\u0001", F.coalesce("body", F.lit("")), F.col("updated_at").cast("string")), 256)
    return docs.select("faq_id", fp.alias("doc_hash"), F.pmod("faq_id", F.lit(buckets)).alias("_bucket"))


def _index_rows(docs: DataFrame, buckets: int) -> DataFrame:
    vec = retrieval.with_vector(retrieval.faq_chunks(docs), "text")
    meta = docs.select("faq_id", "updated_at", F.pmod("faq_id", F.lit(buckets)).alias("_bucket"))
    return vec.join(meta, "faq_id").select(*INDEX_COLUMNS, "_bucket")


def build_or_refresh(spark: SparkSession, docs: DataFrame, index_path: str, buckets: int = 16) -> DataFrame:
    """Create the index at ``index_path``, or refresh it from the current ``docs``.

    The fingerprints are written last: after a stop in between, the same buckets are simply done again.
    """
    chunks, documents = f"{index_path}/chunks", f"{index_path}/documents"
    now = _fingerprint(docs, buckets)
    stored = read_table(spark, documents) if table_exists(spark, documents) else now.limit(0)
    same = ["faq_id", "doc_hash", "_bucket"]
    changed = now.join(stored, same, "left_anti").select("_bucket").unionByName(stored.join(now, same, "left_anti").select("_bucket"))
    touched = [r[0] for r in changed.distinct().collect()]  # at most ``buckets`` values
    if touched or not table_exists(spark, chunks):
        in_play, gone = F.pmod("faq_id", F.lit(buckets)).isin(touched), spark.createDataFrame([(b,) for b in touched], "_bucket long")
        replace_partitions(_index_rows(docs.where(in_play), buckets), chunks, ["_bucket"], emptied=gone)
        replace_partitions(now.where(in_play), documents, ["_bucket"], emptied=gone)
    return read_index(spark, index_path)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    return read_table(spark, f"{index_path}/chunks").select(*INDEX_COLUMNS)
