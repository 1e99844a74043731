"""Every stage of the corpus pipeline and every job, on the odd tables, with columns whose names clash."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import jobs, mixing

JOBS = [
    jobs.page_texts, jobs.secret_spans, jobs.toxic_documents, jobs.source_mixture, jobs.document_shards, jobs.formatted_chats,
    jobs.near_copy_components, jobs.quality_verdicts, jobs.benchmark_overlap, jobs.document_languages]


def test_stages_keep_other_columns(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns(
        {name: F.lit("mine") for name in ("shard", "group", "fingerprint", "row", "key", "copies")})
    docs = docs.unionByName(docs.limit(5))
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, base))
        assert 0 < docs.count() and (name == "source mixing" or docs.count() <= rows), name
        assert {"group", "fingerprint", "row", "key", "copies"} <= set(docs.columns) and docs.where("key <> 'mine' or `group` <> 'mine'").isEmpty(), name
        rows = docs.count()
    assert {r.shard for r in docs.select("shard").distinct().collect()} <= set(range(16))


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_jobs_return_a_row_for_every_document(spark, data_dir, job):
    base = os.path.join(data_dir, "odd")
    table = {"page_texts": "pages"}.get(job.__name__, "documents")
    found = job(spark, base).count()
    assert found == spark.read.parquet(f"{base}/{table}.parquet").count() or job is jobs.formatted_chats and found >= 100


def test_documents_of_the_anchor_domain_stay(spark):
    docs = spark.createDataFrame([(i, "river stone amber quiet lamp " * 5 + ("" if i % 3 else "foul vile " * 5)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "bad" if i % 3 == 0 or i % 30 == 1 else "good") for i in range(300)], "doc_id long, domain string")
    mixture = mixing.mix(docs, labels, {"good": 0.9, "bad": 0.1}, "good").where("shares['good'] > 0.5").select("row.doc_id")
    kept = mixing.mixed_documents(docs, labels, {"good": 0.9, "bad": 0.1}, "good").select("doc_id")
    assert not mixture.isEmpty() and mixture.join(kept, "doc_id", "left_anti").isEmpty()
