"""Enrichment run: per-row failure isolation, skipped drafts, write-back and re-runs."""

import datetime as dt

from pyspark.sql import functions as F

from lodestar.operators import enrichment
from lodestar.plans import content

SHEET = "row_index long, category string, topic string, updated_date string, blog_link string"


def _sheet(spark):
    # made-up sheet rows covering each outcome
    rows = [
        (2, "Marketing", "Spring launch", None, None),
        (3, "Technology", "Old post", "01/02/2025", "https://docs.example.org/d/x/edit"),
        (4, "Finance", None, None, None),
        (5, "Health", "generator breaks", None, ""),
        (6, "Travel", "publisher breaks", None, None),
        (7, "Education", "empty draft", None, None),
        (8, None, "   ", None, " "),
    ]
    return spark.createDataFrame(rows, SHEET)


def generator(row):
    if row["topic"] == "generator breaks":
        raise RuntimeError("model unavailable")
    if row["topic"] == "empty draft":
        return ""
    return enrichment.default_generator(row)


def publisher(row, draft):
    if row["topic"] == "publisher breaks":
        raise RuntimeError("quota exceeded")
    return enrichment.default_publisher(row, draft)


def test_outcomes_are_isolated_per_row(spark):
    sheet = _sheet(spark)
    pending = enrichment.pending_rows(sheet)
    assert sorted(r["row_index"] for r in pending.collect()) == [2, 5, 6, 7]
    out = {r["row_index"]: r for r in enrichment.enrich_rows(pending, generator, publisher).collect()}
    assert out[2]["status"] == "completed" and out[2]["doc_url"].startswith(enrichment.DOC_BASE_URL)
    assert out[5]["status"] == "failed" and out[5]["error"] == "write: model unavailable"
    assert out[6]["status"] == "failed" and out[6]["error"] == "doc: quota exceeded" and out[6]["doc_url"] is None
    assert out[7]["status"] == "skipped"
    summary = enrichment.run_summary(spark.createDataFrame(list(out.values()))).first()
    assert (summary["pending"], summary["completed"], summary["failed"], summary["skipped"]) == (4, 1, 2, 1)


def test_write_back_and_second_run(spark):
    sheet = _sheet(spark)
    outcomes = enrichment.enrich_rows(enrichment.pending_rows(sheet), generator, publisher)
    new = {r["row_index"]: r for r in enrichment.write_back(sheet, outcomes, dt.date(2025, 7, 5)).collect()}
    assert new[2]["updated_date"] == "05/07/2025" and new[2]["blog_link"].endswith("/edit")
    assert new[3]["blog_link"] == "https://docs.example.org/d/x/edit" and new[3]["updated_date"] == "01/02/2025"
    assert new[6]["blog_link"] is None and new[5]["blog_link"] == ""
    again = enrichment.pending_rows(spark.createDataFrame(list(new.values()), SHEET))
    assert sorted(r["row_index"] for r in again.collect()) == [5, 6, 7]
    # default links are deterministic
    row = {"row_index": 2, "topic": "Spring launch"}
    assert enrichment.default_publisher(row, "x") == enrichment.default_publisher(row, "y")
    docs = enrichment.published_documents(enrichment.pending_rows(sheet), outcomes)
    assert docs.where(F.col("row_index") == 2).first()["title"] == "Spring launch"


def counting_generator(row):
    with open(row["category"], "a") as calls:  # the made-up rows carry the path of a tally in their category
        calls.write(f"{row['topic']}\n")
    if row["topic"] == "breaks":
        raise RuntimeError("model unavailable")
    return row["topic"]


def test_rows_are_generated_once_across_jobs(spark, tmp_path):
    tally = tmp_path / "calls"
    rows = [(i, str(tally), topic, None, None) for i, topic in enumerate(["one", "two", "breaks"])]
    base = str(tmp_path / "tables")
    spark.createDataFrame(rows, SHEET).write.parquet(base + "/topic_sheet.parquet")
    run = lambda **options: content.EnrichmentRun(spark, base, generator=counting_generator, **options)
    assert run().documents().count() == 2
    assert run().new_sheet().where("blog_link is not null").count() == 2
    assert run().summary().first()["failed"] == 1
    assert sorted(tally.read_text().split()) == ["breaks", "one", "two"]
    assert run(retry_failed=True).outcomes.count() == 3  # only the failed row is tried again
    assert sorted(tally.read_text().split()) == ["breaks", "breaks", "one", "two"]
    spark.createDataFrame([(0, str(tally), "changed", None, None)], SHEET).write.mode("overwrite").parquet(base + "/topic_sheet.parquet")
    assert [r["draft"] for r in run().outcomes.collect()] == ["changed"]
