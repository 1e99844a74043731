"""Content jobs: the topic sheet, the enrichment run, and quality checks of posts."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import content, enrichment
from lodestar.session import job_dir, run_dir
from lodestar.sources.curated import parse_sheet_dates
from lodestar.sources.sinks import write_snapshot
from lodestar.sources.tables import read_raw

RUN_DATE = dt.date(2025, 7, 5)


def load_topic_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet with typed dates; rows whose date text does not parse have
    ``date_valid`` false, and their count is reported on stderr."""
    sheet = parse_sheet_dates(read_raw(spark, base_dir, "topic_sheet"))
    bad = sheet.agg(F.count_if(~F.col("date_valid")).alias("n")).first()["n"]  # one row
    print(f"topic sheet: {bad} rows with an unparseable updated_date", file=sys.stderr)
    return sheet


def pending_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment.pending_rows(read_raw(spark, base_dir, "topic_sheet"))


def render_prompt(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment.render_prompt(enrichment.pending_rows(read_raw(spark, base_dir, "topic_sheet")))


class EnrichmentRun:
    """An enrichment run over a sheet. Outcomes are stored per sheet, generator and publisher;
    documents, write-back and summary, also those of later runs, read them from there."""

    def __init__(self, spark: SparkSession, base_dir: str, generator=enrichment.default_generator,
                 publisher=enrichment.default_publisher, run_date: dt.date = RUN_DATE, retry_failed: bool = False):
        self.run_date, self.out = run_date, run_dir(spark, "topic_enrichment")
        self.sheet = read_raw(spark, base_dir, "topic_sheet")
        self.pending = enrichment.pending_rows(self.sheet)
        services = "|".join(f"{f.__module__}.{f.__qualname__}" for f in (generator, publisher))
        path = job_dir(spark, "topic_outcomes", f"{base_dir.rstrip('/')}|{services}")
        self.outcomes = enrichment.resume_outcomes(self.pending, path, generator, publisher, retry_failed)

    def documents(self) -> DataFrame:
        return write_snapshot(enrichment.published_documents(self.pending, self.outcomes), self.out + "/documents")

    def new_sheet(self) -> DataFrame:
        """Written to a new snapshot folder; the sheet being read is never overwritten."""
        return write_snapshot(enrichment.write_back(self.sheet, self.outcomes, self.run_date), self.out + "/sheet")

    def summary(self) -> DataFrame:
        return enrichment.run_summary(self.outcomes)


def topic_enrichment_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select, generate, publish, write back, and print the run summary (to stderr, so
    standard output stays free for the caller)."""
    run = EnrichmentRun(spark, base_dir, retry_failed=True)
    run.documents()
    run.new_sheet()
    s = run.summary().first()  # one row
    print(f"enrichment run: pending={s['pending']} completed={s['completed']} failed={s['failed']} "
          f"skipped={s['skipped']}", file=sys.stderr)
    return run.outcomes.select("row_index", "status", "error", "doc_url")


def publish_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return EnrichmentRun(spark, base_dir).documents()


def sheet_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    return EnrichmentRun(spark, base_dir).new_sheet()


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return EnrichmentRun(spark, base_dir).summary()


# ====================================================================== post checks
def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "draft_posts")


def rubric_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.rubric_flags(_posts(spark, base_dir))


def structure_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.structure_checks(_posts(spark, base_dir))


def readability(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.readability(_posts(spark, base_dir))


def keyword_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.keyword_coverage(_posts(spark, base_dir), read_raw(spark, base_dir, "topic_sheet"))


def near_duplicate_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.near_duplicates(_posts(spark, base_dir))


def groundedness(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.groundedness(_posts(spark, base_dir))


def audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.audit_sample(_posts(spark, base_dir))


def judge_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.judge_calibration(_posts(spark, base_dir))


def post_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = _posts(spark, base_dir)
    sheet = read_raw(spark, base_dir, "topic_sheet")
    return content.review_queue(
        content.rubric_flags(posts), content.structure_checks(posts), content.near_duplicates(posts),
        content.groundedness(posts), content.keyword_coverage(posts, sheet),
    )
