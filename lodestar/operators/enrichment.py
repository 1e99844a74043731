"""Idempotent batch enrichment of a topic work sheet.

Rows still pending (a topic, no link) are run through a caller-supplied generator and
publisher inside ``mapInPandas``, one row at a time with its own error capture, so a
failing row never affects another. Outcomes are written once before anything else
reads them: retried tasks may call the services again, but every later step reads the
same stored outcome, and document keys are deterministic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.sources.sinks import path_exists

# Ship this module's functions to Python workers by value, so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The writing instruction sent for each row; category and topic are inserted unchanged.
PROMPT_PREFIX = "Write a ~700-word blog post. Category: "
PROMPT_MIDDLE = ". Topic: "
PROMPT_SUFFIX = ". Include a title, intro, 3-4 sections, conclusion."
DOC_BASE_URL = "https://docs.example.org/d/"
OUTCOME_SCHEMA = "row_index long, status string, error string, doc_url string, draft string"
CALL_TASKS = 64  # services are called one row after another within a task

Generator = Callable[[dict], str]
Publisher = Callable[[dict, str], str]


def pending_rows(sheet: DataFrame) -> DataFrame:
    """Rows with a topic (not null, not '') and no link (null or ''). Blanks count as text."""
    has_topic = F.col("topic").isNotNull() & (F.col("topic") != "")
    no_link = F.col("blog_link").isNull() | (F.col("blog_link") == "")
    return sheet.where(has_topic & no_link).select("row_index", "category", "topic")


def render_prompt(pending: DataFrame) -> DataFrame:
    prompt = F.concat(
        F.lit(PROMPT_PREFIX), F.coalesce("category", F.lit("")), F.lit(PROMPT_MIDDLE), F.col("topic"),
        F.lit(PROMPT_SUFFIX),
    )
    return pending.select("row_index", prompt.alias("prompt"))


def default_generator(row: dict) -> str:
    """Placeholder post used when no text generator is plugged in."""
    category = row.get("category") or ""
    return f"# {row['topic']}\n\n[{category}] Full ~700 word blog body here..."


def document_key(row_index: int, topic: str) -> str:
    return hashlib.sha256(f"{row_index}|{topic}".encode("utf-8")).hexdigest()


def default_publisher(row: dict, draft: str) -> str:
    """Deterministic document link: re-publishing the same row gives the same link."""
    return f"{DOC_BASE_URL}{document_key(row['row_index'], row['topic'])}/edit"


def _run_rows(generator: Generator, publisher: Publisher):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                rec = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in rec.items()}
                status, error, url, draft = "completed", None, None, None
                try:
                    draft = generator(rec)
                except Exception as exc:  # the row fails, the batch goes on
                    status, error = "failed", f"write: {exc}"
                if status == "completed" and not draft:
                    status = "skipped"
                if status == "completed":
                    try:
                        url = publisher(rec, draft)
                    except Exception as exc:  # the row fails, the batch goes on
                        status, error = "failed", f"doc: {exc}"
                out.append((int(rec["row_index"]), status, error, url, draft))
            yield pd.DataFrame(out, columns=["row_index", "status", "error", "doc_url", "draft"])

    return run


def enrich_rows(pending: DataFrame, generator: Generator = default_generator,
                publisher: Publisher = default_publisher) -> DataFrame:
    """One outcome per pending row: status completed / failed / skipped, error, doc_url, draft."""
    return pending.mapInPandas(_run_rows(generator, publisher), OUTCOME_SCHEMA)


def resume_outcomes(pending: DataFrame, path: str, generator: Generator = default_generator,
                    publisher: Publisher = default_publisher, retry_failed: bool = False, tasks: int = CALL_TASKS) -> DataFrame:
    """Outcomes of ``pending`` from the table at ``path``, which first gets those it lacks.

    A row is generated and published once, spread over ``tasks``; again only if its topic or category
    has changed, or if it failed and ``retry_failed`` is set. The latest attempt counts.
    """
    spark, fields = pending.sparkSession, [c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]
    wanted = pending.withColumn("text_key", F.sha2(F.to_json(F.struct("category", "topic")), 256))
    key = ["row_index", "text_key"]

    def stored() -> DataFrame:
        tries = spark.read.schema(f"{OUTCOME_SCHEMA}, text_key string, attempt int").parquet(path)
        last = tries.groupBy(*key).agg(F.max_by(F.struct(*fields[1:], "attempt"), "attempt").alias("last"))
        return last.select(*key, "last.*").join(wanted.select(*key), key, "left_semi")

    todo, attempt = wanted, 1
    if path_exists(spark, path):
        past = stored()
        attempt += past.agg(F.max("attempt")).first()[0] or 0
        todo = wanted.join(past.where("status <> 'failed'") if retry_failed else past, key, "left_anti")
    if attempt == 1 or not todo.isEmpty():
        outcomes = enrich_rows(todo.select("row_index", "category", "topic").repartition(tasks), generator, publisher)
        outcomes.join(todo.select(*key), "row_index").withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(path)
    return stored().select(*fields)


def published_documents(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The document table: one document per completed row, titled by its topic."""
    done = outcomes.where(F.col("status") == "completed")
    return done.join(pending.select("row_index", "topic"), "row_index").select(
        "doc_url", "row_index", F.col("topic").alias("title"), F.col("draft").alias("body")
    )


def write_back(sheet: DataFrame, outcomes: DataFrame, run_date) -> DataFrame:
    """New sheet snapshot: completed rows get the link and the run date (dd/MM/yyyy)."""
    done = outcomes.where(F.col("status") == "completed").select("row_index", "doc_url")
    stamped = F.date_format(F.lit(run_date).cast("date"), "dd/MM/yyyy")
    return sheet.join(done, "row_index", "left").select(
        "row_index", "category", "topic",
        F.when(F.col("doc_url").isNotNull(), stamped).otherwise(F.col("updated_date")).alias("updated_date"),
        F.coalesce("doc_url", "blog_link").alias("blog_link"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
