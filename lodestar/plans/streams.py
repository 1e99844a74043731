"""Streaming jobs over a folder of raw tables.

Each table, a file or a folder of part files, is read as a stream. Tables and checkpoints lie in a
lasting folder per input, so the next run only reads files that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import job_dir
from lodestar.sources.tables import read_raw, table_path
from lodestar.streaming import faq_index, feeds, labels


def _feed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The table as a stream. Spark only streams a single file when a pattern names it, so the path's last
    letter is written as one; a folder matches it too."""
    path = table_path(base_dir, table)
    return feeds.feed_stream(spark, f"{path[:-1]}[{path[-1]}]", table)


def daily_sales_stream_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "daily_sales_stream", base_dir)
    return feeds.merge_sales_stream(
        spark, _feed(spark, base_dir, "daily_sales"), out + "/daily_sales", out + "/quarantine", out + "/checkpoint"
    )


def hazard_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "hazard_alert_stream", base_dir)
    return feeds.merge_hazard_stream(
        spark, _feed(spark, base_dir, "hazard_alerts"), out + "/hazard_events", out + "/quarantine",
        out + "/checkpoint",
    )


def daily_conversation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "conversation_stream", base_dir)
    return feeds.merge_conversation_stream(
        spark, _feed(spark, base_dir, "chat_turns"), out + "/conversations", out + "/daily", out + "/checkpoint"
    )


def incremental_surge_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "surge_label_stream", base_dir)
    return labels.incremental_surge_labels(
        spark, _feed(spark, base_dir, "daily_sales"), out + "/daily_sales", out + "/labels", out + "/quarantine",
        out + "/checkpoint",
    )


def faq_index_build(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "faq_index", base_dir)
    return faq_index.build_or_refresh(spark, read_raw(spark, base_dir, "faq_entries"), out + "/index")
