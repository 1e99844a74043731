"""Partition-wise upsert of a micro-batch into a Parquet table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.versioned import read_table, replace_partitions, table_exists


def touched_partitions(updates: DataFrame, partition_cols: list[str]) -> list[tuple]:
    """Distinct partition values of a batch (bounded by the table's partition count)."""
    return [tuple(r) for r in updates.select(*partition_cols).distinct().collect()]


def upsert(spark: SparkSession, table_path: str, updates: DataFrame, partition_cols: str | list[str],
           combine: Callable[[DataFrame], DataFrame]) -> list:
    """Rewrite the partitions of ``table_path`` that ``updates`` touches with
    ``combine(current rows of those partitions ∪ updates)``.

    ``combine`` must be idempotent and order-free (e.g. latest version per key), which
    makes replays harmless. All partitions change at once, after they have been written. Returns the
    touched partition values (plain values for one partition column, tuples for several).
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    parts = touched_partitions(updates, cols)
    if not parts:
        return []
    if table_exists(spark, table_path):
        current = read_table(spark, table_path)
        for k, c in enumerate(cols):  # prunes to a superset of the touched partitions
            current = current.where(F.col(c).isin(sorted({p[k] for p in parts})))
        if len(cols) > 1:
            touched = spark.createDataFrame(parts, updates.select(*cols).schema)
            # one row per touched partition: bounded by the partitions of one batch
            current = current.join(F.broadcast(touched), cols, "left_semi")
        merged = combine(current.select(*updates.columns).unionByName(updates)).select(*updates.columns)
    else:
        merged = combine(updates).select(*updates.columns)
    replace_partitions(merged, table_path, cols)
    return [p[0] for p in parts] if len(cols) == 1 else parts


def run_stream(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now in micro-batches, checkpointed, then stop."""
    w = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
