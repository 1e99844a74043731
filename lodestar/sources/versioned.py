"""Partitioned Parquet tables whose partitions are replaced all at once.

New partitions are written beside the old ones. Then one small file is put in place that names the folder of every
current partition, and readers follow the latest such file. So a stop at any point leaves the old or
the new table, never a gap, and a running reader keeps the files it began with. Replaced folders are
left in place; one writer at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _files(spark: SparkSession, path: str):
    """Hadoop's file system and path class for ``path``."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    return jvm.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.Path


def _current(spark: SparkSession, path: str) -> tuple[int, dict] | None:
    """Number and content of the latest list of partitions: ``schema``, ``folders`` (version by partition) and ``written`` (partitions by version)."""
    files, hpath = _files(spark, path)
    found = files.globStatus(hpath(f"{path}/versions/*.json")) or []
    numbers = [int(status.getPath().getName().split(".")[0]) for status in found]
    if not numbers:
        return None
    stream = files.open(hpath(f"{path}/versions/{max(numbers)}.json"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _current(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current partitions of the table at ``path``."""
    _, now = _current(spark, path)
    schema = T.StructType.fromJson(now["schema"])
    left: dict[str, list[str]] = {}
    for part, version in now["folders"].items():
        left.setdefault(version, []).append(f"{path}/data/version={version}/{part}")
    folders = []
    for version, parts in left.items():
        folders += [f"{path}/data/version={version}"] if len(parts) == now["written"][version] else parts
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], emptied: DataFrame | None = None, whole: bool = False) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, and drop those named in ``emptied``; or with ``whole`` the table.

    ``df`` may read the table itself. Large partitions are written by several tasks and small ones together.
    """
    spark, version = df.sparkSession, f"v{uuid.uuid4().hex}"
    files, hpath = _files(spark, path)
    target = f"{path}/data/version={version}"
    number, before = _current(spark, path) or (0, {"folders": {}, "written": {}})
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(target)
    new = [status.getPath().toString().split(f"version={version}/")[1] for status in files.globStatus(hpath(target + "/*=*" * len(partition_by))) or []]
    folders = {} if whole else before["folders"]
    if emptied is not None:
        for row in emptied.select(*partition_by).distinct().collect():  # at most one row per partition
            folders.pop("/".join(f"{name}={value}" for name, value in row.asDict().items()), None)
    folders = folders | dict.fromkeys(new, version)
    used = set(folders.values())
    content = {
        "schema": json.loads(df.schema.json()), "folders": folders,
        "written": {v: n for v, n in (before["written"] | {version: len(new)}).items() if v in used}}
    draft, final = hpath(f"{path}/versions/{version}.draft"), hpath(f"{path}/versions/{number + 1}.json")
    out = files.create(draft)
    try:
        out.write(json.dumps(content).encode())
    finally:
        out.close()
    if not files.rename(draft, final):
        raise RuntimeError(f"another writer changed {path}")
