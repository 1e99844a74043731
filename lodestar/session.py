"""Session helpers: the shared folder for written tables, and reliable checkpoints.

Tables that outlive a task (curated tables, models, stream checkpoints) go under the
folder the cluster names in ``spark.checkpoint.dir``. It must be visible to every
executor; a machine-local folder would break as soon as an executor is lost.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``).

    A single-machine session (``local`` master) without one gets a fresh scratch
    folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lodestar/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of ``job`` for the tables in ``source``: a later run finds its tables and
    checkpoints there and carries on."""
    return f"{shared_dir(spark)}/lodestar/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and scan it back.

    One job writes it (a reliable RDD checkpoint would compute the plan twice); the
    scan has no lineage, and executors lost later simply re-read the files.
    """
    path = run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
