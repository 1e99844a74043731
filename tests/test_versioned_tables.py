"""Partitions that change all at once, also when a write stops half way."""

import pytest
from pyspark.sql import functions as F

from lodestar.sources import versioned


def _rows(spark, path):
    return sorted(tuple(r) for r in versioned.read_table(spark, path).collect())


def test_partitions_are_replaced_together(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    table = spark.range(40).selectExpr("id", "id * 2 as value", "cast(id % 4 as int) as part", "date_add(date'2024-01-01', cast(id % 3 as int)) as day")
    assert not versioned.table_exists(spark, path)
    versioned.replace_partitions(table, path, ["part", "day"])
    before = _rows(spark, path)
    assert before == sorted(tuple(r) for r in table.collect()) and versioned.read_table(spark, path).schema["day"].dataType.typeName() == "date"
    changed = versioned.read_table(spark, path).where("part = 1").withColumn("value", F.lit(-1).cast("long"))  # reads what it replaces
    real = versioned._files

    class Stopped:
        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            if name == "rename":
                raise KeyboardInterrupt
            return getattr(self.files, name)

    monkeypatch.setattr(versioned, "_files", lambda s, p: (Stopped(real(s, p)[0]), real(s, p)[1]))
    with pytest.raises(KeyboardInterrupt):
        versioned.replace_partitions(changed, path, ["part", "day"])
    monkeypatch.undo()
    assert _rows(spark, path) == before
    versioned.replace_partitions(changed, path, ["part", "day"])
    after = [(i, -1 if p == 1 else v, p, d) for i, v, p, d in before]
    assert _rows(spark, path) == after
    versioned.replace_partitions(changed.limit(0), path, ["part", "day"], emptied=table.where("part = 2"))
    assert _rows(spark, path) == [r for r in after if r[2] != 2]
    versioned.replace_partitions(table.limit(0), path, ["part", "day"], whole=True)
    assert _rows(spark, path) == []
