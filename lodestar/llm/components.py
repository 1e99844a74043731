"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links every node's larger (or else its smaller) neighbours to the smallest one.

    The smallest neighbour is a partial aggregate joined back to the links, so a node with
    very many neighbours is never gathered in one task.
    """
    both = links.union(links.select("b", "a"))
    sides = both if large else both.where("a > b")
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = sides.where("b > a") if large else sides
    moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) of each node in ``links`` (``a``, ``b``).

    Large and small stars take turns until the links stop changing: then every node hangs
    on its root. Each turn is written to the shared folder, so lost executors cost one turn.
    Roots themselves and nodes without links are not returned; empty links give no rows.
    """
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, now.agg(mark).first()[0]
    while before != after:
        now = cut_lineage(_star(_star(now, True), False))
        before, after = after, now.agg(mark).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
