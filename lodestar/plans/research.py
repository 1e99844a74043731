"""Jobs over the research archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import graph
from lodestar.session import cut_lineage
from lodestar.sources.tables import read_raw


def entity_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the names in each question are connected: for every two of them the shortest chain of names that notes mention
    together, and the first note behind each link. Pairs without a chain have nulls."""
    notes = read_raw(spark, base_dir, "research_notes").select("note_id", graph.bracketed_names("body").alias("names"))
    questions = read_raw(spark, base_dir, "research_questions").select("question_id", graph.bracketed_names("question").alias("names"))
    pairs = cut_lineage(graph.name_pairs(questions))
    found = graph.connections(graph.name_pairs(notes).withColumnRenamed("note_id", "source"), pairs)
    return pairs.join(found, ["name_a", "name_b"], "left").select(
        "question_id", "name_a", "name_b", "hops", "path", found["sources"].alias("notes"))
