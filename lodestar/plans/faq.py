"""FAQ retrieval jobs over the FAQ documents and the labelled test questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import answers, graph, keywords, retrieval
from lodestar.session import cut_lineage
from lodestar.sources.tables import read_raw


def _chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrieval.faq_chunks(read_raw(spark, base_dir, "faq_entries"))


def _questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "faq_questions")


def faq_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chunks(spark, base_dir).select("faq_id", "pair_no", "question", "answer", "text")


def embed_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrieval.embed_chunks(_chunks(spark, base_dir))


def _top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return retrieval.cosine_top_k(
        retrieval.embed_questions(_questions(spark, base_dir)), retrieval.embed_chunks(_chunks(spark, base_dir)), k
    )


def faq_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return _top_k(spark, base_dir)


def faq_top_k_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrieval.approx_top_k(
        retrieval.embed_questions(_questions(spark, base_dir)), retrieval.embed_chunks(_chunks(spark, base_dir))
    )


def hybrid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return keywords.hybrid_search(_questions(spark, base_dir), _chunks(spark, base_dir))


def rerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hybrid candidates (top 20 fused) re-ordered by the pairwise score; best 5 kept."""
    q, c = _questions(spark, base_dir), _chunks(spark, base_dir)
    candidates = keywords.hybrid_search(q, c, k=20)
    return retrieval.rerank(candidates, q, c, k=5)


def assemble_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrieval.assemble_context(_questions(spark, base_dir), _top_k(spark, base_dir), _chunks(spark, base_dir))


def retrieval_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    q = _questions(spark, base_dir)
    hits = _top_k(spark, base_dir)
    ctx = retrieval.assemble_context(q, hits, _chunks(spark, base_dir))
    return retrieval.retrieval_eval(q, hits, ctx)


def entity_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = ["faq_id", "pair_no"]
    return graph.entity_graph(graph.entity_mentions(_chunks(spark, base_dir), keys), keys)


def multi_hop(spark: SparkSession, base_dir: str, max_hops: int = 3) -> DataFrame:
    """How the entities of each test question are connected: for every two of them the shortest chain of entities
    mentioned together, within ``max_hops`` links, and a chunk behind each link."""
    keys = ["faq_id", "pair_no"]
    mentions = cut_lineage(graph.entity_mentions(_chunks(spark, base_dir), keys))
    names = F.array_sort(F.collect_set("entity")).alias("names")
    links = graph.name_pairs(mentions.groupBy(*keys).agg(names)).select("name_a", "name_b", F.struct(*keys).alias("source"))
    words = retrieval.tx.word_tokens("question")
    terms = F.concat(words, *(retrieval.tx.safe_ngrams(words, n) for n in (2, 3)))
    asked = _questions(spark, base_dir).select("question_id", F.explode(F.array_distinct(terms)).alias("entity"))
    asked = asked.join(mentions.select("entity").distinct(), "entity", "left_semi").groupBy("question_id").agg(names)
    pairs = cut_lineage(graph.name_pairs(asked))
    found = graph.connections(links, pairs, max_hops)
    return pairs.join(found, ["name_a", "name_b"]).select(
        "question_id", "name_a", "name_b", "hops", "path", F.col("sources").alias("chunks"))


def faq_expanded_search(spark: SparkSession, base_dir: str, expand=None) -> DataFrame:
    """Best chunks per question, searched with its own text and those ``expand`` makes of it."""
    return retrieval.expanded_top_k(_questions(spark, base_dir), retrieval.embed_chunks(_chunks(spark, base_dir)), expand=expand)


def faq_answer_run(spark: SparkSession, base_dir: str, answerer=answers.first_hit) -> DataFrame:
    """Answer every question from its context, or decline, and score the answers."""
    q, chunks, hits = _questions(spark, base_dir), cut_lineage(_chunks(spark, base_dir)), cut_lineage(_top_k(spark, base_dir))
    context = cut_lineage(retrieval.assemble_context(q, hits, chunks))
    return answers.answer_questions(q, context, hits, chunks, answerer)


def corpus_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics of the whole FAQ: groups of entities mentioned together, with a chunk to cite for each."""
    keys = ["faq_id", "pair_no"]
    mentions = cut_lineage(graph.entity_mentions(_chunks(spark, base_dir), keys))
    return graph.topic_summary(graph.entity_topics(graph.entity_graph(mentions, keys), mentions), mentions, keys)
