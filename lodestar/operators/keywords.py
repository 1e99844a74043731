"""Keyword search: the best chunks per question by BM25, without reading every posting.

A term's k-th highest weight is a score that k chunks reach for certain. Chunks that only hold
terms too weak to reach it together can't be among a question's best k, so the postings of
common words are left alone wherever a question also has rarer ones. The chunks that remain are
scored over all terms.

Where the questions' words are so common that a large share of the chunks would remain, tiles of questions and chunks
are scored whole instead, and only the best chunks of each question become rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import text as tx
from lodestar.operators.retrieval import best_by_tiles, best_of_rows, cosine_top_k, embed_chunks, embed_questions, reciprocal_rank_fusion, row_blocks, top_k
from lodestar.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["faq_id", "pair_no"]
PART = 4096  # postings of one term under one join key
LOOKUP_COST = 200  # pairs that tiles score in the time of looking up one posting


def term_weights(chunks: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """(faq_id, pair_no, term, weight): BM25 of each term of each chunk before it is multiplied by the term's rarity."""
    split = chunks.select(*KEYS, tx.word_tokens("text").alias("terms")).withColumn("length", F.size("terms"))
    mean = split.agg(F.avg("length")).first()[0] or 1.0
    counted = split.select(*KEYS, "length", F.explode("terms").alias("term")).groupBy(*KEYS, "length", "term").agg(F.count(F.lit(1)).alias("n"))
    damping = F.lit(k1) * (1 - b + b * F.col("length") / F.lit(float(mean)))
    return counted.select(*KEYS, "term", (F.col("n") * (k1 + 1) / (F.col("n") + damping)).alias("weight"))


def question_terms(questions: DataFrame, weights: DataFrame, chunks: int, k: int) -> DataFrame:
    """One row per question and term that chunks hold, with its ``rarity`` and what it takes to matter.

    ``needed`` is the least share of a score that the term must give to a chunk for it to reach the best ``k``;
    it is null for terms that can be left out of the search, as no chunk gets there by them and weaker ones alone.
    ``parts`` is the number of keys that the term's postings are dealt over, ``held`` the number of postings.
    """
    asked = questions.select("question_id", F.explode(tx.word_tokens("question")).alias("term")).distinct()
    held = weights.groupBy("term").agg(F.count(F.lit(1)).alias("held"), F.max("weight").alias("highest"))
    place = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("weight")))
    kth = weights.select("term", "weight", place.alias("place")).where(F.col("place") <= k).where(F.col("place") == k)
    rarity = F.log(1 + (chunks - F.col("held") + 0.5) / (F.col("held") + 0.5))
    known = asked.join(held, "term").join(kth.select("term", F.col("weight").alias("kth")), "term", "left").select(
        "question_id", "term", rarity.alias("rarity"), (rarity * F.col("highest")).alias("most"),
        F.coalesce(rarity * F.col("kth"), F.lit(0.0)).alias("certain"), F.ceil(F.col("held") / PART).cast("int").alias("parts"), "held")
    question = Window.partitionBy("question_id")
    weakest = question.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, 0)
    bar = F.max("certain").over(question) * (1 - 1e-9) - 2e-12  # scores that differ by rounding are ties
    needed = F.when(F.sum("most").over(weakest) >= bar, bar - F.sum("most").over(question) + F.col("most"))
    return known.select("question_id", "term", "rarity", "parts", "held", needed.alias("needed"))


def candidates(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """(question_id, faq_id, pair_no): the chunks that can be among a question's best.

    Postings are first reduced to those that some question needs. What is left of a frequent term is dealt over
    several join keys.
    """
    searched = terms.where("needed is not null")
    least = searched.groupBy("term").agg(F.min(F.col("needed") / F.col("rarity")).alias("least"), F.max("parts").alias("parts"))
    postings = weights.join(least, "term").where(F.col("weight") >= F.col("least") - 1e-9).select(
        *KEYS, "term", "weight", F.pmod(F.xxhash64(*KEYS), F.col("parts")).cast("int").alias("part"))
    dealt = searched.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    reached = F.col("weight") * F.col("rarity") >= F.col("needed")
    return dealt.join(postings, ["term", "part"]).where(reached).select("question_id", *KEYS).distinct()


def _postings(tile: pa.Table, column: str) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row number, term and value of each entry of a column of (term, value) lists."""
    lists = pa.concat_arrays(tile.column(column).chunks)
    terms, values = lists.flatten().flatten()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), terms, values.to_numpy()


def best_in_tile(questions: pa.Table, chunks: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the questions and of their ``k`` best chunks by the sum of rarity and weight of the terms they share, and that sum."""
    chunk, held, weight = _postings(chunks, "held")
    held = held.dictionary_encode()
    order = np.argsort(held.indices.to_numpy(), kind="stable")
    chunk, weight, held_terms = chunk[order], weight[order], held.indices.to_numpy()[order]
    question, asked, rarity = _postings(questions, "asked")
    asked = pc.fill_null(pc.index_in(asked, held.dictionary), -1).to_numpy()
    start, end = (np.searchsorted(held_terms, asked, side) for side in ("left", "right"))
    found = []
    for block in row_blocks(len(questions), len(chunks)):
        mine = slice(*np.searchsorted(question, [block.start, block.stop]))
        n = (end - start)[mine]
        posting = np.arange(n.sum()) + np.repeat(start[mine] - np.cumsum(n) + n, n)
        cell = np.repeat((question[mine] - block.start) * len(chunks), n) + chunk[posting]
        scores = np.bincount(cell, np.repeat(rarity[mine], n) * weight[posting], (block.stop - block.start) * len(chunks)).reshape(-1, len(chunks))
        rows, columns = best_of_rows(scores, k)
        found.append((rows + block.start, columns, scores[rows, columns]))
    return tuple(np.concatenate(part) for part in zip(*found))


def keyword_top_k(questions: DataFrame, chunks: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` chunks per question by BM25 over the question's distinct terms, ties by faq_id, pair_no.

    Questions without a term that a chunk holds have no rows.
    """
    weights = cut_lineage(term_weights(chunks))
    n_chunks = chunks.count()
    terms = cut_lineage(question_terms(questions, weights, n_chunks, k))
    asked = terms.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("term", "rarity"))).alias("asked"))
    held = weights.groupBy(*KEYS).agg(F.collect_list(F.struct("term", "weight")).alias("held"))
    size = terms.agg(F.count_distinct("question_id").alias("questions"), F.sum(F.when(F.col("needed").isNotNull(), F.col("held"))).alias("postings")).first()
    if (size["postings"] or 0) * LOOKUP_COST > size["questions"] * n_chunks:
        scored = best_by_tiles(asked, held, k, best_in_tile)
    else:
        held = held.withColumn("held", F.map_from_entries("held"))
        score = F.aggregate("asked", F.lit(0.0), lambda total, x: total + x["rarity"] * F.coalesce(F.col("held")[x["term"]], F.lit(0.0)))
        scored = candidates(terms, weights).join(asked, "question_id").join(held, KEYS).select("question_id", *KEYS, score.alias("score"))
    return top_k(scored, k).select("question_id", "rank", *KEYS, "score")


def hybrid_search(questions: DataFrame, chunks: DataFrame, k: int = 5, depth: int = 20) -> DataFrame:
    """Best ``k`` chunks per question after fusing the ``depth`` best by keywords and by vectors."""
    near = cosine_top_k(embed_questions(questions), embed_chunks(chunks), depth)
    return reciprocal_rank_fusion([keyword_top_k(questions, chunks, depth), near], k)
