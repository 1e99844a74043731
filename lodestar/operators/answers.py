"""Answers to questions from assembled FAQ context, by a caller-supplied function."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import text as tx
from lodestar.operators import content
from lodestar.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSTRUCTION = "Answer the question from the context only. If the context does not hold the answer, say that it is missing."
CALL_TASKS = 64  # calls run one after another within a task

Answerer = Callable[[dict], str]


def first_hit(question: dict) -> str:
    """The answer of the best chunk, used when no writer is plugged in."""
    return question["best_answer"]


def _call(answerer: Answerer):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for question in pdf.to_dict("records"):
                answer, error = None, None
                try:
                    answer = answerer(question) or ""
                except Exception as exc:  # the question fails, the others go on
                    error = str(exc)
                rows.append((question["question_id"], answer, error))
            yield pd.DataFrame(rows, columns=["question_id", "answer", "error"])

    return run


def answer_questions(questions: DataFrame, context: DataFrame, hits: DataFrame, chunks: DataFrame,
                     answerer: Answerer = first_hit, tasks: int = CALL_TASKS) -> DataFrame:
    """One row per question: declined, failed or answered, with prompt, citations and scores.

    ``context`` comes from ``assemble_context``. ``answerer`` gets ``question_id``, ``question``, ``context``,
    ``prompt`` and ``best_answer``, once per question that is not declined unless a task is repeated;
    its answers are stored before they are scored. ``faithfulness`` is the share of the answer's sentences
    found in the context, ``relevance`` the overlap of its words with the expected answer's.
    """
    prompt = F.concat(F.lit(INSTRUCTION + "\n\nContext:\n"), "context", F.lit("\n\nQuestion: "), F.coalesce("question", F.lit("")))
    answer_of = chunks.select("faq_id", "pair_no", "answer")
    best = hits.where("rank = 1").join(answer_of, ["faq_id", "pair_no"]).select("question_id", F.col("answer").alias("best_answer"))
    asked = questions.join(context, "question_id").withColumn("prompt", prompt)
    calls = asked.where("not declined").join(best, "question_id").select("question_id", "question", "context", "prompt", "best_answer")
    answered = cut_lineage(calls.repartition(tasks).mapInPandas(_call(answerer), "question_id long, answer string, error string"))

    grounded = content.groundedness(
        answered.where("answer is not null").join(asked.select("question_id", "context"), "question_id")
        .select(F.col("question_id").alias("post_id"), F.col("answer").alias("body"), F.col("context").alias("source_notes"))
    ).select(F.col("post_id").alias("question_id"), F.col("groundedness").alias("faithfulness"))
    expected = answer_of.select(
        F.col("faq_id").alias("expected_faq_id"), F.col("pair_no").alias("expected_pair_no"), F.col("answer").alias("expected"))
    given, wanted = tx.word_tokens("answer"), tx.word_tokens("expected")
    overlap = F.try_divide(F.size(F.array_intersect(given, wanted)), F.size(F.array_union(given, wanted)))
    status = F.when(F.col("declined"), "declined").when(F.col("error").isNotNull(), "failed").otherwise("answered")
    return (
        asked.join(answered, "question_id", "left").join(grounded, "question_id", "left")
        .join(expected, ["expected_faq_id", "expected_pair_no"], "left")
        .select(
            "question_id", status.alias("status"), "error", "prompt", "answer", "citations", "faithfulness",
            F.when(F.col("answer").isNotNull() & F.col("expected").isNotNull(), overlap).alias("relevance"))
    )
