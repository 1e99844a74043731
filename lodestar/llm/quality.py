"""Quality rules for documents, applied as a short-circuit cascade.

Every rule is a SQL expression that is true for a document to be rejected. On a small sample,
each rule's running time and share of rejections are measured; the cascade then asks the rules
in the order of rejections per second, and a document that one rule rejects is not shown to
the next. The order changes the running time only, never which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.expressions import let

BLANKS = " \t\n\x0b\f\r"
SPAN = 8
SAMPLE_ROWS = 2000


def _text(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words(text: str) -> Column:
    return F.array_remove(F.split(_text(text), r"[\x20\x09-\x0D]+"), "")


def word_chars(text: str) -> Column:
    """Code points that are not white space."""
    return F.length(_without(_text(text), BLANKS)).cast("long")


def n_symbols(text: str) -> Column:
    return F.regexp_count(_text(text), F.lit("[#*$%&|<>]")).cast("long")


def n_dup_lines(text: str) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(_text(text), "\n"), lambda line: _without(line, BLANKS) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(split: Column, span: int = SPAN) -> Column:
    """Words of ``split`` inside ``span``-word windows that stand in the text twice or more.

    Windows are compared by their 64-bit hash. Most texts repeat none, which a set of the
    hashes tells; only the others have their windows sorted to find the repeated ones.
    """
    none = F.lit(0)

    def covered(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(sorted_: Column) -> Column:
            twin = F.filter(sorted_, lambda x, k: (
                (F.get(sorted_, k - 1)["h"] == x["h"]) | (F.get(sorted_, k + 1)["h"] == x["h"])
            ) & x["i"].isNotNull())
            return F.sort_array(F.transform(twin, lambda x: x["i"]))

        def length(starts: Column) -> Column:
            step = F.transform(starts, lambda i, k: F.least(F.lit(span), F.coalesce(F.get(starts, k + 1) - i, F.lit(span))))
            return F.aggregate(step, none, lambda total, n: total + n)

        return let(let(at, repeated), length)

    def count(w: Column) -> Column:
        windows = F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(span)]))
        return F.when(F.size(w) <= span, none).otherwise(let(
            F.slice(windows, F.lit(1), F.size(w) - (span - 1)),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h))))

    return let(F.transform(split, lambda w: F.xxhash64(w)), count).cast("long")


def metrics(text: str = "text", split: Column | None = None) -> dict[str, Column]:
    """The counts that rules read, as expressions over the text column (null: empty text) and its words, if they are already ``split``."""
    split = words(text) if split is None else split
    return {
        "n_words": F.size(split).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": n_symbols(text),
        "n_dup_lines": n_dup_lines(text),
        "n_repeat_words": n_repeat_words(split),
        "n_lines": F.size(F.split(_text(text), "\n")).cast("long"),
        "n_shouts": F.regexp_count(_text(text), F.lit("[!?]{2}")).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def default_rules(m: dict[str, Column]) -> list[Rule]:
    """Rules over ``metrics``, or over columns that already hold them.

    ``short`` and ``repeated_text`` are the base rules; the others reject symbol noise,
    repeated lines, words too short or long on average for prose, and shouting.
    """
    return [
        Rule("short", m["n_words"] < 20),
        Rule("repeated_text", 100 * m["n_repeat_words"] > 30 * m["n_words"]),
        Rule("symbols", 10 * m["n_symbols"] > m["n_words"]),
        Rule("repeated_lines", 10 * m["n_dup_lines"] > 4 * m["n_lines"]),
        Rule("word_length", ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"])),
        Rule("shouting", 10 * m["n_shouts"] > m["n_words"]),
    ]


@dataclass(frozen=True)
class Measured:
    rule: Rule
    seconds: float
    rejected: float


def plan_cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Measured]:
    """``rules`` with their cost and rejected share on a sample, best rejection per cost first.

    The sample is at most ``sample_rows`` rows from wherever Spark finds them first, so no more than
    a few partitions are read for it; it decides nothing but the order. Each rule runs twice and the quicker run counts. On an empty table
    the rules stay in the order given.
    """
    sample = docs.sparkSession.createDataFrame(docs.take(sample_rows), docs.schema).cache()
    try:
        rows = sample.count()
        if not rows:
            return [Measured(rule, 0.0, 0.0) for rule in rules]
        measured = []
        for rule in rules:
            seconds = []
            for _ in range(2):
                began = time.perf_counter()
                hits = sample.where(rule.rejects).count()
                seconds.append(time.perf_counter() - began)
            measured.append(Measured(rule, min(seconds), hits / rows))
    finally:
        sample.unpersist()
    return sorted(measured, key=lambda m: -m.rejected / m.seconds)


def first_rejection(order: list[str], rules: list[Rule]) -> Column:
    """Name of the first rule, asked in ``order``, that rejects a document; null if none does."""
    rejects = {rule.name: rule.rejects for rule in rules}
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rejects[name], name).otherwise(verdict)
    return verdict


def _order(docs: DataFrame, text: str, sample_rows: int) -> list[str]:
    return [m.rule.name for m in plan_cascade(docs.select(text), default_rules(metrics(text)), sample_rows)]


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` that no rule rejects. A null or empty text is too short; repeated rows are
    judged alike; all columns stay as they are. A text is split into words once for all rules."""
    order = _order(docs, text, sample_rows)
    rejected_by = let(words(text), lambda split: first_rejection(order, default_rules(metrics(text, split))))
    return docs.where(rejected_by.isNull())


def quality_report(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, every count of ``metrics``, ``base_failed``, ``rejected_by`` and ``kept`` per
    row of ``docs``.

    Null texts count as empty. ``base_failed`` says whether a base rule rejects the document,
    ``rejected_by`` names the first rule of the cascade that does, and ``kept`` is true where
    there is none. No other column of ``docs`` is read.
    """
    order = _order(docs, text, sample_rows)
    counted = docs.select("doc_id", *(c.alias(name) for name, c in metrics(text).items()))
    rules = default_rules({name: F.col(name) for name in metrics(text)})
    base = [rule.rejects for rule in rules if rule.name in ("short", "repeated_text")]
    return counted.select(
        "*", (base[0] | base[1]).alias("base_failed"), first_rejection(order, rules).alias("rejected_by"),
    ).withColumn("kept", F.col("rejected_by").isNull())
