"""Secret scans over a trigram inverted index.

From the literal start of each rule's regular expression follow trigrams that every match must
contain, as a disjunction of conjunctions ("pas" and "ass" and ..., or "tok" and "oke" and
...). Postings of these trigrams are collected over the corpus; intersecting them leaves the
candidate texts of a rule, and only those are searched with the expression. A rule without
mandatory trigrams, such as one for long runs of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.expressions import let


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (Java syntax) whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def trigrams(self) -> list[list[str]]:
        """Alternatives of lower-case trigrams of which every match has one in full; empty if the
        expression doesn't start with words of three letters or more."""
        options = [sorted({t[i:i + 3] for i in range(len(t) - 2)}) for t in leading_words(self.pattern)]
        return options if all(options) else []


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def leading_words(pattern: str) -> list[str]:
    """What the word or the group of words at the start of ``pattern`` can stand for, lower case;
    nothing if alternatives follow, as a match may then start in another way.

    >>> leading_words("(?i)(token|api_?key)=")
    ['token', 'api_key', 'apikey']
    """
    head = re.match(r"(?:\(\?i\))?(?:\(([\w?|]+)\)|(\w+))(?![*?{+|])", pattern)
    if head and "|" in pattern[head.end():]:  # may be another start of the whole expression
        return []
    found: list[str] = []
    for word in (head[1] or head[2]).split("|") if head else []:
        spelled = [""]
        for letter, optional in re.findall(r"(\w)(\??)", word.lower()):
            spelled = [s + letter for s in spelled] + (spelled if optional else [])
        found += spelled
    return found


def postings(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """``text_key`` of every text that contains a ``trigram`` of the list, in either case."""
    present = let(F.lower(text), lambda t: F.filter(F.lit(trigrams), lambda g: F.contains(t, g)))
    return docs.select(F.xxhash64(text).alias("text_key"), F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``text_key`` and ``kinds``: the rules whose trigram query the text's postings satisfy."""
    def holds(rule: Rule) -> Column:
        return F.exists(F.array(*[F.lit(option) for option in rule.trigrams()]),
                        lambda option: F.size(F.array_except(option, "trigrams")) == 0)

    kinds = F.array_compact(F.array(*[F.when(holds(rule), rule.kind) for rule in rules]))
    return (
        index.groupBy("text_key").agg(F.collect_set("trigram").alias("trigrams"))
        .select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)
    )


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """``start``, ``rank``, ``end`` and ``kind`` of the rule's matches, in code points.

    The pieces between matches and the matches themselves alternate, so their lengths add up
    to the positions.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    pattern = F.lit(rule.pattern)

    def place(whole: Column) -> Column:
        parts = F.arrays_zip(
            F.split(text, rule.pattern).alias("gap"), whole.alias("all"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

        def add(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["gap"])
            end = start + F.length(x["all"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            found = F.when(F.length(x["part"]) >= rule.least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(F.filter(parts, lambda x: x["all"].isNotNull()), start, add, lambda done: done["found"])

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda whole: F.when(F.size(whole) == 0, none).otherwise(place(whole)))


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as struct ``row`` with ``secrets``: every rule's spans, by start and then by rule.

    Null and empty texts have none. Rows keep their number, and equal texts share their
    postings. The text's hash only chooses candidates: two texts with one hash are both
    searched, so nothing is lost or invented.
    """
    indexed = [rule for rule in rules if rule.trigrams()]
    vocabulary = sorted({g for rule in indexed for option in rule.trigrams() for g in option})
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("body"), F.xxhash64(text).alias("text_key"))
    if indexed:
        rows = rows.join(candidates(postings(docs, vocabulary, text), indexed), "text_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = [
        F.when(F.array_contains("kinds", rule.kind), spans(F.col("body"), rule, i)).otherwise(none)
        if rule in indexed else spans(F.col("body"), rule, i)
        for i, rule in enumerate(rules)
    ]
    return rows.select("row", F.array_sort(F.concat(*found)).alias("secrets"))


def described(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
