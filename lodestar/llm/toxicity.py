"""Toxicity scores from a weighted lexicon.

The lexicon holds word beginnings that stand far more often in toxic than in other labelled
documents, and as exceptions the words that begin alike and the phrases around such words that are harmless. Texts and lexicon
are folded in the same way, so accents, invisible characters, look-alike letters of other scripts and digits written for
letters don't hide a word. An Aho-Corasick automaton finds all entries in one pass over a text; the weights of
the words found, divided by the root of the text's length, go through a fitted logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import cut_lineage

LABELLED_ROWS = 10_000
PREFIXES = range(3, 10)
SUPPORT = 5  # toxic documents that an entry must stand in; rarer ones are mostly chance

# Letters that look like Latin ones in small or capital form, digits and signs written for letters; l and i count as one.
_ALIKE = dict(zip("абвеіјкмнорѕтухԁһ", "abbeijkmhopstyxdh")) | dict(zip("αβεζηικμνορτυχ", "abezhikmvoptux")) | dict(
    zip("ıøđł", "iodi")) | dict(zip("с0134578@$l|", "coieastbasii"))


class _Folding(dict):
    """What each character becomes, worked out when it is first seen."""

    def __missing__(self, code: int) -> str:
        plain = (c for c in unicodedata.normalize("NFKD", chr(code)).lower() if unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf"))
        self[code] = "".join(_ALIKE.get(c, c if c.isalnum() else " ") for c in plain)
        return self[code]


_FOLD = _Folding()


def fold(text: str | None) -> list[str]:
    """Words of ``text`` in the spelling that the lexicon uses."""
    return (text or "").translate(_FOLD).split()


@dataclass
class Lexicon:
    """Weights of word beginnings (a whole word ends in a blank), harmless words and phrases, and the curve."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    offset: float = -10.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds all entries; each has its length, its weight and, if it is an exception, where its words begin."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry), weight, None))
        for phrase in self.exceptions:
            starts = [0, *(i + 1 for i, c in enumerate(phrase) if c == " ")]
            found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0, starts))
        if not len(found):
            return None
        found.make_automaton()
        return found


def word_weights(words: list[str], automaton: ahocorasick.Automaton | None) -> dict[int, float]:
    """Weight of each word found, at its heaviest entry, by its place in the joined ``words``; exceptions weigh nothing."""
    best: dict[int, float] = {}
    harmless: set[int] = set()
    for end, (length, weight, starts) in automaton.iter(f" {' '.join(words)} ") if automaton else ():
        first = end - length
        if starts is None:
            best[first] = max(weight, best.get(first, 0.0))
        else:
            harmless.update(first + start for start in starts)
    return {place: weight for place, weight in best.items() if place not in harmless}


def density(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Summed weight of the words found over the root of the word count."""
    words = fold(text)
    return sum(word_weights(words, automaton).values()) / math.sqrt(len(words) + 1)


def _entries(words: list[str]) -> set[str]:
    """Whole words and their beginnings."""
    return {entry for word in set(words) for entry in (word + " ", *(word[:k] for k in PREFIXES if len(word) >= k))}


def _phrases(words: list[str], automaton: ahocorasick.Automaton | None) -> set[str]:
    """Each word that the lexicon finds, with the word before and the word after it."""
    found, place, phrases = word_weights(words, automaton), 0, set()
    for i, word in enumerate(words):
        if place in found:
            phrases.update(" ".join(words[j:j + 2]) for j in (i - 1, i) if 0 <= j < len(words) - 1)
        place += len(word) + 1
    return phrases


def _entry_counts(labelled: DataFrame, text: str, lexicon: Lexicon | None = None) -> DataFrame:
    """(entry, other, toxic): labelled documents with each word or beginning, or with each phrase around words of ``lexicon``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon and lexicon.automaton()
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for value, toxic in zip(batch.column(text).to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(value)
                counts[toxic].update(_phrases(words, automaton) if lexicon else _entries(words))
            entries = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *(pa.array([c[e] for e in entries], pa.int64()) for c in counts)],
                names=["entry", "other", "toxic"])

    counted = labelled.select(text, "toxic").mapInArrow(run, "entry string, other long, toxic long")
    return counted.groupBy("entry").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def _log_odds(other: int, toxic: int, all_other: int, all_toxic: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))


def choose_entries(counts: dict[str, tuple[int, int]], other: int, toxic: int, least: float = 2.0) -> tuple[dict[str, float], list[str]]:
    """Lexicon and exceptions from each entry's number of other and toxic documents.

    An entry needs a log odds ratio of ``least``. Of beginnings that stand in the same documents the longest
    is taken, and a longer one beside a shorter only if it says clearly more.
    """
    def weight(entry: str) -> float:
        return _log_odds(*counts[entry], other, toxic)

    heavy = {e: weight(e) for e, (_, b) in counts.items() if b >= SUPPORT and weight(e) >= least}
    extended = {e[:-1] for e in heavy if counts[e][1] >= 0.9 * counts.get(e[:-1], (0, math.inf))[1]}
    chosen: dict[str, float] = {}
    for entry in sorted(heavy.keys() - extended, key=lambda e: (len(e), e)):
        shorter = [chosen[entry[:k]] for k in range(PREFIXES.start, len(entry)) if entry[:k] in chosen]
        if heavy[entry] >= max(shorter, default=-math.inf) + 1.5:
            chosen[entry] = heavy[entry]
    harmless = [e[:-1] for e, (a, _) in counts.items() if e[-1] == " " and a >= 3 and weight(e) < 1
                and any(e[:k] in chosen for k in range(PREFIXES.start, len(e)))]
    return chosen, sorted(harmless)


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression, by Newton's method."""
    data, fit = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ fit, -30, 30)))
        slope = data.T @ (p - y) + 1e-2 * fit
        fit -= np.linalg.solve(data.T @ (data * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def fit_lexicon(docs: DataFrame, labels: DataFrame, text: str = "text", most: int = LABELLED_ROWS) -> Lexicon:
    """Lexicon learned from documents with a label (``doc_id``, ``toxic`` 0 or 1).

    About ``most`` labelled documents are used, chosen by a hash of the id, so what is counted and
    sent to the driver is bounded. Rows with a null label or id are left out. Without labels of
    both kinds the lexicon is empty and scores are near 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    used = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = cut_lineage(docs.select("doc_id", text).join(F.broadcast(used), "doc_id").select("toxic", text))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon()
    counted = _entry_counts(labelled, text).where("toxic >= 3 or other >= 3")
    toxic_ones = counted.where(F.col("toxic") * sizes[0] >= 2 * F.col("other") * sizes[1]).where(F.col("toxic") >= SUPPORT)
    counts = {r.entry: (r.other, r.toxic) for r in toxic_ones.union(counted.where("entry like '% '")).distinct().collect()}
    weights, exceptions = choose_entries(counts, sizes[0], sizes[1])
    around = _entry_counts(labelled, text, Lexicon(weights, exceptions)).where("other >= 3").collect()
    phrases = sorted(r.entry for r in around if _log_odds(r.other, r.toxic, sizes[0], sizes[1]) < 1)
    lexicon = Lexicon(weights, exceptions + phrases)
    seen = _densities(labelled, lexicon, text).collect()
    lexicon.slope, lexicon.offset = _curve(np.array([r.density for r in seen]), np.array([r.toxic for r in seen]))
    return lexicon


def _densities(docs: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    """The other columns of ``docs`` with the text's ``density``."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions))
    others = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*others, T.StructField("density", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(*shared.value).automaton()
        for batch in batches:
            found = pa.array([density(t.as_py(), automaton) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), found], names=schema.names)

    return docs.mapInArrow(run, schema)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` as struct ``row``, with ``score`` from 0 to 1.

    Null, empty and blank texts get the score of a text without any entry. One row per row.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("body"))
    score = 1 / (1 + F.exp(-(F.lit(lexicon.slope) * F.col("density") + F.lit(lexicon.offset))))
    return _densities(rows, lexicon, "body").select("row", score.alias("score"))
