"""Groups of spelling variants: every word with the frequent word that it is probably a slip of.

Two words one edit apart have nearly the same letters: the squared distance of their letter
counts is at most two, and their lengths differ by at most one. Words are dealt into blocks by
length, and within a length by how many letters of each of four classes they have; an edit moves a
word to a neighbouring block at most. For two blocks one matrix product gives all squared
distances at once, and only pairs within two are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.expressions import let
from lodestar.session import cut_lineage

MIN_LETTERS = 5
MIN_COUNT = 3
RATIO = 2  # a form is at least this many times as frequent as its variant
CLASSES = 4
BINS = 32  # letters that share a bin only bring more pairs to compare
TILE = 1 << 16  # letters in one side of a matrix product
PRODUCTS = 256  # matrix products in one task
RUN = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(docs: DataFrame, respell: Callable[[object, str], str] | None = None) -> DataFrame:
    """``word`` and ``n`` of the runs of Latin letters in ``docs.text``, with A to Z in lower case.

    A word can have several rows, whose ``n`` add up. ``respell(doc_id, word)`` may replace a word before it is
    counted. Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                found = Counter(RUN.findall((text.as_py() or b"").lower().decode()))
                if respell:
                    key = doc_id.as_py()
                    for word, n in found.items():
                        total[respell(key, word)] += n
                else:
                    total.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long")


def _steps() -> list[list[int]]:
    """Ways in which one edit changes the letters per class, without those that only swap the two words."""
    unit = np.eye(CLASSES, dtype=int)
    swaps = [unit[i] - unit[j] for i in range(CLASSES) for j in range(i)]
    return [step.tolist() for step in (0 * unit[0], *unit, *swaps)]


def _block(word: str) -> Column:
    """Letters per class."""
    def size(codes: Column, k: int) -> Column:
        return F.size(F.filter(codes, lambda c: c % CLASSES == k))

    return let(F.transform(F.split(word, ""), F.ascii), lambda codes: F.array(*(size(codes, k) for k in range(CLASSES))))


def _one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words of each row, given as code points, differ by exactly one edit."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    if one.shape[1] > other.shape[1]:
        one, other = other, one
    before = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= one.shape[1]


def near_pairs(one: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the words in ``one`` and ``other`` that are one edit apart, in order.

    All words of a side have one length.
    """
    codes = [np.frombuffer("".join(side).encode("utf-32-le"), "<u4").reshape(len(side), -1) for side in (one, other)]
    letters = []
    for side in codes:
        bins = np.arange(len(side))[:, None] * BINS + side % BINS
        letters.append(np.bincount(bins.ravel(), minlength=len(side) * BINS).reshape(-1, BINS).astype(np.float32))
    square = [(side * side).sum(axis=1) for side in letters]
    rows, columns = np.nonzero(letters[0] @ letters[1].T >= (square[0][:, None] + square[1] - 2) / 2)
    step = max(1, (1 << 22) // codes[0].shape[1])
    good = [_one_edit(codes[0][rows[a:a + step]], codes[1][columns[a:a + step]]) for a in range(0, len(rows), step)]
    keep = np.concatenate(good) if good else np.zeros(0, bool)
    return rows[keep], columns[keep]


def _best_near(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (its ``order``, minus its count, and ``word``) for words of ``words`` with near ones."""
    placed = words.withColumn("block", _block("word"))
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") * F.max(F.length("word")) / TILE).alias("tiles"))
    tiles = cut_lineage(
        placed.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), F.col("tiles")).alias("tile"))
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "word"))).alias("words")))
    steps = F.array(*(F.array(*map(F.lit, step)) for step in _steps()))
    beside = (
        sizes.select("block", F.explode(steps).alias("step"))
        .select("block", F.zip_with("block", "step", lambda a, b: a + b).alias("other_block"))
        .join(sizes.toDF("other_block", "other_tiles"), "other_block")
    )
    pairs = (
        tiles.join(beside, "block")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_tiles") - 1)))
        .withColumn("same", F.expr("block = other_block and tile = other_tile"))
        .where("block <> other_block or tile <= other_tile")
        .join(tiles.toDF("other_block", "other_tile", "other_words"), ["other_block", "other_tile"])
    )
    # few bytes, much work: tasks by the number of products, not by size
    tasks = 1 + sizes.agg(F.sum("tiles")).first()[0] * len(_steps()) // PRODUCTS
    dealt = pairs.repartition(tasks, "block", "tile", "other_block", "other_tile").select("same", "words", "other_words")

    def found(words: pa.StructArray, at: np.ndarray, near: pa.StructArray, best: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [words.field("word").take(pa.array(at)), pa.array(counts), near.take(pa.array(best))], names=["word", "n_near", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *sides in zip(*batch.columns):
                one, other = (side.values for side in sides)
                rows, columns = near_pairs(*(side.field("word").to_pylist() for side in (one, other)))
                if not len(rows):
                    continue
                # words stand in order of their frequency, so the first partner of each is its best
                at, first, counts = np.unique(rows, return_index=True, return_counts=True)
                yield found(one, at, other, columns[first], counts)
                if not same.as_py():
                    turn = np.argsort(columns, kind="stable")
                    at, first, counts = np.unique(columns[turn], return_index=True, return_counts=True)
                    yield found(other, at, one, rows[turn][first], counts)

    near = dealt.mapInArrow(run, "word string, n_near long, best struct<order: long, word: string>")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _with_root(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, found by following ``form`` twice as far in every turn.

    A form is at least twice as frequent as its variant, so few turns are needed.
    """
    linked = cut_lineage(words.where("form is not null").select("word", F.col("form").alias("root")))
    moved = not linked.isEmpty()
    while moved:
        further = cut_lineage(
            linked.join(linked.toDF("root", "next"), "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        linked, moved = further.select("word", "root"), not further.where("moved").isEmpty()
    return words.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Spelling groups of the words in ``counts``: ``word`` and ``n``, whose rows for one word add up.

    Returns each distinct word with at least ``min_letters`` letters and ``min_count`` occurrences:
    ``word``, its ``form``, its ``root``, ``n`` (occurrences), ``n_near`` (words one inserted, deleted or replaced letter away) and
    ``form_n`` (occurrences of the form). The form is the most frequent near word, of equal ones the first in
    code-point order, if it has ``ratio`` times the occurrences; else null. The root is the last
    of the forms' forms, or the word itself. Null and short words are left out, other columns
    are not read, and no words give no rows.
    """
    counted = cut_lineage(
        counts.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    if counted.isEmpty():
        return counted.selectExpr("word", "word as form", "word as root", "n", "n as n_near", "n as form_n")
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = cut_lineage(
        counted.join(_best_near(counted), "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n")))
    return _with_root(formed).select("word", "form", "root", "n", "n_near", "form_n")
