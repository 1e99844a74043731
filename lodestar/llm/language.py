"""Language identification with character language models.

One interpolated Kneser-Ney model per language: the probability of a letter after the three
before it, mixed with those after two, one and no letter. Lower orders count in how many contexts a
sequence stands, not how often. Counts and probabilities are Spark aggregates and joins over all
labelled texts. The finished models are sorted arrays of hashed sequences with one column
per language. Hashes have ``SLOTS`` values, so the arrays that every task gets have a size limit
however much text was read. A text gets the language with the lowest cross-entropy per letter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import cut_lineage

ORDER = 4
SLOTS = 1 << 21  # per order; a slot takes 4 bytes, and 4 more for each language
CALIBRATION = 4096  # texts that set score and rejection; at most a tenth of all
WINDOW = 1 << 19  # letters looked at together
BITS = 16  # of each letter's code point
NOT_LETTERS = re.compile(r"[\W\d_]+")


Tables = dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]


@dataclass
class Models:
    """``tables["gram", k]`` and ``tables["context", k]``: sorted slots of sequences that end in the ``k``-th letter or come
    before it, and their log values with one column per language."""

    languages: list[str]
    tables: Tables = field(default_factory=dict)
    sharpness: float = 10.0
    limits: np.ndarray | None = None  # highest usual cross-entropy of each language


def _letters(text: str | None) -> str:
    """``text`` in lower case with one space for everything between letters; empty without letters."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words if any(map(str.isalpha, words)) else ""


def _grams(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the texts and their sequences of four letters, packed into 64 bits, in bounded portions.

    Three spaces come before a text and one after it, so each letter ends one sequence.
    """
    rest, pieces, numbers, total = ORDER - 1, [], [], 0

    def portion() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) & np.uint64((1 << BITS) - 1)
        sizes = np.array([len(p) for p in pieces])
        packed = codes[:-rest].copy()
        for k in range(1, ORDER):
            packed = packed << np.uint64(BITS) | codes[k:len(codes) - rest + k]
        inside = np.ones(len(codes), bool)
        for k in range(1, ORDER):
            inside[sizes.cumsum() - k] = False
        return np.repeat(numbers, sizes)[inside], packed[inside[:-rest]]

    for number, text in enumerate(texts):
        if not text:
            continue
        padded = " " * rest + text + " "
        for at in range(0, len(padded) - rest, WINDOW):
            pieces.append(padded[at:at + WINDOW + rest])
            numbers.append(number)
            total += len(pieces[-1])
            if total >= WINDOW:
                yield portion()
                pieces, numbers, total = [], [], 0
    if pieces:
        yield portion()


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.uint32)


def _counted(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n`` of all sequences of four letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            of = names.indices.to_numpy()
            for numbers, grams in _grams(_letters(t.as_py()) for t in batch.column("text")):
                spoken = of[numbers]
                for code in np.unique(spoken):
                    found, n = np.unique(grams[spoken == code], return_counts=True)
                    lang = pa.array([names.dictionary[int(code)].as_py()] * len(found), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    return texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _probabilities(counts: DataFrame, languages: list[str]) -> DataFrame:
    """``kind`` (gram or context), ``k``, ``gram``, ``lang`` and the natural logarithm ``value``, for every sequence of any language."""
    levels = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):  # in how many contexts one letter longer
        shorter = F.col("gram").bitwiseAND((1 << BITS * k) - 1)
        levels[k] = cut_lineage(levels[k + 1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")))
    spoken = F.explode(F.array(*map(F.lit, languages))).alias("lang")
    lower, out = None, []
    for k in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = levels[k].groupBy("lang").agg(F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)).alias("d"))
        grams = levels[k].join(F.broadcast(discount), "lang")  # one row per language
        context = F.shiftrightunsigned("gram", BITS)
        contexts = grams.groupBy("lang", context.alias("context")).agg(
            F.sum("n").alias("total"), (F.greatest(F.max("d"), F.lit(0.01)) * F.count("*") / F.sum("n")).alias("rest"))
        every = levels[k].select("gram").distinct().select("gram", spoken).withColumns({"context": context, "shorter": F.col("gram").bitwiseAND((1 << BITS * (k - 1)) - 1)})
        own = F.coalesce((F.col("n") - F.greatest("d", F.lit(0.01))) / F.col("total"), F.lit(0.0))
        joined = every.join(grams, ["lang", "gram"], "left").join(contexts, ["lang", "context"], "left")
        if lower is None:
            joined = joined.withColumn("below", F.lit(1 / (1 << BITS)))
        else:
            joined = joined.join(lower.toDF("shorter", "lang", "below"), ["lang", "shorter"])
        lower = cut_lineage(joined.select("gram", "lang", (own + F.coalesce("rest", F.lit(1.0)) * F.col("below")).alias("p")))
        out.append(lower.select(F.lit("gram").alias("kind"), F.lit(k).alias("k"), "gram", "lang", F.log("p").alias("value")))
        out.append(contexts.select(F.lit("context").alias("kind"), F.lit(k).alias("k"), F.col("context").alias("gram"), "lang", F.log("rest").alias("value")))
    rows = out[0]
    for more in out[1:]:
        rows = rows.unionByName(more)
    return rows


def _arrays(probabilities: DataFrame, languages: list[str]) -> Tables:
    """The models as arrays. Sequences that share a slot take the higher value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(batch.column("gram").to_numpy().view(np.uint64))
            yield batch.set_column(2, "gram", pa.array(slots.astype(np.int64)))

    slotted = probabilities.mapInArrow(run, probabilities.schema)
    columns = [F.max(F.when(F.col("lang") == name, F.col("value"))).cast("float").alias(f"v{i}") for i, name in enumerate(languages)]
    table = slotted.groupBy("kind", "k", "gram").agg(*columns).toArrow()
    kind, k, slot = (table.column(c).to_numpy() for c in ("kind", "k", "gram"))
    values = np.stack([table.column(f"v{i}").to_numpy() for i in range(len(languages))], axis=1)
    values = np.nan_to_num(values.astype(np.float32), nan=0.0)  # a context that a language lacks passes everything on
    tables = {}
    for order in range(1, ORDER + 1):
        for name in ("gram", "context"):
            mine = np.flatnonzero((kind == name) & (k == order))
            mine = mine[np.argsort(slot[mine])]
            tables[name, order] = slot[mine].astype(np.uint32), values[mine]
    return tables


def _find(table: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``grams`` in ``table`` and whether they are there."""
    slots = _slots(grams)
    at = np.minimum(np.searchsorted(table[0], slots), len(table[0]) - 1)
    return at, table[0][at] == slots


def _log_p(tables: Tables, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
    """Log probability of the last letter of each sequence, by language."""
    if not k:
        return np.full((len(grams), tables["gram", 1][1].shape[1]), -BITS * np.log(2), np.float32)
    at, found = _find(tables["gram", k], grams)
    out = tables["gram", k][1][at]
    new = np.flatnonzero(~found)
    if len(new):
        rare = grams[new]
        at, found = _find(tables["context", k], rare >> np.uint64(BITS))
        passed = np.where(found[:, None], tables["context", k][1][at], 0)
        out[new] = passed + _log_p(tables, rare & np.uint64((1 << BITS * (k - 1)) - 1), k - 1)
    return out


def cross_entropy(tables: Tables, texts: list[str]) -> np.ndarray:
    """Nats per letter of each text under each language's model; 0 for texts without letters."""
    total, letters = np.zeros((len(texts), tables["gram", 1][1].shape[1])), np.zeros(len(texts))
    for numbers, grams in _grams(iter(texts)):
        found = _log_p(tables, grams)
        letters += np.bincount(numbers, minlength=len(texts))
        for i in range(total.shape[1]):
            total[:, i] -= np.bincount(numbers, found[:, i], len(texts))
    return total / np.maximum(letters, 1)[:, None]


def _posterior(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    share = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return share / share.sum(axis=1, keepdims=True)


def _measured(texts: DataFrame, models: Models) -> DataFrame:
    """The columns of ``texts`` but ``text``, with ``entropy`` by language, null without letters."""
    shared = texts.sparkSession.sparkContext.broadcast(models.tables)
    others = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*others, T.StructField("entropy", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = [_letters(t.as_py()) for t in batch.column("text")]
            found = cross_entropy(shared.value, letters).tolist()
            entropy = pa.array([e if t else None for e, t in zip(found, letters)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), entropy], names=[f.name for f in schema])

    return texts.mapInArrow(run, schema)


def fit_models(texts: DataFrame, calibration: int = CALIBRATION) -> Models:
    """Models of all languages in ``texts`` (``text`` and ``lang``; rows without either teach nothing).

    About ``calibration`` different texts, a tenth at most, are not counted. They set how far apart two languages' cross-entropies must be
    for a sure score, and the cross-entropy above which a text is not taken for a language at all: the highest that was
    seen among its own texts, and a tenth more.
    """
    known = texts.where("text is not null and lang is not null").select("text", "lang")
    seen = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    aside = F.crc32("text") % max(10, sum(seen.values()) // calibration) == 0
    counts = cut_lineage(_counted(known.where(~aside)))
    models = Models(sorted(r.lang for r in counts.select("lang").distinct().collect()))
    if not models.languages:
        return models
    models.tables = _arrays(_probabilities(counts, models.languages), models.languages)
    tried = _measured(known.where(aside).select("text", "lang", F.crc32("text").alias("key")), models).where("entropy is not null")
    rows = [r for r in tried.groupBy("key").agg(F.min(F.struct("lang", "entropy")).alias("r")).select("r.*").collect() if r.lang in models.languages]
    models.limits = np.full(len(models.languages), np.inf)
    if rows:
        entropy, right = np.array([r.entropy for r in rows]), np.array([models.languages.index(r.lang) for r in rows])
        at = np.arange(len(rows))
        models.sharpness = min(
            (2.0 ** n for n in range(-1, 8)), key=lambda s: -np.log(_posterior(entropy, s)[at, right] + 1e-9).mean())
        for i in set(right.tolist()):
            models.limits[i] = 1.1 * entropy[right == i, i].max()
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """Language of every ``docs.text``: ``row`` (the other columns of ``docs``), ``language``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or have no letter have no language, score 0 and are rejected. So is a text unlike all
    that its language was learned from; its nearest language is still named. Of equal languages the first by name counts.
    """
    others = [c for c in docs.columns if c != "text"]
    slim = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text")
    shape = "row", "language", "score", "rejected"
    if not models.languages:
        return slim.select("row", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    names, sharpness, limits = models.languages, models.sharpness, models.limits.tolist()
    schema = T.StructType([slim.schema["row"], *T._parse_datatype_string("language string, score double, rejected boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for entropy in batch.column("entropy").to_pylist():
                if entropy is None:
                    found.append((None, 0.0, True))
                    continue
                best = entropy.index(min(entropy))
                score = float(_posterior(np.array([entropy]), sharpness)[0, best])
                found.append((names[best], score, entropy[best] > limits[best]))
            columns = zip(*found) if found else ((), (), ())
            types = pa.string(), pa.float64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, types))], names=shape)

    return _measured(slim, models).mapInArrow(run, schema)
