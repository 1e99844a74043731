"""Near-copy groups by SimHash, compared exactly in tiles.

Equal fingerprints collapse first. The others are dealt into tiles by the number of set bits
in their upper and lower half. Two fingerprints within the radius cannot differ by more than
the radius in these counts, so most pairs of tiles are never read together. The remaining
pairs are compared with numpy: exclusive-or, then a bit count. Each pair of tiles
returns no more links than are needed to keep what it connects connected, however many
near copies a group has; the links of all pairs are then joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.components import connected
from lodestar.session import cut_lineage

SHINGLE = 4
RADIUS = 4
TILE = 4096
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of UTF-8 ``text``, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The other columns of ``docs`` with ``fingerprint`` (its 64 bits as a long) in place of ``text``."""
    others = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*others, T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            columns = [batch.column(f.name) for f in others] + [pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    return docs.mapInArrow(run, schema)


def _links(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column numbers of a part of ``near`` that connects all it connects."""
    rows, columns = np.nonzero(near) if np.count_nonzero(near) <= 4 * sum(near.shape) else (None, None)
    if rows is not None:
        yield rows, columns
        return
    left, unseen = near.any(axis=1), np.ones(near.shape[1], bool)
    while left.any():
        front = np.array([left.argmax()])
        left[front] = False
        while front.size:
            reach = near[front] & unseen
            columns = np.flatnonzero(reach.any(axis=0))
            yield front[reach[:, columns].argmax(axis=0)], columns
            unseen[columns] = False
            back = near[:, columns] & left[:, None]
            front = np.flatnonzero(back.any(axis=1))
            if front.size:
                yield front, columns[back[front].argmax(axis=1)]
            left[front] = False


def _compare(one: np.ndarray, other: np.ndarray, same: bool, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    near = np.empty((len(one), len(other)), bool)
    step = max(1, (1 << 16) // len(other))
    for at in range(0, len(one), step):
        near[at:at + step] = np.bitwise_count(one[at:at + step, None] ^ other) <= radius
    if same:
        np.fill_diagonal(near, False)
    if near.any():
        for rows, columns in _links(near):
            yield one[rows], other[columns]


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``prints.fingerprint`` that join every
    two within ``radius`` differing bits, directly or through others within it."""
    spark = prints.sparkSession
    high, low = F.bit_count(F.shiftrightunsigned("fingerprint", 32)), F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    distinct = cut_lineage(prints.select("fingerprint").distinct().withColumns({"high": high, "low": low}))
    counted = distinct.groupBy("high", "low").count().collect()  # 33 x 33 rows at most
    cells = [(r.high, r.low, -(-r["count"] // tile)) for r in counted]
    size = spark.createDataFrame(cells, "high int, low int, tiles long")
    member = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
    tiles = (
        distinct.join(F.broadcast(size), ["high", "low"])
        .groupBy("high", "low", member).agg(F.collect_list("fingerprint").alias("prints"))
    )
    beside = spark.createDataFrame(
        [(*a[:2], *b) for a in cells for b in cells if a[:2] <= b[:2] and abs(a[0] - b[0]) + abs(a[1] - b[1]) <= radius],
        "high int, low int, other_high int, other_low int, other_tiles long")
    pairs = (
        tiles.join(F.broadcast(beside), ["high", "low"])
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_tiles") - 1)))
        .where("high < other_high or low < other_low or tile <= other_tile")
        .withColumn("same", F.expr("high = other_high and low = other_low and tile = other_tile"))
        .select("same", "prints", "other_high", "other_low", "other_tile")
        .join(tiles.select(
            F.col("high").alias("other_high"), F.col("low").alias("other_low"),
            F.col("tile").alias("other_tile"), F.col("prints").alias("other_prints")),
            ["other_high", "other_low", "other_tile"])
        .select("same", "prints", "other_prints")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, one, other in zip(*batch.columns):
                sides = [x.values.to_numpy().view(np.uint64) for x in (one, other)]
                for a, b in _compare(*sides, same.as_py(), radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_copy_groups(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id`` and the other columns of ``docs`` but ``text``, with ``fingerprint`` and ``group``.

    Documents whose fingerprints differ in ``radius`` bits or fewer share a group, and so do
    those linked through others. ``group`` is one fingerprint of the group. Every row stays,
    repeated rows too; null, empty and blank texts have fingerprint 0, which links like any
    other. Columns named ``fingerprint`` or ``group`` must not be passed in.
    """
    prints = cut_lineage(with_fingerprint(docs, text, shingle))
    roots = connected(near_links(prints, radius))
    groups = (
        prints.select("fingerprint").distinct()
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("group"))
    )
    return prints.join(groups, "fingerprint")


def keep_one_each(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest ``doc_id``
    (null ids last; the smaller text hash among equal ids). A repeated row counts once."""
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64(text).alias("hash"))
    grouped = near_copy_groups(docs.select(key.alias("key"), text), text, shingle, radius)
    sizes = grouped.groupBy("group", "key").agg(F.count("*").alias("rows"))
    chosen = cut_lineage(
        sizes.groupBy("group").agg(F.min(F.struct("key", "rows")).alias("first"))
        .select("first.key.*", "first.rows"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    kept = rows.join(
        chosen, rows.key["id"].eqNullSafe(chosen["id"]) & (rows.key["hash"] == chosen["hash"]))
    single = kept.where("rows = 1").select("row.*")
    if chosen.where("rows > 1").isEmpty():
        return single
    repeated = kept.where("rows > 1").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    return single.union(repeated)
