"""Finding test items inside documents: Wu-Manber search over words.

A test item is cut into windows of consecutive words. The search looks at the last two
words under the current window position: a shift table says how far the window can move on
before those two words could end up inside any test window, so most of a clean document is
skipped. Where the shift is zero, the test windows ending in these two words and starting with
the same first two are compared word by word. The tables hold hashes and places in one list of words,
not the windows themselves.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import cut_lineage

WINDOW = 13
MAX_PATTERN_BYTES = 16 << 20  # test texts of one pass; the tables made of them take about 14 times as much

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_FOLD = bytes(c if c in _LETTERS else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def fold_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of UTF-8 ``text``."""
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Shift table and sorted window hashes for the test windows of one length.

    The shift table has 16 to 32 bytes for each pair of neighbouring words, found by the pair's hash. Pairs that share a
    place only shorten a shift.
    """

    def __init__(self, length: int, items: list[tuple[str, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.items = [item for item, _ in items]
        self.words = [word for _, words in items for word in words]
        self.first = array("q", np.cumsum([0, *(len(words) for _, words in items)]).tolist())
        self.mask = (1 << (16 * len(self.words)).bit_length()) - 1
        self.shift = bytearray([self.jump]) * (self.mask + 1)
        hashes, places = array("q"), array("q")
        for begin, stop in zip(self.first, self.first[1:]):
            for end in range(begin + self.block, stop + 1):
                at = hash(tuple(self.words[end - self.block:end])) & self.mask
                self.shift[at] = min(self.shift[at], max(0, begin + length - end))
            for start in range(begin, stop - length + 1):
                hashes.append(self._hash(self.words, start, start + length))
                places.append(start)
        order = np.argsort(np.asarray(hashes), kind="stable")
        self.hashes, self.places = (array("q", np.asarray(a)[order].tobytes()) for a in (hashes, places))

    def _hash(self, words: list[bytes], start: int, end: int) -> int:
        return hash((*words[start:start + self.block], *words[end - self.block:end]))

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """First word, end and item id of every occurrence, from left to right."""
        length, block, mask, shift = self.length, self.block, self.mask, self.shift
        end = length
        while end <= len(words):
            step = shift[hash(tuple(words[end - block:end])) & mask]
            if step:
                end += step
                continue
            start = end - length
            key = self._hash(words, start, end)
            at = bisect_left(self.hashes, key)
            while at < len(self.hashes) and self.hashes[at] == key:
                place = self.places[at]
                if words[start:end] == self.words[place:place + length]:
                    yield start, end, self.items[bisect_right(self.first, place) - 1]
                at += 1
            end += 1


def build_searches(items: list[tuple[str, str]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length: ``window`` words, or a whole item that is shorter."""
    by_length: dict = defaultdict(list)
    known: dict[bytes, bytes] = {}
    for item, text in items:
        words = [known.setdefault(word, word) for word in fold_words(text.encode())]
        if words:
            by_length[min(window, len(words))].append((item, words))
    return [WindowSearch(length, members) for length, members in sorted(by_length.items())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _search(docs: DataFrame, items: list[tuple[str, str]], text: str, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("found", FOUND)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(shared.value, window)
        for batch in batches:
            found = []
            texts = batch.column("row").field(text).cast(pa.binary())
            for value, before in zip(texts, batch.column("found").to_pylist()):
                words = fold_words(value.as_py())
                spans = [(s["first"], s["end"]) for s in before["spans"]] if before else []
                ids = set(before["items"]) if before else set()
                for search in searches:
                    for first, end, hit in search.scan(words):
                        spans.append((first, end))
                        ids.add(hit)
                found.append({
                    "n_words": len(words), "items": sorted(ids),
                    "spans": [{"first": a, "end": b} for a, b in _merged(spans)],
                })
            column = pa.array(found, batch.schema.field("found").type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], ["row", "found"])

    return docs.mapInArrow(run, schema)


def find_test_items(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Word spans of ``docs`` that also stand in a test item (``item_id``, ``text``).

    Returns ``row`` (the document's columns as a struct, so no name can clash) and ``found``:
    ``n_words``, merged ``spans`` of word positions (end exclusive) and the ids of the ``items``
    seen, as strings. Rows keep their number: repeated documents are searched each. A null or
    empty text has no words and no spans; test items without id or words are never found;
    repeated item ids count once.

    The test set is broadcast while its texts stay under ``max_pattern_bytes``; a larger one is
    cut into groups of items that fit, each searched in a pass of its own, and the spans of
    all passes are merged. A worker's tables take about 14 times as much memory as the texts of one pass.
    """
    tests = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").alias("body"))
    size = tests.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    groups = -(-size // max_pattern_bytes) or 1
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for group in range(groups):
        part = tests.where(F.pmod(F.xxhash64("item", "body"), F.lit(groups)) == group)
        items = [(r.item, r.body) for r in part.toLocalIterator()]
        found = _search(cut_lineage(found) if group else found, items, text, window)
    return found


def n_hit() -> F.Column:
    """Words inside the spans of ``found``."""
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def contaminated(share: float = 0.05) -> F.Column:
    """True where at least ``share`` of a document's words stand in test items."""
    return (n_hit() > 0) & (n_hit() >= F.lit(share) * F.col("found.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", share: float = 0.05) -> DataFrame:
    """``docs`` without the documents that are contaminated by ``benchmark``."""
    return find_test_items(docs, benchmark, text).where(~contaminated(share)).select("row.*")
