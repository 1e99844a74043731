"""Exact medians of columns too long to sort or to hold in one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


@dataclass
class _Search:
    """The value at position ``place`` (from 0) among the sorted values from ``low`` to ``high``."""

    column: str
    place: int
    low: int
    high: int


def exact_medians(df: DataFrame, columns: list[str], buckets: int = BUCKETS) -> dict[str, float | None]:
    """Median of each whole-number column of ``df`` without its nulls; null where no value is left.

    The range of values is cut into ``buckets``, the values in each are counted, and the search goes on in the
    bucket that holds the middle. So each pass sends at most ``buckets`` counts per search, wherever the values lie, and
    a range shrinks at least by that factor. ``df`` is read once per pass; write it first if it is costly.
    """
    bounds = df.agg(*(f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(columns) for f in (F.count, F.min, F.max))).first()
    searches = []
    for i, column in enumerate(columns):
        n, low, high = bounds[3 * i:3 * i + 3]
        searches += [_Search(column, place, low, high) for place in ((n - 1) // 2, n // 2) if n]
    while still := [s for s in searches if s.low < s.high]:
        placed = []
        for i, s in enumerate(still):
            value, width = F.col(s.column).cast("long"), (s.high - s.low) // buckets + 1
            inside = F.struct(F.lit(i).alias("search"), F.floor((value - s.low) / width).alias("bucket"), value.alias("value"))
            placed.append(F.when(value.between(s.low, s.high), inside))
        found = df.select(F.explode(F.array_compact(F.array(*placed))).alias("x")).select("x.*").groupBy("search", "bucket").agg(
            F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        passed = [False] * len(still)
        for row in sorted(found.collect(), key=lambda r: (r.search, r.bucket)):
            search = still[row.search]
            if passed[row.search]:
                continue
            if search.place < row.n:
                search.low, search.high, passed[row.search] = row.low, row.high, True
            else:
                search.place -= row.n
    middle = {c: [s.low for s in searches if s.column == c] for c in columns}
    return {c: sum(pair) / 2 if pair else None for c, pair in middle.items()}
