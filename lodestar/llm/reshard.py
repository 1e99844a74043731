"""Resharding at the least cost.

The corpus lies in shards of uneven size. Each old shard is cut into blocks by a hash of the
document; block sizes are one small aggregate. A minimum-cost flow from the old shards to the
new capacities says how many bytes go where: a byte that stays costs nothing, a byte
that moves costs one. Whole blocks then follow the flow, so a document's new shard is a lookup
by its block, and only shards that lose or gain blocks have to be written again.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def least_cost_flow(sizes: list[int], capacities: list[int], cost) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, ``cost(old, new)`` per byte, at the least
    total cost. Successive shortest paths; there are as many nodes as shards.

    ``capacities`` must add up to the bytes there are, or more.
    """
    source, sink = -1, -2
    room: dict[int | tuple, dict] = {source: {}, sink: {}}
    price: dict[tuple, float] = {}

    def arc(a, b, most, each):
        room.setdefault(a, {})[b] = most
        room.setdefault(b, {})[a] = 0
        price[a, b], price[b, a] = each, -each

    for i, size in enumerate(sizes):
        arc(source, ("old", i), size, 0)
        for j in range(len(capacities)):
            arc(("old", i), ("new", j), size, cost(i, j))
    for j, most in enumerate(capacities):
        arc(("new", j), sink, most, 0)

    while True:
        best, came, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 0 and best[a] + price[a, b] < best.get(b, float("inf")):
                    best[b], came[b] = best[a] + price[a, b], a
                    queue.append(b)
        if sink not in best:
            break
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        amount = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= amount
            room[b][a] += amount
    return {(i, j): room["new", j]["old", i] for i in range(len(sizes)) for j in range(len(capacities)) if room["new", j]["old", i]}


def place_blocks(blocks: list[tuple[int, int, int]], old: int, new: int) -> list[tuple[int, int, int]]:
    """New shard of every block ``(old shard, block, bytes)``, for equally large new shards.

    Each old shard serves its flows with its blocks, the largest first, always to the flow
    with the most bytes still to come; a shard's size is then off by less than a block for each flow.
    """
    total = sum(size for *_, size in blocks)
    sizes = [sum(size for i, _, size in blocks if i == shard) for shard in range(old)]
    capacities = [total // new + (j < total % new) for j in range(new)]
    open_: dict[int, dict[int, int]] = {i: {} for i in range(old)}
    for (i, j), amount in least_cost_flow(sizes, capacities, lambda i, j: int(i != j)).items():
        open_[i][j] = amount
    missing = dict(enumerate(capacities))
    placed = []
    for i, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        goal = max(open_[i], key=lambda j: (min(open_[i][j], missing[j]), -j))
        open_[i][goal] -= size
        missing[goal] -= size
        placed.append((i, block, goal))
    return placed


def reshard(docs: DataFrame, old_shard: Column, old: int, new: int, text: str = "text", blocks: int = BLOCKS) -> DataFrame:
    """``docs`` as struct ``row`` with ``old_shard``, ``block``, ``size`` and ``shard``.

    ``old_shard`` (0 to ``old`` - 1) says where a document lies now, ``shard`` (0 to ``new`` - 1)
    where it goes. New shards hold nearly equal bytes. At most ``blocks`` block sizes reach the driver,
    whatever the corpus holds. Null texts take one byte; repeated rows share a block unless
    their ids differ; an empty table gives no rows.
    """
    each = max(1, blocks // old)
    block = F.pmod(F.xxhash64("doc_id", text), F.lit(each)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), old_shard.cast("int").alias("old_shard"), block.alias("block"), document_size(text).alias("size"))
    sizes = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("size")).collect()
    placed = place_blocks([(r.old_shard, r.block, r["size"]) for r in sizes], old, new)
    goals = docs.sparkSession.createDataFrame(placed, "old_shard int, block int, shard int")
    return rows.join(F.broadcast(goals), ["old_shard", "block"])


def with_slots(placed: DataFrame, order: list[str]) -> DataFrame:
    """``placed`` with ``slot``: gapless row numbers from 0 in each shard.

    Rows are numbered within their block; a block starts where the blocks before it in the
    shard end, so no shard is sorted in one task.
    """
    counts = placed.groupBy("shard", "old_shard", "block").count()
    before = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("old_shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("old_shard", "block").orderBy(*order)) - 1
    return (
        placed.withColumn("number", number).join(F.broadcast(starts), ["old_shard", "block"])
        .withColumn("slot", (F.col("first") + F.col("number")).cast("long")).drop("first", "number")
    )


def rewrite_shards(placed: DataFrame, folders: dict[int, str], out: str) -> dict[int, str]:
    """Write the shards that lose or gain documents under the new folder ``out``; returns the folder of every shard.

    ``folders`` has those of the old shards. Shards that stay as they are keep theirs, and shards left
    without documents have none. Nothing is removed, so the old corpus can be read until its folders are dropped.
    """
    moves = placed.select("shard", "old_shard").distinct().collect()
    touched = {shard for r in moves if r.shard != r.old_shard for shard in r}
    if touched:
        placed.where(F.col("shard").isin(*touched)).select("row.*", "shard").write.partitionBy("shard").parquet(out)
    return {shard: f"{out}/shard={shard}" if shard in touched else folders[shard] for shard in sorted({r.shard for r in moves})}
