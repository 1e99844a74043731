"""Chat formatting with the cheapest repair of turn roles.

A legal conversation has at most one system turn, at its start, and then user and assistant in
turns, with the assistant last. A dynamic program over this automaton finds the cheapest way there: join
neighbouring turns of one role, insert an empty turn, or change a turn's role. The repaired
sequence is rendered with role markers.

Long conversations are cut into parts. What a part costs between any two states of the automaton is a
small matrix; chaining the matrices fixes the states in which each part starts and ends, and all
parts are then repaired on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import cut_lineage

ROLES = ("start", "system", "user", "assistant")  # states: the role of the last turn so far
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL = 1, 2, 3
PART = 512
NEVER = 1 << 40


def _insertions(state: int, role: int) -> tuple[int, ...] | None:
    """Empty turns needed between ``state`` and a turn of ``role``; None if none can help."""
    if role in FOLLOWS[state]:
        return ()
    return next(((x,) for x in FOLLOWS[state] if role in FOLLOWS[x]), None)


_BETWEEN = {(s, r): _insertions(s, r) for s in range(4) for r in range(1, 4)}
_END = {0: (), 1: (2, 3), 2: (3,), 3: ()}


def _step(state: int, role: int) -> int:
    if state == role:
        return MERGE
    between = _BETWEEN[state, role]
    return NEVER if between is None else INSERT * len(between)


def cheapest(roles: list[str | None], start: int = 0) -> tuple[list[int], list[list[int]]]:
    """Cost of ending in each state after turns of ``roles``, and the best previous state by turn and state."""
    costs, back = [0 if s == start else NEVER for s in range(4)], []
    for role in roles:
        now, came = [NEVER] * 4, [0] * 4
        for goal in range(1, 4):
            change = 0 if ROLES[goal] == role else RELABEL
            now[goal], came[goal] = min((costs[s] + _step(s, goal) + change, s) for s in range(4))
        costs = now
        back.append(came)
    return costs, back


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[int, int]]:
    """State before each turn and the turn's new role. Without ``end`` the conversation closes here."""
    costs, back = cheapest(roles, start)
    state = end if end is not None else min(range(4), key=lambda s: costs[s] + INSERT * len(_END[s]))
    path = []
    for came in reversed(back):
        path.append((came[state], state))
        state = came[state]
    return path[::-1]


def _mark(text: str | None) -> str:
    return (text or "").replace("<|", "< |")


def render(turns: list[tuple[str | None, str | None]], start: int = 0, end: int | None = None) -> dict:
    """Text of one part and its numbers of merges, insertions and changed roles.

    A turn is closed when the next one opens, or at the end of the conversation, so that the
    texts of the parts can be joined as they are.
    """
    out, counts, state = [], {"merged": 0, "inserted": 0, "relabelled": 0}, start

    def open_turn(role: int) -> None:
        out.append(f"{'<|end|>' + chr(10) if state else ''}<|{ROLES[role]}|>\n")

    for (role, text), (before, goal) in zip(turns, repair([r for r, _ in turns], start, end)):
        counts["relabelled"] += ROLES[goal] != role
        if before == goal:
            counts["merged"] += 1
            out.append("\n")
        else:
            for extra in _BETWEEN[before, goal]:
                open_turn(extra)
                state = extra
                counts["inserted"] += 1
            open_turn(goal)
        out.append(_mark(text))
        state = goal
    if end is None:
        for extra in _END[state]:
            open_turn(extra)
            state = extra
            counts["inserted"] += 1
        out.append("<|end|>\n" if state else "")
    return {"text": "".join(out), **counts}


def chain(matrices: list[list[int]]) -> list[tuple[int, int | None]]:
    """Start and end state of every part, for the cheapest whole; the last part has no fixed end."""
    costs, back = [0, NEVER, NEVER, NEVER], []
    for matrix in matrices:
        best = [min((costs[s] + matrix[4 * s + t], s) for s in range(4)) for t in range(4)]
        costs, back = [min(c, NEVER) for c, _ in best], back + [[s for _, s in best]]
    state = min(range(4), key=lambda s: costs[s] + INSERT * len(_END[s]))
    path: list[tuple[int, int | None]] = []
    for came in reversed(back):
        path.append((came[state], state if path else None))
        state = came[state]
    return path[::-1]


def _part_states(parts: DataFrame) -> DataFrame:
    """``first`` and ``last`` state of the parts of conversations that have several."""
    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sum((cheapest(roles, s)[0] for s in range(4)), []) for roles in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("part"), pa.array(found, pa.list_(pa.int64()))], names=["conv", "part", "costs"])

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, parts_ in zip(batch.column("conv").to_pylist(), batch.column("parts").to_pylist()):
                path = chain([p["costs"] for p in parts_])
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv] * len(path), pa.string()), pa.array([p["part"] for p in parts_], pa.int64()),
                    pa.array([a for a, _ in path], pa.int64()), pa.array([b for _, b in path], pa.int64())],
                    names=["conv", "part", "first", "last"])

    several = parts.groupBy("conv").count().where("count > 1").select("conv")
    roles = parts.join(several, "conv").select("conv", "part", F.col("turns.role").alias("roles"))
    matrices = roles.mapInArrow(costs, "conv string, part long, costs array<long>")
    chained = matrices.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    return chained.mapInArrow(states, "conv string, part long, first long, last long")


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position``: gapless numbers from 0 in each conversation, in the order of its turns.

    Turns are sorted over all tasks, so one conversation can span many. It starts in a
    task where the tasks before it have left off.
    """
    order = ["conv", "turn", "role", "text"]
    placed = cut_lineage(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("at", 33)))
    before = Window.partitionBy("conv").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(
        placed.groupBy("conv", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("conv", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(starts, ["conv", "task"]).withColumn("position", F.col("at") + F.col("shift"))


def _parts(turns: DataFrame, part: int) -> DataFrame:
    """``conv``, ``part``, ``conv_id`` and at most ``part`` sorted ``turns`` in each row."""
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("string").alias("conv"), "conv_id", "turn", "role", "text")
    long = cut_lineage(known.groupBy("conv").count().where(F.col("count") > part).select("conv"))
    short = known.join(long, "conv", "left_anti").groupBy("conv").agg(
        F.lit(0).cast("long").alias("part"), F.first("conv_id").alias("conv_id"),
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    once = known.join(long, "conv", "left_semi").dropDuplicates(["conv", "turn", "role", "text"])
    pieces = _numbered(once).groupBy("conv", F.floor(F.col("position") / part).alias("part")).agg(
        F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(F.struct("position", "turn", "role", "text"))).alias("turns")
    ).withColumn("turns", F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"))))
    return cut_lineage(short.unionByName(pieces))


def format_chats(turns: DataFrame, part: int = PART) -> DataFrame:
    """Rendered conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per conversation and part of ``part`` turns, nearly always one: ``conv_id``, ``part``, ``text``
    and the numbers of ``merged``, ``inserted`` and ``relabelled`` turns. The texts of a conversation's parts, in
    their order, make up the whole. Exact repeats of a turn count once; different turns with one number stand
    in the order of role and text. Null numbers come first, null texts are empty, null or unknown
    roles are changed to one that fits. Nothing says which turns without ``conv_id`` belong together, so each
    is a conversation of its own. Other columns are not read. Role markers inside a text are broken up, so a text can't open a turn.
    """
    parts = _parts(turns, part)
    alone = turns.where("conv_id is null").select(
        "conv_id", F.lit(0).cast("long").alias("part"), F.array(F.struct("turn", "role", "text")).alias("turns"),
        F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part long, text string, merged long, inserted long, relabelled long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                render([(t["role"], t["text"]) for t in turns_], first or 0, last)
                for turns_, first, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "first", "last")))]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("part"), pa.array([r["text"] for r in rows], pa.string()),
                *(pa.array([r[c] for r in rows], pa.int64()) for c in ("merged", "inserted", "relabelled"))],
                names=["conv_id", "part", "text", "merged", "inserted", "relabelled"])

    joined = parts.join(_part_states(parts), ["conv", "part"], "left").select("conv_id", "part", "turns", "first", "last")
    return joined.unionByName(alone).mapInArrow(run, schema)
