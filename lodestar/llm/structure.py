"""Repair of damaged conversations: blank, repeated, cut-off and missing turns.

A sound conversation has at most one system turn, at its start, and then pairs of a user and an assistant turn. The
repair keeps (K), deletes (D) or changes the role (R) of each turn and may insert (I) empty ones.
Iterative deepening finds the cheapest repair: a depth-first search tries the edits in the order of
their letters and gives up beyond a cost bound, which rises until a path is accepted. So of
equally cheap repairs the one that sorts first is returned. States that failed with a
budget are remembered and not searched again with less.

Conversations of more than ``PART`` turns are cut into parts. Costs and order of the best edits between
any two states of a part fit into a few bytes; chained over the conversation they fix the
states at which each part starts and ends, and all parts are then searched on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.chat import _numbered
from lodestar.session import cut_lineage

PART = 64
SALTS = 32
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK = " \t\n\x0b\x0c\r"
NEEDS = (2, 2, 3, 2)  # role that follows each state: start, system, user, assistant
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": 1, "u": 2, "a": 3}
CLOSING = (0, 2 * INSERT, INSERT, 0)  # cost of ending the conversation in each state
LEGAL = {(1, 2), (2, 3), (3, 2)}
Row = tuple[bool, int, int]  # must go; extra cost of staying; role


def _after(state: int, role: int) -> bool:
    """Whether a turn of ``role`` can follow ``state`` as it is."""
    return role == NEEDS[state] or (state == 0 and role == 1)


def _least_costs(rows: list[Row]) -> list[int]:
    """A lower bound of the cost of repairing ``rows`` from each position on.

    Faulty turns cost at least a deletion. Of two sound neighbours whose roles cannot follow one
    another, one must be edited; pairs that share a turn count once.
    """
    out, then = [0], 0
    for gone, extra, role in reversed(rows):
        cost = DELETE if gone or extra else 0
        if not cost:
            if not role or (then and (role, then) not in LEGAL):
                cost, then = RELABEL, 0
            else:
                then = role
        out.append(out[-1] + cost)
    return out[::-1]


def cheapest_edits(rows: list[Row], start: int = 0, end: int | None = None) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from ``start`` to ``end``, or else to a complete conversation."""
    count, least = len(rows), _least_costs(rows)
    failed = [-1] * (4 * count + 4)
    edits: list[str] = []

    def search(at: int, state: int, budget: int) -> bool:
        if budget < least[at] or budget <= failed[4 * at + state]:
            return False
        if at == count and (state == end if end is not None else not CLOSING[state]):
            return True
        options = []
        if at < count:
            gone, extra, role = rows[at]
            options.append(("D", at + 1, state, DELETE))
        if at < count or end is None:
            options.append(("I", at, NEEDS[state], INSERT))
        if at < count and not gone:
            if _after(state, role):
                options.append(("K", at + 1, role, extra))
            options.append(("R", at + 1, NEEDS[state], RELABEL + extra))
        for edit, then, goal, cost in options:
            if cost <= budget:
                edits.append(edit)
                if search(then, goal, budget - cost):
                    return True
                edits.pop()
        failed[4 * at + state] = budget
        return False

    bound = least[0]
    while not search(0, start, bound):
        bound += 1
    return bound, "".join(edits)


def _between(rows: list[Row]) -> list[tuple[int, int, int, int]]:
    """``start``, ``end``, cost and place in the order of the letters, of the best edits of a part between all states."""
    out = []
    for start in range(4):
        best = {start: (0, "")}
        for gone, extra, role in rows:
            now: dict[int, tuple[int, str]] = {}
            for state, (cost, letters) in best.items():
                for _ in range(3):
                    goals = [("D", state, DELETE)]
                    if not gone:
                        goals += [("K", role, extra)] * _after(state, role) + [("R", NEEDS[state], RELABEL + extra)]
                    for edit, goal, more in goals:
                        found = (cost + more, letters + edit)
                        now[goal] = min(now.get(goal, found), found)
                    state, cost, letters = NEEDS[state], cost + INSERT, letters + "I"
            best = now
        order = sorted(best, key=lambda state: best[state][1])
        out += [(start, end, best[end][0], order.index(end)) for end in best]
    return out


def _chain(parts: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int | None]]:
    """Start and end of every part on the cheapest way through all; the last part closes the conversation."""
    to_go, turns = list(CLOSING), []
    for ways in reversed(parts):
        best = [min((cost + to_go[end], order, end) for start, end, cost, order in ways if start == s) for s in range(4)]
        to_go, turns = [b[0] for b in best], turns + [[b[2] for b in best]]
    state, path = 0, []
    for ends in reversed(turns):
        path.append((state, ends[state]))
        state = ends[state]
    return [*path[:-1], (path[-1][0], None)]


def _judged(roles: list[str], texts: list[str], repeated: list[bool] | None) -> tuple[list[Row], dict[str, int]]:
    """What the search needs to know of each turn, and the numbers of faults."""
    rows, seen = [], set()
    faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    before = None
    for at, (role, text) in enumerate(zip(roles, texts)):
        kind, body, known = INITIALS.get(role[:1], 0), text.strip(BLANK), (role, text)
        again = repeated[at] if repeated else known in seen
        fault = "blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else None
        seen.add(known)
        if fault:
            faults[fault] += 1
        if before is not None and (before, kind) not in LEGAL:
            faults["illegal"] += 1
        rows.append((fault in ("blank", "duplicate"), CUT_OFF * (fault == "truncated"), kind))
        before = kind
    return rows, faults


def _apply(edits: str, roles: list[str], texts: list[str], state: int) -> tuple[list[str], list[str]]:
    """Roles and texts after ``edits``."""
    turns, new_roles, new_texts = zip(roles, texts), [], []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            state = INITIALS[role[0]] if edit == "K" else NEEDS[state]
            new_roles.append(role if edit == "K" else ROLES[state])
            new_texts.append(text)
    return new_roles, new_texts


def _turn_lists(column: pa.ListArray) -> Iterator[tuple[list[str], list[str], list[bool]]]:
    """Roles, texts and repeats of every row's turns; nulls are empty strings."""
    turns, sizes = column.flatten(), np.diff(column.offsets.to_numpy())
    fields = [turns.field(name).fill_null(none).to_pylist() for name, none in (("role", ""), ("text", ""), ("repeated", False))]
    at = 0
    for size in sizes.tolist():
        yield tuple(field[at:at + size] for field in fields)
        at += size


def _long_parts(turns: DataFrame, part: int) -> DataFrame:
    """Parts of at most ``part`` turns of long conversations, with the states at which each starts and ends.

    The first of equal turns is found by partial aggregation. It is joined back in salted copies, so a text that
    fills a conversation is spread over tasks.
    """
    rows = _numbered(turns).select(
        "conv", "conv_id", "turn", "role", "text", "position", F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("key"))
    rows = cut_lineage(rows.withColumn("salt", F.pmod("position", F.lit(SALTS))))
    first = rows.groupBy("conv", "key").agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "conv", "key", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    marked = rows.join(first, ["conv", "key", "salt"], "left").withColumn("repeated", F.coalesce(F.col("position") > F.col("first"), F.lit(False)))
    parts = cut_lineage(
        marked.groupBy("conv", F.floor(F.col("position") / part).alias("part")).agg(
            F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(F.struct("position", "role", "text", "repeated"))).alias("turns")))

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for roles, texts, repeated in _turn_lists(batch.column("turns")):
                rows_ = _judged(roles, texts, repeated)[0]
                found.append(np.array([*sum(_between(rows_), ()), rows_[0][2], rows_[-1][2]], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("part"), pa.array(found, pa.binary())], names=["conv", "part", "ways"])

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, parts_ in zip(batch.column("conv").to_pylist(), batch.column("parts")):
                inside = parts_.values.flatten()
                numbers = [np.frombuffer(x, np.int32).tolist() for x in inside[1].to_pylist()]
                path = _chain([[tuple(x[i:i + 4]) for i in range(0, len(x) - 2, 4)] for x in numbers])
                joints = [0] + [int((a[-1], b[-2]) not in LEGAL) for a, b in zip(numbers, numbers[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv] * len(path)), inside[0], pa.array([a for a, _ in path], pa.int32()), pa.array([b for _, b in path], pa.int32()),
                    pa.array(joints, pa.int32())], names=["conv", "part", "start", "end", "joint"])

    chained = (
        parts.select("conv", "part", "turns").mapInArrow(ways, "conv string, part long, ways binary")
        .groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts"))
        .mapInArrow(states, "conv string, part long, start int, end int, joint int"))
    numbers = turns.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv").agg(_gaps(F.count("turn")).alias("gaps"))
    return parts.join(chained, ["conv", "part"]).join(numbers, "conv").select(
        "conv_id", "part", F.when(F.col("part") == 0, F.col("gaps")).otherwise(0).alias("gaps"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), t["repeated"].alias("repeated"))).alias("turns"),
        "start", "end", "joint")


def _gaps(different: F.Column) -> F.Column:
    return F.coalesce(F.max("turn") - F.min("turn") + 1 - different, F.lit(0)).cast("long")


def repair_conversations(turns: DataFrame, part: int = PART) -> DataFrame:
    """Repaired conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per conversation and part of ``part`` turns, mostly one: ``conv_id``, ``part``, the repaired ``turns`` (role and text), ``audit`` (the
    letters of the edits), their ``cost``, and numbers of faults before the repair, which add up over the parts:
    missing turn numbers (``gaps``), ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` turns (no mark
    at the end), each turn counted for its first fault, and ``illegal`` pairs of neighbours. Turns stand in the order
    of number, role and text; null numbers come first. Null roles and texts are empty. A turn without ``conv_id`` is a
    conversation of its own. Other columns are not read.
    """
    turns = turns.select(F.col("conv_id").cast("string").alias("conv"), "conv_id", "turn", "role", "text")
    known = turns.where("conv_id is not null")
    long = cut_lineage(known.groupBy("conv").count().where(F.col("count") > part).select("conv"))
    sorted_ = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = [F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"), F.lit(0).alias("joint")]
    slim = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), F.lit(None).cast("boolean").alias("repeated")))
    short = known.join(long, "conv", "left_anti").groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), _gaps(F.size(F.collect_set("turn"))).alias("gaps"), sorted_.alias("turns"))
    alone = turns.where("conv_id is null").select("conv_id", F.lit(0).cast("long").alias("gaps"), F.array(F.struct("turn", "role", "text")).alias("turns"))
    parts = short.select("conv_id", "gaps", "turns").unionByName(alone).select("conv_id", F.lit(0).cast("long").alias("part"), "gaps", slim.alias("turns"), *whole)
    if not long.isEmpty():
        parts = parts.unionByName(_long_parts(known.join(long, "conv", "left_semi"), part))
    faults = ("blank", "duplicate", "truncated", "illegal")
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part long, turns array<struct<role: string, text: string>>, "
              f"audit string, cost long, gaps long, {' long, '.join(faults)} long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, costs, counts, ends, all_roles, all_texts = [], [], [], [0], [], []
            places = zip(*(batch.column(c).to_pylist() for c in ("start", "end", "joint")))
            for (roles, texts, repeated), (start, end, joint) in zip(_turn_lists(batch.column("turns")), places):
                rows, found = _judged(roles, texts, repeated if start is not None else None)
                cost, letters = cheapest_edits(rows, start or 0, end)
                found["illegal"] += joint
                new_roles, new_texts = _apply(letters, roles, texts, start or 0)
                edits.append(letters)
                costs.append(cost)
                counts.append(found)
                all_roles += new_roles
                all_texts += new_texts
                ends.append(len(all_roles))
            repaired = pa.StructArray.from_arrays([pa.array(all_roles, pa.string()), pa.array(all_texts, pa.string())], names=["role", "text"])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("part"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), repaired),
                pa.array(edits, pa.string()), pa.array(costs, pa.int64()), batch.column("gaps"),
                *(pa.array([c[f] for c in counts], pa.int64()) for f in faults)],
                names=["conv_id", "part", "turns", "audit", "cost", "gaps", *faults])

    return parts.mapInArrow(run, schema)


def _streamed_digests(parts: DataFrame) -> DataFrame:
    """``conv_id`` and SHA-256 of conversations in several parts: read in their order, never gathered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, empty = None, hashlib.sha256(), True

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], ids), pa.array([digest.hexdigest()])], names=["conv_id", "digest"])

        for batch in batches:
            ids = batch.column("conv_id").type
            for now, text in zip(batch.column("conv_id").to_pylist(), batch.column("text").to_pylist()):
                if conv is not None and now != conv:
                    yield done()
                    digest, empty = hashlib.sha256(), True
                conv = now
                if text is not None:
                    digest.update(("" if empty else "\n").encode() + text.encode())
                    empty = False
        if conv is not None:
            yield done()

    ordered = parts.select("conv_id", "part", _rendered().alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text").mapInArrow(run, f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, digest string")


def _rendered() -> F.Column:
    """Lines ``role:text`` of the turns; null without turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return F.when(F.size("turns") > 0, F.array_join(lines, "\n"))


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``repair_conversations``: sums of its numbers, the whole ``audit`` and the
    ``digest`` (SHA-256) of the repaired turns as lines ``role:text``. Conversations without ``conv_id`` are left out."""
    repaired = cut_lineage(repaired.where("conv_id is not null"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    several = repaired.where("part > 0").select("conv_id").distinct()
    single = repaired.join(several, "conv_id", "left_anti").select(
        "conv_id", *numbers, "audit", F.sha2(F.coalesce(_rendered(), F.lit("")), 256).alias("digest"))
    cut = repaired.join(several, "conv_id", "left_semi")
    joined = cut.groupBy("conv_id").agg(
        *(F.sum(n).alias(n) for n in numbers), F.array_join(F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"))
    return single.unionByName(joined.join(_streamed_digests(cut), "conv_id"))
