"""Connecting chains between names, and phrases found in text, on made-up notes."""

import os
import random
import re
from itertools import combinations

import pytest

from lodestar.operators import graph
from lodestar.plans import faq, research
from lodestar.sources.tables import read_raw


def _names(text):
    found = {" ".join(m.split()).lower() for m in re.findall(r"\[\[([^\[\]]*)\]\]", text or "")}
    return sorted(found - {""})


def _first_shortest(links, a, b):
    """Breadth first over whole paths, in order: the first path that ends at ``b``."""
    paths, seen = [[a]], {a}
    while paths:
        longer = sorted(p + [n] for p in paths for n in links.get(p[-1], {}) if n not in seen)
        hits = [p for p in longer if p[-1] == b]
        if hits:
            return hits[0]
        first = {}
        for p in longer:
            first.setdefault(p[-1], p)
        seen |= set(first)
        paths = list(first.values())
    return None


def _expected(notes, questions):
    links = {}
    for note_id, text in notes:
        for a, b in combinations(_names(text), 2):
            for x, y in ((a, b), (b, a)):
                links.setdefault(x, {})[y] = min(note_id, links.get(x, {}).get(y, note_id))
    out = []
    for question_id, text in questions:
        for a, b in combinations(_names(text), 2):
            path = _first_shortest(links, a, b)
            notes_ = path and [links[x][y] for x, y in zip(path, path[1:])]
            out.append((question_id, a, b, path and len(path) - 1, path, notes_))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_connections_match_brute_force(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = sorted((tuple(r) for r in research.entity_connections(spark, base).collect()), key=str)
    notes, questions = (read_raw(spark, base, t).select(*c).collect() for t, c in (
        ("research_notes", ("note_id", "body")), ("research_questions", ("question_id", "question"))))
    assert got == _expected(notes, questions) and any(r[3] and r[3] > 2 for r in got)


def test_chains_of_every_length(spark, tmp_path):
    pick = random.Random(4)
    notes = [(i, " and ".join(f"[[N{pick.randrange(i % 40, i % 40 + 4)}]]" for _ in range(2)), None) for i in range(90)]
    notes += [(200, "[[Island]] [[ ISLAND  two ]] [[]] [[open", None), (201, None, None)]
    asked = [(1, "[[n0]] [[N20]] [[N41]]", None), (2, "[[Island]] [[island two]] [[n3]]", None), (3, "[[nobody]] [[n1]]", None), (4, "", None), (5, None, None)]
    for name, rows, key in (("research_notes", notes, "note_id"), ("research_questions", asked, "question_id")):
        text = "body" if key == "note_id" else "question"
        at = "written_at" if key == "note_id" else "asked_at"
        spark.createDataFrame(rows, f"{key} long, {text} string, {at} timestamp").write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted((tuple(r) for r in research.entity_connections(spark, str(tmp_path)).collect()), key=str)
    assert got == _expected([r[:2] for r in notes], [r[:2] for r in asked])
    limited = graph.connections(
        spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "d", 3)], "name_a string, name_b string, source int"),
        spark.createDataFrame([("a", "c"), ("a", "d")], "name_a string, name_b string"), max_hops=2)
    assert [tuple(r) for r in limited.collect()] == [("a", "c", 2, ["a", "b", "c"], [1, 2])]


def test_phrases_are_single_entities(spark):
    rows = [(i, f"We met Ada Lovelace Byron, in port number {i}, ada sat. The port was cold; number it.") for i in range(8)]
    rows += [(100 + i, f"the cold wind in the {w} was we it met sat") for i, w in enumerate(["port", "hill", "ada", "number", "boat"] * 6)]
    chunks = spark.createDataFrame(rows, "id int, text string")
    found = {r.entity for r in graph.entity_mentions(chunks, ["id"]).where("id < 100").collect()}
    assert "ada lovelace byron" in found and not {"lovelace", "byron"} & found and {"port", "cold"} <= found
    supplied = graph.entity_mentions(chunks, ["id"], extract=lambda text: re.findall("[A-Z][a-z]+", text))
    assert {r.entity for r in supplied.collect()} == {"We", "Ada", "Lovelace", "Byron", "The"}


def test_question_entities_are_connected_by_chunks(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    texts = {(r.faq_id, r.pair_no): r.text.lower() for r in faq.faq_chunks(spark, base).collect()}
    rows = faq.multi_hop(spark, base).collect()
    assert rows and all(len(r.path) == r.hops + 1 <= 4 and (r.path[0], r.path[-1]) == (r.name_a, r.name_b) for r in rows)
    for r in rows:
        for a, b, chunk in zip(r.path, r.path[1:], r.chunks):
            assert a in texts[tuple(chunk)] and b in texts[tuple(chunk)]


def test_linked_pairs_are_not_searched(spark, monkeypatch):
    """Made-up names that are all linked with each other: no pair needs a look at its neighbours."""
    sizes, write = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: (done := write(df), sizes.append(done.count()))[0])
    rows = [(f"n{i:02}", f"n{j:02}", i * 100 + j) for i in range(40) for j in range(i + 1, 40)]
    links = spark.createDataFrame(rows, "name_a string, name_b string, source int")
    found = graph.connections(links, links.select("name_a", "name_b"), 3)
    assert sorted(map(tuple, found.collect())) == [(a, b, 1, [a, b], [source]) for a, b, source in rows]
    assert max(sizes) <= 2 * len(rows)


def test_pairs_with_a_common_end_share_its_search(spark, monkeypatch):
    """Made-up names: 15 on each side, all three links apart. What is written grows with the names, not with their 225 pairs."""
    sizes, write = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: (done := write(df), sizes.append(done.count()))[0])
    left, right = [f"a{i:02}" for i in range(15)], [f"z{i:02}" for i in range(15)]
    rows = [(f"m{i:02}", f"n{i:02}", i) for i in range(20)]
    rows += [(a, f"m{i:02}", 100 + i) for a in left for i in range(20)] + [(f"n{i:02}", z, 200 + i) for z in right for i in range(20)]
    links = spark.createDataFrame(rows, "name_a string, name_b string, source int")
    pairs = spark.createDataFrame([(a, z) for a in left for z in right], "name_a string, name_b string")
    found = sorted(map(tuple, graph.connections(links, pairs).collect()))
    assert found == [(a, z, 3, [a, "m00", "n00", z], [100, 0, 200]) for a in left for z in right]
    assert max(sizes) <= 2 * len(rows)
