"""Conversation repair, spelling groups and language identification on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import language, spelling, structure
from tests.llm import plain

FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "digest")


def damaged_chats(seed, chats, most):
    """Invented chats with lost, empty, cut-off and repeated turns and wrong speakers."""
    pick, rows = random.Random(seed), []
    for conv in range(chats):
        for turn in range(pick.randrange(1, most)):
            role = pick.choice(["user", "assistant"]) if pick.random() < 0.2 else ["assistant", "user"][turn % 2]
            text = pick.choice(["Yes.", "no", "", " \t", f"Line {turn}!", f"What about {turn}?", f"Cut {turn}", None])
            rows += [(conv, turn if pick.random() < 0.95 else None, "system" if turn == 0 and pick.random() < 0.3 else role, text)] * pick.choice([1, 1, 1, 2, 0])
    return rows


@pytest.mark.parametrize("part", [structure.PART, 4])
def test_repairs_are_the_cheapest(spark, part):
    rows = damaged_chats(5, 40, 14) + [(99, 0, "user", "Hello."), (98, None, None, None), (97, 0, "other", "What?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    got = {r.conv_id: tuple(r[f] for f in FAULTS) for r in structure.summarise(structure.repair_conversations(turns, part)).collect()}
    chats = {}
    for conv, *row in rows:
        chats.setdefault(conv, []).append(row)
    assert got == {conv: plain.repaired(chat) for conv, chat in chats.items()}


def test_a_very_long_conversation_of_one_repeated_turn(spark):
    turns = spark.range(5000).select(F.lit("a").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("Again?").alias("text"))
    row = structure.summarise(structure.repair_conversations(turns)).first()
    assert (row.duplicate, row.cost, row.audit, row.illegal, row.gaps) == (4999, 2 * 5000, "D" * 5000, 4999, 0)


def test_turns_without_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 1, "user", "Hi.")], "conv_id string, turn int, role string, text string")
    assert [(r.conv_id, r.audit) for r in structure.repair_conversations(turns).collect()] == [(None, "D")] * 2
    assert structure.repair_conversations(turns.limit(0)).count() == 0


def test_spelling_groups(spark):
    pick, counts = random.Random(3), {}
    for _ in range(900):
        word = "".join(pick.choice(["ri", "ver", "sto", "ne", "é", "lam"]) for _ in range(pick.randrange(2, 5)))
        at = pick.randrange(len(word))
        word = word[:at] + pick.choice(["", "", "x", word[at]]) + word[at + 1:]
        counts[word] = counts.get(word, 0) + pick.randrange(1, 9)
    counts |= {"z" * 3000: 9, "z" * 2999 + "y": 3, "\U0001f600abcd": 5, "\U0001f600abcde": 50}
    halves = [(w, n - n // 2, 0) for w, n in counts.items()] + [(w, n // 2, 1) for w, n in counts.items()] + [(None, 5, 0)]
    table = spark.createDataFrame(halves, "word string, n long, block int")
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == plain.spelling_groups(counts)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "The CAT, the École's cat."), (2, None), (2, ""), (None, "cat9cat")], "doc_id long, text string")
    found = spelling.count_words(docs).groupBy("word").agg(F.sum("n").alias("n")).collect()
    assert {r.word: r.n for r in found} == {"the": 2, "cat": 4, "École": 1, "s": 1}


SPOKEN = {
    "one": "the river runs past the old stone mill and the lamp is lit when night comes over the hill",
    "two": "der fluss fließt an der alten mühle vorbei und die lampe brennt wenn die nacht über den hügel kommt",
    "three": "річка тече повз старий млин і лампа горить коли ніч приходить",
}


def spoken(lang, seed, n):
    return " ".join(random.Random(seed).choices(SPOKEN[lang].split(), k=n))


def test_held_out_texts_get_their_language(spark):
    rows = [(spoken(lang, i, 5 + i % 30), lang) for lang in SPOKEN for i in range(80)] + [(None, "one"), ("text", None), ("123 !", "two")]
    models = language.fit_models(spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert models.languages == sorted(SPOKEN)
    asked = [(i, lang, spoken(lang, 1000 + i, 6)) for i in range(30) for lang in SPOKEN]
    asked += [(-1, None, None), (-2, None, ""), (-3, None, "12 + ½ = ?"), (-4, None, "ξένη γλώσσα που κανείς δεν έμαθε"), (-5, "one", spoken("one", 7, 300_000))]
    found = language.identify(spark.createDataFrame(asked, "score int, language string, text string"), models).collect()
    assert len(found) == len(asked) and all(0 <= r.score <= 1 for r in found)
    assert all(r.language == r.row.language for r in found if r.row.score >= 0 or r.row.score == -5)
    assert {r.row.score for r in found if r.rejected} >= {-1, -2, -3, -4}
    assert {r.row.score for r in found if r.language is None} == {-1, -2, -3}
    nothing = language.fit_models(spark.createDataFrame([], "text string, lang string"))
    assert {r.language for r in language.identify(spark.createDataFrame(asked, "a int, b string, text string"), nothing).collect()} == {None}


def test_probabilities_of_all_letters_add_up_to_one(spark):
    counts = language._counted(spark.createDataFrame([("abab baab abba", "x"), ("bbab", "x")], "text string, lang string"))
    tables = language._arrays(language._probabilities(counts, ["x"]), ["x"])
    before = np.uint64(ord("a") << 32 | ord("b") << 16 | ord("a")) << np.uint64(16)
    every = before | np.arange(1 << 16, dtype=np.uint64)
    assert abs(np.exp(language._log_p(tables, every).astype(float)).sum() - 1) < 0.02
