"""Keyword search against scoring every chunk; medians against sorted values."""

import math
import random
import statistics
from collections import Counter

import pytest

from lodestar.operators import keywords
from lodestar.operators.medians import exact_medians


def _all_scores(questions, chunks):
    counts = {(f, p): Counter(text.split()) for f, p, text in chunks}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    held = Counter(t for c in counts.values() for t in c)
    for question, text in questions:
        scored = []
        for key, c in counts.items():
            damping = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(math.log(1 + (len(counts) - held[t] + 0.5) / (held[t] + 0.5)) * c[t] * 2.2 / (c[t] + damping) for t in sorted(set((text or "").split())) if t in c)
            if score:
                scored.append((-round(score, 12), key))
        yield question, sorted(scored)


@pytest.fixture(scope="module")
def library(spark):
    """Made-up texts: every chunk holds "the", some words are common, most are rare, and many chunks are alike."""
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 400}"
    chunks = [(i % 90, i // 90, " ".join(["the", *(word() for _ in range(draw.randint(0, 14)))])) for i in range(600)]
    chunks += [(100 + i, 0, "the same text again") for i in range(9)]
    questions = [(i, " ".join(["the", *(word() for _ in range(draw.randint(0, 5)))])) for i in range(60)]
    questions += [(90, "the"), (91, "same same again"), (92, "unheard"), (93, ""), (94, None)]
    return questions, chunks, spark.createDataFrame(questions, "question_id long, question string"), spark.createDataFrame(
        chunks, "faq_id long, pair_no int, text string")


@pytest.mark.parametrize("lookup_cost", [0, 10**9])
@pytest.mark.parametrize("part", [4096, 50])
def test_keyword_search_equals_scoring_every_chunk(library, monkeypatch, part, lookup_cost):
    monkeypatch.setattr(keywords, "PART", part)
    monkeypatch.setattr(keywords, "LOOKUP_COST", lookup_cost)
    questions, chunks, q, c = library
    got = {}
    for r in sorted(keywords.keyword_top_k(q, c, 7).collect(), key=lambda r: (r.question_id, r["rank"])):
        got.setdefault(r.question_id, []).append((-round(r.score, 9), (r.faq_id, r.pair_no)))
    want = {question: [(round(s, 9), key) for s, key in scored[:7]] for question, scored in _all_scores(questions, chunks) if scored}
    assert got == want


def test_most_postings_of_common_words_are_left_out(library):
    questions, chunks, q, c = library
    weights = keywords.term_weights(c).cache()
    terms = keywords.question_terms(q, weights, len(chunks), 7)
    every = sum(len(scored) for _, scored in _all_scores(questions, chunks))
    assert keywords.candidates(terms, weights).count() < every / 3


def test_common_words_make_no_row_per_pair(spark):
    """Made-up texts of a few words that all chunks share: no join may pair the questions with the chunks."""
    words = [f"w{i}" for i in range(12)]
    text = lambda i, n: " ".join(random.Random(i).sample(words, n))
    c = spark.createDataFrame([(i, 1, text(i, 6)) for i in range(300)], "faq_id long, pair_no int, text string")
    q = spark.createDataFrame([(i, text(-i, 4)) for i in range(100)], "question_id long, question string")
    found = keywords.keyword_top_k(q, c, 5)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 500


def test_keyword_search_without_rows(library):
    _, _, q, c = library
    assert keywords.keyword_top_k(q.limit(0), c).count() == keywords.keyword_top_k(q, c.limit(0)).count() == 0


def test_medians_equal_sorted_values(spark):
    draw = random.Random(3)
    rows = [(draw.choice([0, 0, 0, 7, -5]), min(2**60, int(draw.lognormvariate(20, 9))) * draw.choice([1, -1]), None, 4 if i == 9 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b long, c long, d long")
    for table, data in ((df, rows), (df.limit(0), [])):
        want = {name: statistics.median(v) if (v := [r[i] for r in data if r[i] is not None]) else None for i, name in enumerate("abcd")}
        assert exact_medians(table, list("abcd"), buckets=16) == want
    two = spark.createDataFrame([(1,), (10**15 + 2,)], "a long")
    assert exact_medians(two, ["a"]) == {"a": (10**15 + 3) / 2}
