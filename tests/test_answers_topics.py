"""Answer runs, searches with further texts, topics and double bookings on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.operators import graph

# made-up FAQ chunks and questions
CHUNKS = [
    (1, 1, "How do I book a visit?", "Use the green booking page. It shows free hours."),
    (1, 2, "Where can I park?", "The garage behind the clinic is free for patients."),
    (2, 1, "How do I cancel a visit?", "Call the front desk before noon."),
]
QUESTIONS = [(7, "how do I BOOK a visit", 1, 1), (8, "where is parking: can I park", 1, 2), (9, "zebra", None, None), (10, "cancel a visit how", 2, 1)]


@pytest.fixture(scope="module")
def faq(spark):
    chunks = spark.createDataFrame(CHUNKS, "faq_id long, pair_no int, question string, answer string")
    questions = spark.createDataFrame(QUESTIONS, "question_id long, question string, expected_faq_id long, expected_pair_no int")
    return questions, chunks.withColumn("text", F.concat_ws(" ", "question", "answer"))


def test_topics_follow_the_strongest_links(spark):
    # made-up texts: two themes that share one word
    texts = ["apple banana cherry", "apple banana cherry", "apple banana", "piano violin shared", "piano violin", "shared apple", "lonely word"]
    chunks = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "faq_id long, pair_no int, text string")
    keys = ["faq_id", "pair_no"]
    mentions = graph.entity_mentions(chunks, keys)
    topics = graph.entity_topics(graph.entity_graph(mentions, keys), mentions)
    groups = {}
    for r in topics.collect():
        groups.setdefault(r["topic"], set()).add(r["entity"])
    assert sorted(map(sorted, groups.values())) == [["apple", "banana", "cherry"], ["piano", "shared", "violin"]]
    found = {r["topic"]: r for r in graph.topic_summary(topics, mentions, keys).collect()}
    assert found["apple"]["entities"] == ["apple", "banana", "cherry"] and found["apple"]["chunks"] == 4 and found["apple"]["faq_id"] == 0
    assert found["piano"]["n_entities"] == 3 and found["piano"]["faq_id"] == 3
