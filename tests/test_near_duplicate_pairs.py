"""Near-duplicate pairs against comparing every two posts."""

import random

import pytest

from lodestar.operators.content import near_duplicates


def _shingles(body):
    words = (body or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pairs_equal_comparing_all(spark, threshold):
    """Made-up posts: all begin with the same notice, many are edited, longer or shorter copies of others."""
    draw = random.Random(11)
    notice, posts = "all rights reserved by us", [(900, None), (901, "too short")]
    for i in range(40):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([4, 8, 16, 60]))]
        for copy in range(4):
            posts.append((i * 4 + copy, " ".join([notice, *words])))
            words = words[:len(words) - draw.randrange(3)] + [f"x{draw.randrange(500)}" for _ in range(draw.randrange(4))]
    sets = {post: s for post, body in posts if (s := _shingles(body))}
    want = {}
    for a in sets:
        for b in sets:
            if a < b and (share := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold:
                want[a, b] = share
    got = {(r.post_a, r.post_b): r.jaccard for r in near_duplicates(spark.createDataFrame(posts, "post_id long, body string"), threshold).collect()}
    assert want and got == pytest.approx(want)
