"""Distance joins and near-copy detection against brute force on small made-up inputs."""

import datetime as dt
import math
import random

import pytest

from lodestar.operators import content, hazards
from lodestar.operators.spatial import pairs_within


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("radius", [50.0, 400.0, 2500.0, 15000.0, 30000.0])
def test_pairs_within_matches_brute_force(spark, radius):
    rng = random.Random(int(radius))
    # made-up points, with extra ones near the poles and the date line
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    pts += [(89.9, 10.0), (89.95, -170.0), (-89.9, 0.0), (0.0, 179.99), (0.1, -179.99), (45.0, 180.0), (45.0, -180.0)]
    stores = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    events = [(j, la + rng.uniform(-3, 3), lo + rng.uniform(-3, 3)) for j, (la, lo) in enumerate(pts[::2])]
    events = [(j, max(-90.0, min(90.0, la)), lo) for j, la, lo in events]
    sdf = spark.createDataFrame(stores, "store_id long, store_lat double, store_lon double")
    edf = spark.createDataFrame(events, "event_id long, event_lat double, event_lon double")
    got = {(r["store_id"], r["event_id"]) for r in pairs_within(sdf, edf, radius).collect()}
    want = {(s, e) for s, sla, slo in stores for e, ela, elo in events if _hav((sla, slo), (ela, elo)) < radius}
    assert got == want


def _jaccard_pairs(bodies, t=0.8, k=5):
    sets = {}
    for pid, body in bodies.items():
        toks = [x.lower() for x in (body or "").split()]
        sets[pid] = {" ".join(toks[i:i + k]) for i in range(len(toks) - k + 1)}
    out = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b]:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= t:
                    out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(vocab) for _ in range(rng.randint(30, 200))) for _ in range(12)]
    bodies = {}
    pid = 1
    for b in base:
        bodies[pid] = b
        pid += 1
        toks = b.split()
        for _ in range(rng.randint(0, 3)):  # made-up near copies: a few tokens changed
            c = list(toks)
            for _ in range(rng.randint(0, 3)):
                c[rng.randrange(len(c))] = rng.choice(vocab)
            bodies[pid] = " ".join(c) if pid % 5 == 0 else "  ".join(c).upper()
            pid += 1
    bodies[pid] = "too short body"
    bodies[pid + 1] = ""
    posts = spark.createDataFrame(list(bodies.items()), "post_id long, body string")
    got = {(r["post_a"], r["post_b"]): r["jaccard"] for r in content.near_duplicates(posts).collect()}
    want = _jaccard_pairs(bodies)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_nearest_alerts_match_brute_force(spark):
    rng = random.Random(11)
    # made-up points over the whole earth, some close together, with repeated alert days
    stores = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    stores += [(100 + i, 20 + rng.random(), 75 + rng.random()) for i in range(60)] + [(200, 90.0, 180.0), (201, -90.0, -180.0), (202, None, 1.0)]
    first = dt.date(2025, 1, 1)
    events = [(j, rng.uniform(-90, 90), rng.uniform(-180, 180), first + dt.timedelta(days=rng.randrange(1, 40))) for j in range(150)]
    events += [(500 + j, 20 + rng.random(), 75 + rng.random(), first + dt.timedelta(days=rng.randrange(20, 40))) for j in range(30)]
    sdf = spark.createDataFrame(stores, "store_id long, store_lat double, store_lon double")
    edf = spark.createDataFrame(events, "event_id long, event_lat double, event_lon double, alert_time date")
    days = [first + dt.timedelta(days=d) for d in range(42)]
    store_days = sdf.select("store_id").crossJoin(spark.createDataFrame([(d,) for d in days], "sale_date date"))
    got = {(r["store_id"], r["sale_date"]): r["min_disaster_dist"] for r in hazards.nearest_alert_distance(store_days, sdf, edf).collect()}
    for sid, lat, lon in stores:
        for day in days:
            near = [_hav((lat, lon), (a, b)) for _, a, b, at in events if at <= day] if lat is not None else []
            assert got[sid, day] == pytest.approx(min(near, default=9999.0), abs=1e-3)
    assert hazards.nearest_alert_pairs(sdf, edf).count() < len(stores) * len(events) / 5
