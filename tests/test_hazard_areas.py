"""Sales inside published hazard areas against plain Python; rings on made-up points."""

import os
from fractions import Fraction

import pytest

from lodestar.operators.spatial import points_in_rings
from lodestar.plans import retail
from lodestar.sources.tables import read_raw


def _inside(ring, lat, lon):
    """Exact arithmetic on the doubles' own values."""
    y, x = Fraction(lat), Fraction(lon)
    odd = False
    for a, b in zip(ring, ring[1:] + ring[:1]):
        y1, x1, y2, x2 = (Fraction(v) for v in (*a, *b))
        if (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_uplift_in_areas(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    areas = {}
    for r in read_raw(spark, base, "hazard_areas").collect():
        ring = [p and (p.lat, p.lon) for p in r.area or []]
        if len(set(ring)) >= 3 and all(p and None not in p for p in ring) and r.published_at > areas.get(r.event_id, (r.published_at.min,))[0]:
            areas[r.event_id] = (r.published_at, ring)
    relevant = {r.sku_id for r in retail.load_sku_catalog(spark, base).collect() if r.category in ("water", "battery", "medicine")}
    labels = {}
    for r in retail.surge_labels(spark, base).collect():
        if r.sku_id in relevant:
            labels.setdefault(r.store_id, {}).setdefault(r.sku_id, {})[r.sale_date] = r
    want = []
    for e in retail.load_hazard_alerts(spark, base).collect():
        for s in retail.load_store_sites(spark, base).collect():
            if e.event_id not in areas or e.event_end_date is None or not _inside(areas[e.event_id][1], s.store_lat, s.store_lon):
                continue
            for sku, days in labels.get(s.store_id, {}).items():
                sold = [r.units_sold for day, r in days.items() if e.event_start_date <= day <= e.event_end_date]
                usual = days[e.event_start_date].baseline if e.event_start_date in days else None
                usual = None if usual is None else usual * len(sold)
                if sold:
                    want.append((e.event_id, s.store_id, sku, len(sold), sum(sold), usual, sum(sold) / usual if usual else None))
    got = [tuple(r) for r in retail.hazard_area_uplift(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rings_in_any_direction(spark):
    ring = [(0.5, 0.5), (0.5, 4.5), (4.5, 4.5), (2.5, 2.5), (4.5, 0.5)]  # made-up area with a notch
    turned = ring[2:] + ring[:2]
    shapes = [(1, ring), (2, ring[::-1]), (3, turned + turned[:1]), (4, [(-y, -x) for y, x in ring])]
    points = [(i, i % 21 / 4 - 0.0, i // 21 / 4) for i in range(441)] + [(900, None, 1.0)]
    found = points_in_rings(
        spark.createDataFrame(points, "id int, store_lat double, store_lon double"),
        spark.createDataFrame(shapes, "shape int, area array<struct<lat: double, lon: double>>"))
    want = {i for i, y, x in points if y is not None and _inside(ring, y, x)}
    got = {}
    for r in found.select("id", "shape").collect():
        got.setdefault(r["shape"], []).append(r["id"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(want) for k in (1, 2, 3)} and 100 < len(want) < 300
