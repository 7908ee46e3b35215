"""Stores close by, against comparing every two stores."""

import math

from salescope import entrypoints as ep
from salescope.plans import neighbours
from salescope.plans.neighbours import store_neighbours
from salescope.schema import STORE_LOCATIONS
from salescope.sources.tables import load_tables
from tests.support import data_dir, order_rows


def km(a, b):
    lat, lon = (math.radians(a[i] - b[i]) / 2 for i in (0, 1))
    x = math.sin(lat) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(lon) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(x)))


def check(result, positions):
    """``positions`` by store id, None without one; every store's revenue comes from ``result``."""
    got = {r.store_id: r for r in result.collect()}
    assert set(got) == set(positions)
    known = {s: p for s, p in positions.items() if p and abs(p[0]) <= 90 and abs(p[1]) <= 180}
    for store, row in got.items():
        if store not in known:
            assert tuple(row)[2:] == (None, None, None, None)
            continue
        others = sorted((km(known[store], p), s) for s, p in known.items() if s != store)
        near = [s for d, s in others if d <= 100]
        assert row.stores_nearby == len(near)
        assert abs(float(row.revenue_nearby) - sum(float(got[s].revenue) for s in near)) < 0.01 * (len(near) + 1)
        if others:
            assert abs(row.nearest_km - others[0][0]) < 1e-4
            assert row.nearest_store_id in [s for d, s in others if d - others[0][0] < 1e-4]
        else:
            assert row.nearest_store_id is None and row.nearest_km is None


def test_neighbours_on_tables(spark):
    for scale in ("sf0.01", "odd"):
        stores = load_tables(spark, data_dir(scale)).store_locations.collect()
        check(ep.store_neighbours(spark, data_dir(scale)), {
            s.store_id: None if s.latitude is None or s.longitude is None else (s.latitude, s.longitude) for s in stores})


def located(spark, positions):
    rows = [tuple({"store_id": s, "latitude": p and p[0], "longitude": p and p[1]}.get(f)
                  for f in STORE_LOCATIONS.fieldNames()) for s, p in positions.items()]
    return spark.createDataFrame(rows, STORE_LOCATIONS)


def test_poles_date_line_and_shared_places(spark):
    positions = {1: (89.9, 0.0), 2: (89.9, 180.0), 3: (0.0, 179.9), 4: (0.0, -179.9), 5: (10.0, 20.0), 6: (10.0, 20.0),
                 7: (10.0, 20.0), 8: None, 9: (91.0, 0.0), 10: (-90.0, 5.0)}
    lines = order_rows(spark, [1, 2], store_id=6).union(order_rows(spark, [3], store_id=4))
    found = store_neighbours(lines, located(spark, positions))
    check(found, positions)
    rows = {r.store_id: r for r in found.collect()}
    assert [rows[s].nearest_store_id for s in (5, 6, 7)] == [6, 5, 5] and rows[3].nearest_store_id == 4


def test_close_stores_are_not_all_compared(spark, monkeypatch):
    # Made-up stores on a grid of about 1 km: all lie within reach of each other.
    positions = {i: (40 + i // 40 * 0.01, -90 + i % 40 * 0.0131) for i in range(1600)}
    edges, meet = [], neighbours._meet

    def counted(asking, places, edge):
        edges.append(edge)
        return meet(asking, places, edge)

    monkeypatch.setattr(neighbours, "_meet", counted)
    found = store_neighbours(order_rows(spark, [1]), located(spark, positions)).where("store_id = 820").first()
    assert abs(found.nearest_km - km(positions[820], positions[found.nearest_store_id])) < 1e-6
    assert min(edges) < 50 and found.stores_nearby == 1599


def test_only_store(spark):
    check(store_neighbours(order_rows(spark, [1]), located(spark, {1: (5.0, 5.0), 2: None})), {1: (5.0, 5.0), 2: None})
