"""Nearest owners against a comparison of all pairs."""

import math
import random
import re

import pytest

from starloom.operators import nearest


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def brute(queries, offices, k):
    out = {}
    for q in set(queries):
        best = {}
        for owner, *place in offices:
            best[owner] = min(best.get(owner, 1e9), km(q, place))
        out[q] = sorted((d, o) for o, d in best.items())[:k]
    return out


@pytest.mark.parametrize("owners,boxes", [(3, 1024), (700, 1024), (700, 40)])  # with few boxes allowed, some queries go alone
def test_equals_all_pairs(spark, monkeypatch, owners, boxes):
    monkeypatch.setattr(nearest, "BLOCK_BOXES", boxes)
    rnd = random.Random(owners)

    def place():  # a dense town, both sides of the 180th meridian, the poles, and anywhere
        return rnd.choice([
            (round(51.5 + rnd.random() / 50, 3), round(rnd.random() / 50, 3)), (round(rnd.uniform(-5, 5), 2), rnd.choice([179.9, -179.9, 180.0, -180.0])),
            (rnd.choice([90.0, -90.0, 89.9]), float(rnd.randint(-180, 180))), (rnd.uniform(-90, 90), rnd.uniform(-180, 180)), (51.5, 0.0)])

    offices = [(f"f:{i:03}", *place()) for i in range(owners) for _ in range(rnd.choice([1, 1, 1, 4]))]
    offices += offices[:5]
    queries = [place() for _ in range(150)]
    got = nearest.nearest_owners(spark.createDataFrame(queries, "lat double, lon double"), spark.createDataFrame(offices, "owner string, lat double, lon double"), "owner", 6)
    want = brute(queries, offices, 6)
    rows = {(r["lat"], r["lon"]): [(n["km"], n["owner"]) for n in r["nearest"]] for r in got.collect()}
    assert rows.keys() == want.keys()
    for q, found in rows.items():
        assert [d for d, _ in found] == pytest.approx([d for d, _ in want[q]], abs=1e-6)
        if q not in {(90.0, q[1]), (-90.0, q[1])}:  # rounding alone orders what is equally far from a pole
            assert [o for d, o in found if d == 0] == [o for d, o in want[q] if d == 0]


def test_no_offices_or_queries(spark):
    places, offices = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double"), spark.createDataFrame([("f:1", 1.0, 3.0)], "owner string, lat double, lon double")
    assert nearest.nearest_owners(places, offices.limit(0), "owner", 2).count() == 0
    assert nearest.nearest_owners(places.limit(0), offices, "owner", 2).count() == 0


def test_pairs_are_not_gathered(spark):
    places = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (1.5, 2.0)], "lat double, lon double")
    # made-up offices: one owner with two of them, one that comes twice, and a tie
    offices = spark.createDataFrame([("f:2", 1.0, 3.0), ("f:1", 1.0, 3.0), ("f:1", 1.0, 3.0), ("f:3", 1.0, 2.0), ("f:3", 1.5, 2.0)], "owner string, lat double, lon double")
    got = nearest.nearest_owners(places, offices, "owner", 2)
    assert {(r["lat"], r["lon"]): [(round(n["km"], 3), n["owner"]) for n in r["nearest"]] for r in got.collect()} == {
        (1.0, 2.0): [(0.0, "f:3"), (round(km((1, 2), (1, 3)), 3), "f:1")], (1.5, 2.0): [(0.0, "f:3"), (round(km((1.5, 2), (1, 3)), 3), "f:1")]}
    # an aggregate by query would hold a row for every query and owner that meet in a task
    assert not re.search(r"Aggregate \[block#\d+L?, lat#", got._jdf.queryExecution().optimizedPlan().toString())
