"""The greatest products are those that comparing all pairs gives, though most pairs are never compared."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators import products


@pytest.fixture()
def small_groups(monkeypatch):
    for name, size in (("GROUP_ITEMS", 50), ("TILE_ITEMS", 40), ("TILE_USERS", 60)):
        monkeypatch.setattr(products, name, size)


def _frame(spark, name, factors):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(factors)], f"{name} int, factors array<float>")


def test_equal_to_all_pairs(spark, small_groups, monkeypatch):
    compared = []
    compare = products._compare
    monkeypatch.setattr(products, "_compare", lambda visits, *rest: (compared.append(visits.join(rest[0].select("group", "item"), "group").count()), compare(visits, *rest))[1])
    rng = np.random.default_rng(3)
    centres = rng.gamma(0.4, 1.0, (12, 6))
    items = (centres[rng.integers(0, 12, 600)] * rng.uniform(0.9, 1.1, (600, 6))).astype("float32")
    items[:120] = items[0]  # copies: more than a group may hold
    users = rng.gamma(0.3, 1.0, (200, 6)).astype("float32")
    known = {(u, int(i)) for u in range(200) for i in rng.integers(0, 600, u % 9)} | {(7, i) for i in range(595)} | {(8, i) for i in range(600)}
    pairs = spark.createDataFrame(sorted(known), "user int, item int")
    rows = products.greatest_products(_frame(spark, "user", users), _frame(spark, "item", items), pairs, 5).collect()
    found = {u: sorted((r for r in rows if r["user"] == u), key=lambda r: r["rank"]) for u in range(200)}
    for u in range(200):
        scores = {i: float(users[u] @ items[i]) for i in range(600) if (u, i) not in known}
        assert [r["rank"] for r in found[u]] == list(range(1, min(5, len(scores)) + 1))
        assert np.allclose([r["score"] for r in found[u]], sorted(scores.values(), reverse=True)[:5], rtol=1e-4)
        assert all(np.isclose(r["score"], scores[r["item"]], rtol=1e-4) for r in found[u])
    assert sum(compared) < 0.6 * 200 * 600


def test_no_known_items_and_few_items(spark):
    users, items = _frame(spark, "user", np.array([[0.0, 0.0], [1.0, 2.0]])), _frame(spark, "item", np.array([[1.0, 0.0], [0.0, 1.0]]))
    none = spark.createDataFrame([], "user int, item int")
    rows = products.greatest_products(users, items, none, 5).where(F.col("user") == 1).orderBy("rank").collect()
    assert [(r["item"], r["score"]) for r in rows] == [(1, 2.0), (0, 1.0)]
