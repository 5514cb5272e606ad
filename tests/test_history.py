"""Versions of company offices over several loads. The companies and rounds are made up."""

import datetime as dt

from starloom.plans import history as H
from starloom.plans.refresh import WarehouseStore
from starloom.sources.tables import SOURCES

DAY = dt.date


def load(spark, offices):
    """Company rows from (office_id, object_id, city)."""
    schema = SOURCES["company"].schema
    return spark.createDataFrame([tuple({"office_id": i, "object_id": o, "city": c}.get(f.name) for f in schema) for i, o, c in offices], schema)


def test_versions_and_rounds(spark, workdir):
    store = WarehouseStore(spark, workdir)
    first, second = load(spark, [(1, "c:1", "Oslo"), (2, "c:2", None), (2, "c:2", None)]), load(spark, [(1, "c:1", "Rome"), (2, "c:2", " "), (3, "c:1", "Bern")])
    assert H.apply_load(store, first, DAY(2010, 1, 1)) == 2
    assert H.apply_load(store, first, DAY(2011, 1, 1)) == 0
    assert H.apply_load(store, second, DAY(2012, 1, 1)) == 2
    assert H.apply_load(store, second, DAY(2012, 1, 1)) == 0  # repeated
    assert H.apply_load(store, first, DAY(2012, 1, 1)) == 0  # not later than the last version of office 1
    assert H.apply_load(store, load(spark, [(1, "c:1", "Oslo")]), DAY(2013, 1, 1)) == 1
    dates = {1: DAY(2005, 1, 1), 2: DAY(2011, 12, 31), 3: DAY(2012, 1, 1), 4: DAY(2020, 1, 1), 5: None}
    schema = SOURCES["funding_rounds"].schema
    rounds = spark.createDataFrame([tuple({"funding_round_id": i, "object_id": "c:1", "funded_at": d}.get(f.name) for f in schema) for i, d in dates.items()], schema)
    H.store_round_versions(store, rounds)
    got = {(r.office_id, r.city, r.valid_from, r.valid_to, r.rounds) for r in H.company_versions(store).collect()}
    assert got == {
        (1, "oslo", DAY(2010, 1, 1), DAY(2012, 1, 1), 2), (1, "rome", DAY(2012, 1, 1), DAY(2013, 1, 1), 1), (1, "oslo", DAY(2013, 1, 1), None, 1),
        (2, None, DAY(2010, 1, 1), None, 0), (3, "bern", DAY(2012, 1, 1), None, 4)}
