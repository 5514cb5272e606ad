"""Refresh reports account for every source row; company documents hold what the sources say."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import documents, refresh, refresh_reports
from starloom.sources.readers import read_sources_from_files
from tests.oracle import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_of_one_refresh_agree(spark, workdir, folder):
    store = refresh.WarehouseStore(spark, workdir)
    staged = refresh.staging_refresh(spark, refresh.file_sources(data_dir(folder)), store)
    built = refresh.warehouse_refresh(spark, store)
    of_source = {r["table_name"]: r for r in staged.collect()}

    broken = refresh_reports.quarantine_report(store).collect()
    assert len(broken) == 45
    for name, r in of_source.items():
        counts = [b["quarantined_rows"] for b in broken if b["table_name"] == name]
        assert max(counts) <= r["quarantined_rows"] <= sum(counts)

    rows = refresh_reports.reconciliation(store, staged, built).collect()
    assert len(rows) == 7
    ids = {"fct_investments": "dd_investment_id", "fct_acquisition": "dd_acquisition_id"}
    for r in rows:
        assert r["source_rows"] == r["repeat_rows"] + r["quarantined_rows"] + r["unmatched_rows"] + r["published_rows"]
        assert r["source_rows"] == of_source[r["source_name"]]["source_rows"] and r["warehouse_rows"] >= r["published_rows"]
        if r["table_name"].startswith("dim_"):
            assert r["unmatched_rows"] == 0 and r["warehouse_rows"] == r["published_rows"]
        if key := ids.get(r["table_name"]):
            assert store.read("warehouse", r["table_name"]).select(key).distinct().count() == r["published_rows"]

    days = refresh_reports.deals_by_day(store)
    assert days.count() == 73414 and days.columns[0] == "date_id"
    assert days.where("full_date = date'2012-02-29'").first()[:8] == (20120229, dt.date(2012, 2, 29), 2012, 1, 2, 29, 3, False)
    assert days.agg(F.sum("ipos")).first()[0] == store.read("warehouse", "fct_ipos").where("public_at is not null").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_documents_survive_json(spark, folder):
    src = data_dir(folder)
    tables = read_sources_from_files(spark, src, feed_limited=False)
    made = {r["object_id"]: r for r in documents.company_documents(tables).collect()}
    assert {r["object_id"]: r for r in documents.company_profile_documents(spark, src).collect()} == made
    offices = [r for r in tables["company"].collect() if r["object_id"] is not None]
    assert set(made) == {r["object_id"] for r in offices} and sum(len(d["offices"]) for d in made.values()) == len(offices)
    roles = {}
    for r in tables["relationships"].collect():
        if r["relationship_object_id"] in made and r["person_object_id"] is not None:
            key = r["relationship_object_id"], r["person_object_id"]
            roles[key] = roles.get(key, False) or (r["is_past"] or "").strip(" ").lower() == "false"
    assert {(o, p["person_object_id"]): p["current"] for o, d in made.items() for p in d["people"]} == roles
    assert all(None not in d[1:] for d in made.values())
