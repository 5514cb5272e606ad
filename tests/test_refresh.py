"""The full refresh publishes atomically, audits every step, resumes after a stop and rejects bad loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import refresh as R
from starloom.sources.tables import SOURCES
from tests.oracle import data_dir


def counts(df):
    return {(r["layer"], r["table_name"]): r["row_count"] for r in df.collect()}


def test_full_refresh_counts_audit_and_keys(spark, workdir):
    src = data_dir("sf0.001")
    store = R.WarehouseStore(spark, workdir)
    out = counts(R.full_refresh(spark, R.file_sources(src), store, run_time=dt.datetime(2020, 1, 1)))
    assert len(out) == 25
    for name in SOURCES:
        staged = store.read("staging", name).count()
        assert out[("staging", name)] == staged
    audit = store.audit.read()
    assert audit.count() == 41 and audit.where("status = 'success'").count() == 41
    dim = store.read("warehouse", "dim_company")
    r = dim.agg(F.min("sk_company_id"), F.max("sk_company_id"), F.count("*"), F.count_distinct("sk_company_id")).first()
    assert r[0] == 1 and r[1] == r[2] == r[3] == out[("warehouse", "dim_company")]
    fact = store.read("warehouse", "fct_investments")
    orphans = fact.join(dim, "sk_company_id", "left_anti").count()
    assert orphans == 0


def test_failed_run_keeps_previous_tables(spark, workdir):
    src = data_dir("sf0.001")
    store = R.WarehouseStore(spark, workdir)
    R.full_refresh(spark, R.file_sources(src), store)
    before = {k: v["version"] for k, v in store.published().items()}
    good = R.file_sources(src)
    broken = R.SourceSet({**good.readers, "ipos": lambda s: s.read.parquet(f"{workdir}/no-such-table")})
    with pytest.raises(Exception):
        R.full_refresh(spark, broken, store)
    after = {k: v["version"] for k, v in store.published().items()}
    assert before == after
    failed = store.audit.read().where("status = 'failed'").collect()
    assert len(failed) == 1 and failed[0]["table_name"] == "ipos" and failed[0]["step"] == "sources"
    assert failed[0]["error_msg"]


def test_resumed_run_equals_uninterrupted_run(spark, workdir):
    src = data_dir("sf0.001")
    rt = dt.datetime(2020, 1, 1)
    a = R.WarehouseStore(spark, f"{workdir}/a")
    with pytest.raises(R.RunStopped):
        R.full_refresh(spark, R.file_sources(src), a, run_id="r1", run_time=rt, stop_after="build:dim_people")
    loads_before = a.audit.read().where("process = 'load'").count()
    resumed = counts(R.full_refresh(spark, R.file_sources(src), a, run_id="r1", run_time=rt))
    loads_after = a.audit.read().where("process = 'load'").count()
    assert loads_after - loads_before == 5  # the finished steps were not repeated
    b = R.WarehouseStore(spark, f"{workdir}/b")
    straight = counts(R.full_refresh(spark, R.file_sources(src), b, run_time=rt))
    assert resumed == straight
    for t in ["dim_company", "fct_investments", "bridge_company_people"]:
        x, y = a.read("warehouse", t), b.read("warehouse", t)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_cascade_empties_dependants(spark, workdir):
    src = data_dir("sf0.001")
    store = R.WarehouseStore(spark, workdir)
    staged = {r["table_name"]: r["staged_rows"] for r in R.staging_refresh(spark, R.file_sources(src), store).collect()}
    R.cascade_refresh(spark, R.file_sources(src), store, "company")
    for name in SOURCES:
        n = store.read("staging", name).count()
        if name in ("acquisition", "funding_rounds", "funds", "investments", "ipos", "milestones"):
            assert n == 0
        else:
            assert n == staged[name]
    assert store.read("staging", "investments").schema == store.tables.read_version(
        store.published()["staging/investments"]).schema


def test_validated_replace_rejects_and_keeps_old(spark, workdir):
    src = data_dir("sf0.01")
    store = R.WarehouseStore(spark, workdir)
    R.staging_refresh(spark, R.file_sources(src), store)
    old = store.published()["staging/funds"]["version"]
    out = {r["table_name"]: (r["outcome"], r["rows_written"], r["violation_rows"])
           for r in R.validated_replace(spark, R.file_sources(src), store).collect()}
    # the funds extract holds a four-letter currency code, so it is rejected
    assert out["funds"][0] == "rejected" and out["funds"][2] >= 1
    assert store.published()["staging/funds"]["version"] == old
    assert out["company"] == ("replaced", 1784, 0)


def test_staging_identity_and_quarantine_on_odd_rows(spark, workdir):
    src = data_dir("odd")
    store = R.WarehouseStore(spark, workdir)
    rows = {r["table_name"]: r for r in R.staging_refresh(spark, R.file_sources(src), store).collect()}
    assert set(rows) == set(SOURCES)
    for name, r in rows.items():
        assert r["source_rows"] == r["repeat_rows"] + r["quarantined_rows"] + r["staged_rows"]
        assert store.read("staging", name).count() == r["staged_rows"]
        q = store.read("quarantine", name)
        assert q.count() == r["quarantined_rows"]
        assert q.where("rules IS NULL OR rules = ''").count() == 0
    assert sum(r["quarantined_rows"] for r in rows.values()) > 0
    staged_ids = store.read("staging", "investments").select("investment_id")
    assert staged_ids.count() == staged_ids.distinct().count()
