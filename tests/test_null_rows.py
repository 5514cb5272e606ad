"""Rows with nulls in keys, dates and types keep their place in reports and merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_text
from starloom.operators.merge import merge_dimension
from starloom.plans import analytics, refresh
from starloom.plans.ingest import audited_extract
from starloom.sources.audit import AuditLog


def test_date_text_with_and_without_time(spark):
    texts = ["2010-01-01", "2010-01-01 junk", "2010-01-01 10:00:00", "2010-01-01T10:00:00.5Z", "2010-02-30", "2010-01-01 ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date_text("t").alias("d")).collect()}
    day = dt.date(2010, 1, 1)
    assert [got[i] for i in range(7)] == [day, None, day, day, None, None, None]


def test_investors_without_company_or_id_are_reported(spark):
    investments = spark.createDataFrame([(1, 1, "c:1", "f:1"), (2, 1, None, "f:2"), (3, 1, "c:1", None)],
                                        "investment_id long, funding_round_id long, funded_object_id string, investor_object_id string")
    rounds = spark.createDataFrame([(1, dt.date(2010, 1, 1), 5)], "funding_round_id long, funded_at date, raised_amount_usd int").withColumn(
        "raised_amount_usd", F.col("raised_amount_usd").cast("decimal(15,2)"))
    activity = analytics.build_investor_activity_by_year(investments, rounds).collect()
    assert {r["investor_object_id"] for r in activity} == {"f:1", "f:2", None}


def test_milestones_without_update_time_are_staged(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, "2010", "c"), (3, "2011", "d"), (3, "2012", "e")], "milestone_id long, updated_at string, description string")
    kept = refresh._dedupe("milestones", rows).where("_keep").collect()
    assert sorted((r["milestone_id"], r["description"]) for r in kept) == [(1, "a"), (2, "c"), (3, "e")]


def test_merging_a_null_key_twice_changes_nothing(spark):
    existing = spark.createDataFrame([(1, "a", "x", None, None)], "sk long, nk string, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([(None, 5, "n"), ("b", 6, "m")], "nk string, id long, name string")
    once = merge_dimension(existing, batch, "nk", "sk", "id", ["name"], dt.datetime(2020, 1, 1))
    twice = merge_dimension(once, batch, "nk", "sk", "id", ["name"], dt.datetime(2020, 1, 1))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect())) and once.count() == 3


def test_extract_that_fails_while_reading_is_audited_as_failed(spark, workdir):
    audit = AuditLog(spark, f"{workdir}/audit")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("no row " * 500))).otherwise("x").alias("v"))
    with pytest.raises(Exception):
        audited_extract(audit, "investments", lambda: broken)
    rows = audit.read().collect()
    assert [r["status"] for r in rows] == ["failed"] and len(rows[0]["error_msg"]) > 3000
