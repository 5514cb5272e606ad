"""Table-level behaviours of the star builds on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.dates import dim_date
from starloom.plans import warehouse as W
from starloom.sources.tables import SOURCES

RT = dt.datetime(2020, 1, 1)


def frame(spark, name, rows):
    spec = SOURCES[name]
    full = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def company(spark):
    return frame(spark, "company", [
        {"office_id": 2, "object_id": "c:1", "address1": "#Main St", "country_code": " usa "},
        {"office_id": 1, "object_id": "f:9", "address1": None, "address2": "unit 4"},
        {"office_id": 3, "object_id": "c:2"},
        {"office_id": 3, "object_id": "c:2"},  # exact repeat counts once
    ])


def test_dim_company_keys_and_cleaning(spark):
    rows = {r["nk_company_id"]: r for r in W.build_dim_company(company(spark), RT).collect()}
    assert {k: r["sk_company_id"] for k, r in rows.items()} == {"f:9": 1, "c:1": 2, "c:2": 3}
    assert rows["c:1"]["full_address"] == "main st" and rows["c:1"]["country_code"] == "USA"
    assert rows["f:9"]["entity_type"] == "fund" and rows["f:9"]["full_address"] == "unit 4"
    assert rows["c:2"]["full_address"] is None and rows["c:2"]["created_at"] == RT


def test_investor_with_two_funds_or_none_and_undated_round(spark):
    dc = W.build_dim_company(company(spark), RT)
    funds = frame(spark, "funds", [
        {"fund_id": "a", "object_id": "f:9", "raised_amount": Decimal("1.00"), "raised_currency_code": "EUR"},
        {"fund_id": "b", "object_id": "f:9"},
    ])
    dfu = W.build_dim_funds(funds, RT)
    rounds = frame(spark, "funding_rounds", [
        {"funding_round_id": 10, "object_id": "c:1", "funded_at": dt.date(2010, 5, 1), "funding_round_type": "angel",
         "raised_amount_usd": Decimal("5.00"), "participants": "2"},
        {"funding_round_id": 11, "object_id": "c:1", "funded_at": None, "funding_round_type": "seed"},
        {"funding_round_id": 12, "object_id": "c:1", "funded_at": dt.date(2106, 1, 1), "funding_round_type": "x"},
    ])
    inv = frame(spark, "investments", [
        {"investment_id": 1, "funding_round_id": 10, "funded_object_id": "c:1", "investor_object_id": "f:9"},
        {"investment_id": 2, "funding_round_id": 11, "funded_object_id": "c:1", "investor_object_id": "f:9"},
        {"investment_id": 3, "funding_round_id": 12, "funded_object_id": "c:1", "investor_object_id": "c:2"},
        {"investment_id": 4, "funding_round_id": 12, "funded_object_id": "c:1", "investor_object_id": "f:9"},
    ])
    fact = W.build_fct_investments(inv, rounds, dc, dfu, dim_date(spark), RT).collect()
    by = sorted((r["sk_investment_id"], r["dd_investment_id"], r["sk_fund_id"], r["funded_at"], r["funding_round_type"])
                for r in fact)
    assert by == [(1, 1, 1, 20100501, "angel"), (2, 1, 2, 20100501, "angel"), (3, 2, 1, None, None),
                  (4, 2, 2, None, None), (5, 4, 1, None, None), (6, 4, 2, None, None)]
    assert {r["raised_amount_usd"] for r in fact if r["dd_investment_id"] == 1} == {Decimal("5.00")}


def test_bridge_drops_ongoing_roles_and_variant_keeps_them(spark):
    dc = W.build_dim_company(company(spark), RT)
    people = frame(spark, "people", [{"people_id": "1", "object_id": "p:1", "first_name": "Ann", "last_name": "Lee"}])
    dp = W.build_dim_people(people, RT)
    rel = frame(spark, "relationships", [
        {"relationship_id": "r1", "person_object_id": "p:1", "relationship_object_id": "c:1",
         "start_at": "2001-02-03", "end_at": "2005-01-01 10:00:00", "title": ".", "is_past": "true"},
        {"relationship_id": "r2", "person_object_id": "p:1", "relationship_object_id": "c:1",
         "start_at": "2001-02-03", "end_at": None, "title": " CEO ", "is_past": "false"},
        {"relationship_id": "r3", "person_object_id": "p:1", "relationship_object_id": "c:1",
         "start_at": "1899-12-31", "end_at": "2002-01-01", "title": " . "},
        {"relationship_id": "r4", "person_object_id": "p:404", "relationship_object_id": "c:1",
         "start_at": "2001-02-03", "end_at": "2002-01-01"},
    ])
    finished = W.build_bridge_company_people(rel, dc, dp, dim_date(spark), RT).collect()
    assert [(r["title"], r["relationship_start_at"], r["relationship_end_at"]) for r in finished] == \
        [(None, 20010203, 20050101)]
    every = W.build_bridge_company_people(rel, dc, dp, None, RT, finished_only=False).collect()
    assert sorted((r["sk_company_people_id"], r["title"], r["relationship_end_at"]) for r in every) == \
        [(1, None, 20050101), (2, "ceo", None), (3, ".", 20020101)]


def test_acquisition_roles_and_self_acquisition(spark):
    dc = W.build_dim_company(company(spark), RT)
    acq = frame(spark, "acquisition", [
        {"acquisition_id": 5, "acquiring_object_id": "c:1", "acquired_object_id": "c:1", "term_code": " Cash ",
         "price_amount": Decimal("100.00"), "price_currency_code": "GBP", "acquired_at": dt.datetime(2010, 1, 2, 3, 4)},
        {"acquisition_id": 6, "acquiring_object_id": "c:1", "acquired_object_id": None, "term_code": "."},
        {"acquisition_id": 7, "acquiring_object_id": "c:2", "acquired_object_id": "c:1", "term_code": ""},
    ])
    rows = sorted(tuple(r) for r in W.build_fct_acquisition(acq, dc, RT).select(
        "sk_acquisition_id", "dd_acquisition_id", "sk_acquiring_company_id", "sk_acquired_company_id",
        "price_amount_usd", "acquired_at", "term_code").collect())
    assert rows == [(1, 5, 2, 2, Decimal("133.00"), 20100102, "cash"), (2, 7, 3, 2, None, None, None)]


def test_ipo_ids_and_symbols(spark):
    dc = W.build_dim_company(company(spark), RT)
    ipos = frame(spark, "ipos", [
        {"ipo_id": " 42 ", "object_id": "c:1", "stock_symbol": "600519", "valuation_amount": Decimal("10.00"),
         "valuation_currency_code": "JPY"},
        {"ipo_id": "ipo-12", "object_id": "c:2", "stock_symbol": " NYSE:ABC ", "source_description": ""},
        {"ipo_id": "7", "object_id": "c:404"},
    ])
    rows = sorted(tuple(r) for r in W.build_fct_ipos(ipos, dc, RT).select(
        "sk_ipo_id", "dd_ipo_id", "sk_company_id", "valuation_amount_usd", "stock_symbol", "ipo_description").collect())
    assert rows == [(1, 42, 2, Decimal("0.07"), None, None), (2, None, 3, None, "nyse:abc", "")]


def test_star_plans_stay_in_the_jvm(spark, sf0001):
    plan = W.fct_investments(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
