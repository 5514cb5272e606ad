"""The constraint checks of a table deal its whole rows once, however many keys and references it declares."""

import re

from starloom.plans import refresh
from starloom.plans.quality import row_violation_flags
from starloom.sources.readers import read_table_files


def test_whole_rows_are_shuffled_once(spark, sf001):
    tables = {n: read_table_files(spark, sf001, n) for n in ("investments", "company", "funding_rounds")}
    kept = refresh._dedupe("investments", tables["investments"]).where("_keep")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        flags = row_violation_flags("investments", {"investments": kept}, parents=tables, source=tables["investments"])
        plan = flags._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*updated_at#", plan)) == 1


def test_flags_of_each_rule(spark):
    # made-up offices and investments: one of each fault
    offices = "office_id bigint, object_id string"
    company = spark.createDataFrame([(1, "c:1"), (2, "c:2"), (3, "c:2"), (4, None), (5, None), (0, "c:5"), (None, "c:6"), (7, "c:7"), (7, "c:8")], offices)
    flags = row_violation_flags("company", {"company": company}).collect()
    assert {(r["office_id"], r["object_id"]) for r in flags if r["_repeated_key"]} == {(2, "c:2"), (3, "c:2"), (7, "c:7"), (7, "c:8")}
    assert [r["object_id"] for r in flags if r["_null_key"]] == ["c:6"]
    investments = spark.createDataFrame(
        [(0, 1, "c:1", "c:2"), (None, 1, "c:1", "c:9"), (2, 9, "c:1", "c:2"), (3, None, None, None), (4, 1, "c:9", "c:9")],
        "investment_id bigint, funding_round_id bigint, funded_object_id string, investor_object_id string")
    rounds = spark.createDataFrame([(1,)], "funding_round_id int")
    flags = row_violation_flags("investments", {"investments": investments}, {"company": company, "funding_rounds": rounds}).collect()
    assert {r["investment_id"] for r in flags if r["_orphan"]} == {None, 2, 4}
