"""Arrivals are told from staged rows by primary key, and their whole rows are shuffled once for it."""

import re

from starloom.plans.incremental import not_staged

ROWS = "office_id int, object_id string, city string"


def test_only_new_keys_once(spark):
    staged = spark.createDataFrame([(1, "a", "x"), (None, "b", "x")], ROWS)
    arrivals = spark.createDataFrame([(1, "z", "y"), (2, "c", "y"), (2, "c", "y"), (2, "d", "y"), (None, "e", "y"), (3, None, None)], ROWS)
    found = not_staged(arrivals, staged, ("office_id",))
    assert found.columns == staged.columns
    assert sorted(map(tuple, found.collect()), key=str) == [(2, "c", "y"), (2, "d", "y"), (3, None, None)]
    assert not_staged(arrivals, staged, ("office_id", "object_id")).count() == 5


def test_whole_rows_are_shuffled_once(spark):
    rows = spark.createDataFrame([(1, "a", "x")], ROWS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = not_staged(rows, rows, ("office_id",))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*city#", plan)) == 1
