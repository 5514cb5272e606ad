"""Surrogate keys are dense, follow the order and do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key
from starloom.operators.ordered import ordered_running


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_keys_dense_and_ordered_under_any_partitioning(spark, parts):
    rows = [(i * 7 % 101, f"k{i}") for i in range(300)] + [(None, "null-a"), (None, "null-b")]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    keyed = assign_surrogate_key(df, "sk", ["a", "b"], num_partitions=parts)
    got = sorted((r["sk"], r["a"], r["b"]) for r in keyed.collect())
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == expected


def test_keys_repeatable_across_runs(spark):
    df = spark.range(0, 5000).select((F.col("id") * 37 % 5000).alias("x"))
    a = {r["x"]: r["sk"] for r in assign_surrogate_key(df, "sk", ["x"], 4).collect()}
    b = {r["x"]: r["sk"] for r in assign_surrogate_key(df.repartition(9), "sk", ["x"], 11).collect()}
    assert a == b and a[0] == 1 and a[4999] == 5000


def test_keys_descending_order(spark):
    df = spark.createDataFrame([(1,), (3,), (2,)], "v int")
    got = {r["v"]: r["sk"] for r in assign_surrogate_key(df, "sk", [F.col("v").desc()], 2).collect()}
    assert got == {3: 1, 2: 2, 1: 3}


def test_ordered_running_matches_window_with_a_hot_key(spark):
    # one key holds most rows, so it spans several range slices
    rows = [("hot", i, float(i % 7) if i % 11 else None) for i in range(400)]
    rows += [("k%d" % (i % 9), i, float(i)) for i in range(90)] + [(None, 1, 2.0), (None, 2, 3.0)]
    df = spark.createDataFrame(rows, "g string, o int, v double")
    out = ordered_running(df, ["g"], ["o"], sum_col="v", lag_col="o", num_partitions=6).collect()
    got = {(r["g"], r["o"]): (r["_row_number"], r["_running_sum"], r["_lag"]) for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        total, prev = None, None
        for i, (_, o, v) in enumerate(seq):
            if v is not None:
                total = v if total is None else total + v
            expected[(g, o)] = (i + 1, total, prev)
            prev = o
    assert got == expected


def test_repeated_rows_are_numbered_once(spark):
    rows = spark.createDataFrame([(k % 7, None if k % 3 else "x") for k in range(200)], "a int, b string").repartition(5)
    keyed = assign_surrogate_key(rows, "sk", ["a", "b"], distinct=True).orderBy("sk").collect()
    assert [(r["sk"], r["a"], r["b"]) for r in keyed] == [(2 * a + k + 1, a, b) for a in range(7) for k, b in enumerate((None, "x"))]
