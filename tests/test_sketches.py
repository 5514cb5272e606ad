"""Approximate estimators stay within their stated error against exact answers."""

import duckdb


from starloom.operators import sketches
from starloom.plans import estimates
from tests.oracle import data_dir


def test_approx_distinct_investors_error_bounds(spark):
    src = data_dir("sf0.01")
    got = {r[0]: r[1] for r in estimates.approx_distinct_investors(spark, src).collect()}
    exact = dict(duckdb.sql(
        f"SELECT funded_object_id, count(DISTINCT investor_object_id) FROM '{src}/investments.parquet' "
        "WHERE funded_object_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 20:
            assert abs(got[k] - v) <= 1
        assert abs(got[k] - v) <= 0.15 * max(v, 1)


def test_heavy_hitters_contain_every_heavy_value(spark):
    # made-up stream: one value holds 30% of the rows, one 1.5%, one 0.5%
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [("cool",)] * 50 + [(f"v{i}",) for i in range(6800)]
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = {r["v"]: r["rows_estimate"] for r in sketches.heavy_hitters(df, "v", 0.01, k=200).collect()}
    assert "hot" in got and "warm" in got and "cool" not in got
    assert abs(got["hot"] - 3000) <= 10000 / 200 and abs(got["warm"] - 150) <= 10000 / 200


def test_hash_sample_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = {r.k for r in sketches.hash_sample(df, "k", 0.01, 42).collect()}
    b = {r.k for r in sketches.hash_sample(df.repartition(13), "k", 0.01, 42).collect()}
    assert a == b and 120 < len(a) < 280


def test_approx_quantiles_rank_error(spark):
    src = data_dir("sf0.01")
    got = {r[0]: (r[1], r[2], r[3]) for r in estimates.approx_round_size_quantiles(spark, src).collect()}
    for t, (n, p50, p90) in got.items():
        vals = sorted(float(v[0]) for v in duckdb.sql(
            f"SELECT raised_amount_usd FROM '{src}/funding_rounds.parquet' WHERE raised_amount_usd > 0 "
            f"AND funding_round_type IS NOT DISTINCT FROM {repr(t) if t is not None else 'NULL'}").fetchall())
        assert n == len(vals)
        for est, p in ((p50, 0.5), (p90, 0.9)):
            import math
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)



def test_heavy_hitter_investors_against_exact_counts(spark):
    src = data_dir("sf0.01")
    got = {r[0]: r[1] for r in estimates.heavy_hitter_investors(spark, src).collect()}
    exact = dict(duckdb.sql(
        f"SELECT investor_object_id, count(*) FROM '{src}/investments.parquet' GROUP BY 1").fetchall())
    total = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
