"""An incremental refresh gives the tables of a full rebuild, keeps keys, and changes nothing when repeated."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import incremental as I
from starloom.plans import refresh as R
from starloom.plans import warehouse as wh
from tests.oracle import data_dir

KEYS = {n: s[1] for n, s in (I.DIMENSION_SOURCES | I.DEPENDENT_SOURCES).items()}


def content(store, name):
    """A table without surrogate keys and row times; dimension keys are replaced by the rows that they stand for."""
    rows = store.read("warehouse", name)
    for role in I.DEPENDENT_SOURCES[name][2] if name in I.DEPENDENT_SOURCES else []:
        dim_key = KEYS[role.dimension]
        dim = store.read("warehouse", role.dimension).drop("created_at", "updated_at")
        named = dim.select(F.col(dim_key).alias("_key"), F.to_json(F.struct(*[c for c in dim.columns if c != dim_key])).alias("_row"))
        rows = rows.join(named, rows[role.key] == F.col("_key")).withColumn(role.key, F.col("_row")).drop("_key", "_row")
    return rows.drop(KEYS[name], "created_at", "updated_at")


def split(staged, late):
    """Staged rows in two: those for which ``late`` is false, then the others. A hash scatters late rows over all tables."""
    return {n: df.where(~late) for n, df in staged.items()}, {n: df.where(late) for n, df in staged.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_full_rebuild(spark, workdir, folder):
    full = R.WarehouseStore(spark, f"{workdir}/full")
    R.staging_refresh(spark, R.file_sources(data_dir(folder)), full)
    R.warehouse_refresh(spark, full)
    staged = {n: full.read("staging", n) for n in I.STAR_SOURCES}
    rows = {n: df.withColumn("_h", F.pmod(F.xxhash64(*df.columns[:3]), F.lit(3))) for n, df in staged.items()}
    old, later = split(rows, F.col("_h") > 0)

    store = R.WarehouseStore(spark, f"{workdir}/step")
    store.tables.publish([store.tables.write_version(f"staging/{n}", old[n].drop("_h")) for n in old])
    store.tables.replace("staging/milestones", full.read("staging", "milestones"))
    R.warehouse_refresh(spark, store)
    changed = 0
    for batch in (1, 2):  # the second batch meets tables in parts and buckets
        arrivals = {n: df.where(F.col("_h") == batch) for n, df in later.items()}
        keys = {n: store.read("warehouse", n).select(k) for n, k in KEYS.items()}
        report = {r.table_name: r for r in I.incremental_refresh(spark, store, arrivals).collect()}
        for name, key in KEYS.items():
            r = report[name]
            now = store.read("warehouse", name)
            assert (r.existing_rows, r.row_count) == (keys[name].count(), now.count())
            assert r.row_count == r.existing_rows + r.added_rows
            assert keys[name].exceptAll(now.select(key)).isEmpty()
            assert now.agg(F.coalesce(F.max(key), F.lit(0)), F.count_distinct(key)).first() == (r.row_count, r.row_count)
        changed += report["fct_investments"].changed_rows
    assert changed > 0 or folder == "odd"
    for name in KEYS:
        a, b = content(store, name), content(full, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name

    before = {n: v["version"] for n, v in store.published().items()}
    again = I.incremental_refresh(spark, store, arrivals).collect()
    assert {(r.changed_rows, r.added_rows) for r in again} == {(0, 0)}
    assert {n: v["version"] for n, v in store.published().items()} == before


def test_failed_step_publishes_nothing(spark, workdir, monkeypatch):
    store = R.WarehouseStore(spark, workdir)
    R.staging_refresh(spark, R.file_sources(data_dir("sf0.001")), store)
    staged = {n: store.read("staging", n) for n in I.STAR_SOURCES}
    store.tables.publish([store.tables.write_version(f"staging/{n}", df.where("pmod(xxhash64(updated_at, created_at), 2) = 0")) for n, df in staged.items()])
    R.warehouse_refresh(spark, store)
    before = {n: v["version"] for n, v in store.published().items()}

    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(wh, "build_fct_ipos", fail)
    with pytest.raises(OSError):
        I.incremental_refresh(spark, store, staged)
    assert {n: v["version"] for n, v in store.published().items()} == before
    failed = store.audit.read().where("status = 'failed'").collect()
    assert [(r.process, r.table_name) for r in failed] == [("transform", "fct_ipos")]


def test_tables_are_built_once_and_counted_as_written(spark, workdir, monkeypatch):
    store = R.WarehouseStore(spark, workdir)
    R.staging_refresh(spark, R.file_sources(data_dir("sf0.001")), store)
    staged = {n: store.read("staging", n) for n in I.STAR_SOURCES}
    late = {"funding_rounds": "true", "company": "office_id % 2 = 0"}
    store.tables.publish([store.tables.write_version(f"staging/{n}", df.where(f"NOT ({late.get(n, 'false')})")) for n, df in staged.items()])
    R.warehouse_refresh(spark, store)
    built = []

    def counting(name, build):
        return lambda *given, **named: built.append(name) or build(*given, **named)

    for name in I.DEPENDENT_SOURCES:
        monkeypatch.setattr(wh, f"build_{name}", counting(name, getattr(wh, f"build_{name}")))
    rounds = staged["funding_rounds"]  # made-up: every round comes twice, with another type
    staged["funding_rounds"] = rounds.unionByName(rounds.withColumn("funding_round_type", F.lit("again")))
    report = I.incremental_refresh(spark, store, {n: staged[n] for n in late}).collect()
    assert sorted(built) == sorted(I.DEPENDENT_SOURCES)
    assert {r.table_name: r.row_count for r in report} == {n: store.read("warehouse", n).count() for n in KEYS}
    assert all(r.row_count == r.existing_rows + r.added_rows for r in report)
    assert [r.changed_rows > 0 for r in report if r.table_name == "fct_investments"] == [True]


def test_parts_are_numbered_in_turn(spark):
    ipos = spark.createDataFrame(
        [("1", "c:1", True), ("2", "c:2", False), ("3", "c:2", True), ("4", None, True), (None, "c:1", False), ("5", "c:1", False)],
        "ipo_id string, object_id string, arrived boolean")
    money = {f"{c}_amount": F.lit(None).cast("decimal(15,2)") for c in ("valuation", "raised")} | {
        c: F.lit(None).cast("string") for c in ("valuation_currency_code", "raised_currency_code", "stock_symbol", "source_description")}
    companies = spark.createDataFrame([(1, "c:1"), (2, "c:2"), (3, "c:2")], "sk_company_id long, nk_company_id string")
    part = F.when(F.col("arrived"), 0).when(F.col("sk_company_id") > 2, 1)
    rows = wh.build_fct_ipos(ipos.withColumns(money | {"public_at": F.lit(None).cast("date")}), companies, None, part).orderBy("sk_ipo_id")
    assert [tuple(r)[:3] for r in rows.collect()] == [(1, 1, 1), (2, 3, 2), (3, 3, 3), (4, 2, 3)]


def test_upsert_keeps_untouched_buckets(spark, workdir):
    layer = R.WarehouseStore(spark, workdir).tables

    def merge(existing, changes):
        left = existing.join(changes.select("id"), "id", "left_anti")
        return left.unionByName(changes)

    layer.replace("t", spark.range(1000).select("id", F.lit("old").alias("v")))
    change = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "id bigint, v string")
    first = layer.upsert_version(layer.current()["t"], change([5], "new"), "id", merge)
    second = layer.upsert_version(first, change([5, 2000], "newer"), "id", merge)
    assert len(set(layer.folders(first)) - set(layer.folders(second))) <= 2
    third = layer.append_version(second, change([3000], "added"))
    assert set(layer.folders(second)) < set(layer.folders(third))
    fourth = layer.upsert_version(third, change([3000], "newest"), "id", merge)
    layer.publish([fourth])
    rows = dict(map(tuple, layer.read("t").collect()))
    assert rows == {i: "old" for i in range(1000)} | {5: "newer", 2000: "newer", 3000: "newest"}
