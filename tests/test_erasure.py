"""Erased people are gone from every layer and every file; all other rows stay as they were."""

import glob
import os
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.plans import erasure
from starloom.plans.refresh import WarehouseStore, file_sources, snapshot_raw, staging_refresh, warehouse_refresh

TABLES = [f"{layer}/{name}" for name in erasure.PERSON_COLUMN for layer in ("raw", "staging", "quarantine")] + ["warehouse/dim_people", "warehouse/bridge_company_people"]


def test_erasure(spark, odd, workdir):
    store, sources = WarehouseStore(spark, workdir), file_sources(odd)
    snapshot_raw(spark, sources, store)
    staging_refresh(spark, sources, store)
    warehouse_refresh(spark, store)
    def rows():
        return {t: Counter(map(str, store.tables.read(t).collect())) for t in TABLES}

    before = rows()
    ids = store.read("raw", "people").select(F.col("object_id").alias("person_id")).union(store.read("raw", "relationships").select("person_object_id"))
    requests = ids.where("person_id LIKE '%7' OR person_id IS NULL").checkpoint()  # the originals are about to go
    keys = {r[0] for r in store.read("warehouse", "dim_people").where("nk_people_id LIKE '%7'").select("sk_people_id").collect()}

    report, left = erasure.erase_people(store, requests)
    after, found = rows(), {f"{r['layer']}/{r['table_name']}": tuple(r)[2:] for r in report.collect()}
    assert found == {t: (before[t].total(), before[t].total() - after[t].total(), after[t].total()) for t in TABLES} and not left
    assert all(found[t][1] > 0 for t in TABLES if not t.startswith("quarantine"))
    for t in TABLES:
        assert not after[t] - before[t]
        if t == "warehouse/bridge_company_people":
            assert not [r for r in before[t] - after[t] if int(re.search(r"sk_people_id=(\d+)", r)[1]) not in keys]
        else:
            assert all(re.search(r"""(object_id=|people_id=|_id":)['"][^'",]*7['"]""", r) for r in before[t] - after[t])
    stored = [f for t in (*TABLES, "outcome/people", "outcome/relationships") for f in glob.glob(f"{workdir}/tables/{t}/**/*.parquet", recursive=True)]
    for path in stored:  # no earlier copy is left either
        table = pq.ParquetFile(path).read()
        for column in {"object_id", "person_object_id", "nk_people_id"} & set(table.column_names):
            if column != "object_id" or "/people/" in path:
                assert not [v for v in table[column].to_pylist() if v and v.endswith("7")], path

    again, left = erasure.erase_people(store, requests)
    assert all(r["erased_rows"] == 0 for r in again.collect()) and not left and rows() == after
    _, left = erasure.erase_people(WarehouseStore(spark, workdir), requests)
    assert len(left) == len(TABLES) and all(os.path.isdir(f) for f in left)  # written by another run, so only named


def test_counts_come_from_the_rewrite(spark, workdir, monkeypatch):
    # made-up people: ids that are null, repeated rows, an empty quarantine, and a person asked for twice
    store = WarehouseStore(spark, workdir)
    ids = [("p:1",), ("p:1",), ("p:2",), (None,), (None,)]
    for layer in ("raw", "staging"):
        store.tables.replace(f"{layer}/people", spark.createDataFrame(ids, "object_id string"))
        store.tables.replace(f"{layer}/relationships", spark.createDataFrame(ids[1:], "person_object_id string"))
    store.tables.replace("quarantine/people", spark.createDataFrame([('{"object_id":"p:1"}',), ("{}",), (None,)], "row_json string"))
    store.tables.replace("quarantine/relationships", spark.createDataFrame([], "row_json string"))
    store.tables.replace("warehouse/dim_people", spark.createDataFrame([(1, "p:1"), (2, "p:1"), (3, "p:2"), (4, None)], "sk_people_id long, nk_people_id string"))
    store.tables.replace("warehouse/bridge_company_people", spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 2)], "sk_company_people_id long, sk_people_id long"))
    reads, read_version = Counter(), store.tables.read_version

    def counting(version):
        reads[version["table_name"]] += 1
        return read_version(version)

    monkeypatch.setattr(store.tables, "read_version", counting)
    report, _ = erasure.erase_people(store, spark.createDataFrame([("p:1",), ("p:1",), (None,), ("p:9",)], "person_id string"))
    assert reads == Counter(TABLES) + Counter(["warehouse/dim_people"])  # once more for the keys that the bridge holds
    monkeypatch.undo()
    assert {f"{r['layer']}/{r['table_name']}": tuple(r)[2:] for r in report.collect()} == {
        "raw/people": (5, 2, 3), "staging/people": (5, 2, 3), "quarantine/people": (3, 1, 2),
        "raw/relationships": (4, 1, 3), "staging/relationships": (4, 1, 3), "quarantine/relationships": (0, 0, 0),
        "warehouse/dim_people": (4, 2, 2), "warehouse/bridge_company_people": (5, 3, 2)}
    assert sorted(map(tuple, store.read("warehouse", "bridge_company_people").collect())) == [(3, 3), (4, 4)]
    assert store.read("raw", "people").columns == ["object_id"] and store.read("raw", "people").count() == 3
