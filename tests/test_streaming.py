"""Streaming jobs end equal to the batch answer, across batch sizes, orders and restarts."""

import os

import duckdb
from pyspark.sql import functions as F

from starloom.sources.layers import Layer
from starloom.sources.readers import read_table_files
from starloom.streaming.common import table_stream
from starloom.streaming.expected_sql import INVESTMENTS_STREAM_RUNNING_TOTALS_SQL, MILESTONES_STREAM_DAILY_COUNTS_SQL, \
    MILESTONES_STREAM_LATEST_SQL
from starloom.streaming.investments import TOTALS_COLUMNS, stream_investor_totals
from starloom.streaming.milestones import LATEST_COLUMNS, DailyCounts, stream_daily_counts, stream_latest_milestones
from tests.oracle import assert_same, data_dir


def split_into_files(spark, name, folder, files, src):
    """Write the table as ``files`` shuffled files, so the stream sees several out-of-order batches."""
    df = read_table_files(spark, src, name).withColumn("_f", F.pmod(F.xxhash64(*read_table_files(
        spark, src, name).columns), F.lit(files)))
    for i in range(files):
        part = df.where(F.col("_f") == i).drop("_f").orderBy(F.rand(i))
        part.coalesce(1).write.parquet(f"{folder}/_tmp{i}")
        f = [x for x in os.listdir(f"{folder}/_tmp{i}") if x.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{i}/{f}", f"{folder}/{name}-{i:03d}.parquet")


def test_latest_milestones_with_restart(spark, workdir):
    src = data_dir("sf0.01")
    ready = f"{workdir}/ready"
    incoming = f"{workdir}/incoming"
    os.makedirs(ready)
    os.makedirs(incoming)
    split_into_files(spark, "milestones", ready, 5, src)
    files = sorted(x for x in os.listdir(ready) if x.endswith(".parquet"))
    layer = Layer(spark, f"{workdir}/tables")
    ck = f"{workdir}/ck"
    # two files have arrived when the query stops; the rest arrive before it restarts
    for f in files[:2]:
        os.rename(f"{ready}/{f}", f"{incoming}/{f}")
    stream_latest_milestones(table_stream(spark, incoming, "milestones", max_files_per_trigger=1), layer, ck)
    for f in files[2:]:
        os.rename(f"{ready}/{f}", f"{incoming}/{f}")
    stream_latest_milestones(table_stream(spark, incoming, "milestones", max_files_per_trigger=1), layer, ck)
    assert_same(layer.read("staging/milestones").select(*LATEST_COLUMNS), MILESTONES_STREAM_LATEST_SQL, src)


def test_table_stored_as_a_folder_of_files(spark, workdir):
    src = data_dir("sf0.01")
    table = read_table_files(spark, src, "milestones")
    table.repartition(3).write.parquet(f"{workdir}/in/milestones.parquet")
    table.limit(5).write.parquet(f"{workdir}/in/people.parquet")  # another table beside it
    layer = Layer(spark, f"{workdir}/tables")
    stream_latest_milestones(table_stream(spark, f"{workdir}/in", "milestones", max_files_per_trigger=1), layer, f"{workdir}/ck")
    assert_same(layer.read("staging/milestones").select(*LATEST_COLUMNS), MILESTONES_STREAM_LATEST_SQL, src)


def test_daily_counts_independent_of_batching(spark, workdir):
    src = data_dir("sf0.01")
    incoming = f"{workdir}/incoming"
    os.makedirs(incoming)
    split_into_files(spark, "milestones", incoming, 4, src)
    state = DailyCounts(spark, f"{workdir}/state")
    stream_daily_counts(table_stream(spark, incoming, "milestones", max_files_per_trigger=1), state, f"{workdir}/ck")
    state.emit(1 << 40, final=True)
    assert_same(state.counts(), MILESTONES_STREAM_DAILY_COUNTS_SQL, src)
    side = state.side()
    late = duckdb.sql(f"SELECT count(*) FROM '{src}/milestones.parquet'").fetchall()[0][0]
    assert 0 < side.count() < late


def test_investor_totals_survive_restart(spark, workdir):
    src = data_dir("sf0.01")
    incoming = f"{workdir}/incoming"
    os.makedirs(incoming)
    split_into_files(spark, "investments", incoming, 3, src)
    layer = Layer(spark, f"{workdir}/tables")
    ck = f"{workdir}/ck"
    q = stream_investor_totals(table_stream(spark, incoming, "investments", max_files_per_trigger=1), layer, ck)
    assert q.lastProgress is not None
    # a restart on the same input applies nothing twice
    stream_investor_totals(table_stream(spark, incoming, "investments", max_files_per_trigger=1), layer, ck)
    assert_same(layer.read("streaming/investor_totals").select(*TOTALS_COLUMNS),
                INVESTMENTS_STREAM_RUNNING_TOTALS_SQL, src)


def test_investor_totals_of_a_folder_keep_their_state_on_disk(spark, workdir):
    src = data_dir("sf0.01")
    read_table_files(spark, src, "investments").repartition(2).write.parquet(f"{workdir}/in/investments.parquet")
    layer = Layer(spark, f"{workdir}/tables")
    q = stream_investor_totals(table_stream(spark, f"{workdir}/in", "investments"), layer, f"{workdir}/ck")
    assert any(k.startswith("rocksdb") for s in q.lastProgress["stateOperators"] for k in s["customMetrics"])
    assert_same(layer.read("streaming/investor_totals").select(*TOTALS_COLUMNS), INVESTMENTS_STREAM_RUNNING_TOTALS_SQL, src)
