"""Streaming staging of exported role records (CSV lines), deduplicated and resumable.

Exact repeats are dropped by streaming deduplication over all ten columns
(NULLs equal), whose state lives in the checkpoint; the distinct rows are
appended by Spark's file sink, which commits each micro-batch exactly once.
A second query follows that staging output as a stream and records key
conflicts: rows that share relationship_id but differ elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import replace_keys
from starloom.sources.layers import Layer
from starloom.sources.tables import SOURCES
from starloom.streaming.common import run_available, upsert_published

COLUMNS = SOURCES["relationships"].column_names


def stream_distinct_rows(stream: DataFrame, staging_path: str, checkpoint: str, available_now: bool = True):
    """Append each distinct row once to the Parquet table at ``staging_path``."""
    writer = (
        stream.dropDuplicates(COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("path", staging_path).option("checkpointLocation", checkpoint)
    )
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_available(q)
    return q


def stream_conflicts(spark: SparkSession, staging_path: str, layer: Layer, checkpoint: str,
                     table: str = "side/relationship_conflicts", available_now: bool = True):
    """Follow the staged rows; keep, per relationship_id with several distinct rows, all of them."""
    staged_stream = spark.readStream.schema(SOURCES["relationships"].schema).parquet(staging_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("relationship_id").distinct()
        staged = spark.read.schema(SOURCES["relationships"].schema).parquet(staging_path)
        rows = staged.join(touched, staged["relationship_id"].eqNullSafe(touched["relationship_id"]), "left_semi")
        multi = rows.groupBy("relationship_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        conflicts = rows.join(multi.select("relationship_id"), "relationship_id", "left_semi")

        # staged rows never go, so a key that has conflicts keeps them
        upsert_published(layer, table, batch_id, conflicts, "relationship_id",
                         lambda existing, changed: replace_keys(existing, changed, "relationship_id"))

    writer = staged_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_available(q)
    return q
