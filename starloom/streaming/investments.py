"""Streaming per-investor totals over arriving investment records.

Each record is exploded into (investor, kind, value) facts: its investment,
its round, its company and its creation time. Streaming deduplication keeps
each fact once (so exact repeats and re-sent records count once), and a
streaming aggregation per investor counts the distinct facts. The state is
in the checkpoint; changed totals are upserted into the result table once
per micro-batch, so the final table equals the batch answer whatever the
arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import replace_keys
from starloom.sources.layers import Layer
from starloom.streaming.common import run_available, start_with_state_on_disk, upsert_published

TOTALS_COLUMNS = ["investor_object_id", "investments", "rounds", "companies", "last_created_at"]


def investor_totals(stream: DataFrame) -> DataFrame:
    facts = stream.select(
        "investor_object_id",
        F.explode(F.array(
            F.struct(F.lit("i").alias("k"), F.col("investment_id").cast("string").alias("v"), F.lit(None).cast("timestamp_ntz").alias("t")),
            F.struct(F.lit("r").alias("k"), F.col("funding_round_id").cast("string").alias("v"), F.lit(None).cast("timestamp_ntz").alias("t")),
            F.struct(F.lit("c").alias("k"), F.col("funded_object_id").alias("v"), F.lit(None).cast("timestamp_ntz").alias("t")),
            F.struct(F.lit("t").alias("k"), F.col("created_at").cast("string").alias("v"), F.col("created_at").alias("t")),
        )).alias("f"),
    ).select("investor_object_id", "f.k", "f.v", "f.t").where(F.col("v").isNotNull())
    distinct_facts = facts.dropDuplicates(["investor_object_id", "k", "v"])
    return distinct_facts.groupBy("investor_object_id").agg(
        F.count_if(F.col("k") == "i").alias("investments"),
        F.count_if(F.col("k") == "r").alias("rounds"),
        F.count_if(F.col("k") == "c").alias("companies"),
        F.max("t").alias("last_created_at"),
    )


def stream_investor_totals(stream: DataFrame, layer: Layer, checkpoint: str, table: str = "streaming/investor_totals",
                           available_now: bool = True):
    """Run the totals with update output, upserting changed investors into ``table`` per batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_published(layer, table, batch_id, batch.select(*TOTALS_COLUMNS), "investor_object_id",
                         lambda existing, changed: replace_keys(existing, changed, "investor_object_id"))

    writer = investor_totals(stream).writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", checkpoint)
    q = start_with_state_on_disk(writer.trigger(availableNow=True) if available_now else writer, layer.spark)
    if available_now:
        run_available(q)
    return q
