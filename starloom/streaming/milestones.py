"""Streaming ingestion of the milestone feed.

* :func:`stream_latest_milestones` keeps the latest revision of each milestone
  in staging: each micro-batch is reduced to its latest rows per id and
  upserted into the staging table, which is published once per batch.
* :func:`stream_daily_counts` counts distinct on-time milestones per event day
  and code. Lateness is a property of each row (arrival more than 30 days after
  the end of its event day), so the result does not depend on arrival order.
  Late and unreadable rows go to a side table. Distinct (day, code, id) triples
  are the durable window state; a day's counts are emitted once the arrival
  clock has passed the day's close, when no on-time row can still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import parse_date_text
from starloom.operators.merge import latest_per_key
from starloom.sources.layers import Layer
from starloom.streaming.common import BatchParts, run_available, upsert_published

LATEST_COLUMNS = [
    "milestone_id", "created_at", "description", "milestone_at", "milestone_code", "object_id",
    "source_description", "source_url", "updated_at",
]


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df.select(*LATEST_COLUMNS), "milestone_id", "updated_at")


def stream_latest_milestones(stream: DataFrame, layer: Layer, checkpoint: str, table: str = "staging/milestones",
                             available_now: bool = True):
    """Upsert the latest revision per milestone_id of every micro-batch into ``table``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _latest(batch.withColumn("milestone_id", F.col("milestone_id").cast("int")))
        upsert_published(layer, table, batch_id, rows, "milestone_id", lambda existing, new: _latest(existing.unionByName(new)))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_available(q)
    return q


SEEN_SCHEMA = T.StructType([
    T.StructField("event_day", T.DateType()), T.StructField("milestone_code", T.StringType()),
    T.StructField("milestone_id", T.LongType()), T.StructField("event_month", T.StringType()),
])


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType())])
COUNTS_SCHEMA = T.StructType([
    T.StructField("event_day", T.DateType()), T.StructField("milestone_code", T.StringType()),
    T.StructField("milestones", T.LongType()),
])
EMISSION_SCHEMA = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("_seq", T.LongType())])

LATE_AFTER_DAYS = 30


def classify_arrivals(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Add event_day, arrival, close (end of event day + allowance) and status on_time/late/unreadable."""
    day = parse_date_text("milestone_at")
    arrival = F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    close = F.timestamp_add("DAY", F.lit(late_after_days + 1), day.cast("timestamp_ntz"))
    status = (
        F.when(day.isNull() | arrival.isNull(), F.lit("unreadable"))
        .when(arrival > close, F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return df.select("*", day.alias("event_day"), arrival.alias("arrival"), close.alias("close"), status.alias("status"))


class DailyCounts:
    """Durable state and outputs of the streaming daily counts, under one root folder.

    Parts written once per micro-batch: ``side`` (late and unreadable rows),
    ``seen`` (distinct on-time (day, code, id), partitioned by day), ``clock``
    (latest arrival), ``counts`` (emitted day counts, tagged with the batch).
    A day is emitted when the clock passes its close; if an on-time row of an
    emitted day still turns up (the feed delivered out of order), the day is
    emitted again and the latest emission wins, so the final counts never
    depend on arrival order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.parts = BatchParts(spark, root)
        self.spark = spark

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = classify_arrivals(batch)
        on_time = rows.where(F.col("status") == "on_time").select("event_day", "milestone_code", "milestone_id")
        self.parts.write("side", batch_id, rows.where(F.col("status") != "on_time").drop("close"))
        if on_time.limit(1).count() > 0:  # an empty partitioned write would leave an unpartitioned file
            self.parts.write("seen", batch_id, on_time.distinct().withColumn("event_month", _month("event_day")),
                             partition_by=["event_month"])
        self.parts.write("clock", batch_id, rows.agg(F.max("arrival").cast("timestamp_ntz").alias("clock")))
        self.emit(batch_id, touched=on_time.select("event_day").distinct())

    def emit(self, batch_id: int, touched: DataFrame | None = None, final: bool = False) -> None:
        """Emit counts of days that can no longer change (every day when ``final``)."""
        seen = self.parts.read("seen", SEEN_SCHEMA)
        counts = self.parts.read("counts", EMISSION_SCHEMA)
        emitted = counts.select("event_day").distinct()
        days = seen.select("event_day").distinct()
        if final:
            ready = days.join(emitted, "event_day", "left_anti")
        else:
            # the clock is a single row, joined by broadcast
            clock = self.parts.read("clock", CLOCK_SCHEMA).agg(F.max("clock").alias("clock")).withColumn("_j", F.lit(1))
            close = F.timestamp_add("DAY", F.lit(LATE_AFTER_DAYS + 1), F.col("event_day").cast("timestamp_ntz"))
            due = days.join(emitted, "event_day", "left_anti").withColumn("_j", F.lit(1)).join(
                F.broadcast(clock), "_j").where(close < F.col("clock")).select("event_day")
            corrections = touched.join(emitted, "event_day", "left_semi") if touched is not None else None
            ready = due if corrections is None else due.unionByName(corrections).distinct()
        seq = batch_id * 2 + (1 if final else 0)
        # joining on the month too lets dynamic partition pruning skip months without ready days
        ready = ready.withColumn("event_month", _month("event_day"))
        out = seen.join(ready, ["event_month", "event_day"]).groupBy("event_day", "milestone_code").agg(
            F.count_distinct("milestone_id").alias("milestones")).withColumn("_seq", F.lit(seq).cast("long"))
        self.parts.write("counts", f"{batch_id}{'f' if final else ''}", out)

    def counts(self) -> DataFrame:
        """Current counts: each day's latest emission."""
        c = self.parts.read("counts", EMISSION_SCHEMA)
        latest = c.groupBy("event_day").agg(F.max("_seq").alias("_seq"))
        return c.join(latest, ["event_day", "_seq"]).select("event_day", "milestone_code", "milestones")

    def side(self) -> DataFrame:
        """Late and unreadable rows, with their status."""
        return self.parts.spark.read.parquet(f"{self.parts.root}/side").drop("batch")


def stream_daily_counts(stream: DataFrame, state: DailyCounts, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(state.process).option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_available(q)
    return q
