"""Streaming jobs over the source folder: the table files are the arriving stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import new_work_dir
from starloom.sources.layers import Layer
from starloom.streaming.common import table_stream
from starloom.streaming.investments import TOTALS_COLUMNS, stream_investor_totals
from starloom.streaming.milestones import LATEST_COLUMNS, DailyCounts, stream_daily_counts, stream_latest_milestones


def milestones_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The milestone feed ingested as a stream; staging keeps each milestone's latest revision."""
    work = new_work_dir(spark, "stream-latest")
    layer = Layer(spark, f"{work}/tables")
    stream_latest_milestones(table_stream(spark, source_dir, "milestones"), layer, f"{work}/checkpoint")
    return layer.read("staging/milestones").select(*LATEST_COLUMNS)


def milestones_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming distinct milestones per event day and code; late and unreadable rows set aside."""
    work = new_work_dir(spark, "stream-daily")
    state = DailyCounts(spark, f"{work}/state")
    stream_daily_counts(table_stream(spark, source_dir, "milestones"), state, f"{work}/checkpoint")
    state.emit(batch_id=1 << 40, final=True)  # end of input: every remaining day is final
    return state.counts()


def investments_stream_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-investor distinct investments, rounds, companies and latest creation over a stream."""
    work = new_work_dir(spark, "stream-totals")
    layer = Layer(spark, f"{work}/tables")
    stream_investor_totals(table_stream(spark, source_dir, "investments"), layer, f"{work}/checkpoint")
    return layer.read("streaming/investor_totals").select(*TOTALS_COLUMNS)


