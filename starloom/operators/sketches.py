"""Bounded-memory estimators: distinct counts, quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, group_col: str, value_col: str, lg_k: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct ``value_col`` per group.

    Uses the DataSketches HLL sketch: mergeable map-side partial aggregates,
    near-exact while a group is small (it keeps a list of hashes until the
    register array pays off) and a standard error of about 1.04/sqrt(2**lg_k)
    beyond. NULL values are not counted.
    """
    return df.groupBy(group_col).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), lg_k)), F.lit(0))
        .cast("double").alias("estimate")
    )


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch per group; rank error at most n / accuracy."""
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy).alias("q"),
    )


def _misra_gries_partition(column: str, k: int):
    def run(batches):
        import pandas as pd

        counters: dict = {}
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            for key, c in counts.items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from all counters; at most k survive
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        yield pd.DataFrame({"key": list(counters.keys()), "count": list(counters.values())},
                           columns=["key", "count"]).astype({"key": "object", "count": "int64"})

    return run


def heavy_hitters(df: DataFrame, column: str, support: float, k: int = 2000) -> DataFrame:
    """Values holding at least ``support`` of all rows, from one pass with k counters per task.

    Each task keeps a Misra-Gries summary of at most ``k`` counters, which
    undercounts a value by at most (task rows)/k; the summaries are summed,
    so an estimate is below the true count by at most (all rows)/k. Values
    whose estimate reaches ``support - 1/k`` of all rows are returned, which
    includes every true heavy hitter. Returns (value, rows_estimate, share_estimate).
    """
    total = df.agg(F.count(F.lit(1)).alias("t"))
    schema = T.StructType([T.StructField("key", df.schema[column].dataType), T.StructField("count", T.LongType())])
    summaries = df.select(column).mapInPandas(_misra_gries_partition(column, k), schema)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    # the row total is a single row, joined by broadcast
    est = merged.withColumn("_j", F.lit(1)).join(F.broadcast(total.withColumn("_j", F.lit(1))), "_j")
    return est.where(F.col("count") >= F.col("t") * (support - 1.0 / k)).select(
        F.col("key").alias(column),
        F.col("count").cast("double").alias("rows_estimate"),
        (F.col("count") / F.col("t")).alias("share_estimate"),
    )


def hash_sample(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and the seed, so it is repeatable under
    any partitioning or row order.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col(key_col), F.lit(seed)), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))
