"""Fast approximate reports for dashboards over the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import sketches
from starloom.session import ship_library
from starloom.sources.readers import read_table_files


def approx_distinct_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct investors behind each funded company (HyperLogLog sketch, ~1.2% standard error)."""
    inv = read_table_files(spark, source_dir, "investments").where(F.col("funded_object_id").isNotNull())
    return sketches.approx_distinct(inv, "funded_object_id", "investor_object_id").select(
        "funded_object_id", F.col("estimate").alias("investors_estimate")
    )


def approx_round_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive round sizes per round type."""
    rounds = read_table_files(spark, source_dir, "funding_rounds").where(F.col("raised_amount_usd") > 0)
    q = sketches.approx_quantiles(rounds, "funding_round_type", "raised_amount_usd", [0.5, 0.9], 10000)
    return q.select("funding_round_type", F.col("n").alias("rounds"),
                    F.col("q")[0].alias("p50_estimate"), F.col("q")[1].alias("p90_estimate"))


def heavy_hitter_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors holding at least 1% of all investment rows, from one bounded-memory pass."""
    ship_library(spark)
    inv = read_table_files(spark, source_dir, "investments")
    return sketches.heavy_hitters(inv, "investor_object_id", 0.01, k=2000)


SAMPLE_SEED = 42


def sampled_round_stats(spark: SparkSession, source_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rounds and money per round type estimated from a repeatable 1% sample of rounds."""
    rounds = read_table_files(spark, source_dir, "funding_rounds")
    sample = sketches.hash_sample(rounds, "funding_round_id", 0.01, seed)
    return sample.groupBy("funding_round_type").agg(F.count(F.lit(1)).alias("sampled_rounds"),
                                                    F.sum("raised_amount_usd").alias("_raised")).select(
        "funding_round_type", "sampled_rounds",
        (F.col("sampled_rounds") * 100).cast("double").alias("estimated_rounds"),
        (F.coalesce(F.col("_raised"), F.lit(0)).cast("double") * 100).alias("estimated_raised_usd"),
    )
