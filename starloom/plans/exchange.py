"""Money in US dollars at the exchange rate of its own time, as the funding rounds record it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.readers import read_table_files

#: Amounts to convert: table, its key, the amount, its currency and its date.
AMOUNTS = [
    ("funds", "fund_id", "raised_amount", "raised_currency_code", "funded_at"),
    ("ipos", "ipo_id", "valuation_amount", "valuation_currency_code", "public_at"),
    ("ipos", "ipo_id", "raised_amount", "raised_currency_code", "public_at"),
    ("acquisition", "acquisition_id", "price_amount", "price_currency_code", "acquired_at"),
]


def daily_rates(rounds: DataFrame) -> DataFrame:
    """(code, rate_date, rate): US dollars for one unit of a currency over all rounds of a day that give both amounts."""
    both = rounds.where("raised_amount > 0 AND raised_amount_usd > 0 AND raised_currency_code IS NOT NULL AND funded_at IS NOT NULL")
    return both.groupBy(F.col("raised_currency_code").alias("code"), F.to_date("funded_at").alias("rate_date")).agg(
        (F.sum("raised_amount_usd").cast("double") / F.sum("raised_amount").cast("double")).alias("rate"))


def rates_on_every_day(rates: DataFrame) -> DataFrame:
    """Adds ``day``: each rate is repeated for every day up to the next one. The last one stands on its own day only.

    So the latest rate before a date is found by equality, and the amounts of a common currency spread over its days. A
    currency has at most one row a day.
    """
    following = F.lead("rate_date").over(Window.partitionBy("code").orderBy("rate_date"))
    until = F.coalesce(F.date_sub("_next", 1), "rate_date")
    return rates.withColumn("_next", following).select("code", "rate_date", "rate", F.explode(F.sequence("rate_date", until)).alias("day"))


def at_latest_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """``amounts`` with the latest rate of their ``currency_code`` on or before their ``date``: rate_date and rate, or nulls."""
    last = rates.groupBy("code").agg(F.max("rate_date").alias("_last"))
    day = F.when(F.col("date").isNotNull(), F.least("date", "_last"))  # later dates have the last rate
    dated = amounts.join(last, F.col("currency_code") == F.col("code"), "left").drop("code").withColumn("_day", day)
    every_day = rates_on_every_day(rates).hint("merge")  # far larger than the plan can tell, so it is not to be broadcast
    found = dated.join(every_day, (F.col("currency_code") == F.col("code")) & (F.col("_day") == F.col("day")), "left")
    return found.select(*amounts.columns, "rate_date", "rate")


def money_usd_at_deal_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund sizes, offerings and acquisition prices in US dollars at the rate of their own time.

    US dollars have the rate 1. An amount without a date, or without a rate by then, stays as it is.
    """
    parts = [
        read_table_files(spark, source_dir, table).where(F.col(amount).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"), F.lit(amount).alias("amount_column"),
            F.col(amount).cast("decimal(15,2)").alias("amount"), F.col(code).alias("currency_code"), F.to_date(date).alias("date"))
        for table, key, amount, code, date in AMOUNTS
    ]
    rates = daily_rates(read_table_files(spark, source_dir, "funding_rounds")).where("code != 'USD'")
    found = at_latest_rate(reduce(DataFrame.unionByName, parts), rates)
    found = found.withColumn("rate", F.when(F.col("currency_code") == "USD", F.lit(1.0)).otherwise(F.col("rate")))
    usd = F.round(F.col("amount").cast("double") * F.coalesce("rate", F.lit(1.0)), 2)
    return found.select("table_name", "row_id", "amount_column", "amount", "currency_code", "rate_date", "rate", usd.alias("amount_usd"))
