"""Monthly deal volume a year ahead.

A type's forecast is its monthly mean of the last year, carried on by the
growth and the seasons of all types together: single types have too few rounds
a month to tell either from chance. How far to trust growth and seasons is
chosen by forecasting the last known year from the years before it.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.readers import read_table_files

SEASON_YEARS = 5
#: So many rounds without growth or seasons are added to the observed ones, so that small counts say little.
PRIOR_ROUNDS = 100
TRUST = (0.0, 0.5, 1.0)


def _month(year: int) -> int:
    return year * 12


def month_factors(totals: dict[int, int], year: int, growth_trust: float, season_trust: float) -> list[float]:
    """For each month of ``year``, its expected rounds against the monthly mean of the year before.

    ``totals`` holds all types' rounds by month number; only months before ``year`` are looked at.
    """
    def rounds(y: int) -> int:
        return sum(totals.get(_month(y) + m, 0) for m in range(12))

    growth = (rounds(year - 1) + PRIOR_ROUNDS) / (rounds(year - 2) + PRIOR_ROUNDS)
    years = range(year - SEASON_YEARS, year)
    mean = sum(map(rounds, years)) / 12
    factors = []
    for m in range(12):
        within = growth ** ((m - 5.5) / 12)
        season = (sum(totals.get(_month(y) + m, 0) for y in years) + PRIOR_ROUNDS) / (mean * within + PRIOR_ROUNDS)
        factors.append(growth ** (growth_trust * (1 + (m - 5.5) / 12)) * season ** season_trust)
    return factors


def build_deal_volume_forecast(funding_rounds: DataFrame, year: int = 2014) -> DataFrame:
    """(funding_round_type, month, actual_rounds, naive_rounds, forecast_rounds) for the months of ``year``.

    Forecasts rest on rounds before ``year`` alone. Each type that had a round
    by then gets twelve rows; a null type is a type of its own.
    """
    day = F.col("funded_at").cast("date")
    months = funding_rounds.where(day.isNotNull()).groupBy("funding_round_type", (F.year(day) * 12 + F.month(day) - 1).alias("t")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    recent = months.where(F.col("t").between(_month(year - 1 - SEASON_YEARS), _month(year) - 1))
    totals = {r["t"]: r["n"] for r in recent.groupBy("t").agg(F.sum("n").alias("n")).collect()}  # one row a month of six years

    def count(y: int, m: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("t") == _month(y) + m, F.col("n"))), F.lit(0))

    def of_year(y: int) -> Column:
        return F.array(*[count(y, m) for m in range(12)])

    types = months.groupBy("funding_round_type").agg(
        F.min("t").alias("first"), of_year(year - 2).alias("older"), of_year(year - 1).alias("naive"), of_year(year).alias("actual")
    ).where(F.col("first") < _month(year))

    def mean(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b) / 12

    choices = list(product(TRUST, TRUST))
    misses = types.select([
        F.sum(sum(F.abs(mean("older") * f - F.col("naive")[m]) for m, f in enumerate(month_factors(totals, year - 1, *c)))) for c in choices]).first()
    best = min(range(len(choices)), key=lambda i: (misses[i] or 0.0, i))
    factors = month_factors(totals, year, *choices[best])
    rows = F.array(*[F.struct(F.lit(dt.date(year, m + 1, 1)).alias("month"), F.col("actual")[m].alias("actual_rounds"),
                              F.col("naive")[m].alias("naive_rounds"), (mean("naive") * f).alias("forecast_rounds")) for m, f in enumerate(factors)])
    return types.select("funding_round_type", F.inline(rows))


def deal_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounds per type and month of 2014, forecast from the years before."""
    return build_deal_volume_forecast(read_table_files(spark, source_dir, "funding_rounds"))
