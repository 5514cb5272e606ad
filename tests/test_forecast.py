"""Laws of the deal-volume forecast."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import forecast
from starloom.sources.readers import read_table_files
from tests.oracle import data_dir


def test_later_rounds_change_actual_counts_only(spark):
    rounds = read_table_files(spark, data_dir("sf0.1"), "funding_rounds").select("funding_round_type", "funded_at")
    rounds = rounds.unionByName(rounds.limit(1).select(F.lit(None).cast("string").alias("funding_round_type"), F.lit(dt.date(1990, 1, 1)).alias("funded_at")))
    whole = forecast.build_deal_volume_forecast(rounds).collect()
    earlier = forecast.build_deal_volume_forecast(rounds.where("funded_at < '2014-01-01'")).collect()
    assert {(r[0], r[1], r[3], r[4]) for r in whole} == {(r[0], r[1], r[3], r[4]) for r in earlier}
    assert all(r["actual_rounds"] == 0 for r in earlier) and all(r["forecast_rounds"] >= 0 for r in whole)
    assert sum(r["funding_round_type"] is None for r in whole) == 12
    off = {c: sum(abs(r["actual_rounds"] - r[c]) for r in whole) for c in ("forecast_rounds", "naive_rounds")}
    assert off["forecast_rounds"] < 0.8 * off["naive_rounds"]


def test_growth_and_seasons_are_carried_on():
    totals = {y * 12 + m: round(1000 * 1.5 ** (y - 2007) * (2 if m == 11 else 1)) for y in range(2007, 2014) for m in range(12)}
    factors = forecast.month_factors(totals, 2014, 1.0, 1.0)
    mean = sum(totals[2013 * 12 + m] for m in range(12)) / 12
    assert abs(factors[11] * mean / (2 * 1000 * 1.5 ** 7) - 1) < 0.1
