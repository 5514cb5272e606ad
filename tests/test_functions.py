"""Cleaning, money and date rules on hand-worked examples."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, money, text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("#Main St", "main st"), (".Apartment 1A", "apartment 1a"), ("??", None), (".323", None), ("------", None),
    (" !? ", None), ("a", None), (" b ", None), ("", None), ("# 12 Elm", "12 elm"), (" #12 Elm", "#12 elm"),
    ("12a", "12a"), ("1a", None), ("12345", None), ("東京都港区", None), (None, None),
])
def test_clean_address(spark, raw, expected):
    assert one(spark, text.clean_address, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Mary-Jane", "mary-jane"), ("O'Brien", "obrien"), ("José", "jos"), ("J. R.", "j r"), ("Ann3 ", "ann"),
    ("J.R.", None), ("Li", None), (" John", None), ("Émile", None), ("3Bob", None), (None, None),
])
def test_clean_name(spark, raw, expected):
    assert one(spark, text.clean_name, raw) == expected


def test_concat_present(spark):
    df = spark.createDataFrame(
        [("elm st", "unit 4"), (None, "unit 4"), ("elm st", None), (None, None), ("", "")], "a string, b string")
    got = [r[0] for r in df.select(text.concat_present(", ", "a", "b")).collect()]
    assert got == ["elm st, unit 4", "unit 4", "elm st", None, None]


@pytest.mark.parametrize("fn,raw,expected", [
    (text.lower_trim, " Acme ", "acme"), (text.lower_trim, " ", ""),
    (text.blank_to_null, " Cash ", "cash"), (text.blank_to_null, ".", "."), (text.blank_to_null, " ", None),
    (text.upper_code, " usa ", "USA"), (text.upper_code, "", None),
    (text.sentinel_to_null, " CEO ", "ceo"), (text.sentinel_to_null, ".", None),
    (text.sentinel_to_null, " . ", "."), (text.sentinel_to_null, " ", ""),
    (text.clean_stock_symbol, " NYSE:ABC ", "nyse:abc"), (text.clean_stock_symbol, "F", "f"),
    (text.clean_stock_symbol, "", ""), (text.clean_stock_symbol, "600519", None), (text.clean_stock_symbol, "--", None),
    (text.lower_trim, "\tA\t", "\ta\t"),
])
def test_text_rules(spark, fn, raw, expected):
    assert one(spark, fn, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("c:1", "company"), ("f:1", "fund"), ("p:1", None), ("C:1", None), (" c:1", None), (None, None),
])
def test_entity_type(spark, raw, expected):
    assert one(spark, text.entity_type, raw) == expected


@pytest.mark.parametrize("code,expected", [
    ("USD", "100.00"), ("CAD", "72.00"), ("EUR", "114.00"), ("SEK", "10.00"), ("AUD", "64.00"),
    ("JPY", "0.70"), ("GBP", "133.00"), ("NIS", "28.00"), ("ILS", "100.00"), ("eur", "100.00"),
    ("", "100.00"), (None, "100.00"),
])
def test_to_usd(spark, code, expected):
    df = spark.createDataFrame([(Decimal("100.00"), code)], "a decimal(15,2), c string")
    r = df.select(money.to_usd("a", "c").alias("r")).first()["r"]
    assert r == Decimal(expected)


def test_to_usd_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(Decimal("1.25"), "EUR")], "a decimal(15,2), c string")
    assert df.select(money.to_usd("a", "c")).first()[0] == Decimal("1.43")
    assert str(df.select(money.to_usd("a", "c")).schema[0].dataType) == "DecimalType(18,2)"


@pytest.mark.parametrize("raw,expected", [
    ("2012-02-29", 20120229), ("2010-03-04 23:59:59", 20100304), ("", None), ("n/a", None), (None, None),
    ("2014-02-30", None), ("2010", None), ("2010-03-04\n", None), (" 2010-03-04", None),
])
def test_date_key_of_text(spark, raw, expected):
    assert one(spark, lambda c: dates.date_key(c, "string"), raw) == expected


def test_date_key_of_dates_and_timestamps(spark):
    df = spark.createDataFrame([(dt.date(2012, 2, 29), dt.datetime(1899, 12, 31, 23, 59))], "d date, t timestamp_ntz")
    r = df.select(dates.date_key("d"), dates.date_key("t")).first()
    assert tuple(r) == (20120229, 18991231)


def test_dim_date_covers_the_calendar(spark):
    cal = dates.dim_date(spark)
    r = cal.agg(F.count("*"), F.min("date_id"), F.max("date_id"), F.count_distinct("date_id")).first()
    assert tuple(r) == (73414, 19000101, 21001231, 73414)
    sunday = cal.where("date_id = 20240107").first()
    assert sunday["iso_weekday"] == 7 and sunday["is_weekend"]


def test_strict_date_takes_days_only(spark):
    texts = ["2011-02-28", "2011-02-30", "2011-02-28 00:00:00", " 2011-02-28", "2011-02-28\n", "2011-2-8", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.where(dates.strict_date("t").isNotNull()).collect()] == [0]
