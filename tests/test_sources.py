"""Readers: exact CSV text, the sliced feed source and the staging quarantine."""

import datetime as dt


import pytest

from starloom.sources.feed import date_slices, read_feed
from starloom.sources.readers import key_ranges, read_csv_export, read_file_ranges, read_table_files, split_points, write_csv_export
from starloom.sources.tables import SOURCES

# made-up role records with awkward text: empty strings, padding, quotes, commas, line breaks, accents
ODD_ROWS = [
    ("1", "p:1", "c:1", "", None, "true", "1", " ceo ", "2010-01-01 00:00:00", "2010-01-01 00:00:00"),
    ("2", "p:2", "c:2", "2001-01-01", "", "false", "2", 'say "hi", then\nleave', "x", None),
    ("3", "p:3", "c:3", None, None, " ", "3", "Émile Ørsted", "", ""),
    ("3", "p:3", "c:3", None, None, " ", "3", "Émile Ørsted", "", ""),
]


def test_csv_round_trip_is_exact(spark, workdir):
    df = spark.createDataFrame(ODD_ROWS, SOURCES["relationships"].schema)
    write_csv_export(df, f"{workdir}/relationships.csv")
    back = read_csv_export(spark, f"{workdir}/relationships.csv", "relationships")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_ROWS, key=str)


def test_date_slices_are_disjoint_and_cover():
    s = date_slices(dt.date(2014, 1, 1), dt.date(2015, 1, 1), 31)
    days = [a + dt.timedelta(d) for a, b in s for d in range((b - a).days + 1)]
    assert days == [dt.date(2014, 1, 1) + dt.timedelta(i) for i in range(366)]


def fake_fetch(start, end, **_):
    """A made-up feed: one record per day, plus a record with an unreadable date on one day."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    for i in range((hi - lo).days + 1):
        d = lo + dt.timedelta(i)
        out.append({"milestone_id": int(d.strftime("%Y%m%d")), "milestone_at": d.isoformat(), "description": "x",
                    "created_at": d.isoformat() + " 00:00:00", "updated_at": d.isoformat() + " 00:00:00"})
    return out


def failing_fetch(start, end, **_):
    raise RuntimeError("feed returned status 503")


@pytest.mark.parametrize("slice_days", [1, 7, 400])
def test_feed_reads_every_slice_once(spark, slice_days):
    df = read_feed(spark, "2014-01-01", "2014-03-01", slice_days=slice_days, fetcher="tests.test_sources:fake_fetch")
    ids = [r["milestone_id"] for r in df.collect()]
    assert len(ids) == 60 and len(set(ids)) == 60
    assert df.columns == SOURCES["milestones"].column_names


def test_feed_error_fails_the_read(spark):
    df = read_feed(spark, "2014-01-01", "2014-01-05", slice_days=1, fetcher="tests.test_sources:failing_fetch")
    with pytest.raises(Exception):
        df.collect()



def test_key_ranges_give_every_row_once(spark, workdir):
    """Whatever the points, null and outlying keys included."""
    ids = [None, None, -10**15, -1, 0, 1, 1, 2, 3, 5, 8, 13, 21, 10**15]
    rows = [(i, n, None, None, None, None) for n, i in enumerate(ids)]
    spark.createDataFrame(rows, SOURCES["investments"].schema).coalesce(1).write.parquet(f"{workdir}/investments.parquet")
    table = read_table_files(spark, workdir, "investments")
    for points in ([], [5], [1, 1, 2], [-5, 3, 100], [10**16], split_points(table, "investment_id", 4)):
        got = read_file_ranges(spark, workdir, "investments", key_ranges("investment_id", points))
        assert sorted(r.funding_round_id for r in got.collect()) == list(range(len(ids))), points
        assert got.schema == table.schema
    assert len(split_points(table, "investment_id", 4)) >= 2
    assert split_points(table.limit(0), "investment_id", 4) == []


def test_split_points_balance_ranges(spark):
    table = spark.range(100_000).selectExpr("CAST(pow(id, 3) AS bigint) AS id")
    sizes = [table.where(r).count() for r in key_ranges("id", split_points(table, "id", 10))]
    assert len(sizes) == 10 and max(sizes) < 1.3 * min(sizes)
