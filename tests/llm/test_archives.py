"""ARC files of both versions, converted to WARC and read back."""

import gzip
import hashlib

import pytest

from starloom.llm import archives


def arc(version, records, join=" "):
    body = f"{version} 0 test\n".encode() + archives.ARC_FIELDS[str(version).encode()] + b"\n"
    data = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(body) + body
    for uri, date, block in records:
        extra = "" if version == 1 else "200 abc - 0 t.arc "
        data += b"\n" + f"{uri} 192.0.2.7 {date} text/html {extra}{len(block)}\n".encode() + block
    return data + b"\n"


def test_convert_and_read_back(spark, workdir):
    head = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    long, other = b"\x00\xff\r\n\r\nWARC/1.1\n" * 20, b"z" * 150
    first = [("http://a.test/", "20050101000000", head + long), ("http://b.test/", "20040101000000", head + long), ("http://c.test/", "20050101000001", head + b"short"),
             ("http://d.test/", "20050101000002", head + b"short"), ("http://e.test/é", "20050101000003", head), ("ftp://f.test/", "20050101000004", other)]
    second = [("http://g.test/", "20060101000000", head + long), ("http://h.test/", "20060101000001", head + other)]
    import os
    os.makedirs(f"{workdir}/arc")
    with open(f"{workdir}/arc/one.arc", "wb") as f:
        f.write(arc(1, first))
    with gzip.open(f"{workdir}/arc/two.arc.gz", "wb") as f:
        f.write(arc(2, second))
    for rows in (100_000, 0):
        out = f"{workdir}/warc{rows}"
        archives.convert_arc(spark, f"{workdir}/arc", out, broadcast_rows=rows)
        got = {r["fields"].get("warc-target-uri"): r for r in archives.read_warc(spark, out).collect()}
        assert len(got) == 9 and sum(1 for _ in archives.read_warc(spark, out).collect()) == 10
        ids = {u: r["fields"]["warc-record-id"] for u, r in got.items()}
        for uri, date, block in first + second:
            r, payload = got[uri], block.removeprefix(head)
            assert r["fields"]["warc-payload-digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
            assert r["fields"]["warc-date"].replace("-", "").replace(":", "").replace("T", "") == date + "Z"
            refers = {"http://a.test/": "http://b.test/", "http://g.test/": "http://b.test/", "http://h.test/": "ftp://f.test/"}.get(uri)
            assert r["fields"]["warc-type"] == ("revisit" if refers else "resource" if uri[0] == "f" else "response")
            assert r["fields"].get("warc-refers-to") == (refers and ids[refers])
            assert bytes(r["payload"]) == (b"" if refers else payload) and bytes(r["head"]) == (b"" if uri[0] == "f" else head)


def test_broken_archives():
    with pytest.raises(ValueError, match="ends inside"):
        list(archives.arc_records("x", arc(1, [("u", "20050101000000", b"abc")])[:-3]))
    with pytest.raises(ValueError, match="does not fit"):
        list(archives.arc_records("x", arc(1, []) + arc(2, [("u", "20050101000000", b"abc")]).split(b"\n", 4)[4]))
    assert list(archives.arc_records("x", b"")) == []
