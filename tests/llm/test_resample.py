import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starloom.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(docs, target, percent=5, min_words=20):
    """The definition, one document at a time."""
    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in range(10000)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = order[: math.floor(percent * len(order) / 100)]
    return rows, drawn


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "ß", "naïve", "C3PO", "一二", "x-y", "a_b"]
    return [" ".join(rng.choices(words, k=rng.choice((0, 1, 2, 19, 20, 21, 60)))) for _ in range(n)]


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_equals_the_definition(spark, percent):
    docs = list(enumerate(made_up_texts(600, 1))) + [(900, None), (901, ""), (902, "...")]
    target = made_up_texts(20, 2)[:10] + ["w1 w2 w3 " * 50, None]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    out = resample.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    rows, drawn = plain(docs, target, percent)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in out) == sorted((i, f, w, s) for i, _, f, w, s in rows)
    assert [r.doc_id for r in sorted((r for r in out if r["rank"]), key=lambda r: r["rank"])] == [r[0] for r in drawn]
    assert sorted(r["rank"] for r in out if r["rank"]) == list(range(1, len(drawn) + 1))


def test_repeated_and_missing_ids_are_drawn_exactly(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text, 9, "x")] * 30 + [(None, text, 9, "y")] * 10, "doc_id long, text string, weight int, key string")
    out = resample.resample(docs, docs, percent=25).collect()
    assert len(out) == 40 and sorted(r["rank"] for r in out if r["rank"]) == list(range(1, 11))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample.resample(none, one).collect() == []
    assert [r["rank"] for r in resample.resample(one, none, percent=100).collect()] == [None]


def test_long_texts_are_read_in_slices():
    text = " ".join(made_up_texts(50, 3)).encode()
    got = Counter(int(b) for found in resample.ngram_buckets(text, 40) for b in found)
    assert got == Counter(features(text.decode())[1])
