"""Benchmark passages against a brute-force search of every window."""

import random
import re

import pytest

from starloom.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        test = words_of(passage)
        size = min(window, len(test))
        for i in range(len(test) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == test[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(words), hit, found - {None}


@pytest.mark.parametrize("pack_chars", [2_000_000, 300])
def test_equals_brute_force(spark, pack_chars):
    rnd = random.Random(4)
    vocabulary = ["the", "of", "a", "Öl", "x1", "cat", "É"]
    def say(n):
        return " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, say(rnd.choice([3, 9, 10, 14, 30]))) for i in range(25)] + [(None, say(12)), (3, "Only, this!"), (90, None), (91, "?!"), (92, "")]
    texts = [say(rnd.choice([5, 80, 300])) for _ in range(25)]
    texts += [say(9) + " -- " + (t or "").upper().replace(" ", "\n* ") + " " + say(5) for _, t in items] + [None, "", "...", "only this only this"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items + items[:4], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_passages(docs, tests, pack_chars=pack_chars).collect()}
    assert len(got) == len(texts)
    clean = set()
    for i, t in enumerate(texts):
        n, hit, found = brute(t, items)
        spans = got[i]["spans"]
        marked = {w for a, b in zip(spans[::2], spans[1::2]) for w in range(a, b)}
        assert (got[i]["n_words"], marked, sorted(got[i]["items"])) == (n, hit, sorted(found))
        clean |= set() if hit else {i}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, tests).collect()} == clean


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = none.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_passages(none, tests).count() == 0
    assert decontaminate.find_passages(one, tests).first()["spans"] == []
