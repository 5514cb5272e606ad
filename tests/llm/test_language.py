"""Language identification: exact code lengths against a plain context tree, and held-out accuracy."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import language

SAMPLES = {"en": "the cat and the dog were in the house of the king", "de": "der hund und die katze waren im haus für könige"}


def plain_cost(data, at, counts, min_count, all_counts):
    """-log2 of a byte's probability by recursion from the longest kept context, with exclusion."""
    def probabilities(context):
        shorter = probabilities(context[1:]) if context else {b: 1 / 256 for b in range(256)}
        times = counts.get(context, {})
        if not times:
            return shorter
        total, distinct = sum(times.values()), len(times)
        left = sum(p for b, p in shorter.items() if b not in times)
        return {b: times[b] / (total + distinct) if b in times else distinct / (total + distinct) * shorter[b] / left for b in range(256)}

    context = data[at - 3 : at]
    while not any(sum(c.get(context, {}).values()) >= (min_count if len(context) == 3 else 1) for c in all_counts):
        context = context[1:]
    return -math.log2(probabilities(context)[data[at]])


def test_code_lengths_equal_plain_tree():
    trained, trees = {}, {}
    for lang, text in SAMPLES.items():
        data = language.folded(text)
        grams, n = np.unique(language._grams(np.frombuffer(data, np.uint8)), return_counts=True)
        trained[lang] = (grams, n)
        tree = trees[lang] = {}
        for at in range(3, len(data)):
            for k in range(4):
                tree.setdefault(data[at - k : at], {}).setdefault(data[at], 0)
                tree[data[at - k : at]][data[at]] += 1
    model = language.ContextModel(trained, 2)
    asked = [language.folded(t) for t in ("the dog für", "zzz", "haus of könige qq", "a")]
    got = model.code_lengths(asked)
    for i, data in enumerate(asked):
        for k, lang in enumerate(model.languages):
            want = sum(plain_cost(data, at, trees[lang], 2, trees.values()) for at in range(3, len(data)))
            assert math.isclose(got[i][k], want, rel_tol=1e-5)


def test_memory_grows_with_what_each_language_has_seen():
    rnd = np.random.default_rng(4)

    def stored(languages):
        counts = {}
        for k in range(languages):  # scripts of their own: no language shares contexts with another
            data = rnd.integers(128 + 4 * k, 132 + 4 * k, 20_000).astype(np.uint8)
            counts[f"l{k}"] = np.unique(language._grams(data), return_counts=True)
        model = language.ContextModel(counts, 8)
        model.code_lengths([b"   abc "])
        return sum(part.nbytes for tree in model.trees for level in tree.levels for part in level)

    assert stored(24) < 13 * stored(2)


def test_odd_texts(spark):
    rows = [(i, t, x, "clash") for i, (t, x) in enumerate([*((v, k) for k, v in SAMPLES.items()), (None, "en"), ("", None), ("12 34 !?", "de"), ("٣٤", None), ("der hund", None), ("東京", None), ("the " * 90000, None)])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(df, language.train(df)).collect()}
    assert [got[i][0] for i in (0, 1, 2, 3, 4, 5, 6, 8)] == ["en", "de", "und", "und", "und", "und", "de", "en"]
    assert got[7][0] in ("en", "de") and all(0 <= s <= 1 for _, s in got.values())
    none = language.identify(df, language.train(df.limit(0)))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_every_language_is_sampled_up_to_the_bound(spark):
    rnd = random.Random(3)
    def text(n):
        return "".join(rnd.choice("abcdefgh ") for _ in range(n))

    rows = [("copies", t) for t in [text(3000)] * 500 + [text(100) for _ in range(200)]]
    rows += [("long", text(60_000)) for _ in range(3)] + [("mixed", text(n)) for n in [90_000] + [50] * 400] + [("small", text(700)), ("empty", "")]
    model = language.train(spark.createDataFrame(rows, "lang string, text string").repartition(5), sample_chars=10_000)
    used = {lang: int(n.sum()) for lang, (_, n) in model.counts.items()}
    assert used["empty"] == 0 and 500 < used["small"] <= 710
    assert 8_000 < used["copies"] < 16_000 and 50_000 < used["long"] <= 60_010 and used["mixed"] > 8_000


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out), sample_chars=200_000)
    rows = language.identify(docs.where(held_out & F.col("lang").isNotNull()), model).select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows) > 100
