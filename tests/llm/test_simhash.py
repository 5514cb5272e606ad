"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from starloom.llm import simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    ids = sorted(prints)
    root = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_link_roots_equals_all_pairs():
    rng = np.random.default_rng(3)
    for radius in (0, 1, 3, 4):
        cell = np.sort(rng.integers(0, 12, 400))
        base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64), axis=1)
        values = base[cell] ^ flips
        got = simhash.link_roots(cell, values, radius)
        for c in range(12):
            at = np.flatnonzero(cell == c)
            want = brute_groups({int(i): int(values[i]) for i in at}, radius)
            assert {int(i): int(got[i]) for i in at} == want


def test_groups_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(1)
    vocabulary = ["alpha", "béta", "Gamma", "delta", "eps", "zeta", "eta", "theta"]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.choice([1, 2, 3, 30, 400]))) for _ in range(60)]
    texts += [t.replace("eps", "EPS\n", 1) for t in texts[:20]] + [t + " end" for t in texts[:30]]
    texts += [None, "", " \t\n", "one", "One", "\x0bone\x0c", "a b c d", "x " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 64)
    links = simhash.fingerprint_links
    for size in (2048, 4):
        monkeypatch.setattr(simhash, "fingerprint_links", lambda fps, d, size=size: links(fps, d, size))
        got = {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicate_groups(df).collect()}
        prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
        assert {i: fp for i, (fp, _) in got.items()} == prints
        assert {i: c for i, (_, c) in got.items()} == brute_groups(prints, 3)
    kept = {r["doc_id"]: r for r in simhash.drop_near_duplicates(df).collect()}
    assert set(kept) == {c for _, c in got.values()} and kept[0]["text"] == texts[0] and kept[0]["fp"] == "clash"


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).count() == 0
    twice = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (7, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicate_groups(twice).collect())
    assert got == [(-1, 5), (5, 5), (5, 5), (7, 7)]
