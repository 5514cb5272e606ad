import random

import numpy as np
import pytest

from starloom.llm import ngram_join


def shingles(text, words):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ")
    found = [w for w in found.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ") if w]
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def plain(docs, words, percent):
    """Every pair compared; labels spread until they settle."""
    sets = [shingles(t, words) for _, t in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    low = [d for d, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return sorted((d, len(s), c) for (d, _), s, c in zip(docs, sets, low))


def made_up_texts(seed):
    """Texts with copies, slightly and heavily edited copies, a passage that a third of them quote, and odd ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(60):
        base = [word() for _ in range(rng.choice((3, 4, 5, 12, 40, 90, 200)))]
        if rng.random() < 0.35:
            at = rng.randrange(len(base))
            base[at:at] = passage
        texts.append(" ".join(base))
        for _ in range(rng.choice((0, 0, 1, 3, 6))):
            near = list(base)
            for _ in range(rng.choice((0, 1, 1, 2, 3, 5))):
                at = rng.randrange(len(near))
                near[at : at + rng.randrange(2)] = [word() for _ in range(rng.randrange(2))]
            texts.append(" ".join(near))
    base = [word() for _ in range(150)]
    for _ in range(120):  # a large group of near copies, many of them just too far apart
        near = list(base)
        for _ in range(rng.randrange(9)):
            near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += [None, "", " \t\n", "A b\x0bc", "a  b c", "a b", "É é", "é é", "same same same same same same", "same same same same"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("seed, group_size", [(1, 500_000), (2, 1000)])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, seed, group_size):
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", group_size)
    docs = made_up_texts(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = ngram_join.similar_groups(df).collect()
    assert sorted(map(tuple, got)) == plain(docs, 4, 85)


def test_rare_part_of_regions_always_meets():
    """Any two linked sets share one of their rarest n-grams, whatever the order of rarity."""
    rng = np.random.default_rng(3)
    for _ in range(3000):
        common, a, b = rng.integers(1, 120), *rng.integers(0, 14, 2)
        if 100 * common < 85 * (common + a + b):
            continue
        tokens = rng.permutation(common + a + b)
        x, y = np.sort(tokens[: common + a]), np.sort(np.r_[tokens[:common], tokens[common + a :]])
        order = rng.permutation(common + a + b)
        chosen = [set(sorted(s[: ngram_join.region(len(s), 85)], key=lambda t: order[t])[: ngram_join.rare(len(s), 85)]) for s in (x, y)]
        assert chosen[0] & chosen[1]


def test_repeated_rows_other_columns_and_empty_tables(spark):
    text = " ".join(f"v{i}" for i in range(30))
    rows = [(5, text, 1, "x"), (5, text, 1, "x"), (3, text + " more", 2, "y"), (None, text, 3, "z"), (5, "other text of its own", 4, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, node int, grp string")
    got = sorted(map(tuple, ngram_join.similar_groups(df).collect()), key=str)
    assert got == [(3, 28, 3), (5, 2, 5), (5, 27, 3), (5, 27, 3), (None, 27, 3)]
    assert ngram_join.similar_groups(df.where("node > 9")).collect() == []


def test_long_texts_are_read_in_slices():
    text = " ".join(f"w{i % 700}" for i in range(3000)).encode()
    whole = ngram_join.shingle_set(text, 4)
    assert (ngram_join.shingle_set(text, 4, size=50) == whole).all() and len(whole) == 700
