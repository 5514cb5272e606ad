"""Piece counts against a plain greedy longest match."""

import os
import random

from starloom.llm import wordpiece


def greedy(word, vocabulary):
    pieces = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        at, pieces = end, pieces + 1
    return pieces


def test_counts_equal_greedy_match():
    rnd = random.Random(2)
    for _ in range(300):
        vocabulary = {bytes(rnd.choices(b"abc", k=rnd.randint(1, 6))) for _ in range(rnd.randint(1, 12))}
        counter = wordpiece.PieceCounter(vocabulary)
        for _ in range(30):
            word = bytes(rnd.choices(b"abcd" if rnd.random() < 0.1 else b"abc", k=rnd.randint(0, 14)))
            assert counter.count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_token_counts(spark):
    vocabulary = wordpiece.byte_level_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Hello  world, tokenisation\nunbelievable", None, "", " \t", "naïve 東京 " * 50, "z" * 5000, "same same"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in wordpiece.token_counts(df, vocabulary).collect()}
    known = set(vocabulary)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        assert got[i] == (len(words), sum(greedy(b" " + w, known) for w in words))
    assert wordpiece.token_counts(df.limit(0), vocabulary).count() == 0
