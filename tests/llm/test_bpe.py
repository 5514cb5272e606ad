"""Token ids and decoded texts against the tokenizers library."""

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from starloom.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_every_character_alone_and_between_letters(library):
    own = bpe.WordBpe(PATH)
    wrong = []
    for c in map(chr, range(sys.maxunicode + 1)):
        if "\ud800" <= c <= "\udfff" or c > "\U00032000":
            continue
        text = f"a{c}b {c}"
        if [i for w in own.words(text) for i in own.merge(w)] != library.encode(text, add_special_tokens=False).ids:
            wrong.append(c)
    assert not wrong, (len(wrong), wrong[:50])


def test_many_words_merge_as_one_by_one():
    own, rnd = bpe.WordBpe(PATH), random.Random(3)
    words = ["".join(rnd.choices("aeinrst" + "xé東😀-", k=rnd.choice([1, 2, 3, 9, 30, 70]))) for _ in range(3000)]
    words += ["a", "a" * 64, "a" * 65, "ha" * 32, "<|endoftext|>", "a"]
    assert own.merge_all(words) == [own.merge(w) for w in words]
    assert own.merge_all([]) == []


def test_very_long_words_equal_library(library):
    own, rnd = bpe.WordBpe(PATH), random.Random(4)
    for word in ("".join(rnd.choices("aeinorst", k=60000)), "ab" * 40000, "a" * 70001, "東" * 20000):
        assert own.merge(word) == library.encode(word, add_special_tokens=False).ids


def test_lexicon_finds_its_words_only(tmp_path):
    rnd = random.Random(5)
    words = {"".join(rnd.choices("abcé", k=rnd.randint(1, 7))): [rnd.randrange(9) for _ in range(rnd.randint(0, 4))] for _ in range(900)}
    data = bpe.compile_lexicon(words)
    (tmp_path / "lexicon").write_bytes(data)
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    asked = [*words, "", "zz", "abcabcabcabcabc", "é" * 9, *("".join(rnd.choices("abcé", k=5)) for _ in range(300))]
    assert lexicon.find(asked) == [words.get(w) for w in asked]
    (tmp_path / "none").write_bytes(bpe.compile_lexicon({}))
    assert bpe.Lexicon(str(tmp_path / "none")).find(["a", ""]) == [None, None]
    ends = {f"{a}{b}": [1] for a in ("work", "walk", "talk") for b in ("ed", "ing", "s")}
    (tmp_path / "shared").write_bytes(bpe.compile_lexicon(ends))
    assert len(bpe.Lexicon(str(tmp_path / "shared")).finals) < 15  # suffixes are shared


def test_round_trip_equals_library(spark, library):
    rnd = random.Random(7)
    parts = ["Hello", "WORLD's", "don't", " 12 345", "naïve", "ΟΔΟΣ", "東京", "😀!!", "<|endoftext|>", "<|startoftext|>x", "<|", "ﬁ", "é", "İstanbul", " ", "\t\n", "--", "''s"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " "]) for _ in range(rnd.choice([1, 5, 60]))) for _ in range(150)]
    texts += [None, "", "  ", "word " * 20000, "x" * 3000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for size in (40, 1 << 16):
        got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(df, PATH, lexicon_words=size), PATH).collect()}
        for i, t in enumerate(texts):
            want = library.encode(t or "", add_special_tokens=False).ids
            assert got[i]["ids"] == want, repr(t)
            assert got[i]["decoded"] == library.decode(want, skip_special_tokens=False)
            assert got[i]["text"] == t
    assert bpe.decode(bpe.encode(df.limit(0), PATH), PATH).count() == 0
