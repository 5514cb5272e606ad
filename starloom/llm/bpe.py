"""BPE encoding and decoding with a lexicon of frequent words.

The corpus's most frequent words are compiled, with their token ids, into a
minimal acyclic transducer: words share prefixes and suffixes, and the outputs
on the arcs of a word's path add up to its number in the table of ids. The
file is mapped into memory by the workers. Words outside the lexicon are merged
pair by pair, so the ids are those of the vocabulary's own tokenizer.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import re
import sys
import tempfile
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrow import slices
from starloom.session import checkpoint_root, ship_library

SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WORD_END = "</w>"
CACHED_WORDS = 1 << 17
LONG_WORD = 64
SLICE_BYTES = 2 << 20  # of text whose words are held at once


def _characters(category: str, last: int) -> str:
    """All characters up to ``last`` whose Unicode category begins so, as ranges for an expression."""
    found = [c for c in range(last + 1) if unicodedata.category(chr(c)).startswith(category)]
    starts = [c for c, before in zip(found, [-2, *found]) if c != before + 1]
    ends = [c for c, after in zip(found, [*found[1:], -2]) if c + 1 != after]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


def _patterns(last: int) -> tuple[re.Pattern, re.Pattern]:
    """For texts of characters up to ``last``: a word, and a character that Python's Unicode tables lack.

    A word is a run of letters, one digit, a contraction's ending or a run of other characters.
    """
    letters, digits = _characters("L", last), _characters("N", last)
    word = re.compile(f"[{letters}]+|[{digits}]|'(?:s|t|re|ve|m|ll|d)|[^{SPACE}{letters}{digits}]+")
    return word, re.compile(f"[{_characters('Cn', last)}]")


class WordBpe:
    """A vocabulary of byte-pair merges within words that end in ``</w>``, from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.file = f.read()
        spec = json.loads(self.file)
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (1 + max(*self.ids.values(), *self.special.values()))
        for name, i in (self.ids | self.special).items():
            self.names[i] = name
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.char_of = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        chars = [self.char_of[b] for b in range(256)]
        self.parts = [*chars, *(c + WORD_END for c in chars), *map("".join, self.ranks)]  # by number: bytes, last bytes, merges
        number = {p: i for i, p in reversed(list(enumerate(self.parts)))}
        pairs = np.array([number[a] << 32 | number[b] for a, b in self.ranks] or [-1], np.int64)
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.merged = np.array([number[a + b] for a, b in self.ranks], np.int64)
        self.part_ids = np.array([self.ids.get(p, -1) for p in self.parts], np.int32)

    def words(self, text: str) -> list[str]:
        """The text's words in lower case; special tokens in the text are kept whole."""
        if not hasattr(self, "special_pattern"):
            self.common, self.any = _patterns(0xFFFF), _patterns(sys.maxunicode)  # the longer tables are slower
            self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        if text.isascii() and "<|" not in text:
            return self.common[0].findall(text.lower())
        words = []
        for i, part in enumerate(self.special_pattern.split(text)):
            words += [part] if i % 2 else self._split(part)
        return words

    def _split(self, text: str) -> list[str]:
        """Words of a text without special tokens: composed, and in lower case without regard to a sigma's place.

        Libraries know different versions of Unicode. A text with characters
        that Python's tables lack is split by the tokenizer itself.
        """
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        word, new = self.common if len(folded.encode("utf-16-le")) == 2 * len(folded) else self.any
        if not new.search(folded):
            return word.findall(folded)
        if not hasattr(self, "library"):
            self.library = Tokenizer.from_str(self.file)
        byte_of = {c: b for b, c in self.char_of.items()}
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(byte_of[c] for c in piece).decode() for piece, _ in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of numbered parts; pairs that never merge come last."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.ranks))

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, as ``merge`` finds them, for many words at once.

        Each step joins one pair in every word that still has one, so words of
        as many parts stay together, and shorter words join them on the way down.
        """
        result: list[list[int]] = [[]] * len(words)
        of_length: dict[int, list[int]] = {}
        coded = [w.encode() for w in words]
        for i, (word, code) in enumerate(zip(words, coded)):
            if len(code) > LONG_WORD or word in self.special:
                result[i] = self.merge(word)
            else:
                of_length.setdefault(len(code), []).append(i)
        none = len(self.ranks)
        row, parts, ranks = np.zeros(0, np.int64), np.zeros((0, LONG_WORD), np.int64), np.zeros((0, LONG_WORD), np.int64)
        for width in range(LONG_WORD, 0, -1):
            if new := of_length.get(width):
                fresh = np.frombuffer(b"".join(coded[i] for i in new), np.uint8).reshape(-1, width).astype(np.int64)
                fresh[:, -1] += 256
                row, parts = np.r_[row, new], np.r_[parts, fresh]
                ranks = np.r_[ranks, np.c_[self._rank(fresh[:, :-1], fresh[:, 1:]), np.full(len(new), none)]]
            best = ranks.argmin(1)
            joins = ranks[np.arange(len(row)), best] < none
            for i, ids in zip(row[~joins].tolist(), self.part_ids[parts[~joins]].tolist()):
                result[i] = [t for t in ids if t >= 0]
            row, parts, ranks, best = row[joins], parts[joins], ranks[joins], best[joins]
            at = np.arange(len(row))
            parts[at, best] = self.merged[ranks[at, best]]
            parts = parts[np.arange(width) != best[:, None] + 1].reshape(len(row), width - 1)
            ranks = ranks[np.arange(width) != best[:, None]].reshape(len(row), width - 1)
            for left in (best - 1, best):  # the pairs that the joined part is now in
                on = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[on, left[on]] = self._rank(parts[on, left[on]], parts[on, left[on] + 1])
        return result

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, by joining its best-ranked neighbours, leftmost first, until none is left.

        Pairs wait in a heap; those whose parts have since changed are passed
        over, so the time grows almost linearly with the word.
        """
        if word in self.special:
            return [self.special[word]]
        parts = list(map(self.char_of.__getitem__, word.encode()))
        parts[-1] += WORD_END
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if j == end or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (found := self.ranks.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(waiting, (found, left))
        return [self.ids[p] for p in parts if p in self.ids]


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The minimal transducer of the given words, as an uncompressed archive of arrays.

    Words are added in order; once a word is left behind, its states are
    replaced by equal ones that exist already. ``keys`` holds state and byte of
    each arc, ``targets`` and ``outputs`` what it leads to and adds.
    """
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    register: dict[tuple, int] = {}
    arcs: list[dict[int, int]] = []  # of the finished states
    finals: list[bool] = []
    path: list[tuple[dict[int, int], bool]] = [({}, False)]  # the last word's states, not finished yet

    def finish(depth: int) -> None:
        while len(path) > depth + 1:
            out, final = path.pop()
            key = (final, *out.items())
            if key not in register:
                register[key] = len(arcs)
                arcs.append(out)
                finals.append(final)
            path[-1][0][last[len(path) - 1]] = register[key]

    last = b""
    for word, _ in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        finish(common)
        path += [({}, False) for _ in word[common:]]
        path[-1] = (path[-1][0], True)
        last = word
    finish(0)
    arcs.append(path[0][0])
    finals.append(path[0][1])
    below = []  # words that can be completed from each state
    keys, targets, outputs = [], [], []
    for state, out in enumerate(arcs):
        total = int(finals[state])
        for byte, target in sorted(out.items()):
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(total)
            total += below[target]
        below.append(total)
    buffer = io.BytesIO()
    flat = [i for _, ids in words for i in ids]
    parts = (keys, targets, outputs, finals, np.cumsum([0] + [len(ids) for _, ids in words]), flat)
    np.save(buffer, np.array([len(p) for p in parts], np.int64))
    np.save(buffer, np.concatenate([np.asarray(p, np.int64) for p in parts]).astype(np.uint32))
    return buffer.getvalue()


class _Numbers(dict):
    """Words by number, in the order of their first look-up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Lexicon:
    """A compiled lexicon, mapped into memory from a file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            sizes = np.load(f)
            np.lib.format.read_magic(f)
            np.lib.format.read_array_header_1_0(f)
            flat = np.memmap(path, np.uint32, "r", f.tell(), (int(sizes.sum()),))
        self.keys, self.targets, self.outputs, self.finals, self.offsets, self.ids = np.split(flat, np.cumsum(sizes)[:-1])

    def find(self, words: list[str]) -> list[list[int] | None]:
        """Token ids of each word, or None if it is not in the lexicon. All words advance together, byte by byte."""
        coded = [w.encode() for w in words]
        length = np.array([len(w) for w in coded], np.int64)
        start = np.cumsum(length) - length
        flat = np.frombuffer(b"".join(coded), np.uint8)
        state = np.full(len(words), len(self.finals) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        alive, depth = np.arange(len(words)), 0
        while len(on := alive[length[alive] > depth]) and len(self.keys):
            key = (state[on] << 8 | flat[start[on] + depth]).astype(np.uint32)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            state[on[~known]] = -1
            on, at = on[known], at[known]
            state[on], number[on] = self.targets[at], number[on] + self.outputs[at]
            alive, depth = on, depth + 1
        found = (state >= 0) & (self.finals[state] > 0) if len(self.keys) else np.zeros(len(words), bool)
        return [self.ids[self.offsets[n] : self.offsets[n + 1]].tolist() if ok else None for n, ok in zip(number, found)]


def frequent_words(docs: DataFrame, bpe, size: int, text_col: str) -> list[str]:
    """At most ``size`` of the most frequent words of all texts.

    The cut is made at a frequency that few enough words reach, found from the
    number of words per frequency class, so only the chosen words are collected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for b in slices(batches, SLICE_BYTES):
            for text in b.column(0):
                counts.update(bpe.value.words(text.as_py() or ""))
            if len(counts) > CACHED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    checkpoint_root(docs.sparkSession)
    counted = docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    classed = counted.select("word", F.floor(F.log2("n") * 16).alias("class")).checkpoint()
    total, cut = 0, None
    for r in sorted(classed.groupBy("class").count().collect(), reverse=True):
        total += r["count"]
        if total > size:
            break
        cut = r["class"]
    return [] if cut is None else [r["word"] for r in classed.where(F.col("class") >= cut).select("word").collect()]


def _share_lexicon(spark: SparkSession, data: bytes) -> str:
    """Send the compiled lexicon to every executor; returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="starloom-lexicon-"), name)
    with open(path, "wb") as f:
        f.write(data)
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids", lexicon_words: int = 1 << 17) -> DataFrame:
    """All rows with the token ids of their text in ``ids_col`` (array of int), in place of a column of that name.

    A null text gives no ids. ``lexicon_words`` bounds the compiled lexicon;
    it changes the speed only. The vocabulary and the lexicon, a few MB each,
    go to every executor.
    """
    spark = docs.sparkSession
    ship_library(spark)
    own = WordBpe(vocabulary_path)
    bpe = spark.sparkContext.broadcast(own)
    frequent = frequent_words(docs, bpe, lexicon_words, text_col)
    lexicon_file = _share_lexicon(spark, compile_lexicon(dict(zip(frequent, own.merge_all(frequent)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, number, flat, ends = Lexicon(SparkFiles.get(lexicon_file)), _Numbers(), array("i"), array("q", [0])
        for b in slices(batches, SLICE_BYTES):
            texts = [bpe.value.words(t.as_py() or "") for t in b.column(b.schema.get_field_index(text_col))]
            used = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
            new = list(islice(number, len(ends) - 1, None))
            found = lexicon.find(new)
            merged = iter(bpe.value.merge_all([w for w, ids in zip(new, found) if ids is None]))
            for ids in found:
                flat.extend(next(merged) if ids is None else ids)
                ends.append(len(flat))
            length = np.diff(np.array(ends))
            taken = pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), pa.array(np.array(flat, np.int32))).take(pa.array(used))
            per_text = np.r_[0, np.cumsum(length[used])][np.r_[0, np.cumsum([len(w) for w in texts])].astype(np.int64)]
            result = pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), taken.flatten())
            yield pa.RecordBatch.from_arrays([*b.columns, result], names=[*b.schema.names, ids_col])
            if len(number) > CACHED_WORDS:
                number, flat, ends = _Numbers(), array("i"), array("q", [0])

    rows = docs.drop(ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, `{ids_col}` array<int>")


def decode(rows: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """All rows with the tokens of ``ids_col``, joined by spaces, in ``text_col``. Null ids give an empty text."""
    spark = rows.sparkSession
    ship_library(spark)
    names = spark.sparkContext.broadcast(WordBpe(vocabulary_path).names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(names.value, pa.string())
        for b in slices(batches, SLICE_BYTES):
            ids = b.column(b.schema.get_field_index(ids_col)).fill_null([])
            offsets = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))].astype(np.int32)
            named = pa.ListArray.from_arrays(pa.array(offsets), tokens.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*b.columns, pc.binary_join(named, " ")], names=[*b.schema.names, text_col])

    kept = rows.drop(text_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, `{text_col}` string")
