"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes. A byte's
probability comes from the longest context that has seen it; every shorter
step costs an escape, and bytes already refused by the longer context are left
out (exclusion). The counts are frozen after training, so the exact code length
of a byte after a context is a constant. Each language stores only the contexts
and bytes it has seen, and a text's code length is the sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import slices
from starloom.session import ship_library

ORDER = 3
UNKNOWN = "und"
#: ASCII letters in lower case; other ASCII characters separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
START = b" " * ORDER
CHUNK = 1 << 21
#: Texts are sampled by their place among so many, which follows from their hash; so many buckets of places are summed at once.
PLACES, BUCKETS = 1 << 36, 1 << 12


def folded(text: str | None) -> bytes:
    """The text's letters as lower-case UTF-8 words with single spaces, or nothing if it has no letter."""
    if not text:
        return b""
    data = text.encode() if text.isascii() else text.lower().encode()
    words = data.translate(FOLD).split()
    if not words or not (any(w.isascii() for w in words) or any(map(str.isalpha, text))):
        return b""
    return START + b" ".join(words) + b" "


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


def _stretches(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """The texts in turn, as lists of (number, part) with about CHUNK bytes each; long texts come in several parts."""
    stretch, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - ORDER, CHUNK):
            part = text[at : at + CHUNK + ORDER]
            stretch.append((i, part))
            size += len(part)
            if size >= CHUNK:
                yield stretch
                stretch, size = [], 0
    if stretch:
        yield stretch


class ByteTree:
    """The frozen contexts of one language: what each seen gram and each escape from a context costs.

    ``kept`` are the contexts of ORDER bytes to use. Only what the language has
    seen is stored.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray, kept: np.ndarray):
        grams = grams.astype(np.int64)
        self.levels: list[tuple[np.ndarray, ...]] = []  # per length: grams, their probabilities, contexts, their escape factors
        for length in range(ORDER + 1):
            used = np.isin(grams >> 8, kept) if length == ORDER else np.ones(len(grams), bool)
            seen, at = np.unique(grams[used] & (1 << 8 * length + 8) - 1, return_inverse=True)
            times = np.bincount(at, n[used], len(seen))
            contexts, of = np.unique(seen >> 8, return_inverse=True)
            distinct = np.bincount(of, minlength=len(contexts))
            total = np.bincount(of, times, len(contexts)) + distinct
            refused = np.bincount(of, self.probabilities(seen), len(contexts))  # what shorter contexts give to the bytes seen here
            escape = distinct / total / np.maximum(1 - refused, 1e-12)
            self.levels.append((seen, times / total[of], contexts, escape))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each gram's last byte after the bytes before it, by the levels there are."""
        found = np.full(len(grams), 1 / 256)
        for length, (seen, share, contexts, escape) in enumerate(self.levels):
            if len(seen):
                gram = grams & (1 << 8 * length + 8) - 1
                row = np.minimum(np.searchsorted(contexts, gram >> 8), len(contexts) - 1)
                found *= np.where(contexts[row] == gram >> 8, escape[row], 1.0)
                row = np.minimum(np.searchsorted(seen, gram), len(seen) - 1)
                found = np.where(seen[row] == gram, share[row], found)
        return found


class ContextModel:
    """Frozen byte statistics of several languages.

    ``counts`` maps a language to its distinct grams (context and byte) and
    how often each occurs. Contexts of ORDER bytes are kept if some language
    has seen them ``min_count`` times; other texts are scored by their shorter
    contexts. The trees are built on first use, on the workers.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], min_count: int):
        self.languages = sorted(counts)
        self.counts, self.min_count, self.trees = counts, min_count, None

    def _build(self) -> None:
        kept = np.zeros(0, np.int64)
        for grams, n in self.counts.values():
            context, at = np.unique(grams.astype(np.int64) >> 8, return_inverse=True)
            kept = np.union1d(kept, context[np.bincount(at, n, len(context)) >= self.min_count])
        self.trees = [ByteTree(*self.counts[lang], kept) for lang in self.languages]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each folded text under each language. An empty text has none.

        Each gram that occurs in a stretch of texts is looked up once per language.
        """
        if self.trees is None:
            self._build()
        bits = np.zeros((len(texts), len(self.languages)))
        for stretch in _stretches(texts):
            grams = [_grams(np.frombuffer(part, np.uint8)) for _, part in stretch]
            text = np.repeat([i for i, _ in stretch], list(map(len, grams)))
            distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
            first = stretch[0][0]
            for k, tree in enumerate(self.trees):
                cost = -np.log2(np.maximum(tree.probabilities(distinct.astype(np.int64)), 1e-30))
                sums = np.bincount(text - first, cost[at])
                bits[first : first + len(sums), k] += sums
        return bits

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language with the shortest code for each text, and its probability among all languages."""
        coded = [folded(t) for t in texts]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths(coded)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        known = np.array([bool(t) for t in coded], bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0)


def _by_language(values: dict[str, int], other: int) -> Column:
    chosen = F.lit(other).cast("long")
    for lang, value in values.items():
        chosen = F.when(F.col("lang") == lang, F.lit(value).cast("long")).otherwise(chosen)
    return chosen


def _sample_ends(rows: DataFrame, sample_chars: int) -> dict[str, int]:
    """For each language the place before which its distinct texts have about ``sample_chars`` characters, or PLACES if all have fewer.

    The places are summed in buckets. Where the bucket that reaches the sample
    is large, it is divided again.
    """
    ends: dict[str, int] = {}
    taken: dict[str, int] = {}
    starts: dict[str, int] = {}  # of the buckets to divide
    width = PLACES
    while width > 1 and (starts or not ends):
        open_rows = rows
        if starts:
            start = _by_language(starts, PLACES)
            open_rows = rows.where((F.col("place") >= start) & (F.col("place") < start + width))
        width //= BUCKETS
        sizes = open_rows.groupBy("lang", "hash", "place").agg(F.first(F.length("text")).alias("n")) \
            .groupBy("lang", F.floor(F.col("place") / width).alias("bucket")).agg(F.sum("n").alias("n")).orderBy("lang", "bucket").collect()
        starts = {}
        done = set()
        for lang, bucket, n in sizes:
            if lang in done:
                continue
            ends.setdefault(lang, PLACES)
            total = taken.get(lang, 0) + n
            if total >= sample_chars:
                done.add(lang)
                ends[lang] = (bucket + 1) * width
                if n > sample_chars // 8 and width > 1:
                    starts[lang] = bucket * width
                    continue
            taken[lang] = total
        if not sizes:
            break
    return ends


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_chars: int = 4_000_000, min_count: int = 8) -> ContextModel:
    """Learn the byte statistics of every language in ``lang_col``; null languages and texts are skipped.

    About ``sample_chars`` characters per language are used, from one copy of
    each text, in the order of the texts' hashes; a language with fewer is used
    whole, and the last text taken is not cut. Grams are counted on the workers,
    and only the counts, bounded by the sample, reach the driver.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null") \
        .withColumn("hash", F.xxhash64("text")).withColumn("place", F.pmod("hash", F.lit(PLACES)))
    ends = _sample_ends(rows, sample_chars)
    picked = rows.where(F.col("place") < _by_language(ends, 0)).groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                texts.setdefault(lang, []).append(folded(text))
            for lang, parts in texts.items():
                data = np.frombuffer(b"".join(parts), np.uint8)
                grams, n = np.unique(_grams(data), return_counts=True) if len(data) > ORDER else (np.zeros(0), np.zeros(0))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    counted = picked.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    lang = np.array(counted["lang"].to_pylist(), object)
    gram, n = counted["gram"].to_numpy().astype(np.uint32), counted["n"].to_numpy()
    return ContextModel({x: (gram[lang == x], n[lang == x]) for x in ends}, min_count)


def identify(docs: DataFrame, model: ContextModel, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``lang_pred`` and ``score`` (0 to 1) in place of columns of those names.

    A text that is null or has no letter is ``und`` with score 0. Only the
    text decides. The model is broadcast; its size is bounded by the sample.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            lang, score = shared.value.predict(b.column(b.schema.get_field_index(text_col)).to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lang, pa.string()), pa.array(score)], names=[*b.schema.names, "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
