"""Importance resampling of a corpus towards a target distribution.

Texts are seen as bags of hashed word n-grams. A bucket that is more frequent
in the target texts than in the corpus has a positive gain, and a text's weight
is the sum of the gains of its n-grams, read from one array. Adding Gumbel
noise to the weights turns "the k highest scores" into a draw without
replacement in proportion to the weights.

The k-th highest score is found without sorting the corpus. Scores are sorted
once within partitions. Each step takes the median of every partition's
remaining rows and the median of these, weighted by how many rows remain: at
least a quarter of them lies on either side, so every step discards a fixed
share, until the cut-off is exact. Only the drawn rows are sorted globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow import slices
from starloom.llm.words import ALPHANUMERIC, SLICE, word_slices
from starloom.operators.keys import assign_surrogate_key
from starloom.session import checkpoint_root, ship_library

BUCKETS = 10_000
#: Longest n-gram, in words.
LONGEST = 3


def ngram_buckets(text: bytes | None, size: int = SLICE) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to 3 words of a UTF-8 text, repeats included; the first array of each slice has its single words.

    A checksum can be continued, so an n-gram's comes from the one of its first words, without joining them.
    """
    before: list[bytes] = []
    for words in word_slices(text, ALPHANUMERIC, size):
        spaced = before + [b" " + w for w in words]
        new = len(words)
        sums = [crc32(w[1:]) for w in spaced]
        yield np.array(sums[len(spaced) - new :], np.int64) % BUCKETS
        for n in range(1, LONGEST):
            sums = list(map(crc32, spaced[n:], sums))  # the run that starts at each word, now one word longer
            yield np.array(sums[max(0, len(sums) - new) :], np.int64) % BUCKETS
        before = spaced[-(LONGEST - 1) :]


def bucket_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(bucket, n): how many n-grams of all texts fall into each bucket. Every task adds up its own rows first."""
    ship_library(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        waiting, size = [], 0  # counted together, as most texts have fewer n-grams than there are buckets
        for b in slices(batches):
            for found in chain.from_iterable(ngram_buckets(text.as_py()) for text in b.column(0)):
                waiting.append(found)
                size += len(found)
                if size > SLICE:
                    total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, text_col: str = "text") -> np.ndarray:
    """Per bucket 1000 times the log ratio of its smoothed frequencies in target and corpus, rounded down.

    The array has one number a bucket, whatever the size of the tables.
    """
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, table in ((s, corpus), (t, target)):
        for bucket, n in bucket_counts(table, text_col).collect():
            counts[bucket] = n
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def text_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, n_features, weight) per row; a text without words has no features and weight 0."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            out = np.zeros((3, b.num_rows), np.int64)
            for i, text in enumerate(b.column(1)):
                for k, found in enumerate(ngram_buckets(text.as_py())):
                    out[:, i] += (len(found) if k % LONGEST == 0 else 0, len(found), gains[found].sum())
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, out)], names=[id_col, "n_words", "n_features", "weight"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, fixed by seed and id. A row without an id counts as one with an empty id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def _key(score: Column, row_id: Column) -> Column:
    """Sorts rows by falling score, then rising id."""
    return F.struct((-score).alias("falling"), row_id.alias("id"))


def cut_off(rows: DataFrame, k: int) -> Column | None:
    """The ``key`` of the k-th row in rising order, as a literal; None if k is 0. There are at least k rows.

    ``rows`` is sorted by ``key`` within each ``part``, where ``pos`` rises by one a row. One median a partition is
    gathered in a step, and one row of it reaches Spark's driver process. Rows may repeat a key.
    """
    if not k:
        return None
    remaining, before = rows, 0  # ``before``: rows that are known to come before the remaining ones
    id_type = rows.schema["key"].dataType["id"].dataType
    while True:
        spans = remaining.groupBy("part").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
        medians = remaining.join(spans, "part").where("pos = first + (n - 1) div 2").select("key", "n")
        up_to = F.sum("n").over(Window.orderBy("key"))
        middle = medians.select("key", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy()).alias("all")).where("2 * up_to >= all")
        score, row_id = middle.agg(F.min("key").alias("key")).select("key.*").first()
        pivot = F.struct(F.lit(score).alias("falling"), F.lit(row_id).cast(id_type).alias("id"))
        less, equal = remaining.agg(F.count_if(F.col("key") < pivot), F.count_if(F.col("key") == pivot)).first()
        if k <= before + less:
            remaining = remaining.where(F.col("key") < pivot)
        elif k <= before + less + equal:
            return pivot
        else:
            remaining, before = remaining.where(F.col("key") > pivot), before + less + equal


def resample(docs: DataFrame, target: DataFrame, percent: float = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, more likely the more they resemble the target texts.

    Returns (id_col, n_features, weight, score, rank), one row per document; ``rank`` is 1, 2, 3... by falling score, then
    rising id, and null for documents that were not drawn. Null and empty texts have no words. Without target texts, all
    gains follow the corpus alone. Rows that repeat an id share its noise and are drawn one by one; the number drawn is exact.
    """
    checkpoint_root(docs.sparkSession)
    weights = text_weights(docs, bucket_gains(docs, target, text_col), id_col, text_col)
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed)).withColumn("long_enough", F.col("n_words") >= min_words)
    scored = scored.withColumn("key", _key(F.col("score"), F.col(id_col))).sortWithinPartitions(F.desc("long_enough"), "key")
    scored = scored.withColumn("part", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id()).checkpoint()
    candidates = scored.where("long_enough")
    k = math.floor(percent * candidates.count() / 100)
    cut = cut_off(candidates.select("part", "pos", "key"), k)
    drawn = F.lit(False) if cut is None else F.col("long_enough") & (F.col("key") <= cut)
    columns = [id_col, "n_features", "weight", "score"]
    ranked = assign_surrogate_key(scored.where(drawn).select(*columns), "rank", [F.desc("score"), id_col, "n_features"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))  # rows equal to the last one drawn may exceed the number
    return ranked.select(*columns, "rank").union(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint")))
