"""Benchmark passages in documents, found by multi-pattern search over words.

The test strings are windows of consecutive benchmark words. As in the
algorithm of Wu and Manber, a table gives for each block of words how far the
search may skip before a window can end there; blocks that end a window select
a bucket of candidates, which are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import slices
from starloom.session import checkpoint_root, ship_library

#: Upper case to lower case; every other ASCII character but letters and digits to a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_WORDS = 3
PACK_CHARS = 2_000_000


def fold_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or b"").translate(FOLD).split()


class PassageSearch:
    """Finds the windows of ``items`` (id, text) in word lists. Tables are built on first use, on the workers."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.items, self.window, self.tables = items, window, None

    def _build(self) -> None:
        by_length: dict[int, dict[bytes, set]] = {}
        for item, text in self.items:
            words = fold_words(text)
            size = min(self.window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                by_length.setdefault(size, {}).setdefault(b" ".join(words[at : at + size]), set()).add(item)
        self.tables = []
        for size, patterns in by_length.items():
            block = min(BLOCK_WORDS, size)
            shift, buckets = {}, {}
            for pattern, found in patterns.items():
                words = pattern.split()
                for end in range(block, size + 1):
                    key = b" ".join(words[end - block : end])
                    shift[key] = min(shift.get(key, size), size - end)
                buckets.setdefault(key, {})[pattern] = found
            self.tables.append((size, block, shift, buckets))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of all window occurrences (first word, end exclusive), and the items they come from."""
        if self.tables is None:
            self._build()
        spans, items, join = [], set(), b" ".join
        for size, block, shift, buckets in self.tables:
            skip = size - block + 1
            end, n = size, len(words)
            while end <= n:
                key = join(words[end - block : end])
                move = shift.get(key, skip)
                if move == 0:
                    found = buckets[key].get(join(words[end - size : end]))
                    if found:
                        spans.append((end - size, end))
                        items |= found
                    move = 1
                end += move
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans in order, as one flat list of starts and ends."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", pack_chars: int = PACK_CHARS,
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Returns per row: id_col, n_words, ``spans`` (disjoint word ranges as a flat
    list of starts and exclusive ends) and ``items`` (distinct ids of the items
    found, unordered). An item shorter than a window is searched for whole; a
    null or wordless text matches nothing, and an item without an id marks
    words but is not listed. The benchmark is broadcast in packs of about
    ``pack_chars`` characters; a larger one is searched pack by pack, each over
    the result of the last.
    """
    spark = docs.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    tests = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    packs = max(1, math.ceil(total / pack_chars))
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, item_col)))
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast(f"array<{item_type}>").alias("items"))
    for k in range(packs):
        pack = tests.where(F.pmod(F.xxhash64("text"), F.lit(packs)) == k).distinct().collect()
        search = spark.sparkContext.broadcast(PassageSearch([(r["item"], bytes(r["text"])) for r in pack], window))
        if k:
            found = found.checkpoint()
        found = found.mapInArrow(_search(search, k == packs - 1), found.schema)
    return found.select(F.col("_id").cast(id_type).alias(id_col), "n_words", "spans", "items")


def _search(search, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search.value.find
        for b in slices(batches):
            n_words, spans, items = np.zeros(b.num_rows, np.int64), [], []
            old_spans, old_items = b.column(3).to_pylist(), b.column(4).to_pylist()
            for i, text in enumerate(b.column(1)):
                words = fold_words(text.as_py())
                at, found = find(words)
                n_words[i] = len(words)
                old = old_spans[i]
                spans.append(_merged(at + list(zip(old[::2], old[1::2]))))
                items.append(list(found.union(old_items[i]) - {None}))
            text = pa.nulls(b.num_rows, b.schema.field(1).type) if last else b.column(1)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), text, pa.array(n_words), pa.array(spans, b.schema.field(3).type), pa.array(items, b.schema.field(4).type)], names=b.schema.names)

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that repeat no benchmark window, all columns unchanged. Rows without an id are kept."""
    hit = find_passages(docs, benchmark, window, id_col, text_col).where(F.size("spans") > 0).select(id_col).distinct()
    return docs.join(hit, id_col, "left_anti").select(docs.columns)
