"""Near-duplicate detection by SimHash fingerprints compared as bit planes.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Two
fingerprints link when they differ in at most ``max_distance`` bits; groups are
the connected components of those links.

Finding the links is exact. The 64 bits are cut into ``max_distance + 2``
blocks. Two linked fingerprints differ in at most ``max_distance`` of them, so
at least two blocks agree, and every pair of blocks serves as a bucket key.
Inside a bucket, fingerprints are stored vertically (one long integer per bit
position) and all distances at one offset are counted at once with carry-save
bitwise counters, until every pair has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.graph import edge_components
from starloom.session import checkpoint_root, ship_library

BITS = 64
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: bit i is set if it is set in over half the shingle hashes.

    A text of fewer words than a shingle is one shingle; without words the
    fingerprint is zero. Long texts are hashed in slices of bounded size.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, WORDS_AT_ONCE):
        part = words[at : min(at + WORDS_AT_ONCE, last) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fp) per row; ``fp`` holds the 64 bits as a signed long. A null text has no words."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], names=[id_col, "fp"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fp bigint")


def _planes(values: np.ndarray) -> list[int]:
    """Bit planes: integer k holds bit k of every value, value i at position i."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits, axis=0, bitorder="little")
    return [int.from_bytes(packed[:, k].tobytes(), "little") for k in range(BITS)]


def _as_int(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")


def _positions(bits: int, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes((n + 7) // 8, "little"), np.uint8), bitorder="little"))


def _within(planes: list[int], shift: int, live: int, radius: int) -> int:
    """Which positions i of ``live`` hold values i and i + shift at most ``radius`` bits apart.

    The counter planes start at an offset that makes the carry out of the top
    plane mean "more than radius"; the loop ends once no pair is left.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counter = [live if start >> j & 1 else 0 for j in range(width)]
    for plane in planes:
        carry = (plane ^ plane >> shift) & live
        for j in range(width):
            counter[j], carry = counter[j] ^ carry, counter[j] & carry
        live &= ~carry
        if not live:
            break
    return live


def link_roots(cell: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Index of each value's root among the values linked with it, directly or not, in its cell.

    ``cell`` is sorted. Values are compared at growing offsets; once an offset
    exceeds the size of a cell, the cell's rows leave the planes.
    """
    n = len(values)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if n else np.zeros(0, int)
    size = np.repeat(np.diff(np.r_[starts, n]), np.diff(np.r_[starts, n]))
    rows, planes, shift, refresh = np.arange(n), [], 1, 1
    while True:
        if shift == refresh:
            rows = rows[size[rows] > shift]
            planes, refresh = _planes(values[rows]), 2 * shift
        if len(rows) <= shift:
            return root
        same = _as_int(cell[rows[shift:]] == cell[rows[:-shift]])
        if not same:
            return root
        near = _within(planes, shift, same, radius)
        if near:
            at = _positions(near, len(rows))
            a, b = rows[at], rows[at + shift]
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root[root] != root).any():
                    root = root[root]
        shift += 1


def _link_cells(radius: int):
    """Arrow stage over rows sorted by cell: one (fp, root) edge for each value that has a smaller root."""

    def edges(cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        root = link_roots(cell, fp.view(np.uint64), radius)
        at = np.flatnonzero(root != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[at]), pa.array(fp[root[at]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in batches:
            cell, fp = np.r_[cell, b.column(0).to_numpy()], np.r_[fp, b.column(1).to_numpy()]
            done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            if done:
                yield edges(cell[:done], fp[:done])
                cell, fp = cell[done:], fp[done:]
        yield edges(cell, fp)

    return run


def fingerprint_links(fps: DataFrame, max_distance: int, cell_size: int = 2048) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values at most ``max_distance`` bits apart.

    Linked values are connected, directly or through others, with at most one
    edge per value and cell. A bucket of more than ``cell_size`` values is dealt
    into parts by hash, and every two parts meet in a cell of their own, so no
    task holds a whole large bucket.
    """
    blocks = np.array_split(np.arange(BITS), max_distance + 2)
    masks = [int(sum(1 << int(i) for i in np.r_[x, y])) for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = fps.select("fp", F.inline(bands))
    sizes = keyed.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(cell_size)).cast("int")
    dealt = keyed.join(sizes, ["band", "bits"]).select(
        "band", "bits", "fp", F.pmod(F.xxhash64("fp"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = dealt.select(F.xxhash64("band", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "fp")
    return cells.repartition("cell").sortWithinPartitions("cell", "fp").mapInArrow(_link_cells(max_distance), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: (id_col, fp, component_id), one row per input row.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Texts without words (null, empty or white space) share the
    fingerprint zero and are grouped like any others. Rows that repeat an id
    each get a row. Only ids and fingerprints are shuffled, never texts.
    """
    checkpoint_root(docs.sparkSession)
    fps = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = fps.groupBy("fp").agg(F.min(id_col).alias("_first"))
    labels = edge_components(fingerprint_links(nodes.select("fp"), max_distance), "a", "b")
    labelled = nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "_first", F.coalesce("component", "fp").alias("_label"))
    smallest = labelled.groupBy("_label").agg(F.min("_first").alias("component_id"))
    return fps.join(labelled.join(smallest, "_label").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns unchanged.

    Rows that repeat an id share its fate, and rows without an id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti").select(docs.columns)
