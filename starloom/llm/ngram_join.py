"""Exact Jaccard join of texts on word n-grams, by a token-group matrix.

Two texts link when their sets of n-grams overlap by a given share. Similar
texts are put into groups, and a group stores the union of its members' n-grams
with the members that hold each. A text is compared with a group as a whole
first: the union bounds its overlap with every member, and only a group that
passes is opened.

Which groups a text has to visit follows from few n-grams. N-grams are ordered
by a hash, and of each set the first part is looked at (its region). Linked
sets differ in so few n-grams that their regions share many, and so the rarest
ones of the regions, up to a length that depends on the set's size, share at
least one. N-grams are counted over all texts, so a passage that many documents
quote is no reason to compare them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import slices
from starloom.llm.words import PLAIN, SLICE, word_slices
from starloom.operators.graph import edge_components
from starloom.session import checkpoint_root, ship_library

#: N-grams that the members of a group hold together; a larger group is split.
GROUP_SIZE = 500_000
#: How much longer a region is than one and a half times the n-grams in which linked sets can differ.
MARGIN = 8


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is faster than ``np.unique`` for sets of a text's size."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingle_set(text: bytes | None, words: int, size: int = SLICE) -> np.ndarray:
    """The distinct n-grams of ``words`` words of a UTF-8 text, as sorted 64-bit hashes.

    A text of fewer words is one n-gram; without words the set is empty.
    """
    factors = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(words)]
    before, found = np.zeros(0, np.uint64), []
    for part in word_slices(text, PLAIN, size):
        hashes = np.r_[before, np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part))]
        n = len(hashes) - words + 1
        if n > 0:
            found.append(sum(hashes[i : i + n] * np.uint64(f) for i, f in enumerate(factors)))
        before = hashes[max(0, n) :]
    if not found and len(before):
        found.append(np.array([xxhash.xxh64_intdigest(before.tobytes())], np.uint64))
    mixed = np.concatenate(found) if found else before
    mixed ^= mixed >> np.uint64(32)
    return _distinct(mixed * np.uint64(0xD6E8FEB86659FD93))


def differing(n, percent: int):
    """How many of a set's ``n`` n-grams a linked set can lack."""
    return n * (100 - percent) // 100


def region(n, percent: int):
    """How many of a set's first n-grams are looked at."""
    return np.minimum(n, 3 * differing(n, percent) // 2 + MARGIN)


def rare(n, percent: int):
    """How many of the rarest n-grams of its region a set must be looked up by, to share one with every set it links with.

    A linked set has at least ``least`` n-grams. The region that ends first lies within the other one but for the
    n-grams in which the sets differ, and it shares more the larger its set is.
    """
    least = -(-n * percent // 100)
    return region(n, percent) - (region(least, percent) - differing(least, percent)) + 1


def set_sketches(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, n, node, first, rare) per row: size and hash of its set, its region, and how many to look it up by."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            sets = [shingle_set(t.as_py(), words) for t in b.column(2)]
            n = np.array([len(s) for s in sets], np.int64)
            nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64)
            first = [s[: region(len(s), percent)].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(n), pa.array(nodes.view(np.int64)), pa.array(first, pa.list_(pa.int64())), pa.array(rare(n, percent))],
                names=["id", "text_hash", "n", "node", "first", "rare"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, text_hash bigint, n bigint, node bigint, first array<bigint>, rare bigint")


def rare_tokens(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, n, token): the n-grams by which each distinct set is looked up, if another set is looked up by them too.

    ``sets`` names one row of the sketches for each distinct set.
    """
    held = sketches.select("row", F.explode("first").alias("token"))
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = held.join(counts, "token").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("texts", "token"))).alias("found"))
    # the n-grams of no other text are the rarest ones
    left = F.greatest(F.lit(0), F.col("spare") + F.size("found")).cast("int")
    tokens = shared.join(sets, "row").select("node", "n", F.explode(F.slice("found", F.lit(1), left)).alias("t")).select("node", "n", "t.token").checkpoint()
    return tokens.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "token")


def group_visits(tokens: DataFrame) -> DataFrame:
    """(node, grp, visitor): which groups each set has to be compared with, the one it belongs to included.

    Sets that share their most common n-gram form a group, split by hash where it would hold too much. Of two groups
    whose members are to be compared, only those of one visit the other.
    """
    homes = tokens.groupBy("node").agg(F.first("n").alias("n"), F.max(F.struct("sets", "token")).alias("home")).select("node", "n", "home.token")
    parts = homes.groupBy("token").agg(F.ceil(F.sum("n") / F.lit(GROUP_SIZE)).alias("parts"))
    members = homes.join(parts, "token").select("node", F.xxhash64("token", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("own")).checkpoint()
    held = tokens.select("node", "token").join(members, "node")
    matrix = held.select("token", F.col("own").alias("grp")).distinct()
    return held.join(matrix, "token").where("grp <= own").select("node", "grp", (F.col("grp") != F.col("own")).alias("visitor")).distinct()


class Group:
    """Sets that are compared together: their n-grams, and which members hold each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.r_[self.starts[1:], len(tokens)]

    def links(self, query: np.ndarray) -> np.ndarray:
        """The members that link with a set."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        needed = self.percent * (len(query) + self.sizes)  # share of the union, multiplied out
        if (100 + self.percent) * len(at) < needed.min():
            return np.zeros(0, int)
        lengths = self.ends[at] - self.starts[at]
        places = np.repeat(self.starts[at] - np.r_[0, lengths.cumsum()[:-1]], lengths) + np.arange(lengths.sum())
        overlap = np.bincount(self.holders[places], minlength=len(self.sizes))
        return np.flatnonzero((100 + self.percent) * overlap >= needed)


def connect(members: list[tuple[int, np.ndarray]], visitors: Iterator[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Edges (a, b) that connect all linked sets among members and visitors, given as (node, set), but for links between visitors.

    Every edge connects two sets that were not connected before, so there are fewer edges than sets.
    """
    group = Group([s for _, s in members], percent)
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for node, query in chain(members, visitors):
        for i in group.links(query):
            a, b = find(node), find(members[i][0])
            if a != b:
                root[a] = b
                yield node, members[i][0]


def _visited_groups(words: int, percent: int):
    """Arrow stage over visits (grp, visitor, node, text), sorted, members first: the edges (a, b) of all groups."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last = None
        for b in slices(batches):
            grp, visitor, node = (b.column(i).to_pylist() for i in range(3))
            for i, text in enumerate(b.column(3)):
                if last != (grp[i], node[i]):  # else a repeated document
                    yield grp[i], visitor[i], node[i], text
                    last = grp[i], node[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, visits in groupby(rows(batches), itemgetter(0)):
            members: list[tuple[int, np.ndarray]] = []
            first: list[tuple] = []
            for visit in visits:
                if visit[1]:
                    first.append(visit)
                    break
                members.append((visit[2], shingle_set(visit[3].as_py(), words)))
            visitors = ((node, shingle_set(text.as_py(), words)) for _, _, node, text in chain(first, visits))
            found = np.array(list(connect(members, visitors, percent)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return run


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are linked by their word n-grams: (id_col, n_shingles, component_id), one row per input row.

    Two texts link when their distinct n-grams of ``words`` words have at least ``percent`` of their union in common;
    a text of fewer words is one n-gram. ``component_id`` is the smallest id reachable over links, the text's own
    included. Texts without words (null, empty or white space) link with nothing. Rows that repeat an id each get a row;
    null ids are never the smallest. N-grams are compared by 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    sketches = set_sketches(docs, words, percent, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    worded = sketches.where("n > 0")
    one = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "row", "n", (F.col("rare") - F.size("first")).alias("spare"))).alias("one")
    texts = worded.groupBy("node").agg(one).select("node", "one.*").checkpoint()
    visits = group_visits(rare_tokens(worded, texts.select("node", "row", "n", "spare"))).checkpoint()
    busy = visits.groupBy("grp").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("grp")
    wanted = visits.join(busy, "grp").join(texts, "node").select("grp", "visitor", "node", "id", "text_hash")
    source = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.col(text_col).cast("binary").alias("_text"))
    rows = wanted.join(source, F.col("text_hash").eqNullSafe(F.col("_hash")) & F.col("id").eqNullSafe(F.col("_id")))
    rows = rows.select("grp", "visitor", "node", "_text").repartition("grp").sortWithinPartitions("grp", "visitor", "node")
    links = rows.mapInArrow(_visited_groups(words, percent), "a bigint, b bigint")
    labels = edge_components(links, "a", "b").withColumnRenamed("node", "linked")
    sets = texts.join(labels, F.col("node") == F.col("linked"), "left").select("node", F.col("id"), F.coalesce("component", "node").alias("label"))
    smallest = sets.groupBy("label").agg(F.min("id").alias("component_id"))
    found = sets.join(smallest, "label").select(F.col("node").alias("_node"), "component_id")
    return sketches.join(found, (F.col("n") > 0) & (F.col("node") == F.col("_node")), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
