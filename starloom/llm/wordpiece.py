"""Token counts by greedy longest match, without building the pieces.

A vocabulary trie gets failure links in the manner of Aho-Corasick: when the
next byte has no arc, the link leads to the node for the text that is left
after the pieces popped by greedy longest match, and the number of those
pieces is stored with it. One pass over a word's bytes gives its piece count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrow import slices
from starloom.session import ship_library

CACHED_WORDS = 1 << 19


class PieceCounter:
    """Counts the pieces of a word that greedy longest match takes from ``vocabulary``.

    Built on first use, so that only the vocabulary travels to the workers. A
    word that greedy matching cannot finish counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        self.vocabulary = sorted(set(vocabulary) - {b""})
        self.arcs: dict[int, int] | None = None

    def _build(self) -> None:
        arcs, final, parent = {}, [False], [(0, 0)]
        for piece in self.vocabulary:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                node = arcs.get(key) or arcs.setdefault(key, len(final))
                if node == len(final):
                    final.append(False)
                    parent.append((key >> 8, byte))
            final[node] = True
        children: dict[int, list[int]] = {}
        for node in range(1, len(final)):
            children.setdefault(parent[node][0], []).append(node)
        link, popped = [-1] * len(final), [0] * len(final)  # -1: greedy matching fails here
        queue = deque(children.get(0, []))
        while queue:
            node = queue.popleft()
            if final[node]:
                link[node], popped[node] = 0, 1
            else:
                above, byte = parent[node]
                at, count = link[above], popped[above]
                while at >= 0 and (at << 8 | byte) not in arcs:
                    at, count = link[at], count + popped[at]
                if at >= 0:
                    link[node], popped[node] = arcs[at << 8 | byte], count
            queue.extend(children.get(node, []))
        self.arcs, self.link, self.popped = arcs, link, popped

    def count(self, word: bytes) -> int:
        """Number of pieces of ``word``; 1 if it has no complete greedy match."""
        if self.arcs is None:
            self._build()
        arcs, link, popped = self.arcs, self.link, self.popped
        node = pieces = 0
        for byte in word:
            while (node << 8 | byte) not in arcs:
                if link[node] < 0:
                    return 1
                pieces += popped[node]
                node = link[node]
            node = arcs[node << 8 | byte]
        while node:
            if link[node] < 0:
                return 1
            pieces += popped[node]
            node = link[node]
        return pieces


def byte_level_vocabulary(path: str) -> list[bytes]:
    """The pieces, as bytes, of a byte-level vocabulary file (which writes each byte as one printable character)."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    pieces = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return [bytes(map(byte_of.__getitem__, p)) for p in pieces]


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, n_tokens) per row: white-space words and their pieces, each word led by a space.

    A null text has no words. The vocabulary, a few MB at most, is broadcast.
    Counts of words met before are kept in a table of bounded size.
    """
    spark = docs.sparkSession
    ship_library(spark)
    counter = spark.sparkContext.broadcast(PieceCounter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = counter.value.count, {}
        for b in slices(batches):
            n_words, n_tokens = np.zeros(b.num_rows, np.int64), np.zeros(b.num_rows, np.int64)
            for i, text in enumerate(b.column(1)):
                words = (text.as_py() or b"").split()
                for w in set(words).difference(known):
                    known[w] = count(b" " + w)
                n_words[i], n_tokens[i] = len(words), sum(map(known.__getitem__, words))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n_words), pa.array(n_tokens)], names=[id_col, "n_words", "n_tokens"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words bigint, n_tokens bigint")
