"""Secret scans through a trigram index of each batch of texts.

From each rule's regular expression follows a Boolean query over the trigrams
that every match must hold. A batch of texts is indexed once: for each trigram
of any query, the texts that have it. Only texts in the intersection of a
rule's postings are searched with its expression; a rule without mandatory
trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as ops  # the expression's parsed form, from which the queries follow
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import bytes_and_offsets, slices
from starloom.session import ship_library


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", rb"[0-9a-f]{16,}"),
)
#: A private key up to its END line. Without one, its header lines and base64 lines; only the last of these may be short.
#: Line breaks may be written as escapes.
PRIVATE_KEY = (
    rb"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rb"|(?:(?:[\s>\"']|\\[nr])*+(?:Proc-Type|DEK-Info|Comment):[^\r\n\\]*+)*+(?:(?:[\s>\"']|\\[nr])*+[A-Za-z0-9+/]{16,}+={0,2})*+"
    rb"(?:[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/]++={0,2}(?=[\x20\t]*+(?:[\r\n\\\"']|\Z)))?)"
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    # The later parts are an option that must be there: a run without them is passed over once, not once per "eyJ" in it.
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]{8,}+(\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)?", 1, 1),
    Rule("bearer", rb"(?i:bearer)\x20+([A-Za-z0-9._~+/-]+)", 1, 20),
    Rule("url_login", rb"://[^\s/:@]+:[^\s/:@]{3,}@"),
)
MAX_SPELLINGS = 64


def trigram_query(pattern: bytes) -> list[list[frozenset[bytes]]]:
    """Trigrams, in lower case, that any match must hold: every clause needs one of its sets in full.

    An empty list means that no trigram is mandatory.
    """
    clauses = [spellings for spellings in _stretches(_parser.parse(pattern)) if min(map(len, spellings)) >= 3]
    return [[frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(spellings)] for spellings in clauses]


def _stretches(parsed) -> list[set[bytes]]:
    """The possible spellings of each stretch of the expression that has few of them."""
    done, run = [], {b""}
    for node in parsed:
        options = _spellings(node)
        if options is None or len(run) * len(options) > MAX_SPELLINGS:
            done.append(run)
            run = options or {b""}
        else:
            run = {a + b for a in run for b in options}
    return [*done, run]


def _spellings(node) -> set[bytes] | None:
    op, arg = node
    if op is ops.LITERAL:
        return {bytes([arg]).lower()}
    if op is ops.IN and len(arg) <= 4 and all(kind is ops.LITERAL for kind, _ in arg):
        return {bytes([c]).lower() for _, c in arg}
    parts = [arg[-1]] if op is ops.SUBPATTERN else arg[1] if op is ops.BRANCH else [arg[2]] if op is ops.MAX_REPEAT and arg[1] <= 1 else []
    whole = [stretch[0] if len(stretch := _stretches(p)) == 1 else None for p in parts]
    if not whole or None in whole:
        return None
    return set().union(*whole) | ({b""} if op is ops.MAX_REPEAT and arg[0] == 0 else set())


class SecretScanner:
    """Applies rules to batches of texts. Expressions and lookup tables are built on first use, on the workers."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules, self.slots = rules, None

    def _build(self) -> None:
        self.patterns = [re.compile(r.pattern) for r in self.rules]
        self.queries = [trigram_query(r.pattern) for r in self.rules]
        self.number = {t: i for i, t in enumerate(sorted({t for q in self.queries for clause in q for s in clause for t in s}))}
        self.slots = np.zeros(1 << 24, np.uint16)  # trigram number + 1, by the trigram's three bytes
        for t, i in self.number.items():
            self.slots[int.from_bytes(t, "big")] = i + 1
        self.fold = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)

    def postings(self, texts: pa.Array) -> np.ndarray:
        """For each trigram of the queries (rows), which texts have it (columns)."""
        flat, offsets = bytes_and_offsets(texts)
        has = np.zeros((len(self.number), len(texts)), bool)
        codes = self.fold[flat]
        slots = self.slots[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        at = np.flatnonzero(slots)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 2 < offsets[text + 1]
        has[slots[at[inside]] - 1, text[inside]] = True
        return has

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Per text, (start, rule number, end) of every secret by start, in code points."""
        if self.slots is None:
            self._build()
        has = self.postings(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries)):
            hit = np.ones(len(texts), bool)
            for clause in query:
                hit &= np.logical_or.reduce([np.logical_and.reduce([has[self.number[t]] for t in s]) for s in clause])
            for i in np.flatnonzero(hit):
                text = texts[int(i)].as_py() or b""
                found[i] += [(m.start(), k, m.end()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [self._code_points(texts[i].as_py(), sorted(spans)) if spans else spans for i, spans in enumerate(found)]

    @staticmethod
    def _code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        if text.isascii():
            return spans
        ends = sorted({x for start, _, end in spans for x in (start, end)})
        place, count, last = {}, 0, 0
        for at in ends:
            count, last = count + len(text[last:at].decode()), at
            place[at] = count
        return [(place[start], k, place[end]) for start, k, end in spans]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of each row: (id_col, spans), ordered by start and then by rule.

    Starts and exclusive ends count code points. Within a kind, matches are
    leftmost and do not overlap; kinds may overlap each other. A null text is
    empty; rows that repeat an id each get a row.
    """
    return _scanned(docs.select(id_col, text_col), rules, text_col).select(id_col, F.col("_spans").alias("spans"))


def _scanned(docs: DataFrame, rules: tuple[Rule, ...], text_col: str) -> DataFrame:
    """The rows with their text in ``_text``, as bytes, and the secrets found in it in ``_spans``."""
    spark = docs.sparkSession
    ship_library(spark)
    scanner = spark.sparkContext.broadcast(SecretScanner(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            kinds = [r.kind for r in scanner.value.rules]
            spans = [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in x] for x in scanner.value.scan(b.column(b.num_columns - 1))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(spans, kind)], names=[*b.schema.names, "_spans"])

    rows = docs.withColumn("_text", F.col(text_col).cast("binary")).drop(text_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, _spans {SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns, with each secret in the text replaced by ``mark``.

    Overlapping secrets become one mark. Texts without secrets, and nulls, stay as they are.
    """
    text = F.col("_text").cast("string")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    def step(state, span):
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        added = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.concat(state["done"], added).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return _scanned(docs, rules, text_col).withColumn(text_col, F.when(F.size("_spans") > 0, clean).otherwise(text)).select(docs.columns)
