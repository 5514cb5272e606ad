"""Quality rules on word, symbol, stop-word and line ratios, evaluated in one projection.

All measures are built-in column expressions over the text, so the job is one
scan without a shuffle or any user function. ``RULES`` is the table of
thresholds; ``verdict`` compiles it into a single boolean expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les mais ne par pas pour que qui sur un une "
    "al como con de del el ha las lo los más no para pero por se su sus una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``measure`` per ``unit`` lies between ``low`` and ``high``."""

    name: str
    measure: str
    unit: str
    low: float
    high: float


RULES = (
    Rule("word length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True if every rule holds. A ratio over nothing fails, as no text is no evidence of quality."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.try_divide(F.col(rule.measure), F.col(rule.unit))
        passed &= F.coalesce(ratio.between(rule.low, rule.high), F.lit(False))
    return passed


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once though the body's inner functions use it for each element."""
    return F.transform(F.array(value), body)[0]


def _with_equal_neighbour(ordered: Column, part) -> Column:
    """Elements of an ordered array that share ``part`` with the element before or after them."""
    return _bound(ordered, lambda s: F.filter(s, lambda x, i: part(F.get(s, i - 1)).eqNullSafe(part(x)) | part(F.get(s, i + 1)).eqNullSafe(part(x))))


def _repeat_words(words: Column, n: Column, window: int) -> Column:
    """How many words lie in a ``window``-word passage that occurs at least twice in the text.

    A passage's hash and position share one long, so that the first sort runs on
    primitive values; the few passages with equal hash bits are then compared as text.
    """
    bits = F.length(F.bin(n)).cast("int")
    passage = lambda i: [F.get(words, i + k) for k in range(window)]
    starts = F.when(n >= window, F.sequence(F.lit(0), n - window)).otherwise(F.array().cast("array<int>"))
    def candidates(b: Column) -> Column:
        keys = F.transform(starts, lambda i: F.call_function("shiftleft", F.xxhash64(*passage(i)), b).bitwiseOR(i.cast("long")))
        alike = _with_equal_neighbour(F.sort_array(keys), lambda x: F.call_function("shiftright", x, b))
        return F.transform(alike, lambda x: (x - F.call_function("shiftleft", F.call_function("shiftright", x, b), b)).cast("int"))
    texts = F.transform(_bound(bits, candidates), lambda i: F.struct(F.concat_ws(" ", *passage(i)).alias("text"), i.alias("at")))
    repeated = _with_equal_neighbour(F.array_sort(texts), lambda x: x["text"])
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(*[x["at"] + k for k in range(window)])))))


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    """Counts per row: n_words, word_chars, n_symbols, n_stop_words, n_lines, n_dup_lines, n_repeat_words.

    Words are runs of characters other than ASCII white space; lines are
    newline-separated and count if they hold a word. A null text counts as
    empty. Rows that repeat an id each get a row.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    split = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
        "_id", F.array_remove(F.split(text, BLANK), "").alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"))
    words, n = F.col("_words"), F.size("_words")
    return split.select(
        F.col("_id").alias(id_col), n.cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"), "n_symbols",
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), _repeat_words(words, n, window).cast("long").alias("n_repeat_words"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                     min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """The measures with ``base_failed`` (too short or mostly repeated passages) and ``kept`` (neither that nor a broken rule)."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = quality_measures(docs, id_col, text_col)
    return measured.select("*", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
