"""Licence notices and licence texts found through a positional index of their rarest words.

The document frequency of every word of the phrase table is counted over the
whole corpus. Each phrase is then looked up by its two rarest words: their
positions in a text, less their offsets in the phrase, must name the same
start, and the full phrase is verified only there. A licence's text is known by
its key phrases, which are looked up in the same way. All steps are built-in
column functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notices and their labels.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2",
    "bsd 3 clause": "bsd-3",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}


class Template(NamedTuple):
    """The text of a licence: from its first key phrase to the next such place, or the end, it has all of ``keys`` and none of ``lacks``."""

    label: str
    keys: tuple[str, ...]
    lacks: tuple[str, ...] = ()


_BSD = ("redistribution and use in source and binary forms with or without modification are permitted", "redistributions of source code must retain the above",
        "redistributions in binary form must reproduce the above")
_ENDORSE = "used to endorse or promote products derived from this software"
_ADVERTISE = "all advertising materials mentioning features or use of this software"
_FEE = "distribute this software for any purpose with or without fee is hereby granted"

TEMPLATES = (
    Template("mit", ("permission is hereby granted free of charge to any person obtaining a copy", "this permission notice")),
    Template("bsd-2", _BSD, (_ENDORSE, _ADVERTISE)),
    Template("bsd-3", (*_BSD, _ENDORSE), (_ADVERTISE,)),
    Template("bsd-4", (*_BSD, _ADVERTISE)),
    Template("isc", (_FEE, "this permission notice appear in all copies")),
    Template("0bsd", (_FEE,), ("this permission notice appear in all copies",)),
    Template("zlib", ("this software is provided as is without any express or implied warranty", "altered source versions must be plainly marked as such")),
    Template("boost", ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",)),
    Template("unlicense", ("this is free and unencumbered software released into the public domain",)),
    Template("cc0", ("cc0 1 0 universal",)),
)


def _lower(word: Column) -> Column:
    """ASCII letters to lower case; a word with other characters stays, as no phrase has one."""
    return F.when(word.rlike("^[0-9A-Za-z]+$"), F.lower(word)).otherwise(word)


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("_id"), F.array_remove(F.split(text, BREAKS), "").alias("_words"))


def _spelled(words: list[str]) -> str:
    return "^(?i)(" + "|".join(sorted(words)) + ")$"


def word_rarity(docs: DataFrame, words: list[str], id_col: str = "doc_id", text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all rows, of each of the given ASCII words."""
    present = F.array_distinct(F.transform(F.filter("_words", lambda w: w.rlike(_spelled(words))), F.lower))
    counts = _split(docs, id_col, text_col).select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    seen = {r["word"]: r["count"] for r in counts}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) for w in words}


def license_notices(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id", text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Where each phrase and each licence text stands in each text.

    Returns per row: id_col, n_words, ``places`` of the phrases (array of label
    and start, the start counted in words from 0), ``texts``, the same of the
    licence texts, and ``score``, the share of the text's rare phrase words that
    belong to either (0 if it has none). A null text is empty; rows that repeat an id each get a row.
    """
    keys = sorted({k for t in templates for k in (*t.keys, *t.lacks)})
    looked_up = [*phrases, *(k for k in keys if k not in phrases)]
    vocabulary = sorted({w for p in looked_up for w in p.split()})
    rarity = word_rarity(docs, vocabulary, id_col, text_col)
    anchors = {}
    for phrase in looked_up:
        words = phrase.split()
        anchors[phrase] = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:2]
    index = sorted({p.split()[i] for p, at in anchors.items() for i in at})
    positions = F.filter(F.transform("_words", lambda w, i: F.when(w.rlike(_spelled(index)), F.struct(F.lower(w).alias("word"), i.alias("at")))), lambda x: x.isNotNull())
    found = _split(docs, id_col, text_col).select("_id", "_words", positions.alias("_hits"))
    some = F.size("_hits") > 0
    notices = F.concat(places_of_none(), *[_labelled(_starts(phrase, anchors[phrase]), label) for phrase, label in phrases.items()])
    starts = [F.when(some, _starts(k, anchors[k])).otherwise(F.array().cast("array<int>")).alias(f"_key{i}") for i, k in enumerate(keys)]
    found = found.select("_id", F.size("_words").cast("long").alias("n_words"), F.size("_hits").alias("_rare"), F.when(some, notices).otherwise(places_of_none()).alias("places"), *starts)
    column = {k: F.col(f"_key{i}") for i, k in enumerate(keys)}
    texts = [_text_starts(t, column) for t in templates]
    found = found.select("_id", "n_words", "_rare", "places", *[x.alias(f"_text{i}") for i, x in enumerate(texts)])
    whole = F.concat(places_of_none(), *[_labelled(F.col(f"_text{i}"), t.label) for i, t in enumerate(templates)])
    verified = sum((F.size(f"_text{i}") * len(t.keys) for i, t in enumerate(templates)), F.size("places"))
    explained = F.coalesce(F.try_divide(2.0 * verified, F.col("_rare")), F.lit(0.0))
    return found.select(F.col("_id").alias(id_col), "n_words", "places", whole.alias("texts"), F.least(F.lit(1.0), explained).alias("score"))


def places_of_none() -> Column:
    return F.array().cast("array<struct<label:string,start:bigint>>")


def _labelled(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda s: F.struct(F.lit(label).alias("label"), s.cast("long").alias("start")))


def _starts(phrase: str, anchors: list[int]) -> Column:
    """Starts that all anchor words agree on and where the whole phrase stands."""
    words = phrase.split()
    def starts(i: int) -> Column:
        return F.transform(F.filter("_hits", lambda h: h["word"] == words[i]), lambda h: h["at"] - i)

    agreed = starts(anchors[0])
    for i in anchors[1:]:
        agreed = F.array_intersect(agreed, starts(i))
    stands = lambda s: (s >= 0) & (F.lower(F.array_join(F.slice("_words", F.greatest(s, F.lit(0)) + 1, len(words)), " ")) == phrase)
    return F.filter(agreed, stands)


def _text_starts(template: Template, starts: dict[str, Column]) -> Column:
    """Starts of the first key phrase from which the template's text follows."""
    first = starts[template.keys[0]]  # in the order of the text

    def follows(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(first, i + 1), F.lit(2**31 - 1))
        def within(key: str) -> Column:
            return F.exists(starts[key], lambda at: (at > start) & (at < end))

        whole = F.lit(True)
        for key in template.keys[1:]:
            whole &= within(key)
        for key in template.lacks:
            whole &= ~within(key)
        return whole

    return F.filter(first, follows)
