"""Fuzzy matching of people records that name the same person.

Records are never compared pairwise: each record emits a few blocking keys,
and records sharing any key are linked through connected components of the
record-key bipartite graph (the same operator as investor components). The
keys tolerate accents, case, punctuation, name order, initials and small
spelling differences, each anchored by evidence that the same person is meant:

* ``name``: the unaccented name tokens, sorted (order and accent insensitive);
* ``sound+aff``: the sorted Soundex codes of the tokens with the affiliation;
* ``initial+org``: the last-name Soundex and first initial with an
  organisation the record holds a role at (from role records).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.graph import bipartite_components
from starloom.sources.readers import read_table_files

# Letters with marks (Latin, Greek, Cyrillic) and the letters they fold to, position by position.
_PLAIN = {c: d[0] for c in map(chr, range(0xC0, 0x2000))
          if len(d := unicodedata.normalize("NFD", c)) > 1 and all("\u0300" <= m <= "\u036f" for m in d[1:])}
_PLAIN |= dict(zip("øłđðħıŧæœ", "olddhitao"))
ACCENTED, FOLDED = "".join(_PLAIN), "".join(_PLAIN.values())

# Scripts in which one character is a syllable or a word.
SYLLABLES = r"[\p{IsHan}\p{IsHangul}]"


def fold_name(c) -> F.Column:
    """Lower-case, fold accents, keep letters of every script and spaces, collapse spaces."""
    s = F.regexp_replace(F.translate(F.lower(c), ACCENTED, FOLDED), r"[\u0300-\u036f]", "")
    s = F.regexp_replace(F.regexp_replace(s, "ß", "ss"), r"[^\p{L}\p{M} ]", " ")
    return F.trim(F.regexp_replace(s, " +", " "))


def person_keys(people: DataFrame, relationships: DataFrame) -> DataFrame:
    """(object_id, key) blocking keys of every people record."""
    p = people.where(F.col("object_id").isNotNull()).select(
        "object_id",
        fold_name(F.col("first_name")).alias("first"),
        fold_name(F.col("last_name")).alias("last"),
        F.trim(F.lower(F.col("affiliation_name"))).alias("aff"),
    ).distinct()
    tokens = F.filter(F.split(F.concat_ws(" ", "first", "last"), " "), lambda t: F.length(t) > 0)
    named = p.select(
        "object_id", "first", "last", "aff",
        F.array_sort(tokens).alias("tok"),
        F.array_sort(F.transform(F.filter(tokens, lambda t: F.length(t) > 1), lambda t: F.soundex(t))).alias("snd"),
    )
    letters = F.concat_ws("", "tok")
    name_key = named.where((F.size("tok") >= 2) & ((F.length(letters) >= 5) | letters.rlike(SYLLABLES))).select(
        "object_id", F.concat(F.lit("name:"), F.concat_ws(" ", "tok")).alias("key"))
    has_aff = F.col("aff").isNotNull() & ~F.col("aff").isin("", "unaffiliated")
    sound_key = named.where((F.size("snd") >= 2) & has_aff).select(
        "object_id", F.concat(F.lit("sound+aff:"), F.concat_ws(" ", "snd"), F.lit("|"), F.col("aff")).alias("key"))
    orgs = relationships.where(F.col("person_object_id").isNotNull() & F.col("relationship_object_id").isNotNull()) \
        .select(F.col("person_object_id").alias("object_id"), "relationship_object_id").distinct()
    initial = named.where(((F.length("last") >= 2) | F.col("last").rlike(SYLLABLES)) & (F.length("first") >= 1)).select(
        "object_id", F.soundex(F.element_at(F.split("last", " "), -1)).alias("ls"), F.substring("first", 1, 1).alias("fi"))
    org_key = initial.join(orgs, "object_id").select(
        "object_id", F.concat(F.lit("initial+org:"), "ls", F.lit("|"), "fi", F.lit("|"), "relationship_object_id").alias("key"))
    return name_key.unionByName(sound_key).unionByName(org_key)


def build_people_fuzzy_match(people: DataFrame, relationships: DataFrame) -> DataFrame:
    """(object_id, cluster_id, cluster_size) for people records in clusters of two or more."""
    keys = person_keys(people, relationships)
    comp = bipartite_components(keys, "object_id", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "object_id", F.col("component").alias("cluster_id"), "cluster_size")


def people_fuzzy_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of people records that name the same person despite spelling, accents, initials or order."""
    return build_people_fuzzy_match(read_table_files(spark, source_dir, "people"),
                                    read_table_files(spark, source_dir, "relationships"))
