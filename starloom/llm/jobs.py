"""Corpus jobs: each applies one operator to a whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontaminate, html_text, language, licenses, manifest, ngram_join, quality, resample, secrets, simhash, wordpiece


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and the spans of all kinds."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    kinds = [r.kind for r in secrets.BASE_RULES]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(written(of(*kinds)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    return language.identify(docs.select("doc_id", "text", "held_out"), language.train(docs.where("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, source_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and which items."""
    found = decontaminate.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)  # alternating: ends less starts
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document and the vocabulary pieces that greedy longest match makes of them."""
    vocabulary = wordpiece.byte_level_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return wordpiece.token_counts(_table(spark, source_dir, "documents"), vocabulary)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    return quality.quality_verdicts(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document: places of the three base phrases, and the labels of all phrases and licence texts."""
    found = licenses.license_notices(_table(spark, source_dir, "documents"), licenses.BASE_PHRASES | licenses.MORE_PHRASES)
    base = F.filter("places", lambda p: p["label"].isin(list(licenses.BASE_PHRASES.values())))
    starts = F.transform("_base", lambda p: p["start"])
    return found.withColumn("_base", base).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("_base")).alias("base_labels"), _labels(F.concat("places", "texts")).alias("labels"), "score")


def document_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the rank of the twentieth that is drawn by it."""
    return resample.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=5, min_words=20, seed=42)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document, checked after a seventh of them got a character more on record than they had."""
    leaf = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    current = F.when(tampered, manifest.leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).otherwise(leaf)
    found = manifest.manifest(_table(spark, source_dir, "documents"), leaf, current)
    proof = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", "verified")


def document_ngram_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams overlap by 85 percent."""
    return ngram_join.similar_groups(_table(spark, source_dir, "documents"), words=4, percent=85)
