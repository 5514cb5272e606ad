"""Prepares a training corpus from the documents table, in five stages.

Texts without a recognisable language go, one document of each near-duplicate
group stays, documents that repeat benchmark passages go, secrets are masked,
and what is left is encoded. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontaminate, language, secrets, simhash
from starloom.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter; the others get their predicted language.

    Without any labelled text there is nothing to learn from, and they keep their language.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
