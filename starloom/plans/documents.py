"""Nested JSON documents of organisations, for search and serving."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import lower_trim
from starloom.session import new_work_dir
from starloom.sources.readers import read_sources_from_files

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def _listed(df: DataFrame, key: str, name: str, record: Column, once: bool = False) -> DataFrame:
    """Per non-null ``key``, its records in ascending order; with ``once``, equal records count as one."""
    gather = F.collect_set if once else F.collect_list
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("object_id")).agg(F.sort_array(gather(record)).alias(name))


def company_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per organisation with everything the sources say about it, as sorted arrays.

    Every part is first grouped by organisation, so each table is shuffled
    once and the parts meet where they already are. A milestone counts in its
    latest revisions only. An organisation without records of a kind has an
    empty array.
    """
    backed = tables["investments"].where("funding_round_id is not null and investor_object_id is not null")
    investors = backed.groupBy("funding_round_id").agg(F.sort_array(F.collect_set("investor_object_id")).alias("investors"))
    rounds = tables["funding_rounds"].join(investors, "funding_round_id", "left").withColumn(
        "investors", F.coalesce("investors", F.array().cast("array<string>")))
    current = F.coalesce(lower_trim("is_past") == "false", F.lit(False))
    people = tables["relationships"].where("person_object_id is not null").groupBy("relationship_object_id", "person_object_id").agg(
        F.max(current).alias("current"))
    revisions = tables["milestones"]
    latest = revisions.groupBy(F.col("milestone_id").alias("_id")).agg(F.max("updated_at").alias("_latest"))
    milestones = revisions.join(latest, (F.col("milestone_id") == F.col("_id")) & F.col("updated_at").eqNullSafe(F.col("_latest")), "left_semi")
    parts = [
        _listed(tables["company"], "object_id", "offices", F.struct("office_id", "description", "city", "country_code")),
        _listed(rounds, "object_id", "rounds", F.struct("funding_round_id", "funded_at", "funding_round_type", "raised_amount_usd", "investors")),
        _listed(tables["ipos"], "object_id", "ipos", F.struct("ipo_id", "public_at", "stock_symbol")),
        _listed(tables["acquisition"], "acquiring_object_id", "acquisitions", F.struct("acquisition_id", "acquired_object_id", "acquired_at")),
        _listed(tables["acquisition"], "acquired_object_id", "acquired_by", F.col("acquiring_object_id"), once=True),
        _listed(people, "relationship_object_id", "people", F.struct("person_object_id", "current")),
        _listed(milestones, "object_id", "milestones", F.struct("milestone_id", "milestone_at", "milestone_code", "description"), once=True),
    ]
    joined = reduce(lambda left, right: left.join(right, "object_id", "left"), parts)
    return joined.select("object_id", *[
        F.coalesce(f.name, F.array().cast(f.dataType)).alias(f.name) for f in joined.schema if f.name != "object_id"])


def company_profile_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of all organisations, written as JSON, one per line, and read back."""
    names = ["company", "funding_rounds", "investments", "ipos", "acquisition", "relationships", "milestones"]
    documents = company_documents(read_sources_from_files(spark, source_dir, names, feed_limited=False))
    path = new_work_dir(spark, "company-documents") + "/documents"
    documents.write.options(**JSON_OPTIONS).json(path)
    return spark.read.schema(documents.schema).options(**JSON_OPTIONS).json(path)
