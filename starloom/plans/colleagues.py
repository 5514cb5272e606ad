"""People who worked at the same organisation at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import strict_date
from starloom.functions.text import lower_trim
from starloom.sources.readers import read_table_files


def dated_roles(relationships: DataFrame) -> DataFrame:
    """(person, organisation, start, end) of the roles with known dates; ``end`` is null while a role is still running."""
    roles = relationships.select(
        F.col("person_object_id").alias("person"), F.col("relationship_object_id").alias("organisation"),
        strict_date("start_at").alias("start"), strict_date("end_at").alias("end"), (lower_trim("is_past") == "false").alias("running"))
    known = "person IS NOT NULL AND organisation IS NOT NULL AND start IS NOT NULL AND (start <= end OR end IS NULL AND running)"
    return roles.where(known).drop("running").distinct()


def build_colleague_pairs(roles: DataFrame) -> DataFrame:
    """(person_a, person_b, organisations, first_together) for people whose roles overlap by a day or more.

    Two roles overlap if the later one starts while the earlier one runs. So a role is looked up by the year of its start
    among the roles that run in that year, and a long-lived organisation is split by years.
    """
    last = roles.agg(F.year(F.max("start"))).first()[0]  # nothing starts later, so no role is needed in later years
    until = F.least(F.year(F.coalesce("end", F.make_date(F.lit(9999), F.lit(1), F.lit(1)))), F.lit(last))
    running = roles.select("organisation", F.col("person").alias("other"), F.col("start").alias("since"), "end", F.explode(F.sequence(F.year("start"), until)).alias("year"))
    starting = roles.select("organisation", "person", "start", F.year("start").alias("year")).distinct()
    met = starting.join(running, ["organisation", "year"]).where("person != other AND since <= start AND (end IS NULL OR start <= end)")
    return met.groupBy(F.least("person", "other").alias("person_a"), F.greatest("person", "other").alias("person_b")).agg(
        F.count_distinct("organisation").alias("organisations"), F.min("start").alias("first_together"))


def colleague_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of people who worked at the same organisation at the same time."""
    return build_colleague_pairs(dated_roles(read_table_files(spark, source_dir, "relationships")))
