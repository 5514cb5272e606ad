"""One master record for each person whose records repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import clean_name, concat_present
from starloom.operators.graph import edge_components
from starloom.plans.quality import build_person_dedup_clusters
from starloom.session import new_work_dir
from starloom.sources.layers import Layer
from starloom.sources.readers import read_table_files


def master_ids(people: DataFrame) -> DataFrame:
    """(object_id, master_id) for every person id; records that describe the same person, in chains of any length, share the smallest."""
    links = build_person_dedup_clusters(people).where("object_id != cluster_id")
    masters = edge_components(links, "object_id", "cluster_id").withColumnsRenamed({"node": "object_id", "component": "master_id"})
    ids = people.where(F.col("object_id").isNotNull()).select("object_id").distinct()
    return ids.join(masters, "object_id", "left").select("object_id", F.coalesce("master_id", "object_id").alias("master_id"))


def merge_people(people: DataFrame, relationships: DataFrame, layer: Layer) -> DataFrame:
    """Publish ``person_masters`` and ``relationships`` with master ids in ``layer``; returns one row per person.

    Exactly repeated roles are stored once. Roles of people without a record keep their person id.
    """
    id_map = layer.write_version("person_masters", master_ids(people))
    masters = layer.read_version(id_map)
    by_person = masters.withColumnsRenamed({"object_id": "person_object_id", "master_id": "_master"})
    roles = relationships.distinct().join(by_person, "person_object_id", "left").withColumn(
        "person_object_id", F.coalesce("_master", "person_object_id")).select(relationships.columns)
    merged = layer.write_version("relationships", roles)
    layer.publish([id_map, merged])

    records = people.select("object_id", concat_present(" ", clean_name("first_name"), clean_name("last_name")).alias("full_name"), "birthplace")
    persons = records.join(masters, "object_id").groupBy("master_id").agg(
        F.count_distinct("object_id").alias("record_ids"), F.min("full_name").alias("full_name"), F.min("birthplace").alias("birthplace"))
    careers = layer.read_version(merged).groupBy(F.col("person_object_id").alias("master_id")).agg(
        F.count(F.lit(1)).alias("roles"), F.count_distinct("relationship_object_id").alias("organisations"))
    return persons.join(careers, "master_id", "left").fillna(0, ["roles", "organisations"])


def people_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge repeated records of a person and point all roles to the master record."""
    return merge_people(read_table_files(spark, source_dir, "people"), read_table_files(spark, source_dir, "relationships"),
                        Layer(spark, new_work_dir(spark, "people-merge")))
