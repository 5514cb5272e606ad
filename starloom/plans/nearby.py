"""Investors close to a company's offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.nearest import PLACE, nearest_owners
from starloom.sources.readers import read_table_files


def office_places(company: DataFrame) -> DataFrame:
    """(object_id, lat, lon) of the offices with a known place; 0, 0 stands for an unknown one."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    known = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return company.where(known & F.col("object_id").isNotNull()).select("object_id", lat.alias("lat"), lon.alias("lon")).distinct()


def build_nearest_investors(company: DataFrame, investments: DataFrame, k: int = 5) -> DataFrame:
    """(object_id, place, investor_object_id, distance_km): the ``k`` investors nearest to any office of each company.

    One more is looked up at each office, as a company may be an investor itself.
    """
    offices = office_places(company)
    investors = investments.select(F.col("investor_object_id").alias("object_id")).distinct()
    of_investors = offices.join(investors, "object_id", "left_semi").withColumnRenamed("object_id", "investor_object_id")
    of_companies = offices.where(F.col("object_id").startswith("c:"))
    nearest = nearest_owners(of_companies, of_investors, "investor_object_id", k + 1)
    found = of_companies.join(nearest, PLACE).select("object_id", F.inline("nearest")).where("object_id != investor_object_id")
    best = found.groupBy("object_id", "investor_object_id").agg(F.min("km").alias("distance_km"))
    place = F.row_number().over(Window.partitionBy("object_id").orderBy("distance_km", "investor_object_id"))
    return best.withColumn("place", place).where(F.col("place") <= k).select("object_id", "place", "investor_object_id", "distance_km")


def nearest_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every company with a known place, the five investors with the nearest offices."""
    return build_nearest_investors(read_table_files(spark, source_dir, "company"), read_table_files(spark, source_dir, "investments"))
