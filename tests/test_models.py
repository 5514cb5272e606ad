"""Learned models and fuzzy matching: their stated laws, held-out behaviour and made-up cases."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import matching, models
from starloom.plans.analytics import exited_companies
from starloom.sources.readers import read_table_files
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def test_exit_model_is_calibrated_on_training_companies(spark, src):
    def r(name):
        return read_table_files(spark, src, name)

    scored = models.exit_likelihood_model(spark, src)
    labels = exited_companies(r("acquisition"), r("ipos")).select("object_id", F.lit(1).alias("y"))
    stats = scored.join(labels, "object_id", "left").where("in_training").agg(
        F.avg("probability").alias("p"), F.avg(F.coalesce("y", F.lit(0))).alias("rate"),
        F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert abs(stats["p"] - stats["rate"]) <= 0.02 and 0 <= stats["lo"] <= stats["hi"] <= 1
    dated = r("funding_rounds").where("funded_at IS NOT NULL AND object_id IS NOT NULL").select("object_id").distinct()
    assert scored.count() == dated.count()
    again = {x["object_id"]: x["probability"] for x in models.exit_likelihood_model(spark, src).collect()}
    first = {x["object_id"]: x["probability"] for x in scored.collect()}
    assert all(abs(first[k] - again[k]) < 1e-9 for k in first)


def test_round_size_regression_reports_held_out_error(spark, src):
    rounds, investments = (read_table_files(spark, src, n) for n in ("funding_rounds", "investments"))
    pred, metrics = models.build_round_size_regression(rounds, investments)
    rows = metrics.collect()
    held_out = rounds.where("raised_amount_usd > 0 and funded_at >= '2013-01-01'").count()
    assert sum(r["held_out_rounds"] for r in rows) == held_out > 0
    # on unseen rounds the model is at least as good as predicting the training mean, within noise
    total = {c: sum(r["held_out_rounds"] * r[c] ** 2 for r in rows) for c in ("model_rmse", "baseline_rmse")}
    assert total["model_rmse"] <= total["baseline_rmse"] * 1.1
    assert pred.where("predicted_usd IS NULL").count() == 0


def test_round_size_errors_without_training_rounds_are_null(spark, src):
    rounds, investments = (read_table_files(spark, src, n) for n in ("funding_rounds", "investments"))
    late = rounds.where("funded_at >= '2013-01-01'").withColumn("object_id", F.lit(None).cast("string"))
    rows = models.build_round_size_regression(late, investments)[1].collect()
    assert rows and all(r["model_rmse"] is None and r["baseline_rmse"] is None for r in rows)


def test_recommendations_exclude_backed_companies(spark, src):
    inv = read_table_files(spark, src, "investments")
    recs = models.build_investor_recommendations(inv, k=5, rank=8, max_iter=5)
    backed = inv.select("investor_object_id", F.col("funded_object_id").alias("company_object_id")).distinct()
    assert recs.join(backed, ["investor_object_id", "company_object_id"]).count() == 0
    per = recs.groupBy("investor_object_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per.where("m > 5 OR n > 5").count() == 0
    assert per.count() > 0.9 * inv.select("investor_object_id").distinct().count()


def test_fuzzy_match_links_variants_without_pairs(spark):
    # made-up people: accents, order, case and spelling variants of two persons, and a lookalike
    people = spark.createDataFrame([
        ("1", "p:1", "José", "García", None, "Acme"),
        ("2", "p:2", "JOSE", "GARCIA", None, "acme"),
        ("3", "p:3", "Garcia", "Jose", None, "Other"),
        ("4", "p:4", "Jon", "Smyth", None, "Beta"),
        ("5", "p:5", "John", "Smith", None, "Beta"),
        ("6", "p:6", "Jane", "Smith", None, "Gamma"),
    ], "people_id string, object_id string, first_name string, last_name string, birthplace string, "
       "affiliation_name string")
    rel = spark.createDataFrame([("r1", "p:6", "c:9")], "relationship_id string, person_object_id string, "
                                "relationship_object_id string")
    got = {r["object_id"]: r["cluster_id"] for r in matching.build_people_fuzzy_match(people, rel).collect()}
    assert got.get("p:1") == got.get("p:2") == got.get("p:3") == "p:1"
    assert got.get("p:4") == got.get("p:5") == "p:4"
    assert "p:6" not in got


def test_fuzzy_match_reads_every_script(spark):
    # made-up people, each written twice
    names = [("Antonín", "Dvořák", "Antonin", "Dvorak"), ("Иван", "Петров", "ИВАН", "ПЕТРОВ"), ("Νίκος", "Παππάς", "Νικος", "Παππας"), ("小明", "王", "小明", "王"),
             ("Ayşe", "Doğan", "Ayse", "Dogan"), ("Łucja", "Żak-Gruß", "Lucja", "Zak Gruss"), ("Jose\u0301", "Ibáñez", "José", "Ibanez")]
    rows = [(f"p:{i}{k}", n[2 * k], n[2 * k + 1], None) for i, n in enumerate(names) for k in (0, 1)]
    people = spark.createDataFrame(rows, "object_id string, first_name string, last_name string, affiliation_name string")
    rel = spark.createDataFrame([], "person_object_id string, relationship_object_id string")
    got = {r["object_id"]: r["cluster_id"] for r in matching.build_people_fuzzy_match(people, rel).collect()}
    assert got == {f"p:{i}{k}": f"p:{i}0" for i in range(len(names)) for k in (0, 1)}
