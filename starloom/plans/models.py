"""Learned models over funding histories: exit likelihood, round size and recommendations.

Features are built with DataFrame aggregations and windows; models are
``pyspark.ml`` estimators, which train distributed on the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key
from starloom.operators.ordered import ordered_running
from starloom.operators.products import greatest_products
from starloom.plans.analytics import exited_companies
from starloom.sources.readers import read_table_files

TRAINING_CUTOFF = dt.date(2011, 1, 1)

COMPANY_FEATURES = [
    "rounds", "log_raised", "log_max_round", "first_year", "span_years", "rounds_per_year",
    "investments", "investors", "log_investments_per_round", "has_series_a", "has_series_b", "has_series_c",
    "has_angel", "has_venture",
]


def company_features(rounds: DataFrame, investments: DataFrame) -> DataFrame:
    """One feature row per company with at least one dated round (funding rounds and investments only)."""
    dated = rounds.where(F.col("funded_at").isNotNull() & F.col("object_id").isNotNull())
    amount = F.coalesce(F.col("raised_amount_usd"), F.lit(0))  # summed as decimals, in any order
    per = dated.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.log1p(F.sum(amount).cast("double")).alias("log_raised"),
        F.log1p(F.max(amount).cast("double")).alias("log_max_round"),
        F.min("funded_at").alias("first_round_date"),
        F.max("funded_at").alias("last_round_date"),
        *[F.max(F.coalesce(F.col("funding_round_type") == t, F.lit(False)).cast("double")).alias(n) for t, n in [
            ("series-a", "has_series_a"), ("series-b", "has_series_b"), ("series-c+", "has_series_c"),
            ("angel", "has_angel"), ("venture", "has_venture")]],
    )
    inv = investments.where(F.col("funded_object_id").isNotNull()).groupBy(
        F.col("funded_object_id").alias("object_id")
    ).agg(F.count(F.lit(1)).alias("investments"), F.approx_count_distinct("investor_object_id").alias("investors"))
    span = F.datediff("last_round_date", "first_round_date") / 365.25
    return per.join(inv, "object_id", "left").select(
        "object_id", "first_round_date", "rounds", "log_raised", "log_max_round",
        F.year("first_round_date").cast("double").alias("first_year"),
        span.alias("span_years"),
        (F.col("rounds") / (span + 1)).alias("rounds_per_year"),
        F.coalesce("investments", F.lit(0)).cast("double").alias("investments"),
        F.coalesce("investors", F.lit(0)).cast("double").alias("investors"),
        F.log1p(F.coalesce("investments", F.lit(0)) / F.col("rounds")).alias("log_investments_per_round"),
        "has_series_a", "has_series_b", "has_series_c", "has_angel", "has_venture",
    )


def build_exit_likelihood(rounds: DataFrame, investments: DataFrame, acquisition: DataFrame, ipos: DataFrame,
                          cutoff: dt.date = TRAINING_CUTOFF, reg: float = 0.01, seed: int = 7) -> DataFrame:
    """Logistic regression of exit on company features, trained on companies first funded before ``cutoff``.

    The intercept is not penalised, so on the training companies the mean
    predicted probability equals their exit rate (up to solver tolerance).
    """
    feats = company_features(rounds, investments)
    labels = exited_companies(acquisition, ipos).select("object_id", F.lit(1.0).alias("label"))
    data = feats.join(labels, "object_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0))).withColumn(
        "in_training", F.col("first_round_date") < F.lit(cutoff)
    )
    assembler = VectorAssembler(inputCols=COMPANY_FEATURES, outputCol="raw", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="raw", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            standardization=True, maxIter=200, tol=1e-9)
    # a fixed hash layout sorted by id gives the solver the same summation order on every run
    train = data.where("in_training").repartition(int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")), "object_id").sortWithinPartitions("object_id")
    fitted = Pipeline(stages=[assembler, lr]).fit(train).stages[-1]
    _ = seed  # the solver is deterministic; the seed is kept for interface stability
    # score with the fitted coefficients as a column expression (features are in their own units)
    z = F.lit(float(fitted.intercept))
    for name, w in zip(COMPANY_FEATURES, fitted.coefficients.toArray()):
        z = z + F.lit(float(w)) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return data.select("object_id", "in_training", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"))


def exit_likelihood_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exit probability of every funded company, learned from companies first funded before 2011."""
    return build_exit_likelihood(*(read_table_files(spark, source_dir, n) for n in ("funding_rounds", "investments", "acquisition", "ipos")))


def round_features(rounds: DataFrame, investments: DataFrame) -> DataFrame:
    """Per dated round with a positive size: log size and features known when the round was raised.

    A company's history holds its rounds of earlier days only. A round without
    a company has no history.
    """
    company = F.coalesce("object_id", F.concat(F.lit("round "), "funding_round_id"), F.lit("round"))
    dated = rounds.where(F.col("funded_at").isNotNull() & (F.col("raised_amount_usd") > 0)).withColumn("_company", company)
    days = dated.groupBy("_company", "funded_at").agg(F.sum("raised_amount_usd").cast("double").alias("_amount"))
    # running values per company over range slices, so a company with very many rounds is not one task
    run = ordered_running(days, ["_company"], ["funded_at"], sum_col="_amount", lag_col="funded_at")
    before = run.select(
        "_company", "funded_at", (F.col("_row_number") - 1).cast("double").alias("prior_days"),
        F.log1p(F.greatest(F.col("_running_sum") - F.col("_amount"), F.lit(0.0))).alias("log_prior_raised"),
        F.coalesce(F.datediff("funded_at", "_lag"), F.lit(-1)).cast("double").alias("days_since_prior"))
    hist = dated.join(before, ["_company", "funded_at"]).select(
        "funding_round_id", "object_id", "funded_at", "funding_round_type", F.coalesce("funding_round_type", F.lit("unknown")).alias("round_type"),
        F.log(F.col("raised_amount_usd").cast("double")).alias("log_size"),
        "prior_days", "log_prior_raised", "days_since_prior", F.year("funded_at").cast("double").alias("year"),
    )
    per_round = investments.groupBy("funding_round_id").agg(
        F.count(F.lit(1)).alias("n_investments"), F.approx_count_distinct("investor_object_id").alias("n_investors")
    )
    return hist.join(per_round, "funding_round_id", "left").fillna(0, ["n_investments", "n_investors"])


ROUND_NUMERIC = ["prior_days", "log_prior_raised", "days_since_prior", "year", "n_investments", "n_investors"]


def _fit_round_size(train: DataFrame) -> Column:
    """Log size of a round as a column expression of its features, fitted to ``train``; NULL if that is empty."""
    if train.isEmpty():
        return F.lit(None).cast("double")
    idx = StringIndexer(inputCol="round_type", outputCol="type_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=ROUND_NUMERIC + ["type_vec"], outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="log_size", regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[idx, enc, asm, lr]).fit(train)
    fitted = model.stages[-1]
    numeric, by_type = fitted.coefficients[:len(ROUND_NUMERIC)], fitted.coefficients[len(ROUND_NUMERIC):]
    value = F.lit(float(fitted.intercept))
    for name, weight in zip(ROUND_NUMERIC, numeric):
        value = value + F.lit(float(weight)) * F.col(name)
    # types not seen in training have no weight and add nothing
    for label, weight in zip(model.stages[0].labels, by_type):
        value = value + F.when(F.col("round_type") == label, float(weight)).otherwise(0.0)
    return value


def build_round_size_regression(rounds: DataFrame, investments: DataFrame, test_from: dt.date = dt.date(2013, 1, 1)):
    """Linear model of log round size; trained on rounds before ``test_from``, evaluated on later ones.

    Returns (predictions, metrics): per-round actual and predicted sizes, and
    per type of held-out round the root mean squared errors, on the log scale,
    of the model and of always predicting the mean of all training rounds.
    """
    data = round_features(rounds, investments).withColumn("in_training", F.col("funded_at") < F.lit(test_from))
    prediction = _fit_round_size(data.where("in_training"))
    pred = data.select(
        "funding_round_id", "object_id", "funding_round_type", "round_type", "in_training",
        F.exp("log_size").alias("actual_usd"), F.exp(prediction).alias("predicted_usd"),
        "log_size", prediction.alias("log_prediction"),
    )
    mean = F.lit(data.where("in_training").agg(F.avg("log_size")).first()[0]).cast("double")

    def rmse(predicted: Column) -> Column:  # rounded, as the order of a sum of doubles varies
        return F.round(F.sqrt(F.avg(F.pow(predicted - F.col("log_size"), 2))), 9)

    metrics = pred.where("not in_training").groupBy("funding_round_type").agg(
        F.count(F.lit(1)).alias("held_out_rounds"), rmse(mean).alias("baseline_rmse"), rmse(F.col("log_prediction")).alias("model_rmse"))
    return pred, metrics


def round_size_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the round-size model per round type, on rounds since 2014 that it has not seen."""
    _, metrics = build_round_size_regression(
        read_table_files(spark, source_dir, "funding_rounds"), read_table_files(spark, source_dir, "investments"), dt.date(2014, 1, 1))
    return metrics


def round_size_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and actual size of every dated round, from history, type, date and investors."""
    pred, _ = build_round_size_regression(read_table_files(spark, source_dir, "funding_rounds"), read_table_files(spark, source_dir, "investments"))
    return pred.select("funding_round_id", "object_id", "round_type", "in_training", "actual_usd", "predicted_usd")


def build_investor_recommendations(investments: DataFrame, k: int = 10, rank: int = 16, seed: int = 7,
                                   max_iter: int = 10) -> DataFrame:
    """Top-k companies per investor that it has not backed, from implicit-feedback ALS.

    Investor-company strengths are investment counts. Ids are numbered with
    the distributed dense key assignment (no label list on the driver). Groups
    of companies that cannot be among an investor's best are not compared with
    it. Each investor gets k companies whenever so many exist that it has not
    backed.
    """
    pairs = investments.where(F.col("investor_object_id").isNotNull() & F.col("funded_object_id").isNotNull()) \
        .groupBy("investor_object_id", "funded_object_id").agg(F.count(F.lit(1)).cast("float").alias("strength"))
    inv_ids = assign_surrogate_key(pairs.select("investor_object_id").distinct(), "u", ["investor_object_id"])
    co_ids = assign_surrogate_key(pairs.select("funded_object_id").distinct(), "i", ["funded_object_id"])
    data = pairs.join(inv_ids, "investor_object_id").join(co_ids, "funded_object_id").select(
        F.col("u").cast("int").alias("u"), F.col("i").cast("int").alias("i"), "strength")
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    users, items = (f.select(F.col("id").alias(n), F.col("features").alias("factors")) for f, n in ((model.userFactors, "user"), (model.itemFactors, "item")))
    known = data.select(F.col("u").alias("user"), F.col("i").alias("item"))
    top = greatest_products(users, items, known, k, seed).withColumnsRenamed({"user": "u", "item": "i"})
    return top.join(inv_ids, "u").join(co_ids, "i").select(
        "investor_object_id", F.col("funded_object_id").alias("company_object_id"), F.col("rank").cast("int"), "score"
    )


def investor_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten companies per investor that resemble its portfolio and its co-investors' choices."""
    return build_investor_recommendations(read_table_files(spark, source_dir, "investments"))
