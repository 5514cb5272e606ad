"""The items with the greatest product of factors for each user, found without comparing all pairs.

Factors are vectors without negative values. Items with similar factors form
groups, and each group is known by its greatest value in every dimension: the
product of a user's factors with these is a bound that no item of the group
exceeds. A user is compared with the group of the greatest bound first, and
then only with groups whose bound exceeds the worst of the scores found there.
No pair left out could be among the results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of a group, on average. The greatest values of all groups are sent to every task.
GROUP_ITEMS = 4096
#: Items and users that are compared at once, at most about so many.
TILE_ITEMS, TILE_USERS = 8192, 16384
ROUNDING = 1e-5  # relative, of products in single precision


def _grouped(items: DataFrame, seed: int) -> DataFrame:
    """Items with the ``group`` of those whose factors are near theirs."""
    groups = items.count() // GROUP_ITEMS
    if groups < 2:
        return items.withColumn("group", F.lit(0))
    points = items.withColumn("_point", array_to_vector("factors"))
    near = KMeans(k=groups, maxIter=5, seed=seed, featuresCol="_point", predictionCol="group").fit(points)
    return near.transform(points).drop("_point")


def _groups_to_visit(tops: np.ndarray, sizes: np.ndarray, k: int):
    """A column function: the groups that a user is compared with first, or, given its worst score, those that remain."""

    @F.pandas_udf("array<int>")
    def visit(factors: pd.Series, known: pd.Series, worst: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(factors), 1024):
            part = slice(start, start + 1024)
            bounds = np.stack(factors[part].to_numpy()) @ tops.T
            order = np.argsort(-bounds, axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            first = before < k + known[part].to_numpy()[:, None]  # enough items, even if all known ones are among them
            least = worst[part].to_numpy(dtype="float64", na_value=np.nan)[:, None]
            rest = ~first & (np.take_along_axis(bounds, order, axis=1) * (1 + ROUNDING) > least)
            found += [o[m] for o, m in zip(order, np.where(np.isnan(least), first, rest))]
        return pd.Series(found)

    return visit


def _compare(visits: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """(user, item, score): of each visited group the user's ``k`` best items that it does not know.

    Groups that are large or visited by many are cut into tiles, so that no task gets a whole group.
    """
    def compare(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(users) and len(items):
            items = items.sort_values("item")
            ids, factors = items["item"].to_numpy(), np.stack(items["factors"].to_numpy())
            n = min(k, len(ids))
            for start in range(0, len(users), 1024):
                part = users.iloc[start:start + 1024]
                scores = np.stack(part["factors"].to_numpy()) @ factors.T
                for row, seen in enumerate(part["known"]):
                    if seen is not None:
                        at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                        scores[row, at[ids[at] == seen]] = -1
                best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                score = np.take_along_axis(scores, best, axis=1)
                keep = (score >= 0) & (score >= part["worst"].fillna(0).to_numpy()[:, None])
                found.append(pd.DataFrame({"user": np.repeat(part["user"].to_numpy(), n)[keep.ravel()], "item": ids[best[keep]], "score": score[keep]}))
        return pd.concat(found) if found else pd.DataFrame({"user": [], "item": [], "score": []})

    item_tiles = items.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TILE_ITEMS).cast("int").alias("item_tiles"))
    tiles = visits.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TILE_USERS).cast("int").alias("user_tiles")).join(item_tiles, "group")
    tiles = F.broadcast(tiles.checkpoint())  # one row a group

    def tile(column: str, count: str):
        return F.pmod(F.xxhash64(column), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = visits.join(known, ["user", "group"], "left").join(tiles, "group") \
        .withColumn("user_tile", tile("user", "user_tiles")).withColumn("item_tile", every("item_tiles"))
    right = items.join(tiles, "group").withColumn("item_tile", tile("item", "item_tiles")).withColumn("user_tile", every("user_tiles"))
    key = ["group", "item_tile", "user_tile"]
    return left.select(*key, "user", "factors", "known", "worst").groupBy(key).cogroup(
        right.select(*key, "item", "factors").groupBy(key)).applyInPandas(compare, "user int, item int, score float")


def greatest_products(users: DataFrame, items: DataFrame, known: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """(user, item, score, rank): for each user the ``k`` items of the greatest product that are not among its ``known`` ones.

    ``users`` holds (user, factors), ``items`` (item, factors) and ``known`` distinct pairs (user, item); ids are integers and
    factors float arrays of one length without negative values. Of items with equal scores any may come first.
    """
    items = _grouped(items, seed).checkpoint()
    width = len(items.first()["factors"])
    groups = items.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *[F.max(F.col("factors")[d]).alias(f"top{d}") for d in range(width)]).collect()
    tops = np.zeros((max(g["group"] for g in groups) + 1, width), dtype="float32")
    sizes = np.zeros(len(tops), dtype="int64")
    for g in groups:
        tops[g["group"]], sizes[g["group"]] = g[2:], g["n"]
    visit = _groups_to_visit(tops, sizes, k)
    counts = known.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    users = users.join(counts, "user", "left").fillna(0, ["n"]).checkpoint()
    known = known.join(items.select("item", "group"), "item").groupBy("user", "group").agg(F.collect_list("item").alias("known")).checkpoint()
    by_score = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    def visits(asked: DataFrame) -> DataFrame:
        return asked.select("user", "factors", "worst", F.explode(visit("factors", "n", "worst")).alias("group"))

    first = best(_compare(visits(users.withColumn("worst", F.lit(None).cast("float"))), items, known, k)).checkpoint()
    worst = first.where(F.col("rank") == k).select("user", F.col("score").alias("worst"))
    rest = _compare(visits(users.join(worst, "user")), items, known, k)
    return best(first.drop("rank").unionByName(rest))
