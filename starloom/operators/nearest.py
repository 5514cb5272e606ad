"""The nearest places on the globe, found by going down a tree of boxes.

Places are points on the unit sphere, so neither the 180th meridian nor the
poles are special. Sorted along a space-filling curve, every 16 neighbours
share a box, every 16 boxes a larger one, up to a single root. Queries that
are neighbours on the curve go down together: from the root on, each block of
them keeps on each level only the boxes that may still hold one of its nearest
owners, so dense regions are opened only where it matters and no query meets
all places. Where a block lies so that it would open too many boxes, its
queries go down one by one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key

EARTH_RADIUS_KM = 6371.0
BRANCHES = 16
#: Levels with at most so many boxes are sent to all tasks; larger ones are joined by shuffling.
SMALL_LEVEL = 4096
#: Queries that go down the tree together, as long as they keep at most so many boxes on each level.
BLOCK = 16
BLOCK_BOXES = 256
PLACE = ["lat", "lon"]
AXES = ["x", "y", "z"]
CURVE_BITS = 16


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance in kilometres between two places in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _curve() -> Column:
    """Place along a curve that visits each part of space before it goes on: the axes' bits in turn."""
    cell = [F.floor((F.col(a) + 1) * (2 ** (CURVE_BITS - 1) - 1)).cast("long") for a in AXES]
    bits = [F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), 3 * i + k) for i in range(CURVE_BITS) for k, c in enumerate(cell)]
    return reduce(Column.bitwiseOR, bits)


def _levels(places: DataFrame) -> list[tuple[DataFrame, int]]:
    """The tree from the places up to the root's children: (boxes, their number) per level.

    A box has a ``node`` number, its ``parent``, the number of ``owners`` counted in it and its bounds on each axis.
    """
    numbered = assign_surrogate_key(_on_sphere(places).withColumn("_curve", _curve()), "_number", ["_curve", *PLACE])
    level = numbered.select((F.col("_number") - 1).alias("node"), "owners", *PLACE,
                            *[F.col(a).alias(f"{end}_{a}") for a in AXES for end in ("low", "high")])
    levels = []
    while True:
        level = level.withColumn("parent", F.floor(F.col("node") / BRANCHES)).checkpoint()
        size = level.count()
        levels.append((level, size))
        if size <= BRANCHES:
            return levels
        level = level.groupBy(F.col("parent").alias("node")).agg(
            F.sum("owners").alias("owners"), *[F.min(f"low_{a}").alias(f"low_{a}") for a in AXES], *[F.max(f"high_{a}").alias(f"high_{a}") for a in AXES])


def _closest(met: DataFrame, least: int, most: int | None) -> DataFrame:
    """Per block, the boxes no farther than the distance within which ``least`` owners are certain for each of its queries.

    Blocks that keep more than ``most`` boxes are left out.
    """
    block = Window.partitionBy("block")
    sure = F.sum("owners").over(block.orderBy("far", "node").rowsBetween(Window.unboundedPreceding, 0))
    bound = F.min(F.when(F.col("_sure") >= least, F.col("far"))).over(block)
    kept = met.withColumn("_sure", sure).withColumn("bound", F.coalesce(bound, F.lit(math.inf))).where(_within_bound())
    if most is not None:
        kept = kept.withColumn("_kept", F.count(F.lit(1)).over(block)).where(F.col("_kept") <= most)
    return kept


def _within_bound() -> Column:
    rounding = 1e-15  # of squared distances on the unit sphere: a few decimetres
    return F.col("near") <= F.col("bound") * (1 + 1e-9) + rounding


def _places_near(asked: DataFrame, levels: list[tuple[DataFrame, int]], least: int, most: int | None = None) -> DataFrame:
    """(block, _lat, _lon): the places that may hold one of the ``least`` nearest owners of a query in the block."""
    edges = [f"{end}_{a}" for end in ("from", "to") for a in AXES]
    found = asked.groupBy("block").agg(*[F.min(a).alias(f"from_{a}") for a in AXES], *[F.max(a).alias(f"to_{a}") for a in AXES]) \
        .withColumns({"node": F.lit(0).cast("long"), "bound": F.lit(math.inf)})
    for boxes, size in reversed(levels):
        box = boxes.withColumnsRenamed({"node": "_child", "parent": "node", "lat": "_lat", "lon": "_lon"})
        near = sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(f"to_{a}"), F.col(f"from_{a}") - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES)
        far = sum(F.pow(F.greatest(F.col(f"to_{a}") - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(f"from_{a}")), 2) for a in AXES)
        place = [c for c in ("_lat", "_lon") if c in box.columns]
        met = found.select("block", *edges, "node", "bound").join(F.broadcast(box) if size <= SMALL_LEVEL else box, "node")
        met = met.select("block", *edges, "bound", F.col("_child").alias("node"), "owners", near.alias("near"), far.alias("far"), *place)
        found = _closest(met.where(_within_bound()).drop("bound"), least, most)  # the level above has ruled most boxes out
    return found.select("block", "_lat", "_lon")


def nearest_owners(queries: DataFrame, offices: DataFrame, owner: str, k: int) -> DataFrame:
    """(lat, lon, nearest) for each distinct place of ``queries``: its ``k`` nearest owners, as (km, owner) in order.

    ``offices`` holds (owner, lat, lon); an owner counts with its nearest
    office, and ties go to the smaller owner. With fewer than ``k`` owners all
    are returned. Places must not be null.
    """
    offices = offices.select(owner, *PLACE).distinct()
    # each owner is counted at one of its offices, so that boxes never promise an owner twice
    home = offices.groupBy(owner).agg(F.min(F.struct(*PLACE)).alias("_home")).groupBy("_home.lat", "_home.lon").agg(F.count(F.lit(1)).alias("owners"))
    places = offices.select(*PLACE).distinct().join(home, PLACE, "left").fillna(0, ["owners"])
    levels = _levels(places)
    asked = assign_surrogate_key(_on_sphere(queries.select(*PLACE).distinct()).withColumn("_curve", _curve()), "_number", ["_curve", *PLACE])
    asked = asked.withColumn("block", F.floor(F.col("_number") / BLOCK))
    found = _places_near(asked, levels, k, BLOCK_BOXES).checkpoint()
    alone = asked.join(found.select("block").distinct(), "block", "left_anti").withColumn("block", -F.col("_number")).checkpoint()
    if not alone.isEmpty():
        found, asked = found.unionByName(_places_near(alone, levels, k)), asked.unionByName(alone, allowMissingColumns=True)
    # of owners at the same place only the first k can be among the nearest
    first = offices.withColumn("_rank", F.row_number().over(Window.partitionBy(*PLACE).orderBy(owner))).where(F.col("_rank") <= k)
    at_place = first.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), owner)
    # owners are gathered once per block and measured from each of its queries in turn, so no task holds all pairs of both
    near = found.join(at_place, ["_lat", "_lon"]).repartition("block").groupBy("block", owner).agg(F.collect_list(F.struct("_lat", "_lon")).alias("places"))
    owners = near.groupBy("block").agg(F.collect_list(F.struct(owner, "places")).alias("owners"))

    def distance(to: Column) -> Column:
        km = F.transform(to["places"], lambda place: great_circle_km(F.col("lat"), F.col("lon"), place["_lat"], place["_lon"]))
        return F.struct(F.array_min(km).alias("km"), to[owner].alias(owner))

    return asked.join(owners, "block").select(*PLACE, F.slice(F.sort_array(F.transform("owners", distance)), 1, k).alias("nearest"))
