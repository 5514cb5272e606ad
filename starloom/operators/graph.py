"""Graph algorithms as iterated joins and aggregations over edge tables.

Co-investment graphs are handled through their bipartite form (investor -
round memberships): an investor pair is linked through a round, so working
on memberships never emits the pairs inside a round, whose number grows with
the square of the round's size. Iterations cut lineage with reliable
checkpoints.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected edge table: (node, component), for every node of an edge.

    ``component`` is the smallest node of the component. Each round links every
    larger neighbour of a node to the node's smallest neighbour, then every
    smaller neighbour too, which turns components into stars around their
    smallest nodes in a logarithmic number of rounds. The loop ends when a
    round leaves the edges as they were. Edges with a NULL end are ignored.
    """
    stars = _cut(edges.where(F.col(a) > F.col(b)).select(F.col(a).alias("u"), F.col(b).alias("v")).union(
        edges.where(F.col(a) < F.col(b)).select(F.col(b).alias("u"), F.col(a).alias("v"))).distinct())
    loops = edges.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"))
    state = _edge_state(stars)
    while state[0]:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = _cut(small.union(lowest.select("u", "m")).distinct())
        before, state = state, _edge_state(stars)
        if state == before:
            break
    centres = stars.select(F.col("v").alias("node")).union(loops).join(stars.select(F.col("u").alias("node")), "node", "left_anti")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        centres.distinct().select("node", F.col("node").alias("component")))


def _edge_state(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum of an edge table, to tell whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def bipartite_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``members`` holds (node, group) pairs; nodes with a NULL group are
    isolated. Returns (node, component) where component is the smallest node
    id of its component. Each member is linked to its group's smallest member,
    so a group adds as many edges as it has members.
    """
    pairs = members.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group)
    lowest = pairs.groupBy(group).agg(F.min(node).alias("_low"))
    components = edge_components(pairs.join(lowest, group), node, "_low").withColumnRenamed("node", node)
    nodes = members.select(node).where(F.col(node).isNotNull()).distinct()
    return nodes.join(components, node, "left").select(node, F.coalesce("component", node).alias("component"))


def co_membership_pagerank(
    members: DataFrame,
    node: str,
    group: str,
    damping: float = 0.85,
    rel_tol: float = 5e-5,
) -> DataFrame:
    """PageRank on the weighted co-membership graph, computed on memberships only.

    The weight w(a, b) between different nodes is the number of groups both
    belong to, and W(a) = sum_b w(a, b) = sum over a's groups of (size - 1).
    For a node v with groups R(v):

        sum_u s(u) w(u, v) / W(u) = sum_{r in R(v)} S(r) - |R(v)| * s(v) / W(v)

    where S(r) = sum_{u in r} s(u) / W(u). So one step is a sum per group and
    a sum per node. Memberships are laid out once by node and once by group,
    so only these partial sums are shuffled.

    Nodes with W = 0 spread their score evenly; as they only receive such even
    shares, their common score has a closed form and they take no part in the
    steps. The weights are symmetric, so the steps' eigenvalues are real and
    within +-damping; Chebyshev acceleration then needs about a quarter of the
    plain steps. They end when a plain step would change no score by more than
    ``rel_tol`` of itself. Returns (node, score).
    """
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = members.select(node).where(F.col(node).isNotNull()).distinct()
    m = members.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    by_node = _cut(m.join(sizes, group).select(node, group, "_size").repartition(parts, node))
    by_group = _cut(by_node.select(node, group).repartition(parts, group))
    linked = by_node.groupBy(node).agg(F.count(F.lit(1)).alias("_groups"), F.sum(F.col("_size") - 1).cast("double").alias("_w"))
    n = nodes.count()
    n_linked, total_w = linked.agg(F.count(F.lit(1)), F.sum("_w")).first()
    base = (1 - damping) / (n - damping * (n - n_linked) or 1)
    isolated = nodes.join(linked, node, "left_anti").select(node, F.lit(base).alias("score"))
    if not n_linked:
        return isolated
    # close to the solution: what the even shares leave, by weighted degree
    start = F.lit(base) + F.lit(1 - base * n) * F.col("_w") / F.lit(total_w)
    scores = _cut(linked.select(node, "_groups", "_w", start.alias("score"), F.lit(0.0).alias("_before")))
    omega, step = 1.0, 0
    while True:
        shares = scores.select(node, (F.col("score") / F.col("_w")).alias("_s"))
        per_group = by_node.join(shares, node).groupBy(group).agg(F.sum("_s").alias("_sum"))
        inflow = by_group.join(per_group, group).groupBy(node).agg(F.sum("_sum").alias("_in"))
        plain = F.lit(base) + F.lit(damping) * (F.col("_in") - F.col("_groups") * F.col("score") / F.col("_w"))
        scores = _cut(scores.join(inflow, node).select(
            node, "_groups", "_w", (F.lit(omega) * plain + F.lit(1 - omega) * F.col("_before")).alias("score"),
            F.col("score").alias("_before"), plain.alias("_plain")))
        step += 1
        omega = 1 / (1 - damping ** 2 * omega / (2 if step == 1 else 4))
        if step % 3 == 0 and scores.agg(F.max(F.abs(F.col("_plain") - F.col("_before")) / F.abs("_plain"))).first()[0] < rel_tol:
            return scores.select(node, F.col("_plain").alias("score")).union(isolated)


def functional_roots(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """Roots and depths in a graph where each node has at most one parent.

    Following parents from a node ends at a node without parent (its root) or
    runs into a cycle, whose root is then its smallest node. ``depth`` counts
    parent steps until the first arrival at the root (a cycle's root arrives
    back at itself after the cycle's length). Pointer doubling: after k rounds
    every node knows its 2**k-th ancestor, the smallest node on the way and
    the distance, so ceil(log2(n)) + 1 rounds suffice; they end sooner once no
    pointer moves. Returns (node, root, depth) for every node that has a parent.
    """
    edges = parents.select(node, parent).where(F.col(node).isNotNull() & F.col(parent).isNotNull())
    all_nodes = edges.select(F.col(node).alias("v")).union(edges.select(F.col(parent).alias("v"))).distinct()
    # jump table: (v, anc = 2^k-th ancestor (roots point at themselves), low = min id on the first 2^k steps)
    jump = all_nodes.join(edges.select(F.col(node).alias("v"), F.col(parent).alias("p")), "v", "left").select(
        "v", F.coalesce("p", "v").alias("anc"), F.least(F.col("v"), F.coalesce("p", "v")).alias("low"),
        F.col("p").isNull().alias("is_root"),
    )
    jump = _cut(jump)
    n = jump.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    base = jump
    for _ in range(rounds):
        nxt = jump.select(F.col("v").alias("_a"), F.col("anc").alias("_anc2"), F.col("low").alias("_low2"))
        jump = _cut(jump.join(nxt, jump["anc"] == nxt["_a"]).select(
            "v", F.col("_anc2").alias("anc"), F.least("low", "_low2").alias("low"), "is_root", (F.col("anc") != F.col("_anc2")).alias("moved")
        ))
        if jump.where("moved").isEmpty():
            break
    # far ancestor: a root (fixed point) or a node on a cycle; a cycle's root is its smallest node
    far = jump.select("v", F.col("anc").alias("far"))
    far_info = base.select(F.col("v").alias("far"), F.col("is_root").alias("far_is_root")).join(
        jump.select(F.col("v").alias("far"), F.col("low").alias("cycle_low")), "far")
    root = far.join(far_info, "far").select(
        "v", F.when(F.col("far_is_root"), F.col("far")).otherwise(F.col("cycle_low")).alias("root")
    )
    root = _cut(root)
    # distance to the first arrival at the root: walk stops on the root
    step = base.join(root, "v").select(
        "v", F.when(F.col("v") == F.col("root"), F.col("v")).otherwise(F.col("anc")).alias("anc"),
        F.when(F.col("v") == F.col("root"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
    )
    step = _cut(step)
    for _ in range(rounds):
        nxt = step.select(F.col("v").alias("_a"), F.col("anc").alias("_anc2"), F.col("dist").alias("_d2"))
        step = _cut(step.join(nxt, step["anc"] == nxt["_a"]).select(
            "v", F.col("_anc2").alias("anc"), (F.col("dist") + F.col("_d2")).alias("dist"), (F.col("anc") != F.col("_anc2")).alias("moved")
        ))
        if step.where("moved").isEmpty():
            break
    # depth(v) = 1 + distance from parent(v) to the root
    return edges.join(step.select(F.col("v").alias(parent), F.col("dist").alias("_pd")), parent).join(
        root.select(F.col("v").alias(node), "root"), node
    ).select(node, "root", (F.col("_pd") + 1).cast("int").alias("depth"))


def salted_self_pairs(members: DataFrame, group: str, item: str, hot_size: int = 2000) -> DataFrame:
    """Ordered pairs (item_a < item_b) of items sharing a group, as (group, item_a, item_b).

    A group of k items has k*(k-1)/2 pairs. Groups larger than ``hot_size`` are
    salted: the left side is split into ceil(k / hot_size) buckets by a hash
    of the item and the right side is copied once per bucket, so each task
    produces at most about hot_size * k pairs of a hot group instead of all of
    them. Smaller groups use a plain equi-join.
    """
    m = members.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    salts = sizes.select(group, F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(hot_size))).cast("int").alias("_s"))
    ms = m.join(salts, group)
    left = ms.select(group, F.col(item).alias("_a"),
                     F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int").alias("_salt"))
    right = ms.select(group, F.col(item).alias("_b"),
                      F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_salt"))
    return left.join(right, [group, "_salt"]).where(F.col("_a") < F.col("_b")).select(
        group, F.col("_a").alias(f"{item}_a"), F.col("_b").alias(f"{item}_b"))
