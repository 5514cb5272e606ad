"""Graph operators against brute-force Python on small built graphs."""

import random



from starloom.operators import graph
from starloom.operators.graph import bipartite_components, co_membership_pagerank, functional_roots


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = {}
    for node, g in pairs:
        parent.setdefault(node, node)
        if g is not None:
            groups.setdefault(g, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_components_chain_and_singletons(spark):
    rnd = random.Random(3)
    pairs = [(f"i{i:03d}", f"r{i}") for i in range(60)] + [(f"i{i + 1:03d}", f"r{i}") for i in range(0, 59, 2)]
    pairs += [(f"i{rnd.randrange(60):03d}", f"x{j}") for j in range(10)] + [("lonely", None), ("solo", "rs")]
    df = spark.createDataFrame(pairs, "node string, grp string")
    got = {r["node"]: r["component"] for r in bipartite_components(df, "node", "grp").collect()}
    assert got == brute_components(pairs)


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    order = list(range(301))
    random.Random(5).shuffle(order)
    for nodes in (range(301), order):
        rounds.clear()
        pairs = [(x, i) for i in range(300) for x in (nodes[i], nodes[i + 1])]
        df = spark.createDataFrame(pairs, "node int, grp int")
        got = graph.bipartite_components(df, "node", "grp").collect()
        assert len(got) == 301 and {r["component"] for r in got} == {0}
        assert len(rounds) <= 14


def brute_pagerank(pairs, d=0.85, iters=300):
    groups = {}
    nodes = sorted({n for n, _ in pairs})
    for n, g in pairs:
        if g is not None:
            groups.setdefault(g, set()).add(n)
    w = {a: {} for a in nodes}
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a][b] = w[a].get(b, 0) + 1
    W = {a: sum(w[a].values()) for a in nodes}
    s = {a: 1 / len(nodes) for a in nodes}
    for _ in range(iters):
        dangling = sum(s[a] for a in nodes if W[a] == 0)
        new = {a: (1 - d) / len(nodes) + d * dangling / len(nodes) for a in nodes}
        for a in nodes:
            for b, x in w[a].items():
                new[b] += d * s[a] * x / W[a]
        s = new
    return s


def test_pagerank_matches_pairwise_definition(spark):
    rnd = random.Random(11)
    pairs = list({(f"n{rnd.randrange(25)}", f"g{rnd.randrange(30)}") for _ in range(120)}) + [("iso", "gx")]
    df = spark.createDataFrame(pairs, "node string, grp string")
    ref = brute_pagerank(pairs)
    tight = {r["node"]: r["score"] for r in co_membership_pagerank(df, "node", "grp", rel_tol=1e-10).collect()}
    assert set(tight) == set(ref)
    assert max(abs(tight[k] - v) / v for k, v in ref.items()) < 1e-6
    assert abs(sum(tight.values()) - 1) < 1e-9
    default = {r["node"]: r["score"] for r in co_membership_pagerank(df, "node", "grp").collect()}
    assert max(abs(default[k] - v) / v for k, v in ref.items()) < 1e-3


def test_functional_roots_with_chains_and_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"),          # chain to root d
             ("x", "y"), ("y", "z"), ("z", "x"),          # cycle; root x
             ("t", "y"),                                   # tail into the cycle
             ("s", "s2"), ("s2", "s")]                     # two-cycle; root s
    df = spark.createDataFrame(edges, "node string, parent string")
    got = {r["node"]: (r["root"], r["depth"]) for r in functional_roots(df, "node", "parent").collect()}
    assert got == {"a": ("d", 3), "b": ("d", 2), "c": ("d", 1), "x": ("x", 3), "y": ("x", 2), "z": ("x", 1),
                   "t": ("x", 3), "s": ("s", 2), "s2": ("s", 1)}



def test_salted_pairs_equal_plain_pairs(spark):
    from itertools import combinations

    from starloom.operators.graph import salted_self_pairs
    rows = [("hot", f"m{i:03d}") for i in range(40)] + [("small", "a"), ("small", "b"), ("one", "z")]
    rows += [("hot", "m001"), (None, "q")]  # a repeated membership and a NULL group
    df = spark.createDataFrame(rows, "g string, it string")
    got = sorted(tuple(r) for r in salted_self_pairs(df, "g", "it", hot_size=7).collect())
    groups = {}
    for g, it in set(rows):
        if g is not None:
            groups.setdefault(g, set()).add(it)
    expected = sorted((g, a, b) for g, items in groups.items() for a, b in combinations(sorted(items), 2))
    assert got == expected
