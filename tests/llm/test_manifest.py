import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, at):
    """Top and proof of one node, by the definition."""
    proof = []
    while len(nodes) > 1:
        run = nodes[at // 2 * 2 : at // 2 * 2 + 2]
        proof += run[: at % 2] + run[at % 2 + 1 :]
        nodes, at = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], "".join(proof)


def plain(rows, changed):
    """Per row: leaf, subroot, root, proof, and the root of a tree built anew with the changed leaf."""
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    tops = [climb([leaf(r) for r in g], 0)[0] for g in groups]
    out = {}
    for k, g in enumerate(groups):
        leaves = [leaf(r) for r in g]
        for i, r in enumerate(g):
            top, proof = climb(leaves, i)
            root, rest = climb(tops, k)
            new = climb(leaves[:i] + [leaf(changed(r))] + leaves[i + 1 :], 0)[0]
            out[r[0]] = leaves[i], top, root, proof + rest, climb(tops[:k] + [new] + tops[k + 1 :], 0)[0]
    return out


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_equals_trees_built_anew(spark, height):
    rng = random.Random(height)
    rows = [(i, rng.choice(["a", None, ""]), rng.choice(["en"] * 6 + [None, "de", "é", "z"]), rng.choice([None, 5, 60]), rng.choice(["", None, "Tür", "x" * 9]))
            for i in range(-3, 40)] + [(99, "s", "only", 1, "t")]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    tampered = F.when(F.col("doc_id") % 3 == 0, manifest.leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).otherwise(manifest.leaf_digest(*COLUMNS))
    got = manifest.manifest(df, manifest.leaf_digest(*COLUMNS), tampered, height=height).collect()
    want = plain(rows, lambda r: (*r[:3], r[3] + 1, r[4]) if r[0] % 3 == 0 and r[3] is not None else r)
    assert len(got) == len(rows)
    for r in got:
        proof = "".join(a + b for a, b in zip(r["left"], r["right"]))
        assert (r.leaf, r.subroot, r.root, proof, r.folded_root) == want[r.doc_id]
        assert r.verified == (r.folded_root == r.root) and manifest.version(r.leaf, r["left"], r["right"]) == r.root


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "en", 7, 0)] * 3 + [(None, "en", 8, 0), (None, None, 9, 0)]
    df = spark.createDataFrame(rows, "doc_id int, lang string, at int, size int")
    out = manifest.manifest(df, manifest.leaf_digest("doc_id", "lang")).collect()
    assert len(out) == 5 and all(r.verified for r in out) and len({r.root for r in out}) == 1
    again = manifest.manifest(df.repartition(4), manifest.leaf_digest("doc_id", "lang")).first()
    assert again.root == out[0].root


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.manifest(none, manifest.leaf_digest("doc_id")).collect() == []
