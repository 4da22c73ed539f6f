"""The tree against one built by hand, node after node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickstar.llm.dataset_manifest import check_leaves, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def joined(nodes, siblings):
    """Digest of the last node left of ``nodes`` (digest, leaves); adds every leaf's siblings on the way up."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    siblings[leaf].append(([n[0] for n in run[:k]], [n[0] for n in run[k + 1:]]))
        nodes = [(digest(*[n[0] for n in run]), [leaf for n in run for leaf in n[1]]) for run in runs]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 600, None: 1, "b": 9}, {str(g): 2 for g in range(20)}], ids=["one row", "uneven", "many groups"])
def test_tree_equals_one_built_by_hand(spark, sizes):
    rows = [(g, i, digest(str(g), str(i)), digest(str(g), str(i if i % 3 else -1))) for g, n in sizes.items() for i in range(n)]
    siblings, tops = {r[:2]: [] for r in rows}, []
    for group in sorted(sizes, key=lambda g: (g is not None, g)):
        tops.append(joined([(r[2], [r[:2]]) for r in rows if r[0] == group], siblings))
    subroots, root = {leaves[0][0]: top for top, leaves in tops}, joined(tops, siblings)[0]
    want = set()
    for group, i, leaf, candidate in rows:
        for left, right in siblings[group, i]:
            candidate = digest(*left, candidate, *right)
        proof = digest(*[s for left, right in siblings[group, i] for s in left + right])
        want.add((group, i, leaf, subroots[group], root, proof, candidate, candidate == root))
    table = spark.createDataFrame(rows, "tree string, place long, leaf string, candidate string")
    got = check_leaves(table, "tree", "place").drop("candidate").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_repeated_rows_have_leaves_of_their_own_and_an_empty_table_none(spark):
    leaf = digest("x")
    rows = spark.createDataFrame([("a", None, leaf, leaf)] * 3, "lang string, id long, leaf string, candidate string")
    got = check_leaves(rows, "lang", "id").collect()
    assert {(r["root"], r["verified"]) for r in got} == {(digest(leaf, leaf, leaf), True)} and len(got) == 3
    assert check_leaves(rows.limit(0), "lang", "id").count() == 0


def test_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "-", None), ("é", "", 10)], "a string, b string, n int")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [digest("2:ab1:c1:1"), digest("1:a2:bc1:1"), digest("-1:--"), digest("2:é0:2:10")]
