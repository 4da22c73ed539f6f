"""A Merkle tree over a dataset's rows, which checks a changed row without reading the others.

Rows are leaves, ordered by id within each group.  Every eight consecutive
nodes have one parent, the SHA-256 of their digests, until one node is left;
the last nodes of all groups are joined in the same way to the root.

Each parent keeps copies of its hash state from before every child.  To see
what the root would be with another leaf, the state from before that leaf takes
the new digest and the siblings to its right, and so on upwards.  Siblings to
the left are never hashed again.

A task works on a stretch of 512 nodes, three levels at a time: once upwards
to find the root, and once downwards, when every stretch learns the parents
above it.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstar.llm.texts import ready, stored

CHILDREN = 8
LEVELS = 3
STRETCH = CHILDREN**LEVELS
_ABOVE = "array<struct<slot:int,run:string>>"
_PARENTS = f"tree long, place long, above {_ABOVE}"
RESULTS = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
_MAX_IN_PARTITION = 33  # bits that monotonically_increasing_id has for the row within its partition


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: of every value ``-`` if null, else its UTF-8 length, ``:`` and the value as text."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def runs_by_level(digests: list[str], nodes: int) -> list[list[str]]:
    """The siblings of every level above a stretch of nodes, each run of digests joined to one text.

    ``nodes`` counts the whole tree.  Ends after ``LEVELS`` levels, or where
    the tree has a single node left.
    """
    levels = []
    while nodes > 1 and len(levels) < LEVELS:
        levels.append(["".join(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [sha256(run.encode()).hexdigest() for run in levels[-1]]
        nodes = -(-nodes // CHILDREN)
    return levels


class Parent:
    """A run of siblings, with the hash state from before each of them."""

    def __init__(self, run: str):
        digests, state = run.encode(), sha256()
        self.states, self.right, self.siblings = [], [], []
        for at in range(0, len(digests), 64):
            self.states.append(state.copy())
            self.right.append(digests[at + 64:])
            self.siblings.append(digests[:at] + digests[at + 64:])
            state.update(digests[at:at + 64])

    def fold(self, slot: int, digest: str) -> str:
        """This parent's digest if ``digest`` stood in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest.encode())
        state.update(self.right[slot])
        return state.hexdigest()


def _in_order(stretch: pa.Table) -> tuple[pa.Table, list[str], int]:
    stretch = stretch.sort_by("place")
    return stretch, stretch["leaf"].to_pylist(), stretch["nodes"][0].as_py()


def _top_node(stretch: pa.Table) -> pa.Table:
    stretch, digests, nodes = _in_order(stretch)
    levels = runs_by_level(digests, nodes)
    return pa.table({
        "tree": [stretch["tree"][0].as_py()], "place": [stretch["place"][0].as_py() // STRETCH],
        "nodes": [-(-nodes // CHILDREN ** len(levels))],
        "leaf": [sha256(levels[-1][0].encode()).hexdigest() if levels else digests[0]],
    })


def _parents_of_nodes(stretch: pa.Table, top: pa.Table) -> pa.Table:
    """All parents above each node of a stretch, the nearest first."""
    stretch, digests, nodes = _in_order(stretch)
    above = top["above"][0].as_py()
    levels = runs_by_level(digests, nodes)
    paths = [
        [{"slot": i // CHILDREN**k % CHILDREN, "run": runs[i // CHILDREN ** (k + 1)]} for k, runs in enumerate(levels)] + above
        for i in range(len(digests))
    ]
    return pa.table([stretch["tree"], stretch["place"], pa.array(paths, top.schema.field("above").type)], ["tree", "place", "above"])


def _folded(stretch: pa.Table, top: pa.Table) -> pa.Table:
    """The proof of every leaf of a stretch, and the root that its candidate leads to."""
    stretch, digests, nodes = _in_order(stretch)
    levels = [[Parent(run) for run in runs] for runs in runs_by_level(digests, nodes)]
    above = [(Parent(p["run"]), p["slot"]) for p in top["above"][0].as_py()]
    proofs, roots = [], []
    for i, digest in enumerate(stretch["candidate"].to_pylist()):
        path = [(parents[i // CHILDREN ** (k + 1)], i // CHILDREN**k % CHILDREN) for k, parents in enumerate(levels)] + above
        proofs.append(sha256(b"".join(parent.siblings[slot] for parent, slot in path)).hexdigest())
        roots.append(reduce(lambda below, step: step[0].fold(step[1], below), path, digest))
    return stretch.append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(roots))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows``, stored, with their place in ``order`` from 0 in the column ``name``; no task sorts more than its range."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn(name, F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright(name, _MAX_IN_PARTITION)
    # One number per partition comes to the driver.
    sizes = ranges.groupBy(partition.alias("at")).agg(F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    gaps, total = [], 0
    for at, size in sizes:
        gaps += [F.lit(at), F.lit((at << _MAX_IN_PARTITION) - total)]
        total += size
    return ranges.withColumn(name, F.col(name) - F.create_map(*gaps)[partition]) if gaps else ranges


def _stretches(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / STRETCH).alias("stretch"))


def _below(nodes: DataFrame, top: DataFrame, work, schema) -> DataFrame:
    """``work`` on every stretch of ``nodes`` with the row of ``top`` that stands above it."""
    return _stretches(nodes).cogroup(top.groupBy("tree", "place")).applyInArrow(work, schema)


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and what is left of them after every three levels, until each tree has one; ``most`` is the largest tree."""
    rounds = [nodes]
    while most > 1:
        rounds.append(stored(_stretches(rounds[-1]).applyInArrow(_top_node, "tree long, place long, nodes long, leaf string"), "nodes"))
        most = -(-most // STRETCH)
    return rounds


def check_leaves(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    """``rows`` with their place in the tree checked: subroot, root, proof_sha256, folded_root and verified.

    ``rows`` has for every row its digest in ``leaf`` and in ``candidate`` the
    digest of what stands there now.  A row is verified if its candidate leads
    to the root.  ``proof_sha256`` is the digest of all siblings on the way up,
    level by level, left to right.

    Groups are ordered by name and rows by id, null first; rows that share an
    id are ordered by digest, so equal rows have leaves of their own and the
    tree does not depend on how the input is dealt out.  All columns pass
    through, but those named like a result are replaced.  An empty table gives
    no rows.
    """
    ready(rows)
    kept = [c for c in rows.columns if c not in RESULTS]
    rows = rows.select(
        F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(id_column).alias("id"), "leaf", "candidate")
    leaves = numbered(rows, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf"), F.col("candidate")], "place")
    trees = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    trees = numbered(trees, [F.col("group").asc_nulls_first()], "tree").withColumnRenamed("group", "name")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("nodes")).first()
    placed = leaves.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), "nodes", "leaf", "candidate", "row")

    in_groups = _climb(placed, largest or 0)
    subroots = in_groups[-1].select("tree", "leaf")
    over_groups = _climb(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("nodes"), "leaf"), n_trees)
    root = over_groups[-1].first()
    root = F.lit(root["leaf"] if root else "")

    top = over_groups[-1].select("tree", "place", F.array().cast(_ABOVE).alias("above"))
    for nodes in reversed(over_groups[:-1]):
        top = _below(nodes, top, _parents_of_nodes, _PARENTS)
    top = top.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "above")
    for nodes in reversed(in_groups[1:-1]):
        top = _below(nodes, top, _parents_of_nodes, _PARENTS)
    schema = StructType(placed.schema.fields + StructType.fromDDL("proof_sha256 string, folded_root string").fields)
    folded = _below(placed, top, _folded, schema)
    return folded.join(subroots.select("tree", F.col("leaf").alias("subroot")), "tree").select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
