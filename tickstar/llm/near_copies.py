"""Near copies: documents whose sets of word shingles overlap by a given share.

1. Documents with equal sets are one from here on, under their smallest id.
2. Sets that agree in one of 32 bands of four min-hashes meet in a cluster.
   Two sets at a similarity of 0.85 miss each other with a probability of
   6e-11, more similar ones less.
3. In each cluster a T-occurrence search finds the links.  A set looks up its
   shingles' inverted lists: short lists are merged and counted, the long ones
   only probed for the documents that can still reach the required overlap
   (DivideSkip).  What comes out is exact.
4. Linked documents form groups.

Members of a group need no search of their own once they are linked to the
cluster's pivot, so a group of many copies costs about one search each way
instead of one per pair.  Clusters too large for one task are split; each part
searches its own documents, and what is not linked to the pivot there is then
searched for in all other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.components import connected_components
from tickstar.llm.texts import lower_words, ready, stored, struct_udf

BANDS, ROWS = 32, 4
#: Shingles that one task holds at a time.
PART_SHINGLES = 2_000_000
_RANDOM = np.random.Generator(np.random.PCG64(20240102))
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None] | np.uint32(1)
_MIX = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words; a shorter text is one run."""
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs += hashes[i:i + n] * _PLACES[i]
    runs ^= runs >> np.uint64(32)
    return np.unique(runs * _PLACES[-1])


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each band of min-hashes."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(least, (_FACTORS * low[i:i + 4096]).min(axis=1), out=least)
    return (least.reshape(BANDS, ROWS) * _MIX).sum(axis=1, dtype=np.uint64).view(np.int64)


class InvertedLists:
    """Inverted lists of a part's sets, searched by required overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")  # keeps owners ascending in each list
        self._owners = owners[order]
        self._grams, starts = np.unique(grams[order], return_index=True)
        self._starts = np.append(starts, len(grams))

    def search(self, grams: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets S with 100 * |grams & S| >= percent * |grams | S|."""
        at = np.searchsorted(self._grams, grams)
        at = at[at < len(self._grams)] if len(at) and at[-1] >= len(self._grams) else at
        at = at[self._grams[at] == grams[:len(at)]]
        needed = -(-percent * len(grams) // 100)
        if len(at) < needed:
            return np.empty(0, np.int64)
        at = at[np.argsort(self._starts[at + 1] - self._starts[at], kind="stable")]
        lists = [self._owners[self._starts[i]:self._starts[i + 1]] for i in at]
        # A set in `needed` lists is in one of the short ones at least, however the long ones fall.
        short, long = lists[:len(lists) - needed + 1], lists[len(lists) - needed + 1:]
        found, counts = np.unique(np.concatenate(short), return_counts=True)
        for i, owners in enumerate(long):
            can = counts + len(long) - i >= needed
            if not can.all():
                found, counts = found[can], counts[can]
            if not len(found):
                break
            places = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            counts = counts + (owners[places] == found)
        return found[100 * counts >= percent * (len(grams) + self.sizes[found] - counts)]


def _grouped_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows of each (cluster, part), which follow one another."""
    rows = (
        {name: value.as_py() for name, value in zip(batch.schema.names, values)}
        for batch in batches for values in zip(*batch.columns)
    )
    for key, members in groupby(rows, key=lambda r: (r["cluster"], r["part"])):
        yield key, list(members)


def _links_in_parts(size: int, percent: int):
    """Link the documents of each part: rows (doc, linked), ``linked`` the smallest document reached there."""
    def run(batches):
        for (cluster, part), rows in _grouped_rows(batches):
            rows.sort(key=lambda r: r["doc"] != cluster)  # the pivot first
            sets = [shingles(r["text"], size) for r in rows]
            lists = InvertedLists(sets)
            group = np.arange(len(rows))
            for i, grams in enumerate(sets):
                if i and group[i] == group[0]:
                    continue
                joined = np.unique(group[np.append(lists.search(grams, percent), i)])
                group[np.isin(group, joined)] = joined[0]
            docs = np.array([r["doc"] for r in rows])
            smallest = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(smallest, group, docs)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.full(len(rows), cluster), "part": np.full(len(rows), part, np.int32),
                "doc": docs, "linked": smallest[group], "with_pivot": group == group[0],
            })

    return run


def _links_across_parts(size: int, percent: int):
    """Search each part for the documents of other parts: rows (a, b) of linked groups."""
    def run(batches):
        for _, rows in _grouped_rows(batches):
            own = [r for r in rows if not r["asks"]]
            if not own:
                continue
            lists = InvertedLists([shingles(r["text"], size) for r in own])
            groups = np.array([r["linked"] for r in own])
            for asking in (r for r in rows if r["asks"]):
                found = np.unique(groups[lists.search(shingles(asking["text"], size), percent)])
                yield pa.RecordBatch.from_pydict({"a": np.full(len(found), asking["linked"]), "b": found})

    return run


def _by_part(df: DataFrame) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "cluster", "part").sortWithinPartitions("cluster", "part")


def near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``docs``.

    Documents link when their distinct shingles of ``size`` words overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest id
    that links reach, the document's own included.  Documents without words
    link with nothing, and neither do rows without an id.  ``doc_id`` is an
    integer; rows that share one count as linked.
    """
    def summary(value):
        grams = shingles(value, size)
        if not len(grams):
            return 0, None, None
        return len(grams), xxhash.xxh3_128_digest(grams.tobytes()), band_keys(grams)

    udf = struct_udf(summary, "n_shingles long, set_hash binary, bands array<bigint>")
    docs = ready(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(docs.select("doc_id", udf("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    distinct = stored(
        sets.where(F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_hash")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "distinct-sets",
    )

    keys = distinct.select("doc", F.explode("bands").alias("key"))
    shared = stored(
        keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where(F.col("first") != F.col("last")).drop("last"), "shared-bands")
    meetings = keys.join(shared, "key").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    clusters = stored(connected_components(meetings).join(
        distinct.select(F.col("doc").alias("node"), "n"), "node"), "clusters")
    parts = clusters.groupBy("component").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    members = stored(
        clusters.join(parts, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .select(F.col("component").alias("cluster"), F.col("node").alias("doc"), "own", "parts"), "members")

    # The list of members grows with the collection, so it is merged with the texts, not sent to each task.
    texts = docs.join(members.hint("merge"), F.col("doc_id") == F.col("doc")).dropDuplicates(["doc_id"]).select("cluster", "doc", "own", "parts", "text")
    # A split cluster's pivot, its smallest document, is a member of every part.
    everywhere = (F.col("doc") == F.col("cluster")) & (F.col("parts") > 1)
    placed = texts.withColumn("part", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
    links = stored(
        _by_part(placed.select("cluster", "part", "doc", "text"))
        .mapInArrow(_links_in_parts(size, percent), "cluster long, part int, doc long, linked long, with_pivot boolean"),
        "links",
    )
    edges = links.select(F.col("linked").alias("a"), F.col("doc").alias("b"))
    split = members.where(F.col("parts") > 1)
    if not split.isEmpty():
        linked = texts.where(F.col("parts") > 1).join(
            links.select("doc", "linked", "with_pivot", F.col("part").alias("own")), ["doc", "own"])
        asking = (
            linked.where(~F.col("with_pivot"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where(F.col("part") != F.col("own"))
        )
        columns = ["cluster", "part", "doc", "linked", "text"]
        both = linked.withColumn("part", F.col("own")).select(*columns, F.lit(False).alias("asks")).union(
            asking.select(*columns, F.lit(True).alias("asks")))
        edges = edges.union(_by_part(both).mapInArrow(_links_across_parts(size, percent), "a long, b long"))
    groups = connected_components(edges)
    found = stored(
        distinct.select("set_hash", "doc").join(groups, F.col("doc") == F.col("node"), "left")
        .select("set_hash", F.coalesce("component", "doc").alias("component")), "set-components")
    return sets.join(found, "set_hash", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
