"""Removing lines that repeat across documents.

Two Bloom filters, one of keys seen once and one of keys seen again, tell
which lines may repeat.  Only those are shuffled, to be counted exactly and to
find the document where each occurred first; the many lines that occur once
stay where they are.

The filters have a fixed size.  In a corpus too large for it they let more
unrepeated lines through to the exact count, which makes the count costlier
and leaves the result the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import BLANKS, ready, stored, struct_udf

FILTER_BITS = 1 << 27
SEGMENTS = 64
_BLANK_BYTES = BLANKS.encode()


def line_keys(text: str | None) -> list[bytes]:
    """What each line is compared by: blanks stripped from its ends and A-Z lower-cased."""
    return [line.strip(_BLANK_BYTES) for line in (text or "").encode().lower().split(b"\n")]


def _digests(text: str | None) -> set[bytes]:
    return {xxhash.xxh3_128_digest(key) for key in line_keys(text) if key}


def _positions(digests: np.ndarray, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of every digest, and its two bit positions there.

    ``digests`` has two 64-bit halves a row: the first chooses the segment and
    one position, the second the other position.
    """
    segment = digests[:, 0] >> np.uint64(58)
    bits = (digests & np.uint64(segment_bits - 1)).astype(np.uint32)
    return segment.astype(np.int32) % SEGMENTS, bits


def _as_array(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _seen_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct keys of each batch by filter segment, those of one document apart from those of more."""
    for batch in batches:
        per_document = [d for text in batch.column(0).to_pylist() for d in _digests(text)]
        if not per_document:
            continue
        pairs = _as_array(per_document)
        _, first, counts = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        segment, bits = _positions(pairs[first], FILTER_BITS // SEGMENTS)
        rows = [(s, bits[(segment == s) & (counts == 1)].tobytes(), bits[(segment == s) & (counts > 1)].tobytes())
                for s in np.unique(segment)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*rows)], ["segment", "once", "again"])


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen filter of every segment that reaches this task."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["segment"] not in filters:
                filters[row["segment"]] = tuple(np.zeros(FILTER_BITS // SEGMENTS, bool) for _ in range(2))
            once, twice = filters[row["segment"]]
            new = np.frombuffer(row["once"], np.uint32).reshape(-1, 2)
            twice[new[once[new].all(axis=1)]] = True
            # Keys of one batch are distinct, so they are tested before any of them is added.
            once[new] = True
            again = np.frombuffer(row["again"], np.uint32)
            once[again] = True
            twice[again] = True
    for segment, (_, twice) in filters.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(twice).tobytes()]})


def repeated_line_filter(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Packed bits of the twice-seen filter, FILTER_BITS in all whatever the size of ``docs``."""
    parts = (
        ready(docs).select(text)
        .mapInArrow(_seen_keys, "segment int, once binary, again binary")
        .repartition(SEGMENTS, "segment")
        .mapInArrow(_merged_filters, "segment int, bits binary")
    )
    bits = np.zeros((SEGMENTS, FILTER_BITS // SEGMENTS // 8), np.uint8)
    for row in parts.collect():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = 10) -> DataFrame:
    """Rows (doc, key, first_doc): each document's lines that at least ``min_documents`` documents hold.

    ``key`` is the line's 128-bit digest and ``first_doc`` the smallest id
    among the documents that hold it.  ``min_documents`` is 2 or more.
    """
    filters = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, text))

    def suspects(value):
        found = list(_digests(value))
        if not found:
            return (found,)
        segment, bits = _positions(_as_array(found), FILTER_BITS // SEGMENTS)
        rows = filters.value
        hit = [(rows[segment, bits[:, i] >> 3] >> (7 - (bits[:, i] & 7))) & 1 for i in range(2)]
        return ([found[i] for i in np.flatnonzero(hit[0] & hit[1])],)

    udf = struct_udf(suspects, "keys array<binary>")
    lines = stored(
        docs.select(F.col(doc_id).alias("doc"), F.explode(udf(F.col(text))["keys"]).alias("key")), "suspect-lines")
    counted = stored(
        lines.groupBy("key", "doc").agg(F.lit(1).alias("one"))
        .groupBy("key").agg(F.count("*").alias("documents"), F.min("doc").alias("first_doc"))
        .where(F.col("documents") >= min_documents).drop("documents"),
        "repeated-lines",
    )
    return lines.join(counted, "key").select("doc", "key", "first_doc")


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; all other columns
    stay, but columns of these two names are replaced.  With ``keep_first``
    the document of the smallest id keeps its first line of each key.  A null
    text counts as one empty line and comes back empty; blank lines never
    repeat.  Rows that share an id count as one document, and so do rows
    without one.
    """
    repeated = repeated_lines(docs, doc_id, text, min_documents)
    is_first = F.col("doc").eqNullSafe(F.col("first_doc")) & F.lit(keep_first)
    per_doc = repeated.groupBy("doc").agg(
        F.collect_set(F.when(~is_first, F.col("key"))).alias("_drop"),
        F.collect_set(F.when(is_first, F.col("key"))).alias("_keep_once"),
    ).withColumnRenamed("doc", "_doc")

    def cleaned(value, drop, keep_once):
        value = value or ""
        lines = value.split("\n")
        if not drop and not keep_once:
            return value, len(lines), 0
        gone, once = set(drop or ()), set(keep_once or ())
        kept = []
        for line, key in zip(lines, line_keys(value)):
            digest = xxhash.xxh3_128_digest(key)
            if digest not in gone:
                kept.append(line)
            if digest in once:
                gone.add(digest)
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    udf = struct_udf(cleaned, "text string, n_lines long, n_dropped long")
    rest = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    joined = docs.join(per_doc, F.col(doc_id).eqNullSafe(F.col("_doc")), "left")
    return (
        joined.withColumn("_clean", udf(F.col(text), F.col("_drop"), F.col("_keep_once")))
        .select(*[text if c == text else c for c in rest],
                F.col("_clean.text").alias(text), "_clean.n_lines", "_clean.n_dropped")
    )
