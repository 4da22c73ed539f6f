"""Packing tokenised documents into training sequences of a fixed length.

Sequences are filled one at a time by minimum bin slack: a subset-sum dynamic
program over the lengths still available, held in the bits of one integer,
finds the combination that fills the sequence best, always including the
longest piece left.  Only lengths matter for that, so the program runs on the
histogram of lengths (at most one entry per length up to the capacity) and
uses each combination as often as the histogram allows.  Spark then deals the
pieces out to the planned places by their rank among all pieces.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickstar.llm.texts import ready, stored, struct_udf

END_OF_DOCUMENT = 1
_CACHED_PARTS = 500_000
# A word of Latin letters, then punctuation other than what contractions and special tokens use.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{}~]*)")


class PartEncoder:
    """Token ids of texts by a tokenizer that drops white space, each distinct part encoded once.

    A text's ids are then those of its blank-separated parts in turn.  Parts
    that are a plain word with punctuation after it go straight to the
    tokenizer's model, if that gives the same ids on a trial.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha()]
        self._byte_level = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self._packed = struct.Struct("<I").pack
        self._parts: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        trial = ["Straßen,", "été", "the.", "A***", "zz&&&"]
        self._direct = all(self._plain(_PLAIN.fullmatch(part)) == self._full(part) for part in trial)

    def _full(self, part: str) -> bytes:
        return np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            text = piece if piece.isascii() else piece.translate(self._byte_level)
            found = b"".join([self._packed(token.id) for token in self._model.tokenize(text)])
            self._pieces[piece] = found
        return found

    def _plain(self, m: re.Match) -> bytes:
        return self._piece(m[1].lower()) + (self._piece(m[2]) if m[2] else b"")

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers, without special tokens."""
        known = self._parts
        parts = (text or "").replace("\n", " ").split(" ")
        if len(known) > _CACHED_PARTS:
            known.clear()
            self._pieces.clear()
        ids = list(map(known.get, parts))
        if None in ids:
            for i, part in enumerate(parts):
                if ids[i] is None:
                    plain = _PLAIN.fullmatch(part) if self._direct else None
                    ids[i] = known[part] = self._plain(plain) if plain else self._full(part)
        return b"".join(ids)


@lru_cache(maxsize=1)
def part_encoder(path: str) -> PartEncoder:
    return PartEncoder(path)


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter:
    """The longest length of ``counts`` with the other lengths that leave the least room in ``capacity``."""
    longest = max(counts)
    room = capacity - longest
    reachable, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        copies = min(counts[length] - (length == longest), room // length)
        size = 1
        while copies > 0:
            take = min(size, copies)
            steps.append((length, take, reachable))
            reachable |= (reachable << length * take) & ((2 << room) - 1)
            copies -= take
            size *= 2
        if reachable >> room:
            break
    chosen, filled = Counter({longest: 1}), reachable.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] += take
            filled -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, as rows (first rank, copies, first sequence, offset, length).

    Pieces are ranked by length.  From a row's first rank on, each sequence
    takes ``copies`` pieces in turn, the first of them at ``offset``.
    """
    left = dict(histogram)
    lengths = sorted(left)
    next_rank = dict(zip(lengths, np.cumsum([0] + [left[x] for x in lengths]).tolist()))
    rows, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((next_rank[length], copies, sequence, offset, length))
            next_rank[length] += copies * times
            offset += copies * length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32), and ``ids`` if asked for.

    A document is its token ids and an end token.  Documents longer than
    ``capacity`` are cut into pieces of that length and a last, shorter one.
    """
    def pieces(value):
        data = part_encoder(tokenizer).encode(value) + END_OF_DOCUMENT.to_bytes(4, "little")
        cut = [data[i:i + 4 * capacity] for i in range(0, len(data), 4 * capacity)]
        return ([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                 | ({"ids": np.frombuffer(p, "<u4")} if with_ids else {}) for p in cut],)

    fields = "length: bigint, ids_crc32: bigint" + ", ids: array<int>" * with_ids
    udf = struct_udf(pieces, f"pieces array<struct<{fields}>>")
    return (
        ready(docs).select(F.col(doc_id).alias("doc_id"), F.posexplode(udf(F.col(text))["pieces"]).alias("piece", "p"))
        .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.*")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 4096
) -> DataFrame:
    """Places of all documents in as few sequences of ``capacity`` tokens as can be found.

    Rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one
    for each piece of each row of ``docs``; repeated rows are packed
    repeatedly.  A null or empty text is its end token alone.  An empty table
    gives no rows.
    """
    pieces = stored(document_pieces(docs, tokenizer, doc_id, text, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)

    ranked = stored(
        pieces.repartitionByRange("length", F.xxhash64("doc_id", "piece"), "doc_id", "piece")
        .sortWithinPartitions("length")
        .withColumn("_row", F.monotonically_increasing_id()),
        "ranked-pieces",
    )
    # The id's upper bits number the partition, the lower 33 the row in it.
    part = F.shiftrightunsigned("_row", 33).cast("int")
    sizes = {r["part"]: r["count"] for r in ranked.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)])

    def place(row):
        rank = int(before[row >> 33]) + (row & ((1 << 33) - 1))
        first, copies, sequence, offset, length = plan[np.searchsorted(plan[:, 0], rank, "right") - 1].tolist()
        return sequence + (rank - first) // copies, offset + (rank - first) % copies * length

    udf = struct_udf(place, "sequence_id long, offset long")
    return ranked.withColumn("_place", udf("_row")).select(*pieces.columns, "_place.*")


def build_sequences(docs: DataFrame, places: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 4096) -> DataFrame:
    """The packed sequences themselves: rows (sequence_id, ids) for ``places`` given by pack_documents."""
    pieces = document_pieces(docs, tokenizer, doc_id, text, capacity, with_ids=True)
    same = [pieces[c].eqNullSafe(places[c]) for c in ("doc_id", "piece", "ids_crc32")]
    return (
        places.join(pieces, same[0] & same[1] & same[2])
        .select("sequence_id", "offset", "ids").dropDuplicates(["sequence_id", "offset"])
        .groupBy("sequence_id").agg(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))
    )
