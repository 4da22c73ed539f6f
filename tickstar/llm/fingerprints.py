"""Fingerprints of documents that tell whether two texts are equal, and where they differ.

A fingerprint is a Merkle tree written out as text: ``root`` then, for each
section, its hash and the hashes of its paragraphs.  Equal roots mean equal
texts; equal sections need no look at their paragraphs; the paragraphs left
over locate the edit.

Where paragraphs and sections end depends on the text around the end alone,
so an insertion moves no later boundary: a paragraph ends at a line end and,
in running text, after about every eighth word; a section after about every
eighth paragraph.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import ready, struct_udf


def paragraphs(text: str) -> list[bytes]:
    """The leaves of the tree in order; joined they are the text."""
    found = []
    for line in text.encode().splitlines(keepends=True):
        words = line.split(b" ")
        start = 0
        for i, word in enumerate(words, 1):
            if not crc32(word) & 7 and i < len(words):
                found.append(b" ".join(words[start:i]) + b" ")
                start = i
        found.append(b" ".join(words[start:]))
    return found


def fingerprint(text: str | None) -> str:
    """The tree of a text, ``root|section:leaf,leaf|section:...``; a null text counts as empty."""
    leaves = [f"{xxhash.xxh3_64_intdigest(p) >> 32:08x}" for p in paragraphs(text or "")]
    sections, start = [], 0
    for i, leaf in enumerate(leaves, 1):
        if leaf[-1] in "07" or i == len(leaves):
            members = ",".join(leaves[start:i])
            sections.append(f"{xxhash.xxh3_64_hexdigest(members)}:{members}")
            start = i
    # The root covers the text itself, so it does not inherit a collision of short leaf hashes.
    return "|".join([xxhash.xxh3_128_hexdigest((text or "").encode()), *sections])


def _differing(a: str, b: str) -> tuple[list[str], list[str]]:
    """Paragraph hashes of the sections that only one of two trees has."""
    (_, *first), (_, *second) = a.split("|"), b.split("|")
    common = Counter(first) & Counter(second)
    rest = []
    for sections in (first, second):
        left = Counter(sections) - common
        rest.append([leaf for s, n in left.items() for leaf in s.partition(":")[2].split(",") * n])
    return rest[0], rest[1]


def likeness(a: str, b: str) -> float:
    """Share of paragraphs that two fingerprinted texts have in common, 1 for equal texts."""
    if a[:32] == b[:32]:
        return 1.0
    total = sum(x.count(",") + x.count(":") for x in (a, b))
    if not total:
        return 0.0
    first, second = _differing(a, b)
    apart = len(first) + len(second) - 2 * sum((Counter(first) & Counter(second)).values())
    return min(1.0 - 1e-9, max(0.0, 1 - apart / total))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Positions of the paragraphs of ``new`` that ``old`` does not have."""
    known = Counter(leaf for s in old.split("|")[1:] for leaf in s.partition(":")[2].split(","))
    found = []
    for i, leaf in enumerate(leaf for s in new.split("|")[1:] for leaf in s.partition(":")[2].split(",")):
        if known[leaf]:
            known[leaf] -= 1
        else:
            found.append(i)
    return found


def fingerprint_column(text: Column) -> Column:
    return struct_udf(lambda value: (fingerprint(value),), "tree string")(text)["tree"]


def likeness_column(a: Column, b: Column) -> Column:
    return struct_udf(lambda x, y: (likeness(x, y),), "share double")(a, b)["share"]


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``; null and empty texts share the empty text's."""
    return ready(docs).withColumn("fingerprint", fingerprint_column(F.col(text)))
