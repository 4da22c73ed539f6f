"""Exact copies of documents, found by looking closer only where documents still agree.

Documents are told apart by length first, then by a hash of how they begin,
and only those that share both with another one have their whole text hashed.

What repeats at one level is passed to the next as a bitmap of hashed values.
It has a fixed size, so it can be sent to every task however many documents
there are.  A value that only shares its bit with a repeated one costs a hash
of the whole text, and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import lower_ascii, stored, unused_name

START_CHARS = 64
# 2,048 bitmaps of 4 KB: 8 MB for each of the two levels.
MARK_BITS = 1 << 26


def _place(value: Column) -> Column:
    return F.pmod(value, F.lit(MARK_BITS)) + 1


def _marks_of_repeated(values: DataFrame) -> DataFrame:
    """Bitmaps (bucket, bits) of the numbers in ``value`` that stand in two rows or more."""
    repeated = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = _place(F.col("value"))
    marks = repeated.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    return stored(marks, "repeated-marks")


def _with_mark(df: DataFrame, name: str, value: Column, marks: DataFrame) -> DataFrame:
    """``df`` and whether ``value`` is marked; ``marks`` has at most MARK_BITS / 32768 rows."""
    bucket, bits = unused_name(df, "bucket"), unused_name(df, "bits")
    place = _place(value)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col(bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        df.join(F.broadcast(marks.toDF(bucket, bits)), F.bitmap_bucket_number(place) == F.col(bucket), "left")
        .withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
        .drop(bucket, bits)
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``copies``: keep_id, group_size and kept.

    Texts are copies of each other when they are equal after lower-casing A-Z;
    a null text counts as empty.  Of each group the row with the largest id is
    kept; ``keep_id`` is that id, and a text without copies keeps itself.  A
    null id comes before all others.  Rows that repeat an id and its text all
    count in ``group_size`` and share their fate: drop repeated rows before if
    they are one document.  All other columns pass through; one named
    ``copies`` is replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("copies")
    same_size, same_start, key = (unused_name(docs, n) for n in ("same_size", "same_start", "content"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = F.octet_length(text)
    by_size = F.xxhash64(size)
    by_start = F.xxhash64(size, lower_ascii(F.substring(text, 1, START_CHARS)))

    sizes = _marks_of_repeated(docs.select(by_size.alias("value")))
    sized = _with_mark(docs, same_size, by_size, sizes)
    starts = _marks_of_repeated(sized.where(F.col(same_size)).select(by_start.alias("value")))
    started = _with_mark(sized, same_start, by_start, starts)

    # A text that is already told apart has a short key instead, which equals no hash of a whole text
    # and spreads such rows over all tasks.
    suspect = F.col(same_size) & F.col(same_start)
    keyed = started.withColumn(key, F.when(suspect, F.sha2(lower_ascii(text), 256)).otherwise(F.hex(by_start)))
    groups = (
        keyed.where(suspect).groupBy(F.col(key).alias("of"))
        .agg(F.max(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    )
    # Stored groups leave both sides of the join to a plain shuffle, so that a large group can be split.
    groups = stored(groups, "copy-groups").select("of", F.struct("keep_id", "group_size").alias("copies"))
    own = F.col(id_column)
    group = lambda field: F.col("copies")[field]
    keep_id = F.when(F.col("copies").isNull(), own).otherwise(group("keep_id"))
    return keyed.join(groups, F.col(key) == F.col("of"), "left").withColumn("copies", F.struct(
        keep_id.alias("keep_id"), F.coalesce(group("group_size"), F.lit(1)).cast("long").alias("group_size"),
        own.eqNullSafe(keep_id).alias("kept"),
    )).select(*docs.columns, "copies")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay when of every group of copies only one is kept."""
    return mark_copies(docs, id_column, text_column).where("copies.kept").drop("copies")
