"""Commodity codes and their surrogate keys.

The commodity dimension is insert-only: existing keys never change, and a
code seen for the first time gets the next key after the current maximum.
New codes are numbered in a reproducible order: by the first day file that
carries them (the file's ``yyyyMMdd``, then its name), then by code in
code-point order.  Codes compare exactly, so ``"AB"`` and ``"AB "`` are two
codes; a NULL code never gets a key.

Only the new codes (a set bounded by the number of distinct codes, not by
the ticks) are ever numbered with a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import archive_file_date_key, date_key_to_date
from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most

# Files whose name carries no date sort after all dated files.
_UNDATED = 99991231


def commodity_distinct(ticks: DataFrame) -> DataFrame:
    """Distinct codes (NULL counted as one value) with how many rows carry each."""
    return ticks.groupBy("Comm").agg(F.count(F.lit(1)).alias("rows"))


def code_first_files(ticks: DataFrame) -> DataFrame:
    """Per non-NULL code: the first file carrying it and its row count.

    Rows are first counted per (code, file) with a hash aggregate; only that
    small table is reduced to the first file per code.
    """
    per_file = (
        ticks.where(F.col("Comm").isNotNull())
        .groupBy(F.col("Comm").alias("code"), "archive")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min(
        F.struct(
            F.coalesce(archive_file_date_key("archive"), F.lit(_UNDATED)).alias("k"),
            F.col("archive").alias("a"),
        )
    )
    return (
        per_file.groupBy("code")
        .agg(first.alias("first"), F.sum("n").cast("long").alias("rows"))
        .select(
            "code",
            F.col("first.a").alias("first_archive"),
            F.col("first.k").alias("first_file_key"),
            date_key_to_date(F.col("first.k")).alias("first_file_date"),
            "rows",
        )
    )


def _known_codes(dim: DataFrame, small: bool | None = None) -> DataFrame:
    codes = dim.select(F.col("CommodityCode").alias("known"))
    if small is None:
        small = has_at_most(dim, MAX_BROADCAST_ROWS)
    return F.broadcast(codes) if small else codes


def commodity_new_codes(ticks: DataFrame, dim: DataFrame, small_dim: bool | None = None) -> DataFrame:
    """Codes in the ticks that the dimension lacks, with their first file.

    ``small_dim`` says whether the dimension may be broadcast; when not given
    its size is checked first.
    """
    firsts = code_first_files(ticks)
    known = _known_codes(dim, small_dim)
    return firsts.join(known, firsts["code"] == known["known"], "left_anti")


def dimension_stats(dim: DataFrame):
    """Rows, distinct codes and largest key of the commodity dimension, in one job."""
    return dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("CommodityCode").alias("codes"),
        F.max("Commodity_Key").alias("max_key"),
    ).collect()[0]


def max_key(dim: DataFrame) -> int | None:
    """Largest ``Commodity_Key`` (one aggregate value), NULL for an empty dimension."""
    return dim.agg(F.max("Commodity_Key").alias("m")).collect()[0]["m"]


def number_new_codes(new_codes: DataFrame, start: int) -> DataFrame:
    """Give new codes keys ``start``, ``start + 1``, ... in first-file, then code order."""
    order = Window.orderBy("first_file_key", "first_archive", "code")
    return new_codes.select(
        (F.row_number().over(order) - 1 + F.lit(start)).cast("int").alias("Commodity_Key"),
        F.col("code").alias("CommodityCode"),
    )


def commodity_next_keys(ticks: DataFrame, dim: DataFrame) -> DataFrame:
    """Keys for the unseen codes, continuing after the largest existing key."""
    top = max_key(dim)
    return number_new_codes(commodity_new_codes(ticks, dim), 0 if top is None else top + 1)


def dim_commodity(ticks: DataFrame) -> DataFrame:
    """A commodity dimension built from scratch: dense keys from 0."""
    return number_new_codes(
        code_first_files(ticks).select("code", "first_archive", "first_file_key"), 0
    )



def dimension_counts(dim: DataFrame, ticks: DataFrame) -> DataFrame:
    """State of the commodity dimension: size, repeats, largest key, new codes, next key.

    Per-code summaries of the dimension and the new codes of the ticks are
    stacked and reduced by one global aggregate.
    """
    per_code = dim.groupBy(F.col("CommodityCode").alias("code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("Commodity_Key").cast("long")).alias("k"),
    ).withColumn("kind", F.lit("dim"))
    new = (
        ticks.select(F.col("Comm").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .join(_known_codes(dim), F.col("code") == F.col("known"), "left_anti")
        .select(
            "code",
            F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("long").alias("k"),
            F.lit("new").alias("kind"),
        )
    )
    is_dim = F.col("kind") == "dim"
    return (
        per_code.unionByName(new)
        .agg(
            F.coalesce(F.sum(F.when(is_dim, F.col("n"))), F.lit(0)).cast("long").alias("dim_rows"),
            F.count(F.when(is_dim, F.lit(1))).alias("distinct_codes"),
            F.max("k").alias("max_key"),
            F.count(F.when(is_dim & (F.col("n") > 1), F.lit(1))).alias("repeated_codes"),
            F.count(F.when(~is_dim, F.lit(1))).alias("new_codes"),
        )
        .select(
            "dim_rows",
            "distinct_codes",
            "max_key",
            "repeated_codes",
            (F.col("dim_rows") == 0).alias("is_empty"),
            "new_codes",
            F.coalesce(F.col("max_key") + 1, F.lit(0)).cast("long").alias("next_key"),
        )
    )
