"""Fact rows: numbered, resolved ticks.

One fact row per distinct tick.  Ticks that share a file and line but differ
in content are numbered apart by a variant: their rank within the
(file, line) in the order of all ten columns.  Only files that repeat a line
need that.  The window that ranks their rows and the de-duplication both
cluster on (archive, line_no), so the pair costs one shuffle, and no (file,
line) group holds more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import batch_of_day_file
from tickstar.functions.ids import transaction_id
from tickstar.operators.file_numbers import NUMBERS_SCHEMA, number_new_files
from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most, resolve_keys
from tickstar.operators.ticks import files_with_repeats, split_by_file
from tickstar.schemas import FACT_COLUMNS, TICK_COLUMNS


def number_ticks(ticks: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Distinct ticks with ``IdTransaction`` (see ``tickstar.functions.ids``).

    ``numbers`` is the dictionary of day files (archive, file_no), one row per
    file; without it the files are numbered here.  It is broadcast after a
    size check, and otherwise left to a shuffle join.
    """
    order = Window.partitionBy("archive", "line_no").orderBy(
        *[F.col(c).asc_nulls_first() for c in TICK_COLUMNS]
    )
    once, repeated = split_by_file(ticks, files_with_repeats(ticks).where("repeats"))
    ranked = once.withColumn("_variant", F.lit(1)).unionByName(
        repeated.withColumn("_variant", F.dense_rank().over(order)).dropDuplicates())
    if numbers is None:
        numbers = number_new_files(ticks, ticks.sparkSession.createDataFrame([], NUMBERS_SCHEMA))
    if has_at_most(numbers, MAX_BROADCAST_ROWS):
        numbers = F.broadcast(numbers)
    return (
        ranked.join(numbers.withColumnRenamed("file_no", "_file_no"), "archive", "left")
        .withColumn("IdTransaction", transaction_id(F.col("_file_no"), F.col("archive"), F.col("line_no"), F.col("_variant")))
        .drop("_variant", "_file_no")
    )


def transaction_ids(ticks: DataFrame) -> DataFrame:
    """(archive, line_no, IdTransaction) for every distinct tick."""
    return number_ticks(ticks).select("archive", "line_no", "IdTransaction")


def build_fact(
    ticks: DataFrame, dims: dict[str, DataFrame], check: bool = True, numbers: DataFrame | None = None
) -> DataFrame:
    """Resolve the six dimension keys of every distinct tick and project the fact.

    ``BatchId`` is the day file name without its extension and
    ``SourceLine`` its line number.  The contract type, strike, price and
    volume pass through unchanged; unmatched lookups leave NULL keys.
    ``numbers`` is the warehouse's dictionary of day files.
    """
    numbered = number_ticks(ticks, numbers)
    resolved = resolve_keys(numbered, dims, check=check)
    return resolved.select(
        F.col("IdTransaction").cast("long"),
        F.col("CommodityId").cast("int"),
        F.col("MonthId").cast("int"),
        F.col("YearId").cast("int"),
        F.col("DateId").cast("int"),
        F.col("LogTimeId").cast("int"),
        F.col("ActionId").cast("string"),
        F.col("Contract_Type").alias("ContractTypeId"),
        F.col("Strike").cast("double").alias("StrikePrice"),
        F.col("Price").cast("double"),
        F.col("Volume").cast("int"),
        batch_of_day_file("archive").alias("BatchId"),
        F.col("line_no").cast("long").alias("SourceLine"),
    ).select(*FACT_COLUMNS)
