"""Loads of landed CSV day files into the warehouse, with a log of what each did.

Files are checked and counted together, in one pass.  Which file's rows a batch
ends up with, and which load brings a new commodity code, follows from the
order of the loads alone, so the warehouse and the log equal those of loading
file after file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import batch_of_day_file, file_base_name
from tickstar.operators.keys import max_key
from tickstar.plans.loads import ensure_generated_dimensions, fact_load
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import TICK_COLUMNS
from tickstar.sources.csv_files import good_ticks
from tickstar.sources.manifest import csv_name, manifest_pick_archive


def append_new_codes(wh: Warehouse, ticks: DataFrame, turns: DataFrame) -> DataFrame:
    """Append the codes that the warehouse lacks, numbered by the load that brings them, then by code.

    ``turns`` has the ``turn`` of every ``path``, which orders the loads.
    Returns the new codes with their turn.
    """
    codes = ticks.where(F.col("Comm").isNotNull()).select("path", "Comm").distinct()
    dim = wh.read("Dim_Commodity")
    new = (
        codes.join(turns.select("path", "turn"), "path").groupBy("Comm").agg(F.min("turn").alias("turn"))
        .join(dim, F.col("Comm") == F.col("CommodityCode"), "left_anti").checkpoint(eager=True)
    )
    top = max_key(dim)
    # One row per new code: a short list.
    number = F.row_number().over(Window.orderBy("turn", "Comm")) + (-1 if top is None else top)
    if not new.isEmpty():
        wh.append_commodities(new.select(number.alias("Commodity_Key"), F.col("Comm").alias("CommodityCode")))
    return new


def _load_fact(wh: Warehouse, ticks: DataFrame) -> None:
    ensure_generated_dimensions(wh)
    fact_load(wh, ticks.select(file_base_name("path").alias("archive"), "line_no", *TICK_COLUMNS))


def load_day_files(wh: Warehouse, files: DataFrame, checked: DataFrame) -> DataFrame:
    """Load every file in order of landing (modificationTime, path); return the log, a row per path.

    ``checked`` has the files' checked lines.  A file's good lines replace its
    batch; a file without any changes nothing.
    """
    turns = files.select(
        "path", batch_of_day_file(file_base_name("path")).alias("BatchId"), F.struct("modificationTime", "path").alias("turn"))
    counts = checked.where(F.col("line_no") > 0).groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("bad_lines"))
    held = wh.fact().groupBy("BatchId").agg(F.count(F.lit(1)).alias("_held"))
    written = F.coalesce(F.col("records") - F.col("bad_lines"), F.lit(0))
    earlier = Window.partitionBy("BatchId").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    replaced = F.coalesce(F.last(F.nullif("rows_written", F.lit(0)), ignorenulls=True).over(earlier), "_held", F.lit(0))
    log = (
        turns.join(counts, "path", "left").join(held, "BatchId", "left").withColumn("rows_written", written)
        .withColumn("rows_replaced", F.when(F.col("rows_written") > 0, replaced).otherwise(0))
        .checkpoint(eager=True)
    )
    ticks = good_ticks(checked)
    new_codes = append_new_codes(wh, ticks, turns).groupBy(F.col("turn.path").alias("path")).agg(
        F.count(F.lit(1)).alias("new_codes"))
    last = log.where(F.col("rows_written") > 0).groupBy("BatchId").agg(F.max("turn")["path"].alias("path"))
    _load_fact(wh, ticks.join(last, "path", "left_semi"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return log.join(new_codes, "path", "left").select(
        "path", "BatchId", *map(number, ["records", "bad_lines", "rows_written", "rows_replaced", "new_codes"]))


def standing_files(files: DataFrame, checked: DataFrame) -> DataFrame:
    """BatchId and path of the file whose lines each batch holds after all loads: the last to land with a good line."""
    landed = files.select("path", batch_of_day_file(file_base_name("path")).alias("BatchId"), F.struct("modificationTime", "path").alias("turn"))
    return landed.join(good_ticks(checked).select("path").distinct(), "path").groupBy("BatchId").agg(F.max("turn")["path"].alias("path"))


def listed_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Files that the daily runs pick from the listings: name, earliest file_date and path, NULL if none landed.

    Of several landed files with one name, the last is taken.
    """
    picks, _ = manifest_pick_archive(snapshots)
    wanted = picks.groupBy(csv_name("data_file").alias("name")).agg(F.min("file_date").alias("file_date"))
    landed = files.groupBy(file_base_name("path").alias("name")).agg(
        F.max(F.struct("modificationTime", "path"))["path"].alias("path"))
    return wanted.join(landed, "name", "left")


def load_listed_files(wh: Warehouse, listed: DataFrame, checked: DataFrame) -> DataFrame:
    """Load the listed files in order of file date, then name; return the fact."""
    ticks = good_ticks(checked)
    append_new_codes(wh, ticks, listed.select("path", F.struct("file_date", "name").alias("turn")))
    _load_fact(wh, ticks)
    return wh.fact()
