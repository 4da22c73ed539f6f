"""The daily trading summary of the fact, kept current through every load, with all its earlier versions.

A load leaves one small row per commodity and day of its file.  When a batch is
loaded again, the rows of its earlier load end and the new ones begin.  Trades
and volume then follow from signed differences, and only the extreme prices of
rows that ended are looked up for the times in between.  The fact is not read
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import batch_of_day_file, date_key_to_date, file_base_name
from tickstar.plans.warehouse import Warehouse
from tickstar.sources.csv_files import good_ticks

KEY = ["Comm", "trade_date"]
PARTS = "summary_parts"
PARTS_SCHEMA = (
    "BatchId string, path string, loaded timestamp, Comm string, trade_date date, "
    "trades long, volume long, volumes long, high double, low double"
)
HISTORY = "summary_history"
HISTORY_SCHEMA = (
    "Comm string, trade_date date, valid_from timestamp, valid_to timestamp, trades long, volume long, high double, low double"
)


def summary_parts(files: DataFrame, checked: DataFrame) -> DataFrame:
    """What every file with good lines adds to the summary; a file without trades has one row without a day."""
    day = date_key_to_date("Trade_Date")
    trade = (F.col("Msg_Code") == "T") & F.col("Comm").isNotNull() & day.isNotNull()
    of_trades = lambda c: F.when(trade, F.col(c))
    sums = good_ticks(checked).groupBy("path", of_trades("Comm").alias("Comm"), F.when(trade, day).alias("trade_date")).agg(
        F.count(F.when(trade, F.lit(1))).alias("trades"), F.sum(of_trades("Volume").cast("long")).alias("volume"),
        F.count(of_trades("Volume")).alias("volumes"), F.max(of_trades("Price")).alias("high"), F.min(of_trades("Price")).alias("low"))
    loads = files.select("path", batch_of_day_file(file_base_name("path")).alias("BatchId"), F.col("modificationTime").alias("loaded"))
    return sums.join(loads, "path")


def versions(parts: DataFrame) -> DataFrame:
    """All versions that the summary of ``parts`` ever had; loads at the same time count as one."""
    turn = Window.partitionBy("BatchId").orderBy("loaded", "path")
    loads = parts.select("BatchId", "path", "loaded").distinct().select("path", F.lead("loaded").over(turn).alias("until"))
    spans = parts.where("trade_date IS NOT NULL").join(loads, "path").where("until IS NULL OR until > loaded")
    ended = spans.where("until IS NOT NULL")
    lasting = lambda c: F.when(F.col("until").isNull(), F.col(c)).alias(c)
    begin = spans.select(*KEY, F.col("loaded").alias("at"), "trades", "volume", "volumes", lasting("high"), lasting("low"))
    end = ended.select(
        *KEY, F.col("until").alias("at"), *[(-F.col(c)).alias(c) for c in ("trades", "volume", "volumes")],
        *[F.lit(None).cast("double").alias(c) for c in ("high", "low")])
    steps = begin.unionByName(end).groupBy(*KEY, "at").agg(
        *[F.sum(c).alias(c) for c in ("trades", "volume", "volumes")], F.max("high").alias("high"), F.min("low").alias("low"))

    between = ended.select(*KEY, "loaded", "until", F.col("high").alias("top"), F.col("low").alias("bottom"))
    between = (
        steps.select(*KEY, "at").join(between, KEY).where("at >= loaded AND at < until")
        .groupBy(*KEY, "at").agg(F.max("top").alias("top"), F.min("bottom").alias("bottom"))
    )
    # A commodity's day has one step for each load that touched it.
    in_time = Window.partitionBy(*KEY).orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = steps.join(between, [*KEY, "at"], "left").select(
        *KEY, "at", F.sum("trades").over(so_far).alias("trades"),
        F.when(F.sum("volumes").over(so_far) > 0, F.sum("volume").over(so_far)).alias("volume"),
        F.greatest(F.max("high").over(so_far), F.col("top")).alias("high"),
        F.least(F.min("low").over(so_far), F.col("bottom")).alias("low"))
    measures = F.when(F.col("trades") > 0, F.struct("trades", "volume", "high", "low"))
    changed = state.select(*KEY, "at", measures.alias("is"), F.lag(measures).over(in_time).alias("was")).where(~F.col("is").eqNullSafe(F.col("was")))
    return changed.select(
        *KEY, F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), "is"
    ).where("is IS NOT NULL").select(*KEY, "valid_from", "valid_to", "is.*")


def update_summary(wh: Warehouse, files: DataFrame, checked: DataFrame) -> DataFrame:
    """Bring the stored summary up to date after the loads of ``files``, and return all its versions.

    A file counts once, however often this runs.  Only the days that the
    files' batches touch are written again.
    """
    known = wh.records(PARTS, PARTS_SCHEMA).select("path").distinct()
    new = summary_parts(files, checked).join(known, "path", "left_anti")
    new.select(*[f.split()[0] for f in PARTS_SCHEMA.split(", ")]).write.mode("append").parquet(wh.path(PARTS))
    parts = wh.records(PARTS, PARTS_SCHEMA)
    batches = files.select(batch_of_day_file(file_base_name("path")).alias("BatchId")).distinct()
    days = parts.join(batches, "BatchId", "left_semi").select("trade_date").distinct()
    # Rows without a day stay: they end what an earlier load of their batch added.
    touched = parts.join(days, "trade_date", "left_semi").unionByName(
        parts.select("BatchId", "path", "loaded").distinct().select(
            "*", *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in parts.columns[3:]]))
    versions(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(wh.path(HISTORY))
    return wh.records(HISTORY, HISTORY_SCHEMA)
