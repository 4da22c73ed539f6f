"""Repair of a loaded warehouse in which one commodity trades under several keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import FACT_TABLE
from tickstar.session import scratch_path


def plain_code(code: Column) -> Column:
    """A commodity code in upper case, without white space (of any script) at its ends."""
    return F.upper(F.regexp_replace(code, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def main_keys(dim: DataFrame) -> DataFrame:
    """``dim`` with ``main_key``: the key of the code that is written plainly, else the smallest key of those alike."""
    plain = plain_code(F.col("CommodityCode"))
    alike = Window.partitionBy(plain)
    key = F.col("Commodity_Key")
    return dim.withColumn("main_key", F.coalesce(F.min(F.when(F.col("CommodityCode") == plain, key)).over(alike), F.min(key).over(alike)))


def merge_commodities(wh: Warehouse) -> DataFrame:
    """Give every fact row its commodity's main key; a row for each key with its fact rows before and after.

    Only batches that hold a row to move are written again.  They are stored
    aside first, so a repair that stops can be repeated from the start.  The
    dimension keeps all its rows, and later loads still find them.
    """
    keys = main_keys(wh.read("Dim_Commodity")).checkpoint(eager=True)
    rows = lambda name: wh.fact().groupBy(F.col("CommodityId").alias("Commodity_Key")).agg(F.count(F.lit(1)).alias(name))
    before = rows("rows_before").checkpoint(eager=True)
    moves = keys.where("main_key <> Commodity_Key").select(F.col("Commodity_Key").alias("CommodityId"), "main_key")
    if has_at_most(moves, MAX_BROADCAST_ROWS):
        moves = F.broadcast(moves)
    fact = wh.fact()
    batches = fact.join(moves, "CommodityId", "left_semi").groupBy("BatchId").agg(F.count(F.lit(1)).alias("moved")).checkpoint(eager=True)
    if not batches.isEmpty():
        aside = scratch_path(wh.spark, "merged-fact")
        merged = fact.join(batches, "BatchId", "left_semi").join(moves, "CommodityId", "left")
        merged.withColumn("CommodityId", F.coalesce("main_key", "CommodityId")).select(*fact.columns).write.parquet(aside)
        merged = wh.spark.read.schema(wh.read(FACT_TABLE).schema).parquet(aside)
        wh.write_fact(merged, merged.groupBy("BatchId").agg(F.max("SourceLine").alias("last_line")))
    return keys.join(before, "Commodity_Key", "left").join(rows("rows_after"), "Commodity_Key", "left").select(
        "Commodity_Key", "CommodityCode", "main_key",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
