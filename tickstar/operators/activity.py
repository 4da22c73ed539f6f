"""Per-commodity trading activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.calendar import date_key_in_calendar, date_key_to_date
from tickstar.operators.ticks import distinct_ticks


def daily_trade_volume(ticks: DataFrame) -> DataFrame:
    """Trades and traded volume per commodity and trading day.

    Rows with message code exactly ``T``, a non-NULL code and a trade date
    inside the calendar (2020-2030) count; identical rows count once while
    repeated messages on other lines all count.  Codes are compared exactly.
    """
    trades = (
        distinct_ticks(
            ticks,
            (F.col("Msg_Code") == "T")
            & F.col("Comm").isNotNull()
            & date_key_in_calendar("Trade_Date").isNotNull(),
        )
    )
    return trades.groupBy(
        date_key_to_date("Trade_Date").alias("FullDate"),
        F.col("Comm").alias("CommodityCode"),
    ).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
    )


def commodity_activity(ticks: DataFrame) -> DataFrame:
    """Each commodity's trading life: first and last trading day, active days,
    trades and volume (trades: code exactly ``T``, real trade date)."""
    trades = (
        distinct_ticks(
            ticks,
            (F.col("Msg_Code") == "T")
            & F.col("Comm").isNotNull()
            & date_key_to_date("Trade_Date").isNotNull(),
        )
        .withColumn("d", date_key_to_date("Trade_Date"))
    )
    return trades.groupBy("Comm").agg(
        F.min("d").alias("first_trade_date"),
        F.max("d").alias("last_trade_date"),
        F.countDistinct("d").alias("active_days"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
    )


def volume_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Trades, volume and trading days of the fact by month, commodity and contract type, with all subtotals.

    The fact is summed by its keys first, so only those sums are joined with
    the dimensions and repeated for the eight levels.
    """
    keys = ["DateId", "CommodityId", "ContractTypeId"]
    sums = fact.where(F.col("ActionId") == "T").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Volume").cast("long")).alias("v"))
    months = dims["Dim_Date"].select(F.col("Date_Key").alias("DateId"), F.trunc("FullDate", "month").alias("trade_month"))
    codes = dims["Dim_Commodity"].select(F.col("Commodity_Key").alias("CommodityId"), "CommodityCode")
    types = dims["Dim_ContractType"].select(F.col("ContractType_Key").alias("ContractTypeId"), "ContractType")
    named = sums.join(months, "DateId", "left").join(codes, "CommodityId", "left").join(types, "ContractTypeId", "left")
    attributes = {"trade_month": "all_months", "CommodityCode": "all_commodities", "ContractType": "all_types"}
    return named.cube(*attributes).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in attributes.items()],
        F.sum("n").alias("trades"), F.sum("v").alias("volume"), F.countDistinct("DateId").alias("trading_days"))
