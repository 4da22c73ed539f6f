"""One tape per trading day: the messages of all feed groups in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import date_key_to_date, is_clock_time, tick_time

TAPE_COLUMNS = ["Comm", "Contract_Type", "Mth_Code", "Year", "Strike", "Msg_Code", "Price", "Volume"]


def market_tape(ticks: DataFrame) -> DataFrame:
    """Bids, asks and trades with a real day and time, numbered from 1 within each day.

    Messages of one second are ordered by batch, then by line.  Each second is
    numbered by itself and starts after all seconds before it, of which a day
    has 86,400 at most, so no task orders a whole day.
    """
    day, second = F.col("trade_date"), F.col("time")
    real = F.col("Msg_Code").isin("A", "B", "T") & date_key_to_date("Trade_Date").isNotNull() & is_clock_time("Log_Time")
    messages = ticks.where(real).select(
        date_key_to_date("Trade_Date").alias("trade_date"), tick_time("Trade_Date", "Log_Time").alias("time"), "BatchId", "line_no", *TAPE_COLUMNS)
    before = Window.partitionBy("trade_date").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    seconds = messages.groupBy(day, second).agg(F.count(F.lit(1)).alias("n")).select(
        "trade_date", "time", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("trade_date", "time").orderBy("BatchId", "line_no"))
    return messages.withColumn("inside", inside).join(seconds, ["trade_date", "time"]).select(
        "trade_date", (F.col("before") + F.col("inside")).alias("seq_no"), "time", "BatchId", *TAPE_COLUMNS)
