"""Generators of the six fixed dimensions.

Each dimension is generated with Spark expressions from a range or a short
literal list, never collected or looped over on the driver.  Their sizes are
fixed by their parameters (3, 3, 12, 51, 4,018 and 86,400 rows by default),
which is what makes them safe to broadcast in the fact lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.functions.calendar import date_to_key, seconds_to_clock_text, seconds_to_time_key
from tickstar.functions.codes import (
    ACTIONS,
    CONTRACT_TYPES,
    FIRST_DATE,
    FIRST_YEAR,
    LAST_DATE,
    LAST_YEAR,
    MONTH_CODES,
    MONTH_NAMES,
)
from tickstar.schemas import table_schema


def dim_action(spark: SparkSession) -> DataFrame:
    """Message codes: A Ask, B Bid, T Traded."""
    return spark.createDataFrame(ACTIONS, table_schema("Dim_Action"))


def dim_contract_type(spark: SparkSession) -> DataFrame:
    """Contract types: F Futures, P Put, C Call."""
    return spark.createDataFrame(CONTRACT_TYPES, table_schema("Dim_ContractType"))


def dim_month(spark: SparkSession) -> DataFrame:
    """Futures month letters F..Z with zero-based ``Month_Key`` and 1-based ``Month``."""
    pairs = F.array(
        *[
            F.struct(F.lit(code).alias("code"), F.lit(name).alias("name"))
            for code, name in zip(MONTH_CODES, MONTH_NAMES)
        ]
    )
    return (
        spark.range(1)
        .select(F.posexplode(pairs).alias("pos", "m"))
        .select(
            F.col("pos").cast("int").alias("Month_Key"),
            F.col("m.code").alias("MonthCode"),
            (F.col("pos") + 1).cast("int").alias("Month"),
            F.col("m.name").alias("MonthName"),
        )
    )


def dim_year(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Contract years ``first``..``last``; ``Year_Key`` is the year minus ``first``."""
    return spark.range(first, last + 1, numPartitions=1).select(
        (F.col("id") - first).cast("int").alias("Year_Key"),
        F.col("id").cast("int").alias("Year"),
    )


def dim_date(spark: SparkSession, first: str = FIRST_DATE, last: str = LAST_DATE) -> DataFrame:
    """Every calendar day from ``first`` to ``last`` inclusive."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY"))
        ).alias("d")
    )
    return days.select(
        date_to_key("d").alias("Date_Key"),
        F.col("d").alias("FullDate"),
        F.date_format("d", "E").alias("DayOfWeek"),
        F.concat(F.lit("Q"), F.quarter("d").cast("string")).alias("CalendarQuarter"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per second of the day; ``Time_Key`` is ``HHmmss`` as an integer."""
    secs = spark.range(0, 86400, numPartitions=1).select(F.col("id").cast("int").alias("s"))
    return secs.select(
        seconds_to_time_key("s").alias("Time_Key"),
        seconds_to_clock_text("s").alias("FullTime"),
        (F.col("s") / 3600).cast("int").alias("Hour"),
        F.pmod((F.col("s") / 60).cast("int"), F.lit(60)).alias("Minute"),
        F.pmod(F.col("s"), F.lit(60)).alias("Second"),
    )


GENERATED_DIMENSIONS = {
    "Dim_Action": dim_action,
    "Dim_ContractType": dim_contract_type,
    "Dim_Month": dim_month,
    "Dim_Year": dim_year,
    "Dim_Date": dim_date,
    "Dim_Time": dim_time,
}

# Row counts of the generated dimensions with default parameters; these bound
# what a lookup broadcasts.
GENERATED_SIZES = {
    "Dim_Action": 3,
    "Dim_ContractType": 3,
    "Dim_Month": 12,
    "Dim_Year": 51,
    "Dim_Date": 4018,
    "Dim_Time": 86400,
}
