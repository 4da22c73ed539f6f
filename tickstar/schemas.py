"""Schemas of the inputs and of the star-schema warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a tick line, in the order the fact build consumes them.
TICK_COLUMNS = [
    "Comm",
    "Contract_Type",
    "Mth_Code",
    "Year",
    "Strike",
    "Trade_Date",
    "Log_Time",
    "Price",
    "Msg_Code",
    "Volume",
]

TICK_TYPES = {
    "Comm": T.StringType(),
    "Contract_Type": T.StringType(),
    "Mth_Code": T.StringType(),
    "Year": T.IntegerType(),
    "Strike": T.DoubleType(),
    "Trade_Date": T.IntegerType(),
    "Log_Time": T.IntegerType(),
    "Price": T.DoubleType(),
    "Msg_Code": T.StringType(),
    "Volume": T.IntegerType(),
}

TICK_SCHEMA = T.StructType([T.StructField(c, TICK_TYPES[c]) for c in TICK_COLUMNS])

# A parsed tick row: the day file it came from, its line number, the ten fields.
TICKS_TABLE_SCHEMA = T.StructType(
    [T.StructField("archive", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(TICK_SCHEMA.fields)
)

# A contract is identified by these five tick columns.
CONTRACT_COLUMNS = ["Comm", "Contract_Type", "Mth_Code", "Year", "Strike"]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Warehouse tables: name -> (DDL column list, partition column or None).
WAREHOUSE_TABLES = {
    "Dim_Month": ("Month_Key INT, MonthCode STRING, Month INT, MonthName STRING", None),
    "Dim_Year": ("Year_Key INT, Year INT", None),
    "Dim_ContractType": ("ContractType_Key STRING, ContractType STRING", None),
    "Dim_Date": (
        "Date_Key INT, FullDate DATE, DayOfWeek STRING, CalendarQuarter STRING",
        None,
    ),
    "Dim_Action": ("Action_Key STRING, Action STRING", None),
    "Dim_Time": (
        "Time_Key INT, FullTime STRING, Hour INT, Minute INT, Second INT",
        None,
    ),
    "Dim_Commodity": ("Commodity_Key INT, CommodityCode STRING", None),
    "Fact_DerivatiesTrading": (
        "IdTransaction BIGINT, CommodityId INT, MonthId INT, YearId INT, DateId INT, "
        "LogTimeId INT, ActionId STRING, ContractTypeId STRING, StrikePrice DOUBLE, "
        "Price DOUBLE, Volume INT, SourceLine BIGINT, BatchId STRING",
        "BatchId",
    ),
}

FACT_TABLE = "Fact_DerivatiesTrading"

FACT_COLUMNS = [
    "IdTransaction",
    "CommodityId",
    "MonthId",
    "YearId",
    "DateId",
    "LogTimeId",
    "ActionId",
    "ContractTypeId",
    "StrikePrice",
    "Price",
    "Volume",
    "BatchId",
    "SourceLine",
]

# Natural key of every dimension: table -> (surrogate key, natural key).
DIMENSION_KEYS = {
    "Dim_Action": ("Action_Key", "Action_Key"),
    "Dim_ContractType": ("ContractType_Key", "ContractType_Key"),
    "Dim_Month": ("Month_Key", "MonthCode"),
    "Dim_Year": ("Year_Key", "Year"),
    "Dim_Date": ("Date_Key", "FullDate"),
    "Dim_Time": ("Time_Key", "FullTime"),
    "Dim_Commodity": ("Commodity_Key", "CommodityCode"),
}


def table_schema(name: str) -> T.StructType:
    ddl, _ = WAREHOUSE_TABLES[name]
    return T.StructType.fromDDL(ddl)
