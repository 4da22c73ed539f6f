"""Per-file data-quality reports on the parsed ticks.

All reports group by day file after counting identical rows once.  Rows are
compared only in files that repeat a line, and summed up where they are read;
no file's rows are ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.calendar import (
    archive_file_date,
    date_key_in_calendar,
    date_key_to_date,
    time_key_valid,
)
from tickstar.operators.lookups import assert_unique_key, has_at_most, MAX_BROADCAST_ROWS
from tickstar.functions.codes import MONTH_CODES
from tickstar.operators.ticks import distinct_ticks, files_with_repeats, lines_together, split_by_file
from tickstar.schemas import TICK_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def batch_row_count(ticks: DataFrame) -> DataFrame:
    """Rows per day file as loaded and after identical rows are counted once."""
    once, repeated = split_by_file(ticks, files_with_repeats(ticks).where("repeats"))
    per_row = once.select("archive", "line_no", F.lit(1).cast("long").alias("n")).unionByName(
        lines_together(repeated).groupBy(*ticks.columns).agg(F.count(F.lit(1)).alias("n")).select("archive", "line_no", "n"))
    return per_row.groupBy("archive").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("line_no").alias("max_line_no"),
    )


def month_key_expr(col: str = "Mth_Code") -> F.Column:
    """Zero-based position of an exact month letter, NULL otherwise."""
    expr = None
    for i, code in enumerate(MONTH_CODES):
        branch = (F.col(col) == code, F.lit(i))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def lookup_misses(ticks: DataFrame, commodity_dim: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct ticks with one boolean per lookup that would give a NULL key.

    ``distinct`` says that ``ticks`` holds no identical rows.

    The generated dimensions are fixed rules, so their lookups are evaluated
    as expressions; the commodity dimension is a real table and is joined.
    """
    assert_unique_key(commodity_dim, "CommodityCode", "Dim_Commodity")
    codes = commodity_dim.select(F.col("CommodityCode").alias("__code"), F.lit(True).alias("__known"))
    if has_at_most(commodity_dim, MAX_BROADCAST_ROWS):
        codes = F.broadcast(codes)
    rows = ticks if distinct else distinct_ticks(ticks)
    joined = rows.join(codes, F.col("Comm") == F.col("__code"), "left")
    return joined.select(
        "archive",
        F.col("__known").isNull().alias("commodity_miss"),
        month_key_expr().isNull().alias("month_miss"),
        (~F.coalesce(F.col("Year").between(2000, 2050), F.lit(False))).alias("year_miss"),
        date_key_in_calendar("Trade_Date").isNull().alias("date_miss"),
        time_key_valid("Log_Time").isNull().alias("time_miss"),
        (~F.coalesce(F.col("Msg_Code").isin("A", "B", "T"), F.lit(False))).alias("action_miss"),
        (~F.coalesce(F.col("Contract_Type").isin("F", "C", "P"), F.lit(False))).alias(
            "contract_type_unknown"
        ),
    )


MISS_COLUMNS = [
    "commodity_miss",
    "month_miss",
    "year_miss",
    "date_miss",
    "time_miss",
    "action_miss",
    "contract_type_unknown",
]


def lookup_miss_report(ticks: DataFrame, commodity_dim: DataFrame) -> DataFrame:
    """Per day file: rows and how many miss each dimension lookup."""
    flags = lookup_misses(ticks, commodity_dim)
    return flags.groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(F.col(c)).alias(c) for c in MISS_COLUMNS],
    )


def tick_quality_report(ticks: DataFrame) -> DataFrame:
    """Per day file: suspicious values among the distinct rows."""
    any_null = None
    for c in TICK_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    cleaned = F.upper(F.regexp_replace(F.col("Comm"), r"^\s+|\s+$", ""))
    option = F.col("Contract_Type").isin("C", "P")
    return distinct_ticks(ticks).groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(any_null).alias("rows_with_null"),
        _count_if(F.col("Volume") <= 0).alias("nonpositive_volume"),
        _count_if(F.col("Price") <= 0).alias("nonpositive_price"),
        _count_if(F.col("Comm").isNotNull() & (F.col("Comm") != cleaned)).alias("irregular_code"),
        _count_if(option & (F.col("Strike").isNull() | (F.col("Strike") <= 0))).alias(
            "option_without_strike"
        ),
        _count_if(
            (F.col("Contract_Type") == "F") & F.col("Strike").isNotNull() & (F.col("Strike") != 0)
        ).alias("future_with_strike"),
    )


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Messages repeated on two or more lines of the same file.

    Few messages repeat, so the rows are shuffled as they are; a list of one
    line for each of them would take more room.
    """
    rows = distinct_ticks(ticks).repartition("archive", *TICK_COLUMNS)
    groups = rows.groupBy("archive", *TICK_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("line_no")).alias("line_nos"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "archive", "first_line_no", "copies", "line_nos"
    )


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Per file: rows dated before (late reports) or after the day the file covers."""
    rows = distinct_ticks(ticks).select(
        "archive",
        archive_file_date("archive").alias("file_date"),
        date_key_to_date("Trade_Date").alias("d"),
    )
    late = F.col("d") < F.col("file_date")
    per_file = rows.groupBy("archive", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(late).alias("late_rows"),
        _count_if(F.col("d") > F.col("file_date")).alias("early_rows"),
        F.min(F.when(late, F.col("d"))).alias("oldest_trade_date"),
    )
    return per_file.select(
        "archive",
        "file_date",
        "rows",
        "late_rows",
        "early_rows",
        "oldest_trade_date",
        F.datediff("file_date", "oldest_trade_date").cast("int").alias("max_days_late"),
    )
