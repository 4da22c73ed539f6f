"""Row-level views of the tick table used by every report.

Ticks can hold identical rows (a file delivered twice); reports count them
once.  Identical rows share their file and line, so only files in which a line
comes more than once are compared row by row; the rows of all other files pass
without a shuffle.  Filters are applied first; the result is the same because
they look at one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.calendar import (
    date_key_to_date,
    is_clock_time,
    tick_time,
    time_key_seconds,
)
from tickstar.schemas import CONTRACT_COLUMNS, TICK_COLUMNS


def files_with_repeats(ticks: DataFrame) -> DataFrame:
    """Every day file (``archive``) and whether it ``repeats`` a line.

    64 lines at a time are marked as the bits of one number, so a file is
    summed up where it is read.  Rows without a line number count as repeats.
    """
    stretches = ticks.groupBy("archive", F.shiftright("line_no", 6).alias("_stretch")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bit_or(F.expr("shiftleft(1L, cast(line_no & 63L AS INT))")).alias("_lines"),
    )
    repeats = F.col("_rows") > F.coalesce(F.bit_count("_lines"), F.lit(0))
    return stretches.groupBy("archive").agg(F.bool_or(repeats).alias("repeats"))


def split_by_file(ticks: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ticks of all other files, and those of ``files`` (one short row per day file, so it is broadcast)."""
    names = F.broadcast(files.select(F.col("archive").alias("_file")))
    same = F.col("archive").eqNullSafe(F.col("_file"))
    return ticks.join(names, same, "left_anti"), ticks.join(names, same, "left_semi")


def lines_together(ticks: DataFrame) -> DataFrame:
    """``ticks`` with all rows of a line in one partition, for steps that compare them.

    Spark would otherwise compare the rows of each input split before it
    shuffles them, and hold millions of rows in the memory of one task.
    """
    parts = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ticks.repartition(parts, "archive", "line_no")


def distinct_ticks(ticks: DataFrame, condition: Column | None = None, mark: str | None = None) -> DataFrame:
    """Identical rows (all columns equal, NULL equal to NULL) once, of those that meet ``condition``.

    A column ``mark``, if named, is true where a row's day file repeats a line.
    """
    chosen = ticks if condition is None else ticks.where(condition)
    once, repeated = split_by_file(chosen, files_with_repeats(ticks).where("repeats"))
    compared = lines_together(repeated).dropDuplicates()
    if mark:
        once, compared = once.withColumn(mark, F.lit(False)), compared.withColumn(mark, F.lit(True))
    return once.unionByName(compared)


def tick_project(ticks: DataFrame) -> DataFrame:
    """The ten tick columns of every row, repeats kept, as the fact build reads them."""
    return ticks.select(*TICK_COLUMNS)


def usable_condition(codes: Iterable[str]) -> Column:
    """A message the market reports use: one of ``codes`` exactly, no NULL in
    the contract, price or volume, positive price and volume, and a real
    trading day and clock time."""
    cond = F.col("Msg_Code").isin(list(codes))
    for c in CONTRACT_COLUMNS + ["Price", "Volume"]:
        cond = cond & F.col(c).isNotNull()
    return (
        cond
        & (F.col("Price") > 0)
        & (F.col("Volume") > 0)
        & date_key_to_date("Trade_Date").isNotNull()
        & is_clock_time("Log_Time")
    )


def usable_messages(
    ticks: DataFrame, codes: Iterable[str] = ("A", "B", "T"), mark: str | None = None
) -> DataFrame:
    """Distinct usable messages with ``tdate`` (the trading day as DATE),
    ``time`` (TIMESTAMP_NTZ) and ``secs`` (seconds after midnight) added.

    The day is called ``tdate`` because column names resolve without regard
    to case, so ``trade_date`` would be the input's ``Trade_Date``; reports
    rename it once ``Trade_Date`` is gone (see ``with_trade_date``).  ``mark``
    is that of ``distinct_ticks``.
    """
    return (
        distinct_ticks(ticks, usable_condition(codes), mark)
        .withColumn("tdate", date_key_to_date("Trade_Date"))
        .withColumn("time", tick_time("Trade_Date", "Log_Time"))
        .withColumn("secs", time_key_seconds("Log_Time"))
    )


def usable_trades(ticks: DataFrame) -> DataFrame:
    """Distinct usable trades (message code exactly ``T``)."""
    return usable_messages(ticks, ("T",))



def with_trade_date(report):
    """Decorator: expose a report's ``tdate`` column as ``trade_date``."""
    import functools

    @functools.wraps(report)
    def wrapper(*args, **kwargs):
        out = report(*args, **kwargs)
        return out.withColumnRenamed("tdate", "trade_date") if "tdate" in out.columns else out

    return wrapper
