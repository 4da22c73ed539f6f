"""A copy of the fact laid out for filters on day, commodity and time of day alike.

Sorting by one column leaves every file with all values of the others.  Rows
are ordered along a curve that alternates between the three columns instead, so
each file covers a small range of each, and Parquet's smallest and largest
values let a filter on any of them pass over most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most
from tickstar.plans.warehouse import Warehouse

COLUMNS = ["DateId", "CommodityId", "LogTimeId"]
BITS = 10
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 128


def _with_rank(fact: DataFrame, column: str) -> DataFrame:
    """Adds ``_<column>``: where the column's value stands among all rows, from 0 to 2^BITS - 1; 0 for NULL.

    Its table has a row per day, commodity or second of the day, as the dimensions do.
    """
    values = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy(column))
    middle = (so_far - F.col("n") / 2) / F.sum("n").over(Window.partitionBy())
    ranks = values.select(column, F.floor(middle * (1 << BITS)).alias(f"_{column}")).checkpoint(eager=True)
    if has_at_most(ranks, MAX_BROADCAST_ROWS):
        ranks = F.broadcast(ranks)
    return fact.join(ranks, column, "left").withColumn(f"_{column}", F.coalesce(f"_{column}", F.lit(0)))


def curve(columns: list[str]) -> Column:
    """The bits of several whole numbers below 2^BITS taken in turn, the highest first."""
    bits = [
        F.shiftleft(F.shiftright(F.col(c), bit).bitwiseAND(1), bit * len(columns) + len(columns) - 1 - i)
        for bit in range(BITS) for i, c in enumerate(columns)
    ]
    return reduce(lambda a, b: a + b, bits)


def _content(fact: DataFrame) -> tuple:
    row = F.xxhash64(*[c for f in sorted(fact.columns) for c in (F.col(f), F.col(f).isNull())])
    return tuple(fact.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.sum(F.shiftright(row, 7).cast("decimal(38,0)"))).first())


def write_clustered(wh: Warehouse, name: str = "fact_clustered") -> str:
    """Store the clustered copy and return its folder; fails unless the copy holds exactly the fact's rows."""
    fact = wh.fact()
    content = _content(fact)
    files = max(LEAST_FILES, -(-content[0] // ROWS_PER_FILE))
    ranked = reduce(_with_rank, COLUMNS, fact)
    # Ids part the rows of one place on the curve, so files come out even.
    placed = ranked.repartitionByRange(files, curve([f"_{c}" for c in COLUMNS]), "IdTransaction")
    placed.select(*fact.columns).write.mode("overwrite").parquet(wh.path(name))
    if _content(wh.spark.read.schema(fact.schema).parquet(wh.path(name))) != content:
        raise ValueError(f"{wh.path(name)} does not hold the fact's rows")
    return wh.path(name)


def files_read(clustered: DataFrame) -> DataFrame:
    """For each column, how many files a filter on one of its values must read, averaged over the values.

    A value's files are those that begin at or before it, less those that end before it.
    """
    rows = clustered.select("*", F.input_file_name().alias("file"))
    ends = rows.groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in COLUMNS for f in (F.min, F.max)]).checkpoint(eager=True)
    n_files = ends.count()
    steps = None
    for c in COLUMNS:
        values = rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("at")).agg(F.count(F.lit(1)).alias("rows"))
        values = values.select("at", F.lit(1).alias("turn"), F.lit(0).alias("step"), "rows")
        begin = ends.select(F.col(f"min_{c}").alias("at"), F.lit(0), F.lit(1), F.lit(0))
        end = ends.select(F.col(f"max_{c}").alias("at"), F.lit(2), F.lit(-1), F.lit(0))
        of_column = values.union(begin).union(end).where("at IS NOT NULL").select(F.lit(c).alias("column_name"), "*")
        steps = of_column if steps is None else steps.union(of_column)
    # One row per value of a dimension and two per file.
    order = Window.partitionBy("column_name").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("open", F.sum("step").over(order)).where("turn = 1").groupBy("column_name").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_values"),
        F.lit(n_files).cast("long").alias("files"), F.avg("open").alias("mean_files_read"))
