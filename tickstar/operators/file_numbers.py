"""The dictionary of day files: every file name is numbered once and keeps its number for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.ids import file_number

NUMBERS_SCHEMA = "archive string, file_no long"


def number_new_files(names: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (archive, file_no) for the names that ``known`` lacks, each with a number of its own.

    A name takes the number it asks for (``tickstar.functions.ids``).  If that
    is taken, or another new name that sorts before it asks for the same, it
    asks again.  With one row per file, a second turn is rare.
    """
    left = names.select("archive").distinct().join(known, "archive", "left_anti").checkpoint(eager=True)
    new, attempt = left.select("archive", F.lit(None).cast("long").alias("file_no")).limit(0), 0
    while not left.isEmpty():
        asked = left.select("archive", file_number(F.col("archive"), attempt).alias("file_no"))
        turn = F.row_number().over(Window.partitionBy("file_no").orderBy("archive"))
        taken = known.select("file_no").union(new.select("file_no"))
        given = asked.join(taken, "file_no", "left_anti").withColumn("turn", turn).where("turn = 1").select("archive", "file_no")
        new = new.union(given).checkpoint(eager=True)
        left, attempt = left.join(new, "archive", "left_anti"), attempt + 1
    return new
