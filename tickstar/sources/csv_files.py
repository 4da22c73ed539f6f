"""Tick CSV day files on storage -> typed ticks.

Files are read with Spark's text source, which cuts a large file into blocks
for several tasks.  What a task can't see from its block, one small row per
block supplies: how many lines stand before it, and in which order the file's
header names the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import file_base_name
from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most
from tickstar.schemas import TICK_COLUMNS
from tickstar.session import scratch_path
from tickstar.sources.lines import bind_fields, header_array, names_tick_columns


def stage_day_files(files: DataFrame, zone: str) -> None:
    """Write the CSV files of a binary-file listing (path, content) unchanged below ``zone``, a folder per path."""
    content = F.col("content").cast("string").alias("value")
    files.where(F.length("content") > 0).select(content, "path").write.partitionBy("path").text(zone)


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines (path, value) of a text scan with line_no, header_ok and the places of the tick columns.

    The lines are stored first: numbers by partition hold for one scan only.
    """
    spark = lines.sparkSession
    at = lines.select(
        "path", F.is_valid_utf8("value").alias("valid"), F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"))
    store = scratch_path(spark, "csv-lines")
    at.write.parquet(store)
    stored = spark.read.schema(at.schema).parquet(store)
    blocks = stored.groupBy("path", "file", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.min_by("line", "id").alias("top"))
    # A file has one block for every spark.sql.files.maxPartitionBytes.
    in_file = Window.partitionBy("path", "file").orderBy("start")
    before = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    header = header_array(F.first("top").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = blocks.select(
        "file", "start", (before - F.col("first")).alias("shift"), names_tick_columns(header).alias("header_ok"),
        *[F.when(names_tick_columns(header), F.array_position(header, c).cast("int")).alias(f"__pos_{c}") for c in TICK_COLUMNS])
    if has_at_most(blocks, MAX_BROADCAST_ROWS):
        blocks = F.broadcast(blocks)
    return stored.join(blocks, ["file", "start"]).withColumn("line_no", F.col("id") + F.col("shift"))


def _check(lines: DataFrame) -> DataFrame:
    """Every non-empty line: path, line_no, line, header_ok, reason and the ten tick columns.

    The header is line 0 and only listed where it is wrong; all lines of such a
    file are bad.  ``reason`` is NULL for a good line.  A file without bytes
    has no lines.
    """
    numbered = _numbered_lines(lines)
    wanted = numbered.where(F.when(F.col("line_no") == 0, ~F.col("header_ok")).otherwise(F.length("line") > 0))
    checked = bind_fields(wanted.withColumn("__text", F.col("line")), ["path", "line_no", "line", "header_ok", "valid"])
    reason = F.when(F.col("header_ok") & ~F.col("valid"), F.lit("not UTF-8")).otherwise(F.col("reason"))
    return checked.withColumn("reason", reason).drop("valid")


def _text(spark: SparkSession):
    # Without a separator of its own the text source would also end lines at a lone \r.
    return spark.read.format("text").option("lineSep", "\n")


def check_staged_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Checked lines of the files that ``stage_day_files`` wrote; ``path`` is each file's own."""
    return _check(_text(spark).schema("value string, path string").load(zone))


def check_csv_lines(files: DataFrame) -> DataFrame:
    """Checked lines of the CSV files of a binary-file listing (path, content), which are staged first."""
    zone = scratch_path(files.sparkSession, "raw-files")
    stage_day_files(files, zone)
    return check_staged_lines(files.sparkSession, zone)


def good_ticks(checked: DataFrame) -> DataFrame:
    """Path, line number and tick columns of the good lines."""
    return checked.where(F.col("reason").isNull()).select("path", "line_no", *TICK_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    """Bad lines with path, line and reason; a file with a wrong header is one row, its line 0."""
    bad = F.col("reason").isNotNull() & (F.col("header_ok") | (F.col("line_no") == 0))
    return checked.where(bad).select("path", "line_no", "line", "reason")


def read_tick_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Typed ticks and quarantined lines of the CSV day files under ``path``; ``archive`` is the file's name."""
    files = _text(spark).schema("value string").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    checked = _check(files.select("value", F.col("_metadata.file_path").alias("path"), "_metadata"))
    name = file_base_name("path").alias("archive")
    return (
        good_ticks(checked).select(name, "line_no", *TICK_COLUMNS),
        quarantined(checked).select(name, "line_no", "line", "reason"),
    )
