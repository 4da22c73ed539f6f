"""Incremental ingestion of landed archives into the warehouse.

Archives are read with the ``binaryFile`` streaming source in landing order,
many per micro-batch.  For every micro-batch ``foreachBatch``:

1. inspects the archives; an unreadable one is quarantined with its reason;
2. parses all lines by header name, quarantining bad lines and files;
3. stages the lines of each batch's last archive in the raw zone (a revision
   ``<name>_r1.zip`` replaces its batch);
4. appends the unseen commodity codes, numbered by the archive that brings them
   first, then by code, before
5. replacing each batch in the fact with its last archive that has good lines.

The warehouse thus ends as if the archives had been loaded one at a time.

The stream checkpoint records which archives were processed, so a restart skips
them.  Every step is idempotent: a micro-batch replayed after a failure writes
the same rows again instead of adding copies.  A ledger keeps each attempt and
how it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.functions.calendar import batch_of_archive_path
from tickstar.plans import loads
from tickstar.plans.file_loads import append_new_codes
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import ARCHIVE_SCHEMA, TICK_COLUMNS
from tickstar.sources.archives import extract_lines, inspect_archives
from tickstar.sources.lines import parse_lines
from tickstar.streaming.ticks_stream import ANY_AGE, run_to_end

ARCHIVES_PER_BATCH = 500
ATTEMPTS = "ingest_attempts"
ATTEMPTS_SCHEMA = "path string, started timestamp, micro_batch long"
OUTCOMES = "ingest_outcomes"
OUTCOMES_SCHEMA = "path string, BatchId string, outcome string, lines long, bad_lines long, rows_written long, micro_batch long"


def read_landed_archives(
    spark: SparkSession, landing: str, glob: str = "*.zip", per_batch: int = ARCHIVES_PER_BATCH
) -> DataFrame:
    """Stream the ZIP archives landing anywhere below ``landing``."""
    return (
        spark.readStream.format("binaryFile")
        .schema(ARCHIVE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(landing)
    )


def _replace(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` in place of what ``path`` holds for the same values of ``by``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def _last(archives: DataFrame) -> DataFrame:
    """BatchId and path of each batch's last archive in landing order."""
    return archives.groupBy("BatchId").agg(F.max("turn")["path"].alias("path"))


def ingest_batch(wh: Warehouse, batch: DataFrame, number: int, raw_zone: str, quarantine: str) -> None:
    """Carry the landed archives of the stream's micro-batch ``number`` into the warehouse."""
    this = F.lit(number).cast("long").alias("micro_batch")
    archives = batch.select("path", "modificationTime", "content")
    archives.select("path", F.current_timestamp().alias("started"), this).write.mode("append").parquet(wh.path(ATTEMPTS))

    landed = archives.select("path", batch_of_archive_path("path").alias("BatchId"), F.struct("modificationTime", "path").alias("turn"))
    landed = landed.join(inspect_archives(archives), "path").checkpoint(eager=True)
    _replace(landed.where("reason IS NOT NULL").select("path", "reason", this), f"{quarantine}/archives", "micro_batch")
    readable = landed.where("reason IS NULL")
    lines = extract_lines(archives.join(readable, "path", "left_semi"), validate=False).checkpoint(eager=True)
    ticks, bad = parse_lines(lines.select(F.col("path").alias("archive"), "line_no", "line"))
    ticks = ticks.withColumnRenamed("archive", "path").checkpoint(eager=True)
    bad = bad.withColumnRenamed("archive", "path").checkpoint(eager=True)
    _replace(bad.select("*", this), f"{quarantine}/lines", "micro_batch")
    filled = readable.where("lines > 0")
    _replace(lines.join(_last(filled), "path").select("BatchId", "path", "line_no", "line"), raw_zone, "BatchId")

    loads.ensure_generated_dimensions(wh)
    append_new_codes(wh, ticks, readable)
    good = ticks.groupBy("path").agg(F.count(F.lit(1)).alias("good"))
    counted = (
        landed.join(good, "path", "left")
        .join(bad.where("line_no > 0").groupBy("path").agg(F.count(F.lit(1)).alias("bad_lines")), "path", "left")
        .na.fill(0, ["lines", "good", "bad_lines"]).checkpoint(eager=True)
    )
    chosen = _last(counted.where("good > 0"))
    # An id depends on the name of the day file, which a revision shares with the archive it replaces.
    day_file = F.concat("BatchId", F.lit(".csv")).alias("archive")
    loads.fact_load(wh, ticks.join(chosen, "path").select(day_file, "line_no", *TICK_COLUMNS))

    loaded = F.col("path") == F.col("chosen")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("good") == 0, "no good line")
        .when(loaded, "loaded").otherwise("superseded")
    )
    _replace(counted.join(chosen.withColumnRenamed("path", "chosen"), "BatchId", "left").select(
        "path", "BatchId", outcome.alias("outcome"), "lines", "bad_lines",
        F.when(loaded, F.col("good")).otherwise(0).cast("long").alias("rows_written"), this,
    ), wh.path(OUTCOMES), "micro_batch")


def ingest_ledger(wh: Warehouse) -> DataFrame:
    """Every archive with its attempts and the outcome of the last; the outcome is NULL if no attempt has ended."""
    attempts = wh.records(ATTEMPTS, ATTEMPTS_SCHEMA).groupBy("path", "micro_batch").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("started").alias("last_started"))
    return attempts.join(wh.records(OUTCOMES, OUTCOMES_SCHEMA), ["path", "micro_batch"], "left").select(
        "path", "BatchId", "attempts", "last_started", "outcome", "lines", "bad_lines", "rows_written")


def incremental_ingest(
    spark: SparkSession, landing: str, checkpoint: str, wh: Warehouse, raw_zone: str, quarantine: str,
    per_batch: int = ARCHIVES_PER_BATCH,
) -> None:
    """Process every archive that has landed and was not processed yet."""
    stream = read_landed_archives(spark, landing, per_batch=per_batch)
    run_to_end(stream, checkpoint, lambda batch, number: ingest_batch(wh, batch, number, raw_zone, quarantine))
