"""The raw zone: unchanged lines of every landed day file, one copy per batch.

Archives are staged in landing order (modification time, then path).  The
zone keeps, for every batch, the lines of its last readable archive, so a
revision (``<name>_r1.zip``) replaces its batch and re-staging the same input
changes nothing.  The zone is partitioned by ``BatchId`` and written with
dynamic partition overwrite: only the batches being staged are replaced.
Unreadable archives are recorded once in a quarantine table; landed archives are
only ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickstar.functions.calendar import batch_of_archive_path

from tickstar.sources.archives import extract_lines, inspect_archives

RAW_ZONE_SCHEMA = "BatchId string, path string, line_no bigint, line string"
QUARANTINE_SCHEMA = "path string, reason string"


def stage_archives(archives: DataFrame, zone_path: str, quarantine_path: str) -> None:
    """Stage landed archives into the raw zone at ``zone_path``."""
    inspected = inspect_archives(archives).checkpoint(eager=True)
    winners = staged_winners_from(archives, inspected)
    lines = extract_lines(archives.join(winners.select("path"), "path", "left_semi"), validate=False)
    staged = lines.join(winners, "path").select("BatchId", "path", "line_no", "line")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("BatchId")
        .parquet(zone_path)
    )
    unreadable = inspected.where(F.col("reason").isNotNull()).select("path", "reason").distinct()
    try:
        known = archives.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        unreadable = unreadable.join(known, ["path", "reason"], "left_anti")
    except AnalysisException:
        pass  # nothing has been quarantined yet
    unreadable.write.mode("append").parquet(quarantine_path)


def staged_winners_from(archives: DataFrame, inspected: DataFrame) -> DataFrame:
    """Per batch, the last readable archive in landing order (modificationTime, path)."""
    readable = inspected.where(F.col("reason").isNull()).select("path")
    meta = archives.select("path", "modificationTime").join(readable, "path")
    return meta.groupBy(batch_of_archive_path("path").alias("BatchId")).agg(
        F.max(F.struct("modificationTime", "path")).getField("path").alias("path")
    )


def read_zone(spark: SparkSession, zone_path: str) -> DataFrame:
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(zone_path).select(
        "BatchId", "path", "line_no", "line"
    )


__all__ = ["stage_archives", "read_zone", "RAW_ZONE_SCHEMA"]
