"""Reading the Parquet tables a job starts from, and storing those it reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once below the checkpoint folder, for steps that read them several times."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
