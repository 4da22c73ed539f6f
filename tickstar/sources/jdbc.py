"""JDBC source and sink: publish the warehouse to an external SQL database.

The warehouse itself lives in Parquet; an external database receives a copy
for tools that speak SQL over JDBC.  Reads can be split over a numeric
column; writes go out in parallel batches.  Publishing replaces the target
tables (truncate and insert), so a second export leaves the same rows rather
than appending copies; NULL keys stay NULL and ids keep all 64 bits because
the target columns are typed from the Spark schema (BIGINT, INTEGER, DOUBLE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole table, optionally split into ``partitions`` ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``; ``mode="overwrite"`` truncates and refills it."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
    )
    if partitions is not None:
        writer = writer.option("numPartitions", str(partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_warehouse(
    wh: Warehouse, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Publish the seven dimensions and the fact; return the fact read back."""
    for table in WAREHOUSE_TABLES:
        if table == FACT_TABLE:
            continue
        jdbc_write(wh.read(table), url, table, mode="overwrite", properties=properties)
    jdbc_write(wh.fact().select(*FACT_COLUMNS), url, FACT_TABLE, mode="overwrite", properties=properties)
    return jdbc_scan(wh.spark, url, FACT_TABLE, properties).select(*FACT_COLUMNS)
