"""The star-schema warehouse on shared storage.

Each table is a Parquet folder below one root; the fact table is partitioned
by ``BatchId`` (the day file), so reloading a file replaces exactly its own
partition through dynamic partition overwrite, and a retry after a failure
rewrites the same partition instead of appending copies.  Tables are read
by path with their declared schema, so nothing depends on a metastore; the
same folders are also registered in a Spark SQL database for ad hoc queries.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tickstar.operators.file_numbers import NUMBERS_SCHEMA, number_new_files
from tickstar.operators.lookups import MAX_BROADCAST_ROWS, has_at_most
from tickstar.schemas import FACT_TABLE, WAREHOUSE_TABLES, table_schema


def run_concurrently(tasks: list[Callable[[], None]], workers: int = 8) -> None:
    """Run independent Spark actions from several driver threads; the
    scheduler interleaves their (small) jobs.  Re-raises the first error."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


class Warehouse:
    """Paths, reads and writes of the warehouse tables below ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "tick_warehouse", lines_per_file: int = 1_000_000
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.lines_per_file = lines_per_file
        self._folders: dict[str, str] = {}
        # Set once the generated dimensions are known to be filled; the
        # warehouse assumes a single writer, which only ever adds to them.
        self.generated_filled = False

    def path(self, table: str) -> str:
        """The table's folder.  One that is written in other upper or lower case is the same table's."""
        if table not in self._folders:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
            storage = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            found = [f.getPath().getName() for f in storage.listStatus(folder)] if storage.exists(folder) else []
            same = sorted(name for name in found if name.lower() == table.lower())
            if not same:
                return f"{self.root}/{table}"
            self._folders[table] = f"{self.root}/{table if table in same else same[0]}"
        return self._folders[table]

    # ---------------------------------------------------------------- reads

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(table_schema(table)).parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, table: str) -> DataFrame:
        """The table's rows, or an empty DataFrame with its schema when absent."""
        schema = table_schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.fieldNames())

    def is_empty(self, table: str) -> bool:
        return self.read(table).isEmpty()

    def empty_tables(self, tables: list[str]) -> set[str]:
        """The tables among ``tables`` that hold no row, found with one job."""
        probe = None
        for table in tables:
            one = self.read(table).limit(1).select(F.lit(table).alias("t"))
            probe = one if probe is None else probe.unionByName(one)
        filled = {r["t"] for r in probe.collect()} if probe is not None else set()
        return set(tables) - filled

    def dimensions(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in WAREHOUSE_TABLES if t != FACT_TABLE}

    def fact(self, batches: DataFrame | None = None) -> DataFrame:
        """The fact table, optionally only the batches listed in ``batches``."""
        fact = self.read(FACT_TABLE)
        if batches is None:
            return fact
        return fact.join(batches.select("BatchId").distinct(), "BatchId", "left_semi")

    def records(self, name: str, schema: str) -> DataFrame:
        """A table that loads keep beside the warehouse's own, empty before the first load."""
        try:
            columns = StructType.fromDDL(schema).fieldNames()
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*columns)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # --------------------------------------------------------------- writes

    def create(self, register: bool = True) -> None:
        """Create every table that is absent (an empty Parquet folder with its
        schema); existing tables and their rows are left as they are.  With
        ``register`` the database and tables are also declared in the session
        catalog, for SQL access."""
        def create_empty(table: str, partition: str | None) -> Callable[[], None]:
            def write() -> None:
                empty = self.spark.createDataFrame([], table_schema(table))
                writer = empty.write.mode("overwrite")
                if partition:
                    writer = writer.partitionBy(partition)
                writer.parquet(self.path(table))

            return write

        run_concurrently(
            [
                create_empty(table, partition)
                for table, (_, partition) in WAREHOUSE_TABLES.items()
                if not self.exists(table)
            ]
        )
        if not register:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for table, (ddl, partition) in WAREHOUSE_TABLES.items():
            parts = f" PARTITIONED BY ({partition})" if partition else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{self.database}`.`{table}` ({ddl}) USING parquet"
                f"{parts} LOCATION '{self.path(table)}'"
            )

    def write_dimension(self, table: str, rows: DataFrame) -> None:
        """Write a whole generated dimension (used only while it is empty)."""
        schema = table_schema(table)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.path(table))

    def append_commodities(self, rows: DataFrame) -> None:
        """Append new commodity rows; existing rows are never rewritten."""
        schema = table_schema("Dim_Commodity")
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("Dim_Commodity"))

    def number_files(self, ticks: DataFrame) -> DataFrame:
        """The dictionary of day files after adding those of ``ticks``; known files keep their numbers."""
        new = number_new_files(ticks, self.records("file_numbers", NUMBERS_SCHEMA))
        if not new.isEmpty():
            new.coalesce(1).write.mode("append").parquet(self.path("file_numbers"))
        return self.records("file_numbers", NUMBERS_SCHEMA)

    def write_fact(self, fact: DataFrame, lines: DataFrame, written: Observation | None = None) -> None:
        """Replace the partitions of the batches present in ``fact``.

        ``lines`` has the ``last_line`` of every ``BatchId``.  Ids rise with the
        line number, so a batch is cut into stretches of ``lines_per_file``
        lines (longer ones if there are fewer shuffle partitions than that
        takes) and stretch after stretch goes to the next partition.  Its files,
        taken by name, then hold ascending ids at any size, and Parquet min/max
        statistics let range reads skip the rest.  Batches absent from ``fact``
        are untouched; an empty ``fact`` changes nothing.  ``written`` counts
        the ``rows``, for a ``fact`` that is not empty.
        """
        schema = table_schema(FACT_TABLE)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files = F.least(F.lit(n), F.ceil((F.col("last_line") + 1) / self.lines_per_file)).cast("int")
        places = lines.select(
            F.col("BatchId").alias("_batch"),
            F.ceil((F.col("last_line") + 1) / files).alias("_width"),
            F.pmod(F.xxhash64("BatchId"), n - files + 1).cast("int").alias("_first"),
        )
        if has_at_most(places, MAX_BROADCAST_ROWS):
            places = F.broadcast(places)
        ordered = (
            fact.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            .join(places, F.col("BatchId") == F.col("_batch"))
            .repartitionById(n, (F.col("_first") + F.floor(F.col("SourceLine") / F.col("_width"))).cast("int"))
            .select(*schema.fieldNames())
            .sortWithinPartitions("BatchId", "IdTransaction")
        )
        if written is not None:
            # After the last shuffle, so that a stage that runs again isn't counted twice.
            ordered = ordered.observe(written, F.count(F.lit(1)).alias("rows"))
        (
            ordered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("BatchId")
            .parquet(self.path(FACT_TABLE))
        )

    def register(self) -> None:
        """Make the tables queryable as ``<database>.<table>`` in this session."""
        self.create()
        self.spark.sql(f"ALTER TABLE `{self.database}`.`{FACT_TABLE}` RECOVER PARTITIONS")

    def stored_schema(self, table: str) -> StructType:
        """Schema of the table's files; the declared one while it has no file, as a new partitioned table."""
        try:
            return self.spark.read.parquet(self.path(table)).schema
        except AnalysisException:
            return table_schema(table)

    def declared_columns(self) -> DataFrame:
        """One row per column of every table, as stored."""
        rows = []
        for table in WAREHOUSE_TABLES:
            schema = self.stored_schema(table)
            ordered = [f for f in schema.fields if f.name != "BatchId"] + [
                f for f in schema.fields if f.name == "BatchId"
            ]
            for pos, field in enumerate(ordered, start=1):
                rows.append((table, pos, field.name, field.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string"
        )
