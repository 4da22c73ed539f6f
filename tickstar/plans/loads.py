"""Loads: bootstrap the dimensions, upsert commodities, write the fact.

The order makes a load safe to repeat without a transaction:

1. every generated dimension is written only while its table is empty, so a
   bootstrap that stopped part way is completed by the next run;
2. new commodity codes are appended (a retry finds no new codes and reuses
   the keys appended before the stop);
3. the fact is written with dynamic partition overwrite on ``BatchId``, so a
   partly written or earlier batch is replaced and no other batch changes.

Fact ids depend only on the tick itself, so a re-run writes identical rows.
A load assumes it is the only writer of its warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import archive_file_date_key, batch_of_day_file
from tickstar.operators.dimensions import GENERATED_DIMENSIONS, GENERATED_SIZES
from tickstar.operators.facts import build_fact
from tickstar.operators.keys import commodity_new_codes, dimension_stats, number_new_codes
from tickstar.operators.lookups import LOOKUPS, MAX_BROADCAST_ROWS, assert_unique_key, has_at_most
from tickstar.plans.warehouse import Warehouse, run_concurrently
from tickstar.schemas import DIMENSION_KEYS, FACT_TABLE


LOAD_COUNTS = "load_counts"
LOAD_COUNTS_SCHEMA = "loaded_at timestamp, archive string, rows_read long, load_files long, load_rows_written long"


def files_of(ticks: DataFrame) -> DataFrame:
    """Archive, rows_read and last_line of every day file in ``ticks``: one scan, for all that a load asks about its files."""
    return ticks.groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows_read"), F.max("line_no").alias("last_line")).checkpoint(eager=True)


def check_one_file_per_batch(files: DataFrame) -> None:
    """Fail when two different day files map to the same batch."""
    clash = (
        files.groupBy(batch_of_day_file("archive").alias("BatchId"))
        .agg(F.count(F.lit(1)).alias("files"), F.min("archive").alias("a"), F.max("archive").alias("b"))
        .where(F.col("files") > 1)
        .limit(1)
        .collect()
    )
    if clash:
        row = clash[0]
        raise ValueError(f"files {row['a']!r} and {row['b']!r} map to the same batch {row['BatchId']!r}")


def check_dimensions(wh: Warehouse) -> None:
    """Fail when any dimension repeats a natural key (one job over all seven)."""
    repeats = None
    for table, (_, natural_key) in DIMENSION_KEYS.items():
        one = (
            wh.read(table)
            .groupBy(F.col(natural_key).cast("string").alias("value"))
            .count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table"), F.lit(natural_key).alias("key"), "value")
        )
        repeats = one if repeats is None else repeats.unionByName(one)
    found = repeats.limit(1).collect()
    if found:
        row = found[0]
        raise ValueError(f"{row['table']} repeats the natural key {row['key']}={row['value']!r}")


def commodity_upsert(wh: Warehouse, ticks: DataFrame) -> DataFrame:
    """Append the codes of ``ticks`` that Dim_Commodity lacks; return the new rows.

    New keys continue after the largest existing key, in first-file then code
    order.  Nothing is written when no code is new.  The new rows are
    checkpointed before the append so that they are not re-derived from the
    dimension they are appended to.
    """
    dim = wh.read("Dim_Commodity")
    stats = dimension_stats(dim)
    if stats["rows"] != stats["codes"]:
        assert_unique_key(dim, "CommodityCode", "Dim_Commodity")
    start = 0 if stats["max_key"] is None else stats["max_key"] + 1
    new_codes = commodity_new_codes(ticks, dim, small_dim=stats["rows"] <= MAX_BROADCAST_ROWS)
    new_rows = number_new_codes(new_codes, start).checkpoint(eager=True)
    if not new_rows.isEmpty():
        wh.append_commodities(new_rows)
    return new_rows


def commodity_upsert_report(wh: Warehouse, ticks: DataFrame) -> DataFrame:
    """Run the upsert and return the whole dimension with ``is_new`` flags."""
    new_rows = commodity_upsert(wh, ticks)
    flags = new_rows.select("CommodityCode", F.lit(True).alias("is_new"))
    if has_at_most(new_rows, MAX_BROADCAST_ROWS):
        flags = F.broadcast(flags)
    return (
        wh.read("Dim_Commodity")
        .join(flags, "CommodityCode", "left")
        .select("Commodity_Key", "CommodityCode", F.coalesce("is_new", F.lit(False)).alias("is_new"))
    )


def ensure_generated_dimensions(wh: Warehouse) -> None:
    """Write each generated dimension whose table is absent or empty.

    A warehouse object remembers that its generated dimensions are filled, so
    a stream loading file after file checks them once.
    """
    if wh.generated_filled:
        return
    empty = wh.empty_tables(list(GENERATED_DIMENSIONS))

    def writer(table: str):
        return lambda: wh.write_dimension(table, GENERATED_DIMENSIONS[table](wh.spark))

    run_concurrently([writer(t) for t in GENERATED_DIMENSIONS if t in empty])
    wh.generated_filled = True


def bootstrap_dimensions(wh: Warehouse, ticks: DataFrame) -> DataFrame:
    """Fill every empty generated dimension, upsert commodities, check all keys.

    Returns one row per dimension with its row count after the run.
    """
    ensure_generated_dimensions(wh)
    commodity_upsert(wh, ticks)
    check_dimensions(wh)
    counts = None
    for table in DIMENSION_KEYS:
        one = wh.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def last_lines(files: DataFrame) -> DataFrame:
    """Largest line number of every batch."""
    return files.select(batch_of_day_file("archive").alias("BatchId"), "last_line")


def record_counts(wh: Warehouse, files: DataFrame, rows_written: int) -> None:
    """Append what a load read and wrote to the warehouse's log: a row per file, or one with no file for an empty load."""
    load = files.agg(F.count(F.lit(1)).alias("load_files")).select(
        F.current_timestamp().alias("loaded_at"), "load_files", F.lit(rows_written).cast("long").alias("load_rows_written"))
    load.join(F.broadcast(files), F.lit(True), "left").select(
        "loaded_at", "archive", F.coalesce("rows_read", F.lit(0)).alias("rows_read"), "load_files", "load_rows_written",
    ).write.mode("append").parquet(wh.path(LOAD_COUNTS))


def fact_load(wh: Warehouse, ticks: DataFrame, checked: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Resolve the six keys of every distinct tick against the warehouse
    dimensions and replace the batches present in ``ticks``.

    ``checked`` says the dimensions were just verified (as a bootstrap does);
    otherwise they are verified here before anything is written.  ``files``
    are those of ``ticks`` if they are known (see ``files_of``).  The rows
    written are counted by the write itself and stored with those read.
    """
    files = files_of(ticks) if files is None else files
    check_one_file_per_batch(files)
    if not checked:
        check_dimensions(wh)
    if files.isEmpty():
        record_counts(wh, files, 0)
        return wh.fact().where(F.lit(False))
    dims = wh.dimensions()
    fact = build_fact(ticks, dims, check=False, numbers=wh.number_files(files))
    written = Observation()
    wh.write_fact(fact, last_lines(files), written)
    record_counts(wh, files, written.get["rows"])
    return wh.fact(last_lines(files))


def daily_load(wh: Warehouse, ticks: DataFrame, archive: str) -> DataFrame:
    """Load one day file end to end; a file without rows changes nothing.

    Fails before any write when ``ticks`` holds another file of the same batch.
    """
    files = files_of(ticks.where(batch_of_day_file("archive") == batch_of_day_file(F.lit(archive))))
    check_one_file_per_batch(files)
    files = files.where(F.col("archive") == archive)
    if files.isEmpty():
        record_counts(wh, files, 0)
        return wh.read(FACT_TABLE).where(F.lit(False))
    day = ticks.where(F.col("archive") == archive)
    bootstrap_dimensions(wh, day)
    return fact_load(wh, day, checked=True, files=files)


def backfill_load(wh: Warehouse, ticks: DataFrame) -> DataFrame:
    """Load every day file; equal to daily loads in file-date order.

    New codes are numbered by the first file carrying them (file date, then
    name) and then by code, which is exactly the order a sequence of daily
    loads would give them; the fact is then written in one plan.
    """
    bootstrap_dimensions(wh, ticks)
    fact_load(wh, ticks, checked=True)
    return wh.fact()


def first_file(ticks: DataFrame) -> str | None:
    """Name of the earliest day file (file date, then name); one aggregate value."""
    row = ticks.select("archive").distinct().agg(
        F.min(F.struct(F.coalesce(archive_file_date_key("archive"), F.lit(99991231)), F.col("archive"))).alias("f")
    ).collect()[0]["f"]
    return None if row is None else row[1]


def referential_integrity(wh: Warehouse) -> DataFrame:
    """Per fact key column: NULL keys, keys missing from the dimension, and the
    dimension's repeated natural keys.

    One pass over the fact counts the NULLs and, through one broadcast lookup
    per dimension (all of bounded size), the orphans of all six columns.
    """
    flagged = wh.fact()
    counts = []
    for _, table, natural_key, key_col, alias in LOOKUPS:
        dim = wh.read(table)
        keys = dim.select(F.col(key_col).alias(f"__k_{alias}"), F.lit(True).alias(f"__in_{alias}")).distinct()
        if table in GENERATED_SIZES or has_at_most(dim, MAX_BROADCAST_ROWS):
            keys = F.broadcast(keys)
        flagged = flagged.join(keys, F.col(alias) == F.col(f"__k_{alias}"), "left")
        counts += [
            F.count(F.when(F.col(alias).isNull(), F.lit(1))).alias(f"null_{alias}"),
            F.count(F.when(F.col(alias).isNotNull() & F.col(f"__in_{alias}").isNull(), F.lit(1))).alias(
                f"orphan_{alias}"
            ),
        ]
    fact_stats = flagged.agg(*counts).collect()[0]
    rows = []
    for _, table, natural_key, key_col, alias in LOOKUPS:
        repeated = (
            wh.read(table).groupBy(natural_key).count().where(F.col("count") > 1).count()
        )
        rows.append((alias, table, fact_stats[f"null_{alias}"], fact_stats[f"orphan_{alias}"], repeated))
    return wh.spark.createDataFrame(
        rows,
        "fact_column string, dimension string, null_keys bigint, orphan_keys bigint, "
        "repeated_natural_keys bigint",
    )


def sorted_check(wh: Warehouse) -> DataFrame:
    """Per batch: rows stored and whether they are stored in ascending id order.

    Each file must be internally ascending and the files of a batch, taken
    by name, must hold non-overlapping ascending id ranges.
    """
    rows = wh.fact().select(
        "BatchId",
        "IdTransaction",
        F.input_file_name().alias("f"),
        F.monotonically_increasing_id().alias("pos"),
    )
    in_file = Window.partitionBy("BatchId", "f").orderBy("pos")
    per_file = (
        rows.withColumn("prev", F.lag("IdTransaction").over(in_file))
        .groupBy("BatchId", "f")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("prev") > F.col("IdTransaction"), F.lit(1))).alias("bad"),
            F.min("IdTransaction").alias("lo"),
            F.max("IdTransaction").alias("hi"),
        )
    )
    across = Window.partitionBy("BatchId").orderBy("f")
    checked = per_file.withColumn("prev_hi", F.lag("hi").over(across))
    return checked.groupBy("BatchId").agg(
        F.sum("n").cast("long").alias("rows"),
        (
            (F.sum("bad") == 0)
            & (F.count(F.when(F.col("prev_hi") >= F.col("lo"), F.lit(1))) == 0)
        ).alias("sorted"),
    )
