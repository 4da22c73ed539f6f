"""Continuous jobs over tick files as they land.

Every job reads a folder of landed files with the Structured Streaming file
source, a bounded amount of data per micro-batch in landing order, and keeps its
progress in a checkpoint folder, so a stopped job restarted on the same checkpoint skips
the files it already processed and neither loses nor double counts rows.

Patterns used throughout:

* **Re-delivered files.**  Identical rows are passed on once, whenever the
  copy arrives.  A hash of each row is stored below the checkpoint folder and
  read again only when its day file comes again, so memory does not grow with
  the stream.  Files count as new whatever their time stamp.
* **Per-file partial results.**  ``foreachBatch`` aggregates the new rows of
  the micro-batch and writes them to the batch id's own partition, so a
  replayed batch rewrites its own partial result instead of adding a second
  copy.  The final answer sums the partials (a small batch
  query), which keeps streaming state independent of how far back late
  reports reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstar.operators.quality import MISS_COLUMNS, lookup_misses
from tickstar.operators.ticks import files_with_repeats, lines_together, split_by_file, usable_condition
from tickstar.functions.calendar import tick_time
from tickstar.schemas import CONTRACT_COLUMNS, RAW_LINE_SCHEMA, TICKS_TABLE_SCHEMA

# Few large micro-batches: each one has fixed costs, so their number must not follow that of the files.
BYTES_PER_BATCH = 1 << 29
# Files count as new whatever their time stamp; by default those a week older than the newest are skipped.
ANY_AGE = "36500d"


def read_landed(
    spark: SparkSession, folder: str, schema, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, about ``bytes_per_batch``
    per micro-batch in landing order.  Every landed file must hold whole day
    files (a day file never spans two landed files)."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", ANY_AGE)
        .parquet(folder)
    )


def _content(columns: list[str]) -> list[F.Column]:
    """What a hash of a row must cover: hashes pass over NULLs, so which columns are NULL counts as well."""
    return [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """Drop rows identical (all columns, NULL equal to NULL) to any row already passed on.

    The state holds two 64-bit hashes for each distinct row, for good: a file
    may be delivered again at any time.  It suits streams whose hashes fit the
    executors' memory; ``only_new`` has no such limit.
    """
    content = _content(stream.columns)
    return (
        stream.withColumn("__row_a", F.xxhash64(F.lit(1), *content))
        .withColumn("__row_b", F.xxhash64(F.lit(2), *content))
        .dropDuplicates(["__row_a", "__row_b"])
        .drop("__row_a", "__row_b")
    )


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process every file available now, micro-batch after micro-batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_partial(df: DataFrame, batch_id: int, path: str) -> None:
    """Write what a micro-batch gives to its own partition of ``path``, in place of what it gave when it ran before.

    Rows go straight to that folder: Spark would sort them all by their one batch id for a partitioned write.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def only_new(batch: DataFrame, batch_id: int, passed: str) -> DataFrame:
    """Ticks of a micro-batch that equal (NULL equal to NULL) no other of it and none of an earlier one.

    Identical ticks share their day file and line.  So ticks are compared only
    in files that repeat a line or came before; ``passed`` keeps which files
    each micro-batch brought, and their lines with a hash of the content.  A
    micro-batch that runs again replaces its own records and reads only older ones.
    """
    spark = batch.sparkSession
    rows = batch.select("archive", "line_no", F.xxhash64(*_content(batch.columns)).alias("content"))
    _write_partial(rows, batch_id, f"{passed}/lines")
    lines = spark.read.schema("archive string, line_no long, content long, batch_id long").parquet(f"{passed}/lines")
    # The stored lines are far smaller than the files they come from.
    _write_partial(files_with_repeats(lines.where(F.col("batch_id") == batch_id)), batch_id, f"{passed}/files")
    files = spark.read.schema("archive string, repeats boolean, batch_id long").parquet(f"{passed}/files")
    here, before = files.where(F.col("batch_id") == batch_id), files.where(F.col("batch_id") < batch_id)
    again = split_by_file(before, here)[1]
    batches = [r["batch_id"] for r in again.select("batch_id").distinct().collect()]
    if not batches and here.where("repeats").isEmpty():
        return batch
    once, compared = split_by_file(batch, here.where("repeats").select("archive").union(again.select("archive")).distinct())
    compared = lines_together(compared).dropDuplicates()
    if batches:
        lines = split_by_file(lines.where(F.col("batch_id").isin(batches)), again.select("archive").distinct())[1]
        lines = lines.select(*[F.col(c).alias(f"_{c}") for c in ("archive", "line_no", "content")])
        same = F.xxhash64(*_content(batch.columns)) == F.col("_content")
        for c in ("archive", "line_no"):
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        compared = compared.join(lines, same, "left_anti")
    return once.unionByName(compared)


# ------------------------------------------------------------ minute volume


def minute_volume_stream(
    spark: SparkSession, landing: str, checkpoint: str, partials: str
) -> None:
    """Keep per-minute traded volume per commodity up to date as files land."""
    trades = read_landed(spark, landing, TICKS_TABLE_SCHEMA).where(usable_condition(["T"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        minute = tick_time(F.col("Trade_Date"), F.col("Log_Time") - F.pmod(F.col("Log_Time"), F.lit(100)))
        part = only_new(batch, batch_id, f"{checkpoint}/passed").groupBy("Comm", minute.alias("minute")).agg(
            F.count(F.lit(1)).alias("trades"), F.sum(F.col("Volume").cast("long")).alias("volume")
        )
        _write_partial(part, batch_id, partials)

    run_to_end(trades, checkpoint, on_batch)


def minute_volume(spark: SparkSession, partials: str) -> DataFrame:
    """The per-minute volume table: the partials of all micro-batches summed."""
    return (
        spark.read.schema("Comm string, minute timestamp_ntz, trades bigint, volume bigint, batch_id bigint")
        .parquet(partials)
        .groupBy("Comm", "minute")
        .agg(F.sum("trades").cast("long").alias("trades"), F.sum("volume").cast("long").alias("volume"))
    )


# ----------------------------------------------------------------- de-dup


def tick_dedup_stream(spark: SparkSession, landing: str, checkpoint: str, output: str) -> None:
    """Pass every tick row on once, dropping rows of re-delivered files."""
    stream = read_landed(spark, landing, TICKS_TABLE_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(only_new(batch, batch_id, f"{checkpoint}/passed"), batch_id, output)

    run_to_end(stream, checkpoint, on_batch)


def passed_ticks(spark: SparkSession, output: str) -> DataFrame:
    cols = TICKS_TABLE_SCHEMA.fieldNames()
    schema = T.StructType(TICKS_TABLE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(output).select(*cols)


# ------------------------------------------------------------ top of book


def top_of_book_stream(spark: SparkSession, landing: str, checkpoint: str, changes: str) -> None:
    """Keep the latest bid, ask and trade per contract as files land.

    State is one row per contract; a late report older than the current
    value never replaces it because "latest" is decided by the message's own
    time (then file and line), not by arrival.
    """
    stream = read_landed(spark, landing, TICKS_TABLE_SCHEMA).where(usable_condition(["A", "B", "T"]))
    timed = stream.withColumn("time", tick_time("Trade_Date", "Log_Time"))
    order = F.struct("time", "archive", "line_no", "Price", "Volume")

    def latest(code: str) -> F.Column:
        is_code = F.col("Msg_Code") == code
        return F.max_by(F.when(is_code, F.col("Price")), F.when(is_code, order))

    board = timed.groupBy(*CONTRACT_COLUMNS).agg(
        latest("B").alias("last_bid"),
        latest("A").alias("last_ask"),
        latest("T").alias("last_trade"),
        F.max("time").alias("last_time"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch, batch_id, changes)

    run_to_end(board, checkpoint, on_batch, output_mode="update")


def quote_board(spark: SparkSession, changes: str) -> DataFrame:
    """The current board: each contract's row from its most recent update."""
    schema = (
        "Comm string, Contract_Type string, Mth_Code string, Year int, Strike double, "
        "last_bid double, last_ask double, last_trade double, last_time timestamp_ntz, batch_id bigint"
    )
    rows = spark.read.schema(schema).parquet(changes)
    latest = rows.groupBy(*CONTRACT_COLUMNS).agg(
        F.max_by(F.struct("last_bid", "last_ask", "last_trade", "last_time"), "batch_id").alias("r")
    )
    return latest.select(*CONTRACT_COLUMNS, "r.last_bid", "r.last_ask", "r.last_trade", "r.last_time")


# ------------------------------------------------------- quality counters


def quality_counter_stream(
    spark: SparkSession, landing: str, checkpoint: str, partials: str, commodity_dim: DataFrame
) -> None:
    """Count lookup misses per day file as files land (static commodity dimension)."""
    stream = read_landed(spark, landing, TICKS_TABLE_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        flags = lookup_misses(only_new(batch, batch_id, f"{checkpoint}/passed"), commodity_dim, distinct=True)
        part = flags.groupBy("archive").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in MISS_COLUMNS],
        )
        _write_partial(part, batch_id, partials)

    run_to_end(stream, checkpoint, on_batch)


def quality_counters(spark: SparkSession, partials: str) -> DataFrame:
    schema = "archive string, rows bigint, " + ", ".join(f"{c} bigint" for c in MISS_COLUMNS) + ", batch_id bigint"
    parts = spark.read.schema(schema).parquet(partials)
    return parts.groupBy("archive").agg(
        F.sum("rows").cast("long").alias("rows"),
        *[F.sum(c).cast("long").alias(c) for c in MISS_COLUMNS],
    )


# --------------------------------------------------------------- parsing


def tick_parse_stream(
    spark: SparkSession, landing: str, checkpoint: str, ticks_out: str, quarantine_out: str
) -> None:
    """Parse staged line files into typed ticks as they land.

    Each landed file holds all lines of one day file, so the header and its
    data lines are in the same micro-batch.  Output is partitioned by day
    file and overwritten per file, so a file staged again replaces its own
    rows rather than adding a copy.
    """
    from tickstar.sources.lines import parse_lines

    stream = read_landed(spark, landing, RAW_LINE_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ticks, bad = parse_lines(batch)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        for df, path in ((ticks, ticks_out), (bad, quarantine_out)):
            (
                df.withColumn("file", F.col("archive"))
                # One file for each day file. Their number makes the work, not their size, so the tasks stay apart.
                .repartition(tasks, "file")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("file")
                .parquet(path)
            )

    run_to_end(stream, checkpoint, on_batch)


def parsed_ticks(spark: SparkSession, ticks_out: str) -> DataFrame:
    cols = TICKS_TABLE_SCHEMA.fieldNames()
    schema = T.StructType(TICKS_TABLE_SCHEMA.fields + [T.StructField("file", T.StringType())])
    return spark.read.schema(schema).parquet(ticks_out).select(*cols)


# ---------------------------------------------------------------- bursts

_BURST_SCHEMA = (
    "Comm string, Contract_Type string, Mth_Code string, Year int, Strike double, "
    "burst_start timestamp_ntz, burst_end timestamp_ntz, trades long, volume long, batch_id long"
)


def join_runs(runs: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Runs of ``keys`` joined where one begins at most ``gap_seconds`` after all earlier ones have ended."""
    order = Window.partitionBy(*keys).orderBy("burst_start")
    ended = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("burst_start") > ended + F.make_dt_interval(secs=F.lit(gap_seconds))
    number = F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.withColumn("_apart", F.when(apart, 1).otherwise(0)).withColumn("_run", number).groupBy(*keys, "_run").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume")).drop("_run")


def trading_bursts_stream(spark: SparkSession, landing: str, checkpoint: str, partials: str, gap_seconds: int = 60) -> None:
    """Keep the runs of trades that each micro-batch brings.

    No watermark decides what is late: a trade of any day can still lengthen
    or join runs, and one misdated years ahead shuts nobody out.
    """
    stream = read_landed(spark, landing, TICKS_TABLE_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        time = tick_time("Trade_Date", "Log_Time")
        trades = only_new(batch, batch_id, f"{checkpoint}/passed")
        seconds = trades.groupBy(*CONTRACT_COLUMNS, "Trade_Date", time.alias("burst_start")).agg(
            F.count(F.lit(1)).alias("trades"), F.sum(F.col("Volume").cast("long")).alias("volume"))
        seconds = seconds.withColumn("burst_end", F.col("burst_start"))
        # Day by day first, so that no task orders all seconds of a busy contract.
        days = join_runs(seconds, [*CONTRACT_COLUMNS, "Trade_Date"], gap_seconds).drop("Trade_Date")
        _write_partial(join_runs(days, CONTRACT_COLUMNS, gap_seconds), batch_id, partials)

    run_to_end(stream.where(usable_condition(["T"])), checkpoint, on_batch)


def trading_bursts(spark: SparkSession, partials: str, gap_seconds: int = 60) -> DataFrame:
    """Bursts of two trades or more, joined from the runs of all micro-batches."""
    runs = spark.read.schema(_BURST_SCHEMA).parquet(partials).drop("batch_id")
    return join_runs(runs, CONTRACT_COLUMNS, gap_seconds).where("trades > 1")
