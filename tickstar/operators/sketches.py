"""Approximate answers with stated error bounds, and reproducible sampling.

* Distinct contracts per day use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, far inside a 5% bound.
* Distinct contracts of any period come from stored sketches of 16 KB, one per
  day file and trading day, which are merged; their standard error is 0.8%.
* Trade-size quantiles use Spark's Greenwald-Khanna based
  ``percentile_approx``: it returns actual values whose rank error is at most
  ``1 / accuracy`` of the group size.
* Heavy contracts are found with a two-stage hash aggregation (map-side
  partial sums, spilling when memory runs short), so memory per task stays
  bounded and the reported sums are exact.
* The sample keeps a row when a 64-bit hash of the seed and the row's content
  falls below ``fraction``: independent of partitioning and of row order,
  hence reproducible, and one Bernoulli draw per distinct row in every
  commodity stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import date_key_to_date
from tickstar.operators.ticks import distinct_ticks, usable_condition, usable_messages, usable_trades, with_trade_date
from tickstar.schemas import CONTRACT_COLUMNS

C = CONTRACT_COLUMNS


@with_trade_date
def approx_distinct_contracts(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct contracts quoted or traded per day."""
    msgs = usable_messages(ticks)
    return msgs.groupBy("tdate").agg(
        F.approx_count_distinct(F.struct(*C), rsd).alias("contracts")
    )


def approx_trade_size_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile trade size per commodity (rank error <= 1/accuracy)."""
    q = F.percentile_approx("Volume", [0.5, 0.9, 0.99], accuracy)
    agg = usable_trades(ticks).groupBy("Comm").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "Comm",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_contracts(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contracts carrying at least ``min_share`` of all usable traded volume."""
    per_contract = usable_trades(ticks).groupBy(*C).agg(
        F.sum(F.col("Volume").cast("long")).alias("est_volume")
    )
    total = per_contract.agg(F.sum("est_volume").alias("v")).collect()[0]["v"]
    if not total:
        return per_contract.where(F.lit(False)).select(
            *C, "est_volume", F.lit(None).cast("double").alias("est_share")
        )
    return per_contract.where(F.col("est_volume") >= F.lit(min_share * total)).select(
        *C, "est_volume", (F.col("est_volume") / F.lit(float(total))).alias("est_share")
    )


def tick_sample_by_commodity(ticks: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the distinct tick rows."""
    distinct = distinct_ticks(ticks)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ticks.columns])
    # Map the hash to [0, 1): keep the low 53 bits and scale.
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return distinct.where(u < fraction)


SKETCH_BITS = 14


def contract_sketches(ticks: DataFrame) -> DataFrame:
    """A sketch of the contracts with usable messages for every day file and trading day."""
    contract = F.to_json(F.struct(*C))
    # A sketch counts repeated messages once, so the ticks need no de-duplication.
    return (
        ticks.where(usable_condition(("A", "B", "T"))).groupBy("archive", date_key_to_date("Trade_Date").alias("trade_date"))
        .agg(F.hll_sketch_agg(contract, F.lit(SKETCH_BITS)).alias("sketch"))
    )


def contracts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct contracts between any two trading days, both included, from stored sketches alone."""
    days = sketches.groupBy("trade_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = days.select(F.col("trade_date").alias("first_day"))
    # The result has a row for any two days; the days of a calendar are few.  Each window
    # takes the periods from one first day, which grow day by day.
    so_far = Window.partitionBy("first_day").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = days.join(F.broadcast(starts), F.col("first_day") <= F.col("trade_date"))
    return periods.select(
        "first_day", F.col("trade_date").alias("last_day"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("contracts"))
