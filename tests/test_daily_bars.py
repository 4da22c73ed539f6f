"""Daily prices are those of the first and last trade, and trades are added up without sorting them."""

from pyspark.sql import functions as F

from tickstar.operators import market
from tickstar.operators.ticks import usable_trades
from tickstar.schemas import TICKS_TABLE_SCHEMA
from tickstar.sources.tables import read_table


def _trade(archive, line, time, price, volume=1):
    return (archive, line, "AA", "F", "H", 2024, 0.0, 20240102, time, price, "T", volume)


def test_open_and_close_follow_time_file_and_line(spark):
    rows = [
        _trade("b.csv", 7, 90000, 5.0), _trade("b.csv", 1 << 41, 170000, 6.0), _trade("b.csv", 8, 170000, 9.0),
        _trade("a.csv", None, 90000, 3.0), _trade("a.csv", 1, 90000, 4.0), _trade("a.csv", 9, 170000, 8.0),
        # One line of the file came with two prices.
        _trade("c.csv", 5, 170000, 2.0), _trade("c.csv", 5, 170000, 7.0), _trade("c.csv", 5, 170000, 7.0, 3),
        _trade("c.csv", 5, 170000, 7.0),
    ]
    ticks = spark.createDataFrame(rows, TICKS_TABLE_SCHEMA)
    (bar,) = market.ohlc_daily(ticks).collect()
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.trades) == (3.0, 9.0, 2.0, 7.0, 11, 9)
    assert market.daily_close(ticks).first().close == 7.0
    for left_out, close in (("c.csv", 6.0), ("b.csv", 7.0)):
        assert market.daily_close(ticks.where(F.col("archive") != left_out)).first().close == close


def test_trades_are_not_sorted_to_find_daily_prices(spark, small_dir):
    ticks = read_table(spark, small_dir, "ticks")
    for report in (market.ohlc_daily, market.daily_close):
        plan = report(ticks)._jdf.queryExecution().executedPlan().toString()
        sums = [line for line in plan.splitlines() if "partial_max_by(Price" in line]
        assert sums and all("HashAggregate" in line for line in sums)


def test_daily_bars_equal_bars_of_all_trades_at_once(spark, small_dir):
    ticks = read_table(spark, small_dir, "ticks")
    twice = ticks.union(ticks.where("line_no % 3 = 0").withColumn("Price", F.col("Price") + 1))
    expected = market._bars(usable_trades(twice), F.col("tdate")).withColumnRenamed("tdate", "trade_date")
    bars = market.ohlc_daily(twice)
    assert bars.columns == expected.columns
    assert bars.exceptAll(expected).isEmpty() and expected.exceptAll(bars).isEmpty()
