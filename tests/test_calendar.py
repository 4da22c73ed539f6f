"""Dates and times worked out from the feed's integer keys."""

import datetime as dt

from pyspark.sql import functions as F

from tickstar.functions.calendar import archive_file_date, date_key_to_date, tick_time


def _day(key):
    try:
        return dt.datetime.strptime(f"{key:08d}", "%Y%m%d").date() if 10000101 <= key <= 99991231 else None
    except ValueError:
        return None


def test_every_key_of_some_years_gives_its_day_or_null(spark):
    keys = spark.createDataFrame([(None,)], "k int").union(
        spark.range(-1, 10000).select(F.explode(F.array(*[
            (F.lit(year * 10000) + F.col("id")).cast("int") for year in (0, 999, 1000, 1900, 2000, 2023, 2024, 9999)]))))
    got = keys.select("k", date_key_to_date("k").alias("d")).collect()
    assert len(got) == 80009
    assert [r for r in got if r.d != (None if r.k is None else _day(r.k))] == []


def test_times_join_day_and_clock(spark):
    rows = [(20240229, 235959), (20240229, 0), (20230229, 0), (20240102, 236000), (20240102, 126000), (20240102, -1), (None, 0), (20240102, None)]
    got = spark.createDataFrame(rows, "d int, t int").select(tick_time("d", "t").alias("at")).collect()
    assert [r.at for r in got] == [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 2, 29)] + [None] * 6


def test_keys_of_ticks_are_not_read_as_text(spark):
    """Reading a key as text takes several times as long, and reports do it for every tick."""
    plan = spark.range(1).select(tick_time(F.col("id").cast("int"), F.col("id").cast("int")))._jdf.queryExecution().toString()
    assert "yyyyMMdd" not in plan


def test_days_of_file_names(spark):
    names = ["tkx_20240102_a00.csv", "tkx_20240230.csv", "tkx_00000101.csv", "tkx_09991231.csv", "undated.csv", None]
    got = spark.createDataFrame([(n,) for n in names], "name string").select(archive_file_date("name").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 2)] + [None] * 5
