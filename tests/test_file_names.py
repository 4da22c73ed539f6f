"""Ids by file name, and files that land late."""

import os

from pyspark.sql import functions as F

from tickstar.operators import file_numbers
from tickstar.operators.facts import transaction_ids
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import TICKS_TABLE_SCHEMA
from tickstar.session import scratch_path
from tickstar.streaming.ticks_stream import drop_redelivered, read_landed, run_to_end


def ticks(spark, *names):
    rows = [(n, i, "AB", "F", "H", 2024, 0.0, 20240102, 90000, 1.0, "T", 1) for n in names for i in (1, 2)]
    return spark.createDataFrame(rows, TICKS_TABLE_SCHEMA)


def test_a_file_without_a_feed_group_has_ids_of_its_own(spark):
    ids = transaction_ids(ticks(spark, "tkx_20240102.csv", "tkx_20240102_a00.csv", "tkx_20240102_z99.csv")).collect()
    assert len({r["IdTransaction"] for r in ids}) == 6


def test_any_names_have_ids_of_their_own_that_other_files_do_not_change(spark):
    names = ["tkx_20240102_a00.csv", "tky_20240102_a00.csv", "tkx_20240102_a00_r1.csv", "tkx_20240102_A00.csv", "trades.csv", ""]
    together = {tuple(r) for r in transaction_ids(ticks(spark, *names)).collect()}
    assert len({r[2] for r in together}) == 12 and min(r[2] for r in together) >= 0
    for name in names:
        assert {tuple(r) for r in transaction_ids(ticks(spark, name)).collect()} <= together


def test_numbers_are_given_once(spark, monkeypatch):
    """With only three numbers to ask for, names must ask several times."""
    monkeypatch.setattr(file_numbers, "file_number", lambda name, attempt: F.pmod(F.length(name) + attempt, F.lit(3)).cast("long"))
    name = lambda *names: spark.createDataFrame([(n,) for n in names], "archive string")
    known = file_numbers.number_new_files(name("b"), spark.createDataFrame([], file_numbers.NUMBERS_SCHEMA))
    assert [tuple(r) for r in known.collect()] == [("b", 1)]
    new = file_numbers.number_new_files(name("a", "b", "c", "c"), known)
    assert sorted(map(tuple, new.collect())) == [("a", 2), ("c", 0)]


def test_a_warehouse_keeps_the_numbers_of_its_files(spark):
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    first = {r["archive"]: r["file_no"] for r in wh.number_files(ticks(spark, "trades.csv")).collect()}
    again = {r["archive"]: r["file_no"] for r in wh.number_files(ticks(spark, "quotes.csv", "trades.csv")).collect()}
    assert again.items() > first.items() and len(set(again.values())) == 2


def test_old_files_are_read_and_repeated_ones_dropped(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(df, days_old):
        known = set(tmp_path.glob("landing/*.parquet"))
        df.coalesce(1).write.mode("append").parquet(landing)
        for path in set(tmp_path.glob("landing/*.parquet")) - known:
            then = path.stat().st_mtime - 86400 * days_old
            os.utime(path, (then, then))

    def run():
        stream = drop_redelivered(read_landed(spark, landing, TICKS_TABLE_SCHEMA))
        run_to_end(stream, str(tmp_path / "checkpoint"), lambda df, _: df.write.mode("append").parquet(out))

    land(ticks(spark, "tkx_20240103_a00.csv"), 0)
    land(ticks(spark, "tkx_20240102_a00.csv"), 10)
    run()
    land(ticks(spark, "tkx_20240102_a00.csv"), 20)
    # Equal but for which column is NULL.
    land(ticks(spark, "tkx_20240104_a00.csv").withColumn("Volume", F.lit(None).cast("int")), 30)
    run()
    assert spark.read.parquet(out).count() == 6
