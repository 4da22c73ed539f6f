"""What jobs set aside, strict listings, and the order of stored facts."""

import pytest
from pyspark.sql import functions as F

from tickstar import jobs
from tickstar.plans import loads
from tickstar.plans.raw_zone import stage_archives
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import TICKS_TABLE_SCHEMA
from tickstar.sources.manifest import manifest_scan


def ticks(spark, *names, lines=4):
    rows = [(n, i, "AB", "F", "H", 2024, 0.0, 20240102, 90000, 1.0, "T", 1) for n in names for i in range(1, lines + 1)]
    return spark.createDataFrame(rows, TICKS_TABLE_SCHEMA)


def test_listings_are_parsed_strictly_and_item_by_item(spark):
    good = '{"items": [{"key": "1", "Date": "02 Jan 2024", "Data File": "a.zip"}, 5], "count": 2}'
    # Made up for the test: single quotes, trailing text, two values, a quoted object, an array, no array.
    bad = ["{'items': []}", good + " x", good + ", {}", good + "], 5", '"{}"', f"[{good}]", '{"items": 5}', "", None]
    payloads = [good, '{"items": []}', *bad]
    rows = [(i, 200, p) for i, p in enumerate(payloads)]
    items, rejected = manifest_scan(
        spark.createDataFrame(rows, "n int, http_status int, payload string")
        .select(F.timestamp_seconds("n").alias("fetched_at"), "http_status", "payload"))
    assert sorted((r["pos"], r["key"], r["data_file"]) for r in items.collect()) == [(0, "1", "a.zip"), (1, None, None)]
    assert rejected.count() == len(bad)


@pytest.mark.parametrize("job, name", [
    (jobs.manifest_scan, "manifest-scan"), (jobs.manifest_pick_archive, "manifest-pick-archive"),
    (jobs.archive_extract, "archive-extract"), (jobs.tick_parse, "tick-parse"),
])
def test_rejected_input_is_stored_with_its_reason(spark, odd_dir, job, name):
    job(spark, odd_dir)
    root = spark.conf.get("spark.checkpoint.dir")
    stored = spark.read.parquet(f"{root}/{name}-rejected-*")
    assert "reason" in stored.columns and stored.where("reason IS NULL").isEmpty()


def test_staging_again_records_an_unreadable_archive_once(spark, tmp_path):
    # Not a ZIP file; made up for the test.
    landed = spark.createDataFrame([("tkx_20240102_a00.zip", b"no archive")], "path string, content binary").select(
        "path", F.current_timestamp().alias("modificationTime"), F.lit(10).cast("long").alias("length"), "content")
    for _ in range(2):
        stage_archives(landed, str(tmp_path / "zone"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_a_batch_of_several_files_is_stored_in_id_order(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), lines_per_file=30)
    loads.backfill_load(wh, ticks(spark, "tkx_20240102_a00.csv", "tkx_20240103_a00.csv", lines=200))
    assert [(r["rows"], r["sorted"]) for r in loads.sorted_check(wh).collect()] == [(200, True)] * 2
    assert wh.fact().select(F.input_file_name()).distinct().count() >= 12


def test_two_files_of_one_batch_stop_a_daily_load(spark, tmp_path):
    both = ticks(spark, "tkx_20240102_a00.csv", "tkx_20240102_a00.txt")
    with pytest.raises(ValueError, match="same batch"):
        loads.daily_load(Warehouse(spark, str(tmp_path / "wh")), both, "tkx_20240102_a00.csv")


def test_columns_are_reported_as_stored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.range(1).toDF("wrong").write.parquet(wh.path("Dim_Year"))
    wh.create(register=False)
    assert [r["column_name"] for r in wh.declared_columns().where("table_name = 'Dim_Year'").collect()] == ["wrong"]
