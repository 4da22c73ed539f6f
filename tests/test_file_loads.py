"""Loads of landed CSV day files, on small files made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tickstar.plans import file_loads
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import ARCHIVE_SCHEMA, TICK_COLUMNS
from tickstar.session import scratch_path
from tickstar.sources.csv_files import check_csv_lines

HEADER = ",".join(TICK_COLUMNS)


def _line(code, volume=1):
    return f"{code},F,H,2024,0,20240102,090005,10.5,T,{volume}"


def _files(spark, rows):
    def file(path, day, lines):
        content = "\n".join(lines).encode()
        return path, dt.datetime(2024, 1, day), len(content), content

    return spark.createDataFrame([file(*r) for r in rows], ARCHIVE_SCHEMA)


def _warehouse(spark):
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append_commodities(spark.createDataFrame([(4, "AB")], "Commodity_Key int, CommodityCode string"))
    return wh


def test_log_tells_what_each_load_changed(spark):
    files = _files(spark, [
        ("/in/tkx_20240102_d01.csv", 3, [HEADER, _line("AB"), _line("AB"), _line("ZZ"), "bad"]),
        ("/again/tkx_20240102_d01.csv", 5, [HEADER, _line("AB"), "", _line("CC")]),
        ("/late/tkx_20240102_d01.csv", 6, [HEADER, "bad"]),
        ("/in/tkx_20240103_d01.csv", 4, [HEADER.replace("Volume", "Qty"), _line("AB")]),
        ("/in/tkx_20240104_d01.csv", 4, [HEADER, _line("CC"), _line("BB")]),
        ("/in/tkx_20240105_d01.csv", 4, []),
    ])
    wh, checked = _warehouse(spark), check_csv_lines(files)
    log = {r["path"]: tuple(r)[2:] for r in file_loads.load_day_files(wh, files, checked).collect()}
    assert log == {
        "/in/tkx_20240102_d01.csv": (4, 1, 3, 0, 1),
        "/again/tkx_20240102_d01.csv": (2, 0, 2, 3, 0),
        "/late/tkx_20240102_d01.csv": (1, 1, 0, 0, 0),
        "/in/tkx_20240103_d01.csv": (1, 1, 0, 0, 0),
        "/in/tkx_20240104_d01.csv": (2, 0, 2, 0, 2),
        "/in/tkx_20240105_d01.csv": (0, 0, 0, 0, 0),
    }
    keys = {r["CommodityCode"]: r["Commodity_Key"] for r in wh.read("Dim_Commodity").collect()}
    assert keys == {"AB": 4, "ZZ": 5, "BB": 6, "CC": 7}
    fact = sorted(map(tuple, wh.fact().collect()))
    assert len(fact) == 4
    file_loads.load_day_files(wh, files, checked).collect()
    assert sorted(map(tuple, wh.fact().collect())) == fact


def test_listed_files_are_loaded_once_from_the_last_one_landed(spark):
    listing = '{"items": [{"key": "%d", "Date": "%02d Jan 2024", "Data File": "tkx_202401%02d.zip"}]}'
    snapshots = spark.createDataFrame(
        [(dt.datetime(2024, 1, day + 1, hour), 200, listing % (day, day, day)) for day in (2, 3, 4) for hour in (13, 15)],
        "fetched_at timestamp, http_status int, payload string")
    files = _files(spark, [
        ("/in/tkx_20240103.csv", 4, [HEADER, _line("BB"), _line("BB")]),
        ("/in/tkx_20240102.csv", 3, [HEADER, _line("XX")]),
        ("/again/tkx_20240102.csv", 4, [HEADER, _line("ZZ")]),
        ("/in/tkx_20240102_d01.csv", 4, [HEADER, _line("YY")]),
    ])
    listed = file_loads.listed_files(snapshots, files)
    assert [r["name"] for r in listed.where("path IS NULL").collect()] == ["tkx_20240104.csv"]
    wh = _warehouse(spark)
    checked = check_csv_lines(files.join(listed, "path", "left_semi"))
    fact = file_loads.load_listed_files(wh, listed, checked)
    rows = fact.select("BatchId", F.col("CommodityId"), "IdTransaction").collect()
    assert sorted(r[:2] for r in rows) == [("tkx_20240102", 5), ("tkx_20240103", 6), ("tkx_20240103", 6)]
    assert len({r["IdTransaction"] for r in rows}) == 3
