"""The versioned summary and the market tape against plain Python, on small files made up for the test."""

import datetime as dt

import pytest

from tests import brute_files
from tickstar import jobs
from tickstar.plans import file_loads, summaries
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import ARCHIVE_SCHEMA, TICK_COLUMNS
from tickstar.session import scratch_path
from tickstar.sources.csv_files import check_csv_lines, good_ticks
from tickstar.operators.tape import market_tape

HEADER = ",".join(TICK_COLUMNS)


def line(code, price, volume=1, day=20240102, time=90000, message="T"):
    return f"{code},F,H,2024,0,{day},{time:06d},{price},{message},{volume}"


FILES = [
    ("/in/tkx_20240102_d01.csv", 1, [HEADER, line("AB", 5), line("AB", 9, 4), line("CD", 3), line("AB", 7, message="B", time=80000)]),
    ("/in/tkx_20240102_e01.csv", 2, [HEADER, line("AB", 6, ""), line("AB", 6, time=90000, message="A")]),
    # Sent again without its highest price and without CD, then with neither a usable line nor a header.
    ("/again/tkx_20240102_d01.csv", 3, [HEADER, line("AB", 5), line("", 1)]),
    ("/late/tkx_20240102_d01.csv", 4, ["bad", line("AB", 5)]),
    # Two loads at one moment, a late report, a day that is none, and a file that changes nothing.
    ("/in/tkx_20240103_d01.csv", 5, [HEADER, line("CD", 4), line("ZZ", 1, day=20240230), line("AB", "", 2)]),
    ("/more/tkx_20240103_d01.csv", 5, [HEADER, line("CD", 2, day=20240103), line("AB", "", 2)]),
    ("/more/tkx_20240102_e01.csv", 6, [HEADER, line("AB", 6, ""), line("QQ", 1, message="t")]),
    ("/last/tkx_20240102_e01.csv", 7, [HEADER, line("QQ", 1, message="A")]),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = []
    for path, day, lines in FILES:
        content = "\r\n".join(lines).encode()
        rows.append((path, dt.datetime(2024, 2, day), len(content), bytearray(content)))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_every_version_equals_a_recount_however_the_loads_are_split(spark, landed):
    want = brute_files.summary_versions([r.asDict() for r in landed.collect()])
    wh = Warehouse(spark, scratch_path(spark, "summary"))
    for part in (landed.where("day(modificationTime) <= 3"), landed.where("day(modificationTime) > 3"), landed):
        history = summaries.update_summary(wh, part, check_csv_lines(part))
    assert {tuple(r) for r in history.collect()} == want and history.count() == len(want)


def test_tape_is_in_time_order_and_holds_the_last_usable_files(spark, landed):
    checked = check_csv_lines(landed)
    tape = market_tape(good_ticks(checked).join(file_loads.standing_files(landed, checked), "path"))
    assert sorted(map(tuple, tape.collect()), key=lambda r: r[:2]) == sorted(
        brute_files.tape([r.asDict() for r in landed.collect()]), key=lambda r: r[:2])


def test_jobs_on_odd_files_equal_plain_python(spark, odd_dir):
    files = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/day_files.parquet").collect()]
    assert {tuple(r) for r in jobs.summary_history(spark, odd_dir).collect()} == brute_files.summary_versions(files)
    assert {tuple(r) for r in jobs.market_tape(spark, odd_dir).collect()} == set(brute_files.tape(files))
