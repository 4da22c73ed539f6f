"""Merged commodities and the clustered copy, on a small fact made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstar.operators import options, quotes
from tickstar.plans import clustering
from tickstar.plans.commodity_merge import merge_commodities
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import FACT_TABLE, TICKS_TABLE_SCHEMA, table_schema
from tickstar.session import scratch_path


def _warehouse(spark, rows):
    """A warehouse whose fact has the given (DateId, CommodityId, LogTimeId)."""
    wh = Warehouse(spark, scratch_path(spark, "care"))
    fact = spark.createDataFrame(
        [(i, c, 0, 0, d, t, "T", "F", 0.0, 1.0, 1, i, f"b{i % 3}") for i, (d, c, t) in enumerate(rows)], table_schema(FACT_TABLE))
    wh.write_fact(fact, fact.groupBy("BatchId").agg(F.max("SourceLine").alias("last_line")))
    return wh


def test_codes_that_differ_by_case_and_space_share_one_key(spark):
    wh = _warehouse(spark, [(1, c, 1) for c in (0, 1, 1, 2, 3, 4, 5, 5, 6, None)])
    codes = ["ab", "AB", "\u3000aB\t", "x ", " X", "A B", "ÄB", "", " "]
    wh.append_commodities(spark.createDataFrame(list(enumerate(codes)), "Commodity_Key int, CommodityCode string"))
    before = {r["IdTransaction"]: r for r in wh.fact().collect()}
    got = {r["Commodity_Key"]: tuple(r)[2:] for r in merge_commodities(wh).collect()}
    assert got == {0: (1, 1, 0), 1: (1, 2, 4), 2: (1, 1, 0), 3: (3, 1, 2), 4: (3, 1, 0), 5: (5, 2, 2), 6: (6, 1, 1), 7: (7, 0, 0), 8: (7, 0, 0)}
    for r in wh.fact().collect():
        old = before.pop(r["IdTransaction"]).asDict()
        key = old["CommodityId"]
        assert r.asDict() == old | {"CommodityId": None if key is None else got[key][0]}
    assert not before
    assert all(r["rows_before"] == r["rows_after"] for r in merge_commodities(wh).collect())


def test_clustered_copy_is_even_and_filters_read_few_of_its_files(spark):
    draw = random.Random(3)
    half = lambda values: draw.choice(values[:1] if draw.random() < 0.3 else values)
    rows = [(half(range(1, 40)), half([None, *range(30)]), draw.randrange(50_000)) for _ in range(20_000)]
    wh = _warehouse(spark, rows)
    copy = spark.read.schema(wh.fact().schema).parquet(clustering.write_clustered(wh))
    assert copy.exceptAll(wh.fact()).count() == 0 and copy.count() == 20_000
    files = copy.groupBy(F.input_file_name()).agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{c}{i}") for c in clustering.COLUMNS for i, f in enumerate((F.min, F.max))]).collect()
    assert len(files) >= 64 and max(f["rows"] for f in files) <= 2 * 20_000 / len(files)
    for r in clustering.files_read(copy).collect():
        values = [row[clustering.COLUMNS.index(r["column_name"])] for row in rows]
        values = [v for v in values if v is not None]
        low, high = (np.array([f[f"{r['column_name']}{i}"] if f[f"{r['column_name']}{i}"] is not None else -1 + 2 * (1 - i) * 10**6 for f in files]) for i in (0, 1))
        read = np.mean([np.sum((low <= v) & (v <= high)) for v in set(values)])
        assert (r["rows"], r["distinct_values"], r["files"]) == (len(values), len(set(values)), len(files))
        assert r["mean_files_read"] == pytest.approx(read) and read <= len(files) / 2


def _tick(i, secs, message, price, contract="F", strike=0.0):
    clock = secs // 3600 * 10000 + secs // 60 % 60 * 100 + secs % 60
    return ("tkx_20240102_a00.csv", i, "AB", contract, "H", 2024, strike, 20240102, clock, price, message, 1)


def test_crossed_time_equals_a_count_second_by_second(spark):
    draw = random.Random(8)
    ticks = [_tick(i, draw.randrange(600), draw.choice("ABT"), float(draw.randrange(1, 9))) for i in range(80)]
    last: dict = {}
    held = {"A": None, "B": None}
    both = crossed = 0
    spreads = []
    for t in sorted(ticks, key=lambda t: (t[8], t[1])):
        last.setdefault(t[8] // 10000 * 3600 + t[8] // 100 % 100 * 60 + t[8] % 100, []).append(t)
    for second in range(min(last), max(last)):
        for t in last.get(second, []):
            held[t[10]] = t[9]
        if held["A"] is not None and held["B"] is not None:
            both, crossed = both + 1, crossed + (held["B"] > held["A"])
            spreads += [held["A"] - held["B"]] if held["B"] <= held["A"] else []
    got = quotes.crossed_market_time(spark.createDataFrame(ticks * 2, TICKS_TABLE_SCHEMA)).collect()
    assert [tuple(r)[5:8] for r in got] == [(dt.date(2024, 1, 2), both, crossed)] and crossed > 0
    assert got[0]["avg_spread"] == pytest.approx(np.mean(spreads))


def test_surface_lies_between_the_traded_strikes(spark, monkeypatch):
    """Strikes at 85, 95, 100 and 112 percent of the future's close, with volatilities given here."""
    smile = {85.0: 0.5, 95.0: 0.3, 100.0: 0.2, 112.0: 0.44}
    trades = [_tick(i, 10 + i, "T", 1.0, "C", k * 2) for i, k in enumerate(smile)]
    known = spark.createDataFrame([(k * 2, v) for k, v in smile.items()], "k double, iv double")
    monkeypatch.setattr(options, "implied_volatility", lambda ticks: ticks.where("Strike > 0").join(known, F.col("k") == F.col("Strike")).withColumn(
        "time", F.lit("2024-01-02 09:00:00").cast("timestamp_ntz")))
    got = options.volatility_surface(spark.createDataFrame([*trades, _tick(9, 5, "T", 200.0)], TICKS_TABLE_SCHEMA)).collect()
    assert {r["moneyness"] for r in got} == {90, 95, 100, 105, 110} and {r["strikes"] for r in got} == {4}
    for r in got:
        assert r["volatility"] == pytest.approx(np.interp(r["moneyness"], list(smile), list(smile.values())))
