"""Properties of the loads: replays, backfill versus daily loads, failures."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tickstar.operators.facts import build_fact
from tickstar.operators.dimensions import GENERATED_DIMENSIONS
from tickstar.plans import loads
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import FACT_COLUMNS
from tickstar.session import scratch_path
from tickstar.sources.tables import read_table


def _warehouse(spark, folder):
    wh = Warehouse(spark, scratch_path(spark, "loads-test"))
    wh.append_commodities(read_table(spark, folder, "commodity_dim"))
    return wh


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


@pytest.fixture(scope="module")
def three_files(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    names = [r["archive"] for r in ticks.select("archive").distinct().orderBy("archive").limit(3).collect()]
    return names, ticks.where(F.col("archive").isin(names))


def test_backfill_equals_daily_loads_in_order_and_replays_change_nothing(spark, odd_dir, three_files):
    names, ticks = three_files
    daily = _warehouse(spark, odd_dir)
    for name in names:
        loads.daily_load(daily, ticks, name)
    backfill = _warehouse(spark, odd_dir)
    loads.backfill_load(backfill, ticks)
    assert _rows(daily.fact()) == _rows(backfill.fact())
    dim_a = sorted(tuple(r) for r in daily.read("Dim_Commodity").collect())
    assert dim_a == sorted(tuple(r) for r in backfill.read("Dim_Commodity").collect())
    before = _rows(backfill.fact())
    loads.backfill_load(backfill, ticks)
    loads.daily_load(backfill, ticks, names[1])
    assert _rows(backfill.fact()) == before
    assert sorted(tuple(r) for r in backfill.read("Dim_Commodity").collect()) == dim_a
    # every distinct tick is a fact row and the volume is kept
    assert backfill.fact().count() == ticks.distinct().count()
    vol = ticks.distinct().agg(F.sum("Volume")).collect()[0][0]
    assert backfill.fact().agg(F.sum("Volume")).collect()[0][0] == vol


def test_old_keys_never_change(spark, odd_dir, three_files):
    _, ticks = three_files
    wh = _warehouse(spark, odd_dir)
    before = {r["CommodityCode"]: r["Commodity_Key"] for r in wh.read("Dim_Commodity").collect()}
    loads.backfill_load(wh, ticks)
    after = {r["CommodityCode"]: r["Commodity_Key"] for r in wh.read("Dim_Commodity").collect()}
    assert all(after[c] == k for c, k in before.items())
    assert len(set(after.values())) == len(after)


def test_missing_file_writes_nothing(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    wh = _warehouse(spark, odd_dir)
    assert loads.daily_load(wh, ticks, "no_such_file.csv").count() == 0
    assert wh.fact().count() == 0


def test_two_files_for_one_batch_fail(spark, odd_dir, three_files):
    _, ticks = three_files
    clash = ticks.unionByName(ticks.withColumn("archive", F.regexp_replace("archive", r"\.csv$", ".txt")))
    wh = _warehouse(spark, odd_dir)
    with pytest.raises(ValueError):
        loads.backfill_load(wh, clash)


def test_repeated_dimension_key_fails_before_fact_write(spark, odd_dir, three_files):
    _, ticks = three_files
    wh = _warehouse(spark, odd_dir)
    first = wh.read("Dim_Commodity").limit(1).collect()[0]
    # a made-up second key for an existing code
    wh.append_commodities(spark.createDataFrame([(999, first["CommodityCode"])], "Commodity_Key int, CommodityCode string"))
    with pytest.raises(ValueError):
        loads.backfill_load(wh, ticks)
    assert wh.fact().count() == 0


def test_fact_plan_is_broadcast_lookups_without_python(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    dims = {t: gen(spark) for t, gen in GENERATED_DIMENSIONS.items()}
    dims["Dim_Commodity"] = read_table(spark, odd_dir, "commodity_dim")
    fact = build_fact(ticks, dims, check=False)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fact.explain()
    plan = buf.getvalue()
    assert plan.count("BroadcastHashJoin") >= 6
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_registered_tables_answer_sql(spark, odd_dir, three_files):
    _, ticks = three_files
    wh = Warehouse(spark, scratch_path(spark, "sql-access"), database="sql_access_test")
    wh.append_commodities(read_table(spark, odd_dir, "commodity_dim"))
    loads.backfill_load(wh, ticks)
    wh.register()
    n = spark.sql("SELECT COUNT(*) AS n FROM sql_access_test.Fact_DerivatiesTrading").collect()[0]["n"]
    assert n == wh.fact().count()
    joined = spark.sql(
        "SELECT d.FullDate, COUNT(*) AS n FROM sql_access_test.Fact_DerivatiesTrading f "
        "JOIN sql_access_test.Dim_Date d ON f.DateId = d.Date_Key GROUP BY d.FullDate"
    ).collect()
    assert sum(r["n"] for r in joined) == wh.fact().where(F.col("DateId").isNotNull()).count()


def test_loads_store_their_counts_even_when_empty(spark, odd_dir, three_files):
    names, ticks = three_files
    wh = _warehouse(spark, odd_dir)
    loads.daily_load(wh, ticks, names[0])
    loads.daily_load(wh, ticks, "tkx_20240102_none.csv")
    loads.backfill_load(wh, ticks)
    log = wh.records(loads.LOAD_COUNTS, loads.LOAD_COUNTS_SCHEMA).orderBy("loaded_at", "archive").drop("loaded_at").collect()
    rows = {r["archive"]: r["count"] for r in ticks.groupBy("archive").count().collect()}
    fact = {r["BatchId"]: r["count"] for r in wh.fact().groupBy("BatchId").count().collect()}
    first = fact[names[0].removesuffix(".csv")]
    assert [tuple(r) for r in log] == [
        (names[0], rows[names[0]], 1, first), (None, 0, 0, 0), *[(n, rows[n], 3, sum(fact.values())) for n in sorted(names)]]


def test_a_table_is_found_in_any_case(spark):
    root = scratch_path(spark, "case")
    spark.createDataFrame([(7, "AB")], "Commodity_Key int, CommodityCode string").write.parquet(f"{root}/dim_COMMODITY")
    wh = Warehouse(spark, root)
    wh.create(register=False)
    assert [tuple(r) for r in wh.read("Dim_Commodity").collect()] == [(7, "AB")]
    wh.append_commodities(spark.createDataFrame([(8, "CD")], "Commodity_Key int, CommodityCode string"))
    assert Warehouse(spark, root).read("Dim_Commodity").count() == 2 and wh.read("Dim_Year").isEmpty()
