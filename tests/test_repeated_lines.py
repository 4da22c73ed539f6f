"""Identical ticks count once, and only files that repeat a line are compared row by row."""

import pytest

from tickstar import jobs
from tickstar.operators import models, quality, quotes
from tickstar.operators.facts import number_ticks
from tickstar.operators.ticks import distinct_ticks, files_with_repeats
from tickstar.schemas import TICKS_TABLE_SCHEMA
from tickstar.streaming.ticks_stream import only_new


def _row(archive, line, price=1.0, code="T", time=90000):
    return (archive, line, "AB", "F", "H", 2024, 0.0, 20240102, time, price, code, 1)


@pytest.fixture
def ticks(spark):
    # Made-up ticks: b.csv came twice, c.csv has two different rows on a line, d.csv lacks a line number.
    plain = [_row("a.csv", i) for i in (*range(1, 200), 5000)]
    twice = [_row("b.csv", i, None) for i in range(60, 70)] * 2
    other = [_row("c.csv", 1), _row("c.csv", 1, 2.0), _row("c.csv", 2)]
    return spark.createDataFrame(plain + twice + other + [_row("d.csv", None)] * 2, TICKS_TABLE_SCHEMA)


def test_files_with_repeats_are_told_from_the_others(ticks):
    found = {r["archive"]: r["repeats"] for r in files_with_repeats(ticks).collect()}
    assert found == {"a.csv": False, "b.csv": True, "c.csv": True, "d.csv": True}


def test_distinct_ticks_are_the_distinct_rows(ticks):
    assert sorted(map(str, distinct_ticks(ticks).collect())) == sorted(map(str, ticks.distinct().collect()))


def test_rows_of_files_without_repeats_stay_where_they_are(spark, ticks):
    # Without a shuffle the rows of one partition come out in their order.
    lines = [r["line_no"] for r in distinct_ticks(ticks.where("archive = 'a.csv'").coalesce(1)).collect()]
    assert lines == [*range(1, 200), 5000]


def test_rows_are_counted_with_and_without_repeats(ticks):
    counts = {r["archive"]: (r["rows"], r["distinct_rows"], r["max_line_no"]) for r in quality.batch_row_count(ticks).collect()}
    assert counts == {"a.csv": (200, 200, 5000), "b.csv": (20, 10, 69), "c.csv": (3, 3, 2), "d.csv": (2, 1, None)}


def test_different_rows_of_a_line_get_different_ids(ticks):
    numbered = number_ticks(ticks.where("line_no IS NOT NULL"))
    assert numbered.count() == numbered.select("IdTransaction").distinct().count() == 213


def test_regimes_compute_their_features_once(spark, ticks, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def features(_):
        def count(i):
            computed.add(1)
            return ("AB", i, float(i % 3), float(i), 0.1 * i)

        return spark.sparkContext.parallelize(range(20), 2).map(count).toDF(
            "Comm string, trade_date int, realized_vol double, log_volume double, rel_spread double")

    monkeypatch.setattr(models, "regime_features", features)
    assert models.price_regime_clusters(ticks).count() == 20
    assert computed.value == 20


def test_quoted_trades_are_worked_out_once(spark, monkeypatch):
    day = [_row("a.csv", 1, 9.0, "B"), _row("a.csv", 2, 11.0, "A"), _row("a.csv", 3, 11.0, "T", 90001), _row("a.csv", 4, 10.0, "B", 90100)]
    ticks = spark.createDataFrame(day, TICKS_TABLE_SCHEMA)
    kept = []
    monkeypatch.setattr(quotes, "stored", lambda rows, purpose: kept.append(rows.count()) or rows)
    cost = quotes.execution_cost(ticks).first()
    assert kept == [1, 1]
    assert (cost["trades"], round(cost["effective_spread"], 9), round(cost["price_impact"], 9)) == (1, 0.2, 0.1)


REPORTS = [
    "tick_quality_report",
    "lookup_miss_report",
    "batch_row_count",
    "duplicate_ticks",
    "crossed_market_time",
    "daily_close",
    "ohlc_daily",
    "ohlc_minute_bars",
    "realized_volatility",
    "transaction_id",
]


@pytest.mark.parametrize("report", REPORTS)
def test_only_files_with_repeats_are_compared_row_by_row(spark, small_dir, report):
    plan = getattr(jobs, report)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_order_flow_reads_stored_trades(spark, monkeypatch):
    day = [_row("a.csv", 1, 9.0, "B"), _row("a.csv", 2, 11.0, "A"), _row("a.csv", 3, 11.0, "T", 90001)]
    kept = []
    monkeypatch.setattr(quotes, "stored", lambda rows, purpose: kept.append(rows.count()) or rows)
    flow = quotes.order_flow_imbalance(spark.createDataFrame(day, TICKS_TABLE_SCHEMA)).first()
    assert (kept, flow["buy_volume"], flow["sell_volume"]) == ([1], 1, 0)


def test_a_stream_reads_a_batch_once_more_only_where_lines_repeat(spark, ticks, tmp_path):
    plain = ticks.where("archive = 'a.csv'")
    assert only_new(plain, 0, str(tmp_path)) is plain
    again = only_new(ticks.where("line_no IS NOT NULL"), 1, str(tmp_path))
    assert sorted((r["archive"], r["line_no"]) for r in again.collect()) == sorted(
        [("b.csv", i) for i in range(60, 70)] + [("c.csv", 1), ("c.csv", 1), ("c.csv", 2)])


@pytest.mark.parametrize("step", [distinct_ticks, quality.batch_row_count])
def test_rows_are_compared_only_after_those_of_a_line_came_together(ticks, step):
    plan = step(ticks)._jdf.queryExecution().executedPlan().toString()
    by_line = [line for line in plan.splitlines() if "hashpartitioning(archive" in line and "line_no" in line]
    assert by_line and all("REPARTITION_BY_NUM" in line for line in by_line)
