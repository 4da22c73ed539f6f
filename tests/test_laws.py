"""Laws of the reports that have no exact SQL: ids, sketches, samples, implied volatility."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstar import jobs
from tickstar.operators import facts, options, sketches
from tickstar.operators.ticks import usable_trades
from tickstar.sources.tables import read_table


def test_transaction_ids_are_unique_stable_and_local(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    ids = facts.transaction_ids(ticks)
    rows = ids.collect()
    values = [r["IdTransaction"] for r in rows]
    assert len(values) == len(set(values)) == ticks.distinct().count()
    assert min(values) >= 0
    again = {(r["archive"], r["line_no"], r["IdTransaction"]) for r in facts.transaction_ids(ticks.repartition(7)).collect()}
    assert again == {(r["archive"], r["line_no"], r["IdTransaction"]) for r in rows}
    first = ticks.select("archive").distinct().orderBy("archive").first()["archive"]
    alone = {tuple(r) for r in facts.transaction_ids(ticks.where(F.col("archive") == first)).collect()}
    assert alone <= {tuple(r) for r in rows}


def test_trade_size_quantiles_within_rank_error(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    est = {r["Comm"]: r for r in sketches.approx_trade_size_quantiles(ticks).collect()}
    vols = {}
    for r in usable_trades(ticks).select("Comm", "Volume").collect():
        vols.setdefault(r["Comm"], []).append(r["Volume"])
    assert set(est) == set(vols)
    for comm, values in vols.items():
        values.sort()
        n = len(values)
        assert est[comm]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est[comm][col]]
            assert ranks, (comm, col)
            assert min(abs(r - target) for r in ranks) <= tol, (comm, col)


def test_heavy_contracts_match_exact_sums(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    got = {tuple(r[:5]): r["est_volume"] for r in sketches.approx_heavy_contracts(ticks).collect()}
    per = usable_trades(ticks).groupBy("Comm", "Contract_Type", "Mth_Code", "Year", "Strike").agg(
        F.sum("Volume").alias("v")
    ).collect()
    total = sum(r["v"] for r in per)
    for r in per:
        share = r["v"] / total
        key = tuple(r[:5])
        if share >= 0.011:
            assert key in got
        if share < 0.009:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["v"]) <= 0.001 * total


def test_sample_is_reproducible_and_within_bounds(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    a = {tuple(r) for r in sketches.tick_sample_by_commodity(ticks).collect()}
    b = {tuple(r) for r in sketches.tick_sample_by_commodity(ticks.repartition(5)).collect()}
    assert a == b
    distinct = {tuple(r) for r in ticks.distinct().collect()}
    assert a <= distinct
    per = {}
    for row in distinct:
        per.setdefault(row[2], [0, 0])[0] += 1
    for row in a:
        per[row[2]][1] += 1
    for n, kept in per.values():
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


@pytest.mark.parametrize("call", [True, False])
def test_black76_round_trip(call):
    rng = np.random.default_rng(7)
    f = rng.uniform(50, 150, 400)
    k = f * rng.uniform(0.7, 1.3, 400)
    t = rng.uniform(0.02, 2.0, 400)
    sigma = rng.uniform(0.05, 1.5, 400)
    flags = np.full(400, call)
    price, vega = options.black76(f, k, t, sigma, flags)
    solved = options.solve_implied_vol(price, f, k, t, flags)
    ok = np.isfinite(solved)
    assert ok.mean() > 0.95
    # Where a 1e-6 relative change of sigma moves the price by more than
    # double rounding, sigma itself must come back; elsewhere the price must.
    conditioned = ok & (vega * sigma * 1e-6 > 1e-12 * np.maximum(price, 1.0))
    assert np.all(np.abs(solved[conditioned] - sigma[conditioned]) <= 1e-6 * sigma[conditioned])
    repriced, _ = options.black76(f[ok], k[ok], t[ok], solved[ok], flags[ok])
    assert np.all(np.abs(repriced - price[ok]) <= 1e-9 * np.maximum(price[ok], 1.0))


def test_implied_vol_reprices_trades(spark, small_dir):
    rows = jobs.implied_volatility(spark, small_dir).where(F.col("iv").isNotNull()).collect()
    assert rows
    f = np.array([r["F"] for r in rows])
    k = np.array([r["Strike"] for r in rows])
    t = np.array([r["T"] for r in rows])
    iv = np.array([r["iv"] for r in rows])
    call = np.array([r["Contract_Type"] == "C" for r in rows])
    price, _ = options.black76(f, k, t, iv, call)
    target = np.array([r["price"] for r in rows])
    assert np.all(np.abs(price - target) <= 1e-6 * np.maximum(target, 1.0))


def test_regimes_cover_every_commodity_day(spark, small_dir):
    from tickstar.operators import market, models

    ticks = read_table(spark, small_dir, "ticks")
    got = models.price_regime_clusters(ticks, k=3)
    days = market.commodity_day_volume(ticks).count()
    rows = got.collect()
    assert len(rows) == days
    assert {r["regime"] for r in rows} <= {0, 1, 2}
    again = {(r["Comm"], r["trade_date"], r["regime"]) for r in models.price_regime_clusters(ticks, k=3).collect()}
    assert again == {(r["Comm"], r["trade_date"], r["regime"]) for r in rows}


def test_volume_forecast_one_row_per_commodity(spark, small_dir):
    from tickstar.operators import models

    ticks = read_table(spark, small_dir, "ticks")
    got = models.volume_forecast(ticks).collect()
    comms = {r["Comm"] for r in usable_trades(ticks).select("Comm").distinct().collect()}
    assert {r["Comm"] for r in got} <= comms
    assert len(got) == len({r["Comm"] for r in got})
    assert all(r["forecast_volume"] >= 0 and math.isfinite(r["forecast_volume"]) for r in got)


def test_volume_forecast_beats_the_mean_on_held_out_days(spark, small_dir):
    """On the last ten trading days, the model's log error is below that of
    predicting every day with the training mean."""
    from tickstar.operators import models

    ticks = read_table(spark, small_dir, "ticks")
    rows = models.volume_forecast(ticks, holdout_days=10).collect()
    assert rows
    train_mean = np.mean([r["previous_log_volume"] for r in rows])
    model_err = np.mean([(r["predicted_log_volume"] - r["log_volume"]) ** 2 for r in rows])
    mean_err = np.mean([(train_mean - r["log_volume"]) ** 2 for r in rows])
    assert model_err < mean_err


def test_single_day_freshness_agrees_with_the_daily_report(spark, odd_dir):
    from tickstar.sources import manifest

    snapshots = read_table(spark, odd_dir, "manifest_snapshots")
    daily = {r["as_of"]: r for r in manifest.manifest_fresh_daily(snapshots).collect()}
    for as_of in sorted(daily)[::10]:
        one = manifest.manifest_fresh(snapshots, as_of.isoformat()).collect()
        assert len(one) == 1
        assert tuple(one[0]) == tuple(daily[as_of])
