"""Implied volatility of option trades under Black-76 with a zero rate.

The futures price behind an option trade is the latest usable futures
trade of the same commodity, delivery month and year on the same trading day
at or before the option trade (an as-of lookup, built like the quote lookup
in ``tickstar.operators.quotes``).  Expiry is the 15th of the delivery month.

Inverting Black-76 has no closed form and Spark has no normal distribution
function, so the solver is a vectorised safeguarded Newton iteration in a
pandas UDF: Arrow batches in, one numpy pass per iteration, only the
not-yet-converged rows are evaluated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickstar.operators.market import _latest_order, term_structure
from tickstar.operators.quality import month_key_expr
from tickstar.operators.quotes import carry_forward
from tickstar.operators.ticks import with_trade_date, usable_trades
from tickstar.schemas import CONTRACT_COLUMNS
from tickstar.session import ship_package

_erfc = np.frompyfunc(math.erfc, 1, 1)
_SQRT2 = math.sqrt(2.0)
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / _SQRT2).astype(np.float64)


def black76(F_: np.ndarray, K: np.ndarray, T: np.ndarray, sigma: np.ndarray, call: np.ndarray):
    """Black-76 price (zero rate) and vega."""
    sd = sigma * np.sqrt(T)
    d1 = (np.log(F_ / K) + 0.5 * sd * sd) / sd
    d2 = d1 - sd
    call_price = F_ * _norm_cdf(d1) - K * _norm_cdf(d2)
    put_price = K * _norm_cdf(-d2) - F_ * _norm_cdf(-d1)
    vega = F_ * np.sqrt(T) * _INV_SQRT_2PI * np.exp(-0.5 * d1 * d1)
    return np.where(call, call_price, put_price), vega


def solve_implied_vol(
    price: np.ndarray,
    F_: np.ndarray,
    K: np.ndarray,
    T: np.ndarray,
    call: np.ndarray,
    tol: float = 1e-10,
    max_iter: int = 200,
) -> np.ndarray:
    """Sigma with Black-76 price == ``price``; NaN where no positive sigma fits."""
    n = len(price)
    out = np.full(n, np.nan)
    intrinsic = np.where(call, np.maximum(F_ - K, 0.0), np.maximum(K - F_, 0.0))
    upper = np.where(call, F_, K)
    ok = (
        np.isfinite(price) & np.isfinite(F_) & np.isfinite(K) & np.isfinite(T)
        & (F_ > 0) & (K > 0) & (T > 0) & (price > intrinsic) & (price < upper)
    )
    idx = np.nonzero(ok)[0]
    if idx.size == 0:
        return out
    p, f, k, t, c = price[idx], F_[idx], K[idx], T[idx], call[idx]
    lo = np.full(idx.size, 1e-12)
    hi = np.full(idx.size, 1.0)
    # Grow the upper bracket until it prices above the target.
    for _ in range(60):
        val, _v = black76(f, k, t, hi, c)
        low_side = val < p
        if not low_side.any():
            break
        hi = np.where(low_side, hi * 2.0, hi)
    sigma = 0.5 * (lo + hi)
    active = np.ones(idx.size, dtype=bool)
    for _ in range(max_iter):
        a = np.nonzero(active)[0]
        if a.size == 0:
            break
        val, vega = black76(f[a], k[a], t[a], sigma[a], c[a])
        diff = val - p[a]
        lo[a] = np.where(diff < 0, sigma[a], lo[a])
        hi[a] = np.where(diff > 0, sigma[a], hi[a])
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(vega > 0, diff / vega, np.inf)
        cand = sigma[a] - step
        bisect = ~np.isfinite(cand) | (cand <= lo[a]) | (cand >= hi[a])
        new = np.where(bisect, 0.5 * (lo[a] + hi[a]), cand)
        done = (np.abs(new - sigma[a]) <= tol * np.maximum(new, 1e-300)) | (diff == 0)
        sigma[a] = new
        active[a[done]] = False
    out[idx] = sigma
    return out


def implied_vol_series(
    price: pd.Series, fut: pd.Series, strike: pd.Series, t: pd.Series, ctype: pd.Series
) -> pd.Series:
    """Arrow-batch body of the implied volatility UDF."""
    iv = solve_implied_vol(
        price.to_numpy(dtype=float, na_value=np.nan),
        fut.to_numpy(dtype=float, na_value=np.nan),
        strike.to_numpy(dtype=float, na_value=np.nan),
        t.to_numpy(dtype=float, na_value=np.nan),
        (ctype == "C").to_numpy(dtype=bool),
    )
    s = pd.Series(iv)
    return s.where(np.isfinite(iv), None)


@with_trade_date
def implied_volatility(ticks: DataFrame) -> DataFrame:
    """Implied volatility of every usable option trade with a positive strike."""
    ship_package(ticks.sparkSession)
    trades = usable_trades(ticks)
    keys = ["Comm", "Mth_Code", "Year", "Trade_Date"]
    futures = (
        trades.where(F.col("Contract_Type") == "F")
        .groupBy(*keys, "secs")
        .agg(F.max_by("Price", _latest_order()).alias("fut"))
    )
    options = trades.where(F.col("Contract_Type").isin("C", "P") & (F.col("Strike") > 0))
    probes = options.select(*keys, "secs").distinct()
    carried = carry_forward(futures, probes, keys, ["fut"])
    expiry = F.when(F.col("Year").between(1, 9999), F.make_date(F.col("Year"), month_key_expr() + 1, F.lit(15)))
    with_f = options.join(carried, [*keys, "secs"], "left").select(
        "archive",
        "line_no",
        *CONTRACT_COLUMNS,
        "time",
        F.col("Price").alias("price"),
        F.col("fut").alias("F"),
        (F.datediff(expiry, F.col("tdate")) / F.lit(365.0)).alias("T"),
    )
    return with_f.withColumn(
        "iv",
        F.when(
            F.col("F").isNotNull() & (F.col("T") > 0),
            pandas_udf(implied_vol_series, "double")("price", "F", "Strike", "T", "Contract_Type"),
        ),
    )


MONEYNESS = (80, 90, 95, 100, 105, 110, 120)


@with_trade_date
def volatility_surface(ticks: DataFrame) -> DataFrame:
    """Implied volatility per commodity, day, delivery and moneyness, interpolated between the strikes traded that day.

    Moneyness is the strike in percent of the delivery's closing futures
    price.  A level outside the traded strikes has no row.
    """
    delivery = ["Comm", "tdate", "delivery_month"]
    month = F.make_date(F.col("Year"), month_key_expr() + 1, F.lit(1)).alias("delivery_month")
    smile = implied_volatility(ticks).where("iv IS NOT NULL").groupBy("Comm", F.to_date("time").alias("tdate"), month, "Strike").agg(
        F.avg("iv").alias("v"))
    closes = term_structure(ticks).select("Comm", F.col("trade_date").alias("tdate"), "delivery_month", "close")
    points = smile.join(closes, delivery).withColumn("x", 100 * F.col("Strike") / F.col("close"))
    # Each point answers for the levels up to the next one; a delivery has few strikes a day.
    next_point = F.lead(F.struct("x", "v")).over(Window.partitionBy(*delivery).orderBy("x"))
    stretches = points.select(
        *delivery, "x", "v", next_point.alias("next"), F.count(F.lit(1)).over(Window.partitionBy(*delivery)).alias("strikes"))
    stretches = stretches.withColumn("moneyness", F.explode(F.array(*map(F.lit, MONEYNESS))))
    level = F.col("moneyness")
    share = (level - F.col("x")) / (F.col("next.x") - F.col("x"))
    return stretches.where((level == F.col("x")) | ((level > F.col("x")) & (level < F.col("next.x")))).select(
        *delivery, "moneyness", "strikes",
        F.when(level == F.col("x"), F.col("v")).otherwise(F.col("v") + share * (F.col("next.v") - F.col("v"))).alias("volatility"))
