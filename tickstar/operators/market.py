"""Market reports over usable trades: bars, VWAP, closes, volume views, risk.

Design rules that keep these reports scalable when one commodity or one
contract-day carries a large share of all rows:

* Open/close use ``min_by``/``max_by`` aggregates keyed on (time, archive,
  line) instead of sorting a window over raw trades, so a hot group is
  reduced map-side by partial aggregation.
* Windows only ever run over already-aggregated rows (one row per contract
  and day, per bucket, per hour ...), never over raw ticks.
* Joining an aggregate back to raw trades is an equi-join on the group key;
  adaptive execution broadcasts the aggregate when it turns out small and
  splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import seconds_to_clock_text, tick_time
from tickstar.functions.codes import MONTH_CODES
from tickstar.operators.quality import month_key_expr
from tickstar.operators.ticks import distinct_ticks, usable_messages, usable_trades, with_trade_date
from tickstar.schemas import CONTRACT_COLUMNS

C = CONTRACT_COLUMNS
# The part of a line number that shares a long with the seconds of the day.
_LINE = (1 << 40) - 1


def _latest_order() -> F.Column:
    # Latest trade: time, then archive, then line; price and volume only
    # break ties between distinct rows that share a file line.
    return F.struct("time", "archive", "line_no", "Price", "Volume")


def _earliest_order() -> F.Column:
    return F.struct("time", "archive", "line_no", "Price", "Volume")


def _bars(trades: DataFrame, *period: F.Column) -> DataFrame:
    return trades.groupBy(*C, *period).agg(
        F.min_by("Price", _earliest_order()).alias("open"),
        F.max("Price").alias("high"),
        F.min("Price").alias("low"),
        F.max_by("Price", _latest_order()).alias("close"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def _daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count per contract and ``tdate``.

    Trades are ordered by time, archive, line and price.  They are summed up
    file by file first: there, time and line fit one number, and numbers let
    Spark add up trades in a hash table instead of sorting them all.
    """
    trades = usable_messages(ticks, ("T",), mark="_repeats").withColumns({
        "_moment": F.shiftleft(F.col("secs").cast("long"), 40) + F.coalesce(F.col("line_no").bitwiseAND(_LINE), F.lit(0)),
        "_far": F.shiftright("line_no", 40),
        # Only in files that repeat a line can two trades share a moment.
        "_tie": F.when(F.col("_repeats"), F.col("Price")),
    })
    by_file = trades.groupBy(*C, "tdate", "archive", "_far", "_tie").agg(
        F.min("_moment").alias("_first"),
        F.max("_moment").alias("_last"),
        F.min_by("Price", "_moment").alias("open"),
        F.max("Price").alias("high"),
        F.min("Price").alias("low"),
        F.max_by("Price", "_moment").alias("close"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )

    def order(moment: str, price: str) -> F.Column:
        return F.struct(F.shiftright(moment, 40), "archive", "_far", moment, price)

    return by_file.groupBy(*C, "tdate").agg(
        F.min_by("open", order("_first", "open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order("_last", "close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


@with_trade_date
def ohlc_daily(ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and trade count per contract."""
    return _daily_bars(ticks)


def minute_of(date_key: str = "Trade_Date", time_key: str = "Log_Time") -> F.Column:
    """Tick time truncated to the minute, as TIMESTAMP_NTZ."""
    return tick_time(F.col(date_key), F.col(time_key) - F.pmod(F.col(time_key), F.lit(100)))


def ohlc_minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars per contract; late reports fall in the minute of their own time."""
    return _bars(usable_trades(ticks), minute_of().alias("minute"))


@with_trade_date
def vwap_daily(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average traded price per contract and day."""
    return (
        usable_trades(ticks)
        .groupBy(*C, "tdate")
        .agg(
            F.sum(F.col("Price") * F.col("Volume")).alias("pv"),
            F.sum(F.col("Volume").cast("long")).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(*C, "tdate", (F.col("pv") / F.col("volume")).alias("vwap"), "volume", "trades")
    )


@with_trade_date
def daily_close(ticks: DataFrame) -> DataFrame:
    """Closing price per contract and day, with the change from the previous close."""
    closes = _daily_bars(ticks).select(*C, "tdate", "close")
    prev = F.lag("close").over(Window.partitionBy(*C).orderBy("tdate"))
    return closes.select(*C, "tdate", "close", prev.alias("prev_close")).select(
        *C,
        "tdate",
        "close",
        "prev_close",
        (F.col("close") - F.col("prev_close")).alias("change"),
        ((F.col("close") - F.col("prev_close")) / F.col("prev_close")).alias("pct_change"),
    )


@with_trade_date
def term_structure(ticks: DataFrame) -> DataFrame:
    """Closing futures price of each delivery month per commodity and day, nearest first."""
    futures = usable_trades(ticks).where(
        (F.col("Contract_Type") == "F") & F.col("Mth_Code").isin(MONTH_CODES)
    )
    per_month = futures.groupBy(
        "Comm",
        "tdate",
        F.when(
            F.col("Year").between(1, 9999), F.make_date(F.col("Year"), month_key_expr() + 1, F.lit(1))
        ).alias("delivery_month"),
    ).agg(
        F.max_by("Price", _latest_order()).alias("close"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
    )
    rank = F.rank().over(Window.partitionBy("Comm", "tdate").orderBy("delivery_month"))
    return per_month.select(
        "Comm", "tdate", "delivery_month", "close", "volume", rank.cast("int").alias("tenor_rank")
    )


@with_trade_date
def realized_volatility(ticks: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Realised volatility per contract and day from bucket closing prices."""
    buckets = usable_trades(ticks).groupBy(
        *C, "tdate", F.floor(F.col("secs") / bucket_seconds).alias("bucket")
    ).agg(F.max_by("Price", _latest_order()).alias("close"))
    prev = F.lag("close").over(Window.partitionBy(*C, "tdate").orderBy("bucket"))
    returns = buckets.select(*C, "tdate", F.ln(F.col("close") / prev).alias("r")).where(
        F.col("r").isNotNull()
    )
    return returns.groupBy(*C, "tdate").agg(
        F.count(F.lit(1)).cast("int").alias("n_returns"),
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"),
    )


def intraday_volume_profile(ticks: DataFrame) -> DataFrame:
    """Traded volume per commodity and hour of day, with each hour's share."""
    hourly = usable_trades(ticks).groupBy(
        "Comm", (F.col("secs") / 3600).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
    )
    total = F.sum("volume").over(Window.partitionBy("Comm"))
    return hourly.select("Comm", "hour", "trades", "volume", (F.col("volume") / total).alias("volume_share"))


def _options(ticks: DataFrame) -> DataFrame:
    return usable_trades(ticks).where(F.col("Contract_Type").isin("P", "C"))


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("long")


@with_trade_date
def put_call_ratio(ticks: DataFrame) -> DataFrame:
    """Put and call traded volume per commodity and day and their ratio."""
    put = F.col("Contract_Type") == "P"
    call = F.col("Contract_Type") == "C"
    vol = F.col("Volume").cast("long")
    agg = _options(ticks).groupBy("Comm", "tdate").agg(
        _sum_if(put, vol).alias("put_volume"),
        _sum_if(call, vol).alias("call_volume"),
        F.count(F.when(put, F.lit(1))).alias("put_trades"),
        F.count(F.when(call, F.lit(1))).alias("call_trades"),
    )
    return agg.select(
        "*",
        F.when(F.col("call_volume") != 0, F.col("put_volume") / F.col("call_volume")).alias("ratio"),
    )


def strike_volume_ladder(ticks: DataFrame) -> DataFrame:
    """Call and put volume at each strike of an option series, with the strike's share."""
    vol = F.col("Volume").cast("long")
    ladder = _options(ticks).groupBy("Comm", "Mth_Code", "Year", "Strike").agg(
        _sum_if(F.col("Contract_Type") == "C", vol).alias("call_volume"),
        _sum_if(F.col("Contract_Type") == "P", vol).alias("put_volume"),
    )
    total = F.col("call_volume") + F.col("put_volume")
    series = Window.partitionBy("Comm", "Mth_Code", "Year")
    return ladder.select(
        "Comm",
        "Mth_Code",
        "Year",
        "Strike",
        "call_volume",
        "put_volume",
        total.alias("total_volume"),
        (total / F.sum(total).over(series)).alias("share"),
    )


def contract_day_volume(ticks: DataFrame) -> DataFrame:
    return usable_trades(ticks).groupBy(*C, "tdate").agg(
        F.sum(F.col("Volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


@with_trade_date
def top_contracts_daily(ticks: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` contracts by traded volume on each trading day."""
    order = Window.partitionBy("tdate").orderBy(F.desc("volume"), *[F.asc(c) for c in C])
    ranked = contract_day_volume(ticks).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "tdate", F.col("rank").cast("int"), *C, "volume", "trades"
    )


def commodity_day_volume(ticks: DataFrame) -> DataFrame:
    return usable_trades(ticks).groupBy("Comm", "tdate").agg(
        F.sum(F.col("Volume").cast("long")).alias("volume")
    )


@with_trade_date
def rolling_volume_avg(ticks: DataFrame, window_days: int = 20) -> DataFrame:
    """Daily volume per commodity with its average over the last ``window_days``
    trading days (days without the commodity's trades count as 0)."""
    daily = commodity_day_volume(ticks)
    # Trading days: one row per distinct date, numbered in date order.  The
    # set is bounded by the calendar, so the global window is small.
    days = daily.select("tdate").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("tdate"))
    )
    numbered = daily.join(days, "tdate")
    window = Window.partitionBy("Comm").orderBy("day_no").rangeBetween(-(window_days - 1), 0)
    in_window = F.least(F.col("day_no"), F.lit(window_days))
    return numbered.select(
        "Comm",
        "tdate",
        "volume",
        (F.sum("volume").over(window) / in_window).alias("avg_20"),
        in_window.cast("int").alias("days_in_window"),
    )


@with_trade_date
def commodity_volume_share(ticks: DataFrame) -> DataFrame:
    """Each commodity's share of the day's traded volume and its rank that day."""
    daily = commodity_day_volume(ticks)
    day = Window.partitionBy("tdate")
    return daily.select(
        "tdate",
        "Comm",
        "volume",
        (F.col("volume") / F.sum("volume").over(day)).alias("share"),
        F.rank().over(day.orderBy(F.desc("volume"))).cast("int").alias("rank"),
    )


@with_trade_date
def block_trades(ticks: DataFrame, min_volume: int = 500) -> DataFrame:
    """Trades of at least ``min_volume`` with their share of the contract's day volume."""
    trades = usable_trades(ticks)
    day_volume = trades.groupBy(*C, "tdate").agg(
        F.sum(F.col("Volume").cast("long")).alias("day_volume")
    )
    blocks = trades.where(F.col("Volume") >= min_volume)
    return blocks.join(day_volume, [*C, "tdate"]).select(
        "archive",
        "line_no",
        *C,
        "time",
        F.col("Price").alias("price"),
        F.col("Volume").alias("volume"),
        "day_volume",
        (F.col("Volume") / F.col("day_volume")).alias("share"),
    )


@with_trade_date
def price_outliers(ticks: DataFrame, threshold: float = 0.10, min_trades: int = 5) -> DataFrame:
    """Trades priced more than ``threshold`` away from the contract's median that day.

    The exact median comes from trade counts per distinct price: a running
    count over the prices of a contract-day (a window bounded by its distinct
    prices, not its trades) locates the middle one or two prices.  Outlying
    prices are then joined back to the trades on (contract, day, price), so a
    very active contract-day is spread over many partitions.
    """
    trades = usable_trades(ticks)
    day = [*C, "tdate"]
    per_price = trades.groupBy(*day, "Price").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy(*day).orderBy("Price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = per_price.select(
        *day,
        "Price",
        "n",
        F.sum("n").over(running).alias("upto"),
        F.sum("n").over(Window.partitionBy(*day)).alias("total"),
    )
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1

    def covers(pos: F.Column) -> F.Column:
        # The rows of one price occupy positions upto - n + 1 .. upto.
        return (F.col("upto") - F.col("n") < pos) & (pos <= F.col("upto"))

    medians = (
        located.groupBy(*day)
        .agg(
            F.max("total").alias("total"),
            F.max(F.when(covers(lo), F.col("Price"))).alias("lo_price"),
            F.max(F.when(covers(hi), F.col("Price"))).alias("hi_price"),
        )
        .where(F.col("total") >= min_trades)
        .select(*day, (F.col("lo_price") + (F.col("hi_price") - F.col("lo_price")) * 0.5).alias("median"))
    )
    deviation = (F.col("Price") - F.col("median")) / F.col("median")
    outlying = (
        per_price.select(*day, "Price")
        .join(medians, day)
        .where(F.abs(deviation) > threshold)
        .select(*day, "Price", "median")
    )
    return trades.join(outlying, [*day, "Price"]).select(
        "archive", "line_no", *C, "time", F.col("Price").alias("price"), "median",
        deviation.alias("deviation"),
    )


@with_trade_date
def trade_gap_report(ticks: DataFrame) -> DataFrame:
    """Longest silence between consecutive distinct trade times per commodity and day."""
    from tickstar.functions.calendar import date_key_to_date, is_clock_time, time_key_seconds

    trades = (
        distinct_ticks(
            ticks,
            (F.col("Msg_Code") == "T")
            & F.col("Comm").isNotNull()
            & date_key_to_date("Trade_Date").isNotNull()
            & is_clock_time("Log_Time"),
        )
        .select("Comm", date_key_to_date("Trade_Date").alias("tdate"),
                time_key_seconds("Log_Time").alias("secs"))
    )
    # One row per distinct trade second: at most 86,400 per commodity-day.
    seconds = trades.groupBy("Comm", "tdate", "secs").agg(F.count(F.lit(1)).alias("n"))
    prev = F.lag("secs").over(Window.partitionBy("Comm", "tdate").orderBy("secs"))
    gaps = seconds.select("Comm", "tdate", "secs", "n", prev.alias("prev"))
    per_day = gaps.groupBy("Comm", "tdate").agg(
        F.sum("n").alias("trades"),
        F.count(F.lit(1)).alias("times"),
        F.max(F.col("secs") - F.col("prev")).alias("max_gap"),
        F.max_by("prev", F.struct(F.col("secs") - F.col("prev"), -F.col("prev"))).alias("start"),
    )
    return per_day.where(F.col("times") >= 2).select(
        "Comm",
        "tdate",
        F.col("trades").cast("long"),
        F.col("max_gap").cast("int").alias("max_gap_seconds"),
        seconds_to_clock_text("start").alias("gap_start"),
    )


@with_trade_date
def return_correlation(ticks: DataFrame, min_dates: int = 20) -> DataFrame:
    """Pearson correlation of daily futures-VWAP returns for every pair of commodities.

    Ticks are first reduced to one return per commodity and day; only that
    small table is paired on the date, so the pairing grows with the number
    of commodities and days, not with the ticks.
    """
    futures = usable_trades(ticks).where(F.col("Contract_Type") == "F")
    vwap = futures.groupBy("Comm", "tdate").agg(
        (F.sum(F.col("Price") * F.col("Volume")) / F.sum(F.col("Volume").cast("long"))).alias("vwap")
    )
    prev = F.lag("vwap").over(Window.partitionBy("Comm").orderBy("tdate"))
    returns = vwap.select("Comm", "tdate", F.ln(F.col("vwap") / prev).alias("r")).where(
        F.col("r").isNotNull()
    )
    a = returns.select(F.col("Comm").alias("comm_a"), "tdate", F.col("r").alias("ra"))
    b = returns.select(F.col("Comm").alias("comm_b"), "tdate", F.col("r").alias("rb"))
    pairs = a.join(b, "tdate").where(F.col("comm_a") < F.col("comm_b"))
    stats = pairs.groupBy("comm_a", "comm_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("ra", "rb").alias("c"),
        (F.min("ra") == F.max("ra")).alias("flat_a"),
        (F.min("rb") == F.max("rb")).alias("flat_b"),
    )
    return stats.where(F.col("n") >= min_dates).select(
        "comm_a",
        "comm_b",
        F.col("n").cast("int"),
        F.when(~F.col("flat_a") & ~F.col("flat_b"), F.col("c")).alias("corr"),
    )


def continuous_futures(ticks: DataFrame) -> DataFrame:
    """One daily price series per commodity, from the front delivery of each month.

    Where the series rolls to another delivery, all earlier prices are scaled
    by the ratio of the two closes on the last day before on which both traded.
    """
    closes = term_structure(ticks).select("Comm", "trade_date", "delivery_month", "close")
    month = F.trunc("trade_date", "month")
    fronts = closes.where(F.col("delivery_month") > month).groupBy("Comm", month.alias("month")).agg(
        F.min("delivery_month").alias("delivery_month"))
    by_day = Window.partitionBy("Comm").orderBy("trade_date")
    series = (
        closes.withColumn("month", month).join(fronts, ["Comm", "month", "delivery_month"])
        .withColumn("before", F.lag("delivery_month").over(by_day))
        .withColumn("rolled", F.coalesce(F.col("before") != F.col("delivery_month"), F.lit(False)))
    )
    rolls = series.where("rolled").select("Comm", F.col("trade_date").alias("rolled_on"), "before", "delivery_month")
    old = closes.select("Comm", "trade_date", F.col("delivery_month").alias("before"), F.col("close").alias("old_close"))
    ratios = (
        rolls.join(old, ["Comm", "before"]).where(F.col("trade_date") < F.col("rolled_on"))
        .join(closes, ["Comm", "trade_date", "delivery_month"])
        .groupBy("Comm", F.col("rolled_on").alias("trade_date"))
        .agg(F.max_by(F.col("close") / F.col("old_close"), "trade_date").alias("ratio"))
    )
    later = Window.partitionBy("Comm").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product(F.coalesce("ratio", F.lit(1.0))).over(later), F.lit(1.0))
    return series.join(ratios, ["Comm", "trade_date"], "left").select(
        "Comm", "trade_date", "delivery_month", "close", "rolled", (F.col("close") * factor).alias("adjusted_close"))
