"""As-of lookups of the prevailing quote (or futures price) at a given time.

Spark has no as-of join, so it is composed from built-in operators in a way
that stays bounded when one contract-day is very hot:

1. Quotes are reduced to the latest one per (contract, day, second) with a
   ``max_by`` aggregate (partial aggregation, no sort of raw rows).
2. The probe times (trade seconds) are reduced the same way, to distinct
   seconds.
3. A window over the union of those per-second rows, partitioned by
   (contract, day), carries the last quote forward.  A partition holds at
   most 2 x 86,400 rows however many ticks the contract-day has.
4. The carried values are equi-joined back to the trades on
   (contract, day, second), a key that spreads a hot contract-day over many
   partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.calendar import tick_time
from tickstar.operators.market import minute_of
from tickstar.operators.ticks import usable_messages, with_trade_date
from tickstar.schemas import CONTRACT_COLUMNS
from tickstar.sources.tables import stored

C = CONTRACT_COLUMNS


def _last_by(value: F.Column, cond: F.Column) -> F.Column:
    """Value of the latest (archive, line, price) row among those meeting ``cond``."""
    return F.max_by(
        F.when(cond, value), F.when(cond, F.struct("archive", "line_no", "Price", "Volume"))
    )


def carry_forward(
    sources: DataFrame,
    probes: DataFrame,
    keys: list[str],
    value_cols: list[str],
) -> DataFrame:
    """For each probe row (``keys`` + ``secs``) the latest non-NULL value of each
    ``value_cols`` among source rows with ``secs`` at or before the probe's.

    ``sources`` holds at most one row per (keys, secs).  Returns the probe
    keys with one column per value.
    """
    src = sources.select(*keys, "secs", F.lit(0).alias("_kind"), *value_cols)
    prb = probes.select(
        *keys, "secs", F.lit(1).alias("_kind"), *[F.lit(None).cast(sources.schema[c].dataType).alias(c) for c in value_cols]
    )
    frame = (
        Window.partitionBy(*keys)
        .orderBy("secs", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = src.unionByName(prb).select(
        *keys,
        "secs",
        "_kind",
        *[F.last(c, ignorenulls=True).over(frame).alias(c) for c in value_cols],
    )
    return carried.where(F.col("_kind") == 1).drop("_kind")


def _quotes_by_second(msgs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latest bid and ask given in each second that has a message; NULL where the second has none of that side."""
    return msgs.groupBy(*(keys or [*C, "Trade_Date"]), "secs").agg(
        _last_by(F.col("Price"), F.col("Msg_Code") == "B").alias("bid"), _last_by(F.col("Price"), F.col("Msg_Code") == "A").alias("ask"))


def _quoted_trades(ticks: DataFrame) -> DataFrame:
    """Usable trades with the bid and ask that stood at their time, and the seconds these were given."""
    msgs = usable_messages(ticks)
    keys = [*C, "Trade_Date"]
    per_sec = (
        _quotes_by_second(msgs.where(F.col("Msg_Code").isin("A", "B")))
        .select(
            *keys,
            "secs",
            "bid",
            "ask",
            F.when(F.col("bid").isNotNull(), F.col("secs")).alias("bid_secs"),
            F.when(F.col("ask").isNotNull(), F.col("secs")).alias("ask_secs"),
        )
    )
    trades = msgs.where(F.col("Msg_Code") == "T")
    probes = trades.select(*keys, "secs").distinct()
    carried = carry_forward(per_sec, probes, keys, ["bid", "ask", "bid_secs", "ask_secs"])
    return trades.join(carried, [*keys, "secs"], "left")


def quote_at_trade(ticks: DataFrame) -> DataFrame:
    """Every trade with the latest bid and ask of its contract at or before its time."""
    def at(secs: str) -> F.Column:
        return tick_time(
            F.col("Trade_Date"),
            (F.col(secs) / 3600).cast("int") * 10000
            + F.pmod((F.col(secs) / 60).cast("int"), F.lit(60)) * 100
            + F.pmod(F.col(secs), F.lit(60)),
        )

    return _quoted_trades(ticks).select(
        "archive",
        "line_no",
        *C,
        "time",
        F.col("Price").alias("price"),
        "bid",
        "ask",
        at("bid_secs").alias("bid_time"),
        at("ask_secs").alias("ask_time"),
    )


def _with_earlier_price(trades: DataFrame) -> DataFrame:
    """``trades`` with ``earlier``, the latest earlier price of the contract's day that differs from theirs.

    Trades are compared within their second first.  What that leaves open is
    answered by the seconds before, of which a day has 86,400 at most, so a
    very active contract is not ordered by one task.
    """
    second = [*C, "Trade_Date", "secs"]
    inside = Window.partitionBy(*second).orderBy("archive", "line_no", "Price", "Volume")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("Price").over(inside)
    marked = trades.withColumn("_turn", F.when(F.col("Price") != before, before))
    marked = marked.withColumn("_inside", F.last("_turn", ignorenulls=True).over(so_far)).drop("_turn")
    seconds = marked.groupBy(*second).agg(
        F.max_by(F.struct("Price", "_inside"), F.struct("archive", "line_no", "Price", "Volume")).alias("_end"))
    day = Window.partitionBy(*C, "Trade_Date").orderBy("secs")
    last = F.lag("_end.Price").over(day)
    seconds = seconds.select(
        *second, last.alias("_last"),
        F.coalesce("_end._inside", F.when(last != F.col("_end.Price"), last)).alias("_turn"))
    seconds = seconds.select(
        *second, "_last",
        F.last("_turn", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1)).alias("_other"))
    outside = F.when(F.col("_last") != F.col("Price"), F.col("_last")).otherwise(F.col("_other"))
    return marked.join(seconds, second).withColumn("earlier", F.coalesce("_inside", outside)).drop("_inside", "_last", "_other")


def _sided_trades(ticks: DataFrame) -> DataFrame:
    """Trades with their standing quotes and ``_side``: 1 for a buy, -1 for a sell, 0 if undecided."""
    quoted = _quoted_trades(ticks).select(
        *C, "Trade_Date", "tdate", "secs", "archive", "line_no", "Price", "Volume", "bid", "ask")
    trades = _with_earlier_price(stored(quoted, "quoted-trades"))
    middle = F.col("bid") + F.col("ask")
    side = F.coalesce(
        F.nullif(F.signum(2 * F.col("Price") - middle), F.lit(0.0)), F.signum(F.col("Price") - F.col("earlier")), F.lit(0.0))
    return trades.withColumn("_side", side)


@with_trade_date
def order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Volume that buyers and sellers drove, per commodity, contract type and day.

    A trade above the middle of bid and ask is a buy, below it a sell.  At the
    middle, or without both quotes, the contract's last different price decides.
    """
    volume = lambda sign: F.coalesce(F.sum(F.when(F.col("_side") == sign, F.col("Volume").cast("long"))), F.lit(0))
    sums = _sided_trades(ticks).groupBy("Comm", "Contract_Type", "tdate").agg(
        volume(1).alias("buy_volume"), volume(-1).alias("sell_volume"), volume(0).alias("undecided_volume"))
    driven = F.col("buy_volume") + F.col("sell_volume")
    return sums.withColumn("imbalance", F.when(driven > 0, (F.col("buy_volume") - F.col("sell_volume")) / driven))


@with_trade_date
def execution_cost(ticks: DataFrame, later: int = 300) -> DataFrame:
    """What trading cost against the standing quotes, per commodity, contract type and day, weighted by volume.

    The spread paid is twice the way from the middle of bid and ask to the
    price.  How far the middle has moved ``later`` seconds after the trade is
    its price impact; the rest is what the other side earned.
    """
    keys = [*C, "Trade_Date"]
    trades = _sided_trades(ticks).where("_side <> 0 AND bid IS NOT NULL AND ask IS NOT NULL").select(
        *keys, "tdate", "Price", "Volume", "bid", "ask", "_side", (F.col("secs") + later).alias("_at"))
    trades = stored(trades, "sided-trades")
    probes = trades.select(*keys, F.col("_at").alias("secs")).distinct()
    after = carry_forward(_quotes_by_second(usable_messages(ticks, ("A", "B"))), probes, keys, ["bid", "ask"])
    after = after.select(*keys, F.col("secs").alias("_at"), ((F.col("bid") + F.col("ask")) / 2).alias("_after"))
    middle, volume = (F.col("bid") + F.col("ask")) / 2, F.col("Volume").cast("long")

    def mean(move: F.Column) -> F.Column:
        return F.sum(volume * 2 * F.col("_side") * move / middle) / F.sum(volume)

    return trades.join(after, [*keys, "_at"]).groupBy("Comm", "Contract_Type", "tdate").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(volume).alias("volume"),
        mean(F.col("Price") - middle).alias("effective_spread"), mean(F.col("Price") - F.col("_after")).alias("realized_spread"),
        mean(F.col("_after") - middle).alias("price_impact"))


@with_trade_date
def crossed_market_time(ticks: DataFrame) -> DataFrame:
    """Per contract and day: seconds with both quotes, those of them with the bid above the ask, and the mean spread of the others.

    A quote stands until the next one of its side; the day ends with the
    contract's last message.
    """
    keys = [*C, "tdate"]
    seconds = _quotes_by_second(usable_messages(ticks), keys)
    # At most 86,400 rows per contract-day enter this window.
    day = Window.partitionBy(*keys).orderBy("secs")
    stands = lambda c: F.last(c, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c)
    spans = seconds.select(*keys, stands("bid"), stands("ask"), (F.lead("secs").over(day) - F.col("secs")).alias("lasts"))
    spread = F.col("ask") - F.col("bid")
    total = lambda held: F.coalesce(F.sum(F.when(held, F.col("lasts"))), F.lit(0)).cast("long")
    return spans.groupBy(*keys).agg(
        total(spread.isNotNull()).alias("two_sided_seconds"), total(F.col("bid") > F.col("ask")).alias("crossed_seconds"),
        (F.sum(F.when(F.col("bid") <= F.col("ask"), spread * F.col("lasts")))
         / F.nullif(F.sum(F.when(F.col("bid") <= F.col("ask"), F.col("lasts"))), F.lit(0))).alias("avg_spread"),
        F.count(F.coalesce("bid", "ask")).alias("_quoted"),
    ).where("_quoted > 0").drop("_quoted")


def bid_ask_spread_minute(ticks: DataFrame) -> DataFrame:
    """Prevailing bid, ask, spread and mid at the end of every minute with quotes."""
    msgs = usable_messages(ticks, ("A", "B"))
    keys = [*C, "Trade_Date"]
    is_bid = F.col("Msg_Code") == "B"
    is_ask = F.col("Msg_Code") == "A"
    latest = F.struct("secs", "archive", "line_no", "Price", "Volume")
    per_minute = msgs.groupBy(*keys, minute_of().alias("minute")).agg(
        F.max_by(F.when(is_bid, F.col("Price")), F.when(is_bid, latest)).alias("bid_in"),
        F.max_by(F.when(is_ask, F.col("Price")), F.when(is_ask, latest)).alias("ask_in"),
    )
    # At most 1,440 rows per contract-day enter this window.
    frame = Window.partitionBy(*keys).orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = per_minute.select(
        *C,
        "minute",
        F.last("bid_in", ignorenulls=True).over(frame).alias("bid"),
        F.last("ask_in", ignorenulls=True).over(frame).alias("ask"),
    )
    spread = F.col("ask") - F.col("bid")
    return carried.select(
        *C,
        "minute",
        "bid",
        "ask",
        spread.alias("spread"),
        ((F.col("ask") + F.col("bid")) / 2).alias("mid"),
        (spread < 0).alias("crossed"),
    )
