"""Models over daily market features, trained with Spark MLlib.

* ``price_regime_clusters`` groups commodity trading days into regimes with
  k-means on standardised features: intraday realised volatility, log traded
  volume and the average relative bid/ask spread.
* ``volume_forecast`` predicts each commodity's next-day traded volume with a
  linear model on its recent log volumes, trained on the whole history.

Features are built from the same reports as everything else (per-day
aggregates, so the training set grows with days x commodities, not with
ticks); training and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.operators.market import commodity_day_volume, realized_volatility
from tickstar.operators.quotes import bid_ask_spread_minute


def regime_features(ticks: DataFrame) -> DataFrame:
    """Per commodity and trading day: volatility, log volume and relative spread."""
    vol = (
        realized_volatility(ticks)
        .groupBy("Comm", "trade_date")
        .agg(F.avg("realized_vol").alias("realized_vol"))
    )
    volume = commodity_day_volume(ticks).select(
        "Comm", F.col("tdate").alias("trade_date"), F.log1p("volume").alias("log_volume")
    )
    spread = (
        bid_ask_spread_minute(ticks)
        .where((F.col("mid") > 0) & F.col("spread").isNotNull())
        .groupBy("Comm", F.to_date("minute").alias("trade_date"))
        .agg(F.avg(F.col("spread") / F.col("mid")).alias("rel_spread"))
    )
    return (
        volume.join(vol, ["Comm", "trade_date"], "left")
        .join(spread, ["Comm", "trade_date"], "left")
        .fillna({"realized_vol": 0.0, "rel_spread": 0.0})
    )


def price_regime_clusters(ticks: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Each commodity trading day with its regime (0..k-1) from k-means."""
    # One row per commodity and day: stored, as scaling, clustering and the result each read them.
    features = regime_features(ticks).checkpoint(eager=True)
    cols = ["realized_vol", "log_volume", "rel_spread"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="regime"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "Comm", "trade_date", *cols, F.col("regime").cast("int").alias("regime")
    )


def volume_forecast(ticks: DataFrame, lags: int = 5, holdout_days: int = 0) -> DataFrame:
    """Next-day traded volume per commodity from its last ``lags`` trading days.

    Trading days are the distinct days with any usable trade; a commodity
    without trades on one of them counts 0 that day.  The model is a linear
    regression of log(1 + volume) on the previous ``lags`` days' values,
    fitted on every commodity-day with a full history.  Days before a
    commodity's first trade count 0 in its forecast, so each one gets a row.  With
    ``holdout_days`` the last trading days are left out of training and
    forecast one day ahead instead, with ``actual_volume`` for comparison.
    """
    daily = commodity_day_volume(ticks)
    # Trading days numbered in date order: one row per day, a small set.
    days = daily.select("tdate").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("tdate"))
    )
    numbered = daily.join(days, "tdate")
    last_day = days.agg(F.max("day_no")).collect()[0][0]
    # Every commodity on every trading day from its first one on, generated as
    # a day-number sequence per commodity (commodities x trading days rows).
    grid = (
        numbered.groupBy("Comm")
        .agg(F.min("day_no").alias("first_no"))
        .select("Comm", F.explode(F.sequence("first_no", F.lit(last_day))).alias("day_no"))
        .join(days, "day_no")
    )
    series = grid.join(numbered.select("Comm", "day_no", "volume"), ["Comm", "day_no"], "left").select(
        "Comm", "tdate", "day_no", F.log1p(F.coalesce("volume", F.lit(0))).alias("y")
    )
    by_comm = Window.partitionBy("Comm").orderBy("day_no")
    lagged = series.select(
        "*", *[F.lag("y", i).over(by_comm).alias(f"lag{i}") for i in range(1, lags + 1)]
    )
    lag_cols = [f"lag{i}" for i in range(1, lags + 1)]
    cutoff = last_day - holdout_days
    train = lagged.dropna(subset=lag_cols).where(F.col("day_no") <= cutoff)
    assembler = VectorAssembler(inputCols=lag_cols, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01).fit(
        assembler.transform(train)
    )
    if holdout_days:
        held = lagged.where(F.col("day_no") > cutoff).dropna(subset=lag_cols)
        scored = model.transform(assembler.transform(held))
        return scored.select(
            "Comm",
            F.col("tdate").alias("trade_date"),
            F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_volume"),
            F.expm1("y").alias("actual_volume"),
            F.col("lag1").alias("previous_log_volume"),
            F.col("y").alias("log_volume"),
            F.col("prediction").alias("predicted_log_volume"),
        )
    # Features for the day after each commodity's last day: its latest values.
    last = lagged.withColumn("rank", F.row_number().over(Window.partitionBy("Comm").orderBy(F.desc("day_no"))))
    latest = last.where(F.col("rank") == 1).select(
        "Comm",
        F.col("tdate").alias("last_trade_date"),
        F.col("y").alias("lag1"),
        *[F.col(f"lag{i - 1}").alias(f"lag{i}") for i in range(2, lags + 1)],
    ).fillna(0.0, subset=lag_cols)
    scored = model.transform(assembler.transform(latest))
    return scored.select(
        "Comm",
        "last_trade_date",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_volume"),
        F.lit(model.summary.rootMeanSquaredError).alias("train_rmse_log"),
    )
