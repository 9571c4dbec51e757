"""Yearly risk and return factors of each symbol from its daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams

TRADING_DAYS = 252


def price_factors(prices: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Momentum, volatility, beta, drawdown and traded value per symbol and screen year.

    ``prices`` are resolved prices, the benchmark's among them. Only days with a
    finite price above 0 count. A return spans two successive counted days of a
    symbol; beta compares it with the benchmark's between the same days. The
    benchmark has one row per trading day at most, so it is broadcast. What
    can't be computed is null.
    """
    price = F.col("adj_close")
    days = prices.filter((price > 0) & (price < float("inf"))).withColumn("year", F.year("trade_date"))
    is_benchmark = F.col("symbol") == params.benchmark
    index = days.filter(is_benchmark)
    now = F.broadcast(index.select("trade_date", price.alias("index_now")))
    before = F.broadcast(index.select(F.col("trade_date").alias("last_date"), price.alias("index_before")))
    series = Window.partitionBy("symbol").orderBy("trade_date")
    so_far = Window.partitionBy("symbol", "year").orderBy("trade_date")
    per_day = (days.filter(~is_benchmark)
               .withColumns({"last_price": F.lag("adj_close").over(series), "last_date": F.lag("trade_date").over(series),
                             "highest": F.max("adj_close").over(so_far)})
               .join(now, "trade_date", "left").join(before, "last_date", "left")
               .withColumns({"change": price / F.col("last_price") - 1, "index_change": F.col("index_now") / F.col("index_before") - 1})
               .withColumn("paired", F.when(F.col("index_change").isNotNull(), F.col("change"))))
    index_variance = F.var_pop(F.when(F.col("paired").isNotNull(), F.col("index_change")))
    yearly = per_day.groupBy("symbol", "year").agg(
        F.count("*").alias("days"), (F.stddev_samp("change") * TRADING_DAYS ** 0.5).alias("volatility"),
        F.try_divide(F.covar_pop("paired", "index_change"), index_variance).alias("beta"),
        F.min(price / F.col("highest") - 1).alias("max_drawdown"),
        F.median(F.col("close") * F.col("volume")).alias("traded_value"),
        F.max_by("adj_close", F.when(F.month("trade_date") < 12, F.col("trade_date"))).alias("november"),
        F.max_by("adj_close", "trade_date").alias("last"))
    years = Window.partitionBy("symbol").orderBy("year")
    start = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("last").over(years))
    return (yearly.withColumn("momentum", F.col("november") / start - 1)
            .filter(F.col("year").between(params.first_year, params.last_year))
            .select("symbol", "year", "days", "momentum", "volatility", "beta", "max_drawdown", "traded_value"))
