"""Day-by-day simulation of a portfolio that is renewed once a year."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.operators.ranking import top_k_per_group
from nordscreen.session import shared_dir

#: Reports on the last fiscal year are out by this month.
RENEWAL_MONTH = 7
FIRST_RENEWAL = 2017


def portfolio_backtest(prices: DataFrame, ranked: DataFrame, params: ScreenParams = ScreenParams(),
                       holdings: int = 30) -> DataFrame:
    """(trade_date, value, benchmark_value, holdings, turnover) from the first formation on.

    ``prices`` are resolved prices, the benchmark's among them; ``ranked`` has
    (symbol, year, sort_key). On the benchmark's first day of each July the
    whole value is split equally, free of cost, among the ``holdings`` symbols
    priced that day with the highest finite key of the year before, ties by
    symbol. An unpriced holding keeps its last earlier price. turnover adds up
    all increases in weight and is null on days without a formation; a July
    without candidates changes nothing.

    Only picking the holdings reads the whole market. What follows has at most
    ``holdings`` rows per trading day, so its broadcasts and its windows over
    all days are bounded by the parameters.
    """
    shared_dir(prices.sparkSession)
    last = F.lit(_dt.date(params.last_year, 12, 31))
    priced = (prices.filter((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")) & (F.col("trade_date") <= last))
              .select("symbol", "trade_date", F.col("adj_close").alias("price")))
    days = priced.filter(F.col("symbol") == params.benchmark).select("trade_date", F.col("price").alias("index"))
    julys = (days.filter((F.month("trade_date") == RENEWAL_MONTH) & (F.year("trade_date") >= FIRST_RENEWAL))
             .groupBy((F.year("trade_date") - 1).alias("year")).agg(F.min("trade_date").alias("formed")))
    candidates = (ranked.filter(F.abs("sort_key") < float("inf")).groupBy("symbol", "year").agg(F.max("sort_key").alias("sort_key"))
                  .join(F.broadcast(julys), "year")
                  .join(priced.withColumnRenamed("trade_date", "formed"), ["symbol", "formed"], "left_semi"))
    picked = top_k_per_group(candidates, ["formed"], [F.desc("sort_key"), F.asc("symbol")], holdings, ["symbol"]).select("formed", "symbol")
    periods = (picked.groupBy("formed").agg(F.count("*").cast("int").alias("holdings"))
               .withColumn("until", F.lead("formed").over(Window.orderBy("formed"))))
    picks = picked.join(periods, "formed").checkpoint()
    periods = picks.select("formed", "until", "holdings").distinct()

    within = (F.col("trade_date") >= F.col("formed")) & (F.col("trade_date") <= F.coalesce("until", last))
    held_days = picks.join(days.join(F.broadcast(periods.select("formed", "until")), within).drop("until"), "formed")
    known = priced.join(F.broadcast(picks), "symbol").filter(within).select("formed", "symbol", "trade_date", "price")
    series = Window.partitionBy("formed", "symbol").orderBy("trade_date")
    growth = F.last("price", ignorenulls=True).over(series) / F.first("price").over(series)
    grown = (held_days.join(known, ["formed", "symbol", "trade_date"], "full").withColumn("growth", growth)
             .filter("index IS NOT NULL").checkpoint())

    # Added in a fixed order, so that the last digits are the same on every run.
    total = F.aggregate(F.array_sort(F.collect_list("growth")), F.lit(0.0), lambda sum_, g: sum_ + g)
    daily = grown.groupBy("formed", "until", "holdings", "trade_date", "index").agg(total.alias("total"))
    mean = F.col("total") / F.col("holdings")
    ends = daily.filter("trade_date = until").select("formed", mean.alias("end"), "total", "until")
    earlier = Window.orderBy("formed").rowsBetween(Window.unboundedPreceding, -1)
    levels = periods.join(ends.select("formed", "end"), "formed", "left").select(
        "formed", F.aggregate(F.collect_list("end").over(earlier), F.lit(1.0), lambda level, end: level * end).alias("level"))

    old = (grown.filter("trade_date = until").join(ends.select("formed", "total"), "formed")
           .select(F.col("until").alias("formed"), "symbol", (F.col("growth") / F.col("total")).alias("weight")))
    # Weights add up to 1, so what isn't kept from before has been bought.
    kept = F.least(F.coalesce("weight", F.lit(0.0)), 1 / F.col("holdings"))
    turnover = picks.join(old, ["formed", "symbol"], "left").groupBy("formed").agg((1 - F.sum(kept)).alias("turnover"))

    return (daily.filter("until IS NULL OR trade_date < until").join(levels, "formed").join(turnover, "formed")
            .select("trade_date", (F.col("level") * mean).alias("value"),
                    (F.col("index") / F.first("index").over(Window.orderBy("trade_date"))).alias("benchmark_value"), "holdings",
                    F.when(F.col("trade_date") == F.col("formed"), F.col("turnover")).alias("turnover")))
