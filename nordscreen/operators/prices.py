"""Daily price deliveries to resolved prices, year-end prices, returns and winners.

The hot key of the price table is the benchmark, which comes again in every
delivery batch. Nothing here groups by symbol alone before the data has been
reduced: resolution groups by (symbol, trade_date), the year-end mean by
(symbol, year), and only the eleven-row-per-symbol year grid is windowed by
symbol. The benchmark's yearly series is at most ``years`` rows, so joining it
by broadcast is bounded by the parameters, not by the data.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.functions import utc_date

RESOLVED_COLUMNS = ["symbol", "trade_date", "adj_close", "close", "volume", "batch_id"]


def _delivery() -> Column:
    """loaded_at and batch_id as one number that orders deliveries."""
    return (F.unix_micros("loaded_at").cast("decimal(19,0)") * F.lit(str(10 ** 19)).cast("decimal(20,0)")
            + F.col("batch_id").cast("decimal(19,0)"))


def resolved_prices(daily_prices: DataFrame) -> DataFrame:
    """One current row per (symbol, trade_date): the delivery with the greatest
    loaded_at, then the greatest batch_id, wins.

    One aggregation (with a map-side partial step) resolves repeats, late
    batches and re-deliveries.
    """
    latest = F.max(F.struct("loaded_at", "batch_id", "adj_close", "close", "volume")).alias("_latest")
    return (daily_prices.groupBy("symbol", "trade_date").agg(latest)
            .select("symbol", "trade_date", *[F.col("_latest")[c].alias(c) for c in RESOLVED_COLUMNS[2:]]))


def price_scan(daily_prices: DataFrame, symbols: DataFrame, params: ScreenParams = ScreenParams(),
               first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """Resolved, non-null adjusted closes of the given symbols within the screen's
    date range: (symbol, trade_date, adj_close).

    The date range is a literal filter, so it reaches the parquet scan; the
    symbol list is a semi join that AQE broadcasts when it is small.
    """
    first = first or _dt.date(params.first_year, 1, 1)
    last = last or _dt.date(params.last_year, 12, 31)
    ranged = daily_prices.filter((F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") <= F.lit(last)))
    return (resolved_prices(ranged.join(symbols, "symbol", "left_semi"))
            .filter(F.col("adj_close").isNotNull())
            .select("symbol", "trade_date", "adj_close"))


def year_end_filter(df: DataFrame, params: ScreenParams) -> DataFrame:
    """Rows dated 25-31 December of the screen years."""
    # One range of literal dates per year, so that the scan reads only row groups that hold such days.
    weeks = [F.col("trade_date").between(F.lit(_dt.date(year, 12, params.window_first_day)),
                                         F.lit(_dt.date(year, 12, params.window_last_day)))
             for year in range(params.first_year, params.last_year + 1)]
    return df.filter(reduce(or_, weeks))


def year_end_window(daily_prices: DataFrame, symbols: DataFrame,
                    params: ScreenParams = ScreenParams()) -> DataFrame:
    """Resolved prices dated 25-31 December of each screen year:
    (symbol, year, trade_date, adj_close)."""
    scanned = price_scan(year_end_filter(daily_prices, params), symbols, params)
    return scanned.select("symbol", F.year("trade_date").alias("year"), "trade_date", "adj_close")


def year_end_price(window: DataFrame) -> DataFrame:
    """Mean adjusted close over each symbol's year-end window: (symbol, year, eoy_price, days).

    A window has one price a day. They are added in order of their dates, so
    that the last digits are the same on every run.
    """
    by_day = F.array_sort(F.collect_list(F.struct("trade_date", "adj_close")))
    total = F.aggregate("_prices", F.lit(0.0), lambda sum_, day: sum_ + day["adj_close"])
    return (window.groupBy("symbol", "year").agg(by_day.alias("_prices"))
            .select("symbol", "year", (total / F.size("_prices")).alias("eoy_price"), F.size("_prices").alias("days")))


def annual_return(eoy: DataFrame, symbols: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Year-on-year change of the year-end price on the full symbol x year grid.

    Unpriced years carry the last known price forward, so an unpriced year
    after a priced one returns 0 and the next priced year is measured against
    the last known price. The grid is generated per symbol (no join).
    """
    grid = symbols.select("symbol", F.explode(F.sequence(F.lit(params.first_year), F.lit(params.last_year)))
                          .alias("year"))
    w = Window.partitionBy("symbol").orderBy("year")
    carried = F.last("eoy_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (grid.join(eoy.select("symbol", "year", "eoy_price"), ["symbol", "year"], "left")
            .withColumn("_f", carried)
            .withColumn("annual_return", F.col("_f") / F.lag("_f").over(w) - 1)
            .select("symbol", F.col("year").cast("int"), "eoy_price", "annual_return"))


def benchmark_returns(returns: DataFrame, benchmark: str) -> DataFrame:
    """(year, benchmark_return) of the benchmark: one row per screen year."""
    return (returns.filter(F.col("symbol") == benchmark)
            .select("year", F.col("annual_return").alias("benchmark_return")))


def winner_flags(returns: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Every non-benchmark symbol-year of the return grid with its year-end price,
    the benchmark's return and the winner flag: 1 when the annual return beats
    the benchmark's by more than the margin, else 0 (also when either is null)."""
    bench = F.broadcast(benchmark_returns(returns, params.benchmark))
    beat = F.col("annual_return") > F.col("benchmark_return") + F.lit(params.margin)
    return (returns.filter(F.col("symbol") != params.benchmark)
            .join(bench, "year", "left")
            .select("symbol", "year", "eoy_price", "annual_return", "benchmark_return",
                    F.when(beat, 1).otherwise(0).cast("int").alias("winner_12m")))


def benchmark_winner(returns: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """(symbol, year, annual_return, benchmark_return, winner_12m) of every
    non-benchmark symbol-year."""
    return winner_flags(returns, params).drop("eoy_price")


def price_panel(flags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Year-end price, annual return and winner flag per listed (ticker, symbol)
    and year; ``flags`` is the output of :func:`winner_flags`."""
    return (pairs.join(flags, "symbol")
            .select("ticker", "symbol", "year", "eoy_price", "annual_return", "winner_12m"))


def price_unpivot(matrix: DataFrame, headers: DataFrame, block: list[str]) -> DataFrame:
    """Wide price matrices back to long rows (symbol, trade_date, adj_close), dropping missing prices.

    A matrix is cut into blocks of symbols, told apart by the ``block`` columns:
    ``headers`` has each block's ``symbols``, ``matrix`` one row per block and
    trade_date with ``prices`` in the order of these symbols. So neither a row
    nor the plan grows with the number of symbols.
    """
    cells = F.explode(F.arrays_zip("symbols", "prices")).alias("cell")
    return (matrix.join(headers, block).select("trade_date", cells).filter("cell.prices IS NOT NULL")
            .select(F.col("cell.symbols").alias("symbol"), "trade_date", F.col("cell.prices").cast("double").alias("adj_close")))


def price_restatements(daily_prices: DataFrame) -> DataFrame:
    """Symbol-days whose adjusted close differs between deliveries, with the
    first delivered and the current value.

    One hash aggregation finds these days; only their deliveries are counted.
    """
    day = ["symbol", "trade_date"]
    priced = F.count("adj_close")
    days = (daily_prices.withColumn("_delivery", _delivery()).groupBy(*day)
            .agg(F.min_by("adj_close", "_delivery").alias("first_adj_close"),
                 F.max_by("adj_close", "_delivery").alias("current_adj_close"),
                 ((F.min("adj_close") != F.max("adj_close")) | ((priced > 0) & (priced < F.count("*")))).alias("_restated"))
            .filter("_restated"))
    counts = (daily_prices.join(days.select(*day), day, "left_semi").groupBy(*day)
              .agg(F.countDistinct("batch_id").cast("int").alias("batches"),
                   (F.countDistinct("adj_close") + F.max(F.col("adj_close").isNull().cast("int"))).cast("int")
                   .alias("values")))
    return days.join(counts, day).select(*day, "first_adj_close", "current_adj_close", "batches", "values")


def late_price_batches(daily_prices: DataFrame, days: int = 31) -> DataFrame:
    """Price deliveries that landed more than ``days`` days after the last trading
    day they cover, flagged when they re-deliver days landed earlier.

    Late batches are found first; later steps read only their rows and days.
    """
    batches = (daily_prices.groupBy("batch_id")
               .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                    F.max("loaded_at").alias("loaded_at"))
               .withColumn("days_late", F.datediff(utc_date(F.col("loaded_at")), F.col("last_date")).cast("int"))
               .filter(F.col("days_late") > days))
    late = daily_prices.join(batches.select("batch_id"), "batch_id", "left_semi").dropDuplicates()
    day = ["symbol", "trade_date"]
    first_seen = (daily_prices.join(late.select(*day).distinct(), day, "left_semi").groupBy(*day)
                  .agg(F.min("loaded_at").alias("first_loaded")))
    counts = (late.join(first_seen, day, "left").groupBy("batch_id")
              .agg(F.countDistinct("symbol").cast("int").alias("symbols"), F.count("*").alias("row_count"),
                   F.max(F.col("first_loaded") < F.col("loaded_at")).alias("redelivery")))
    return (batches.join(counts, "batch_id")
            .select("batch_id", "first_date", "last_date", "symbols", "row_count", "loaded_at", "days_late",
                    F.coalesce("redelivery", F.lit(False)).alias("redelivery")))


def price_gaps(scanned: DataFrame, params: ScreenParams = ScreenParams(), max_missing: int = 5) -> DataFrame:
    """Symbol-years (between a symbol's first and last priced day) that miss more
    than ``max_missing`` of the benchmark's trading days or the whole year-end window."""
    bench_days = (scanned.filter(F.col("symbol") == params.benchmark)
                  .select("trade_date", F.year("trade_date").alias("year")))
    ref = bench_days.groupBy("year").agg(F.count("*").alias("ref_days"))
    span = scanned.groupBy("symbol").agg(F.year(F.min("trade_date")).alias("y0"),
                                         F.year(F.max("trade_date")).alias("y1"))
    grid = span.select("symbol", F.explode(F.sequence("y0", "y1")).alias("year"))
    in_window = ((F.month("trade_date") == 12) & (F.dayofmonth("trade_date") >= params.window_first_day)
                 & (F.dayofmonth("trade_date") <= params.window_last_day))
    priced_ref = (scanned.join(bench_days.select("trade_date"), "trade_date", "left_semi")
                  .groupBy("symbol", F.year("trade_date").alias("year"))
                  .agg(F.count("*").alias("days")))
    window_days = (scanned.filter(in_window).groupBy("symbol", F.year("trade_date").alias("year"))
                   .agg(F.count("*").alias("window_days")))
    out = (grid.join(priced_ref, ["symbol", "year"], "left").join(window_days, ["symbol", "year"], "left")
           .join(ref, "year", "left")
           .select("symbol", F.col("year").cast("int"),
                   F.coalesce("days", F.lit(0)).cast("int").alias("days"),
                   (F.coalesce("ref_days", F.lit(0)) - F.coalesce("days", F.lit(0))).cast("int").alias("missing"),
                   F.coalesce("window_days", F.lit(0)).cast("int").alias("window_days")))
    return out.filter((F.col("missing") > max_missing) | (F.col("window_days") == 0))


# DuckDB statements of what resolved_prices, price_restatements and
# late_price_batches return, over a view named daily_prices.
RESOLVED_PRICES_SQL = """
SELECT symbol, trade_date, adj_close, close, volume, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                   ORDER BY loaded_at DESC, batch_id DESC) AS rn
      FROM daily_prices)
WHERE rn = 1
"""

PRICE_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT symbol, trade_date, batch_id, loaded_at, adj_close FROM daily_prices),
g AS (
  SELECT symbol, trade_date,
         first(adj_close ORDER BY loaded_at, batch_id) AS first_adj_close,
         first(adj_close ORDER BY loaded_at DESC, batch_id DESC) AS current_adj_close,
         CAST(count(DISTINCT batch_id) AS INTEGER) AS batches,
         CAST(count(DISTINCT adj_close) + max(CASE WHEN adj_close IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_values
  FROM d GROUP BY symbol, trade_date)
SELECT symbol, trade_date, first_adj_close, current_adj_close, batches, n_values AS "values"
FROM g WHERE n_values > 1
"""

LATE_PRICE_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices),
b AS (SELECT batch_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
             CAST(count(DISTINCT symbol) AS INTEGER) AS symbols, count(*) AS row_count,
             max(loaded_at) AS loaded_at
      FROM d GROUP BY batch_id),
f AS (SELECT symbol, trade_date, min(loaded_at) AS first_loaded FROM daily_prices GROUP BY symbol, trade_date),
r AS (SELECT DISTINCT d.batch_id FROM d JOIN f USING (symbol, trade_date) WHERE f.first_loaded < d.loaded_at)
SELECT b.batch_id, first_date, last_date, symbols, row_count, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - last_date AS INTEGER) AS days_late,
       r.batch_id IS NOT NULL AS redelivery
FROM b LEFT JOIN r ON b.batch_id = r.batch_id
WHERE CAST(timezone('UTC', loaded_at) AS DATE) - last_date > 31
"""
