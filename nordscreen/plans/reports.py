"""Reports over the screen, the price panel and the landing tables.

Rankings, score statistics, back-tests against the benchmark, approximate
statistics and data-quality audits. Each function takes (spark, tables_dir).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.functions import whole_days_between
from nordscreen.operators import prices as P
from nordscreen.operators import screen as S
from nordscreen.operators import universe as U
from nordscreen.operators.ranking import equal_groups, top_k_per_group
from nordscreen.plans.pipeline import Pipeline
from nordscreen.sources.tables import LANDING_TABLES, Landing


def _pipe(spark, tables_dir) -> Pipeline:
    return Pipeline(spark, tables_dir, ScreenParams())


def _next_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairs each row with the row of the same (ticker, symbol, currency) for the
    next calendar year (nulls in the keys compare equal), as ``next_<col>``."""
    w = Window.partitionBy(*S.SERIES_KEYS).orderBy("year")
    out = df.withColumn("next_year", F.lead("year").over(w))
    for c in cols:
        out = out.withColumn(f"next_{c}", F.lead(c).over(w))
    return out.filter(F.col("next_year") == F.col("year") + 1)


# ------------------------------------------------------------------ rankings

def top_value_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per year, the k screen rows with the highest value-quality sort key."""
    rows = _pipe(spark, tables_dir).screen.filter(~F.isnan("value_quality_sort_key"))
    order = [F.col("value_quality_sort_key").desc_nulls_last(), F.col("ticker").asc_nulls_first(),
             F.col("symbol").asc_nulls_first(), F.col("currency").asc_nulls_first()]
    ranked = top_k_per_group(rows, ["year"], order, k, ["ticker", "symbol", "currency"])
    return ranked.select("year", "rank", "ticker", "symbol", "currency", "piotroski_score",
                         "value_quality_sort_key")


def top_quality_by_exchange(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per exchange and year, the k companies with the highest quality sort key."""
    pipe = _pipe(spark, tables_dir)
    rows = (pipe.screen.filter(~F.isnan("quality_sort_key"))
            .join(pipe.exchanges(), "ticker"))
    order = [F.col("quality_sort_key").desc_nulls_last(), F.col("ticker").asc_nulls_first(),
             F.col("symbol").asc_nulls_first(), F.col("currency").asc_nulls_first()]
    ranked = top_k_per_group(rows, ["exchange", "year"], order, k, ["ticker", "symbol", "currency"])
    return ranked.select("exchange", "year", "rank", "ticker", "symbol", "currency", "quality_sort_key")


# ------------------------------------------------------------------ score statistics

def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen rows and companies per year and score, with the share of the year."""
    counts = (_pipe(spark, tables_dir).screen.groupBy("year", "piotroski_score")
              .agg(F.count("*").alias("rows"), F.countDistinct("ticker").alias("tickers")))
    per_year = F.sum("rows").over(Window.partitionBy("year"))
    return counts.select("year", "piotroski_score", "rows", "tickers", (F.col("rows") / per_year).alias("share"))


def score_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many company series move from each score to each score one year later."""
    paired = _next_row(_pipe(spark, tables_dir).screen, ["piotroski_score"])
    return (paired.groupBy("year", F.col("piotroski_score").alias("from_score"),
                           F.col("next_piotroski_score").alias("to_score"))
            .agg(F.count("*").alias("pairs")))


def sector_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen scores per listing sector and year."""
    pipe = _pipe(spark, tables_dir)
    sectors = (pipe.universe.filter(F.col("ticker").isNotNull()).select("source", "row_no", "ticker")
               .join(U.listing_sectors(pipe.landing.listing_files), ["source", "row_no"])
               .select("ticker", "sector").distinct())
    rows = pipe.screen.join(sectors, "ticker", "left")
    return (rows.groupBy("sector", "year")
            .agg(F.countDistinct("ticker").alias("tickers"),
                 F.avg("piotroski_score").alias("mean_score"),
                 F.avg((F.col("piotroski_score") >= 7).cast("double")).alias("high_share")))


# ------------------------------------------------------------------ back-tests

def winner_rate_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of companies of each score that beat the benchmark the following year."""
    pipe = _pipe(spark, tables_dir)
    scored = S.piotroski_signals(pipe.combined).filter(F.col("symbol").isNotNull())
    paired = _next_row(scored, ["winner_12m"])
    return (paired.groupBy("year", "piotroski_score")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("next_winner_12m") == 1).alias("winners"))
            .withColumn("winner_rate", F.col("winners") / F.col("rows")))


def score_portfolio_returns(spark: SparkSession, tables_dir: str, min_score: int = 7) -> DataFrame:
    """Equal-weighted next-year return of high-score companies against the benchmark."""
    pipe = _pipe(spark, tables_dir)
    members = (pipe.screen.filter((F.col("piotroski_score") >= min_score) & F.col("symbol").isNotNull())
               .select("ticker", "symbol", "year").distinct())
    nxt = pipe.returns.select("symbol", (F.col("year") - 1).alias("year"),
                              F.col("annual_return").alias("next_return"))
    bench = F.broadcast(P.benchmark_returns(pipe.returns, pipe.params.benchmark)
                        .select((F.col("year") - 1).alias("year"), "benchmark_return"))
    held = members.join(nxt, ["symbol", "year"]).filter(F.col("next_return").isNotNull())
    return (held.groupBy("year").agg(F.count("*").alias("members"), F.avg("next_return").alias("portfolio_return"))
            .join(bench, "year", "left")
            .withColumn("excess", F.col("portfolio_return") - F.col("benchmark_return"))
            .select("year", "members", "portfolio_return", "benchmark_return", "excess"))


RANKED_MEASURES = ["book_to_market", "ebitda_yield", "ebit_yield", "eps_yield", "roce", "piotroski_score",
                   "quality_sort_key", "value_quality_sort_key"]


def measure_return_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year return of the fifths of all companies by each measure and year, and its excess over the benchmark."""
    pipe = _pipe(spark, tables_dir)
    following = pipe.returns.withColumn("year", F.col("year") - 1)
    bench = F.broadcast(P.benchmark_returns(following, pipe.params.benchmark))
    held = following.filter("annual_return IS NOT NULL").select("symbol", "year", F.col("annual_return").alias("next_return"))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in RANKED_MEASURES]))
    rows = (pipe.screen.join(held, ["symbol", "year"]).select("ticker", "symbol", "currency", "year", "next_return", measures.alias("m"))
            .select("m.*", "ticker", "symbol", "currency", "year", "next_return").filter(F.abs("value") < float("inf")))
    fifths = equal_groups(rows, ["measure", "year"], ["value", "ticker", "symbol", "currency"], 5, "quintile")
    return (fifths.groupBy("measure", "year", "quintile").agg(F.count("*").alias("members"), F.avg("next_return").alias("mean_return"))
            .join(bench, "year", "left")
            .select("measure", "year", "quintile", "members", "mean_return", (F.col("mean_return") - F.col("benchmark_return")).alias("excess")))


def exchange_excess_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange's mean yearly stock return against the benchmark's."""
    pipe = _pipe(spark, tables_dir)
    rows = pipe.price_panel.filter(F.col("annual_return").isNotNull()).join(pipe.exchanges(), "ticker")
    bench = F.broadcast(P.benchmark_returns(pipe.returns, pipe.params.benchmark))
    return (rows.groupBy("exchange", "year")
            .agg(F.countDistinct("ticker", "symbol").alias("symbols"), F.avg("annual_return").alias("mean_return"),
                 F.count_if(F.col("winner_12m") == 1).alias("winners"))
            .join(bench, "year", "left")
            .withColumn("excess", F.col("mean_return") - F.col("benchmark_return"))
            .select("exchange", "year", "symbols", "mean_return", "winners", "benchmark_return", "excess"))


def cumulative_excess_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded growth of each listed symbol against the benchmark's."""
    pipe = _pipe(spark, tables_dir)
    first = pipe.params.first_year
    w = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    grown = (pipe.returns
             .withColumn("_factors", F.collect_list(
                 F.when(F.col("year") > first, 1 + F.coalesce("annual_return", F.lit(0.0)))).over(w))
             .withColumn("growth", F.aggregate("_factors", F.lit(1.0), lambda acc, x: acc * x))
             .withColumn("priced_years", F.count("eoy_price").over(w).cast("int"))
             .filter(F.col("year") > first))
    bench = F.broadcast(grown.filter(F.col("symbol") == pipe.params.benchmark)
                        .select("year", F.col("growth").alias("benchmark_growth")))
    return (grown.filter(F.col("symbol") != pipe.params.benchmark).join(bench, "year", "left")
            .select("symbol", "year", "growth", "benchmark_growth",
                    (F.col("growth") - F.col("benchmark_growth")).alias("excess_growth"), "priced_years"))


# ------------------------------------------------------------------ approximate statistics

def approx_symbols_per_year(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the symbols priced in each calendar year."""
    prices = P.resolved_prices(Landing(spark, tables_dir).daily_prices).filter(F.col("adj_close").isNotNull())
    return (prices.groupBy(F.year("trade_date").alias("year"))
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate")))


def approx_return_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of listed symbols' annual returns."""
    pipe = _pipe(spark, tables_dir)
    rows = pipe.returns.filter((F.col("symbol") != pipe.params.benchmark) & F.col("annual_return").isNotNull())
    q = F.percentile_approx("annual_return", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("year").agg(F.count("*").alias("n"), q.alias("q"))
            .select("year", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")))


def approx_sort_key_deciles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate decile boundaries of the finite value-quality sort keys per year."""
    key = F.col("value_quality_sort_key")
    finite = ~F.isnan(key) & (F.abs(key) != F.lit(float("inf")))
    rows = _pipe(spark, tables_dir).screen.filter(finite)
    q = F.percentile_approx(key, [d / 10 for d in range(1, 10)], accuracy)
    return (rows.groupBy("year").agg(F.count("*").alias("n"), q.alias("q"))
            .select("year", F.posexplode("q").alias("d", "boundary"), "n")
            .select("year", (F.col("d") + 1).cast("int").alias("decile"), "n", "boundary"))


# ------------------------------------------------------------------ audits

def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which screen inputs each listed company has."""
    pipe = _pipe(spark, tables_dir)
    tickers = pipe.universe.filter(F.col("ticker").isNotNull()).select("ticker").distinct()
    ratio_ok = pipe.ratios.accepted().select(F.col("doc").alias("ticker"), F.lit(True).alias("ratio_ok"))
    stmt_ok = pipe.statements.accepted_tickers().withColumn("statements_ok", F.lit(True))
    priced = (pipe.eoy.join(pipe.pairs, "symbol").groupBy("ticker")
              .agg(F.countDistinct("year").cast("int").alias("priced_years")))
    rows = pipe.screen.groupBy("ticker").agg(F.count("*").alias("screen_rows"))
    return (tickers.join(ratio_ok, "ticker", "left").join(stmt_ok, "ticker", "left")
            .join(priced, "ticker", "left").join(rows, "ticker", "left")
            .select("ticker", F.coalesce("ratio_ok", F.lit(False)).alias("ratio_ok"),
                    F.coalesce("statements_ok", F.lit(False)).alias("statements_ok"),
                    F.coalesce("priced_years", F.lit(0)).alias("priced_years"),
                    F.coalesce("screen_rows", F.lit(0)).cast("bigint").alias("screen_rows")))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of each landing table.

    One chain of aggregations per table: copies per distinct row, then distinct
    rows per first-column value, then the table totals. Documents are compared
    by their SHA-256, so their texts are not shuffled.
    """
    land = Landing(spark, tables_dir)
    parts = []
    for name in LANDING_TABLES:
        df = land.table(name)
        first = df.columns[0]
        texts = [c for c, kind in df.dtypes[1:] if kind in ("string", "binary")]
        df = df.withColumns({c: F.sha2(c, 256) for c in texts})
        copies = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        per_key = copies.groupBy(first).agg(F.count("*").alias("n"), F.sum("copies").alias("rows"))
        parts.append(per_key.agg(F.sum("rows").alias("row_count"), F.sum("n").alias("distinct_rows"),
                                 F.count_if(F.col("n") > 1).alias("repeated_keys"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                             F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                             (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                             .cast("bigint").alias("extra_copies"),
                             F.col("repeated_keys").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose listing rows disagree on symbol, name or currency."""
    rows = _pipe(spark, tables_dir).universe.filter(F.col("ticker").isNotNull())
    return (rows.groupBy("ticker")
            .agg(F.countDistinct("source").cast("int").alias("sources"),
                 F.countDistinct("symbol").cast("int").alias("symbols"),
                 F.countDistinct("name").cast("int").alias("names"),
                 F.countDistinct("currency").cast("int").alias("currencies"))
            .filter((F.col("symbols") > 1) | (F.col("names") > 1) | (F.col("currencies") > 1)))


def orphan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in one source but missing from the source that should match it."""
    pipe = _pipe(spark, tables_dir)
    land = pipe.landing
    u = pipe.universe.filter(F.col("ticker").isNotNull()).select(F.col("ticker").alias("id")).distinct()
    s = (pipe.universe.filter(~F.col("is_benchmark") & F.col("symbol").isNotNull())
         .select(F.col("symbol").alias("id")).distinct())
    exports = land.ratio_payloads.select(F.col("ticker").alias("id")).distinct()
    stmts = land.statement_payloads.select(F.col("ticker").alias("id")).distinct()
    priced = land.daily_prices.select(F.col("symbol").alias("id")).distinct()

    def kind(df, name):
        return df.select(F.lit(name).alias("kind"), "id")

    return (kind(exports.join(u, "id", "left_anti"), "export_without_listing")
            .unionByName(kind(stmts.join(u, "id", "left_anti"), "statements_without_listing"))
            .unionByName(kind(u.join(exports, "id", "left_anti"), "listing_without_export"))
            .unionByName(kind(priced.filter(F.col("id") != pipe.params.benchmark).join(s, "id", "left_anti"),
                              "prices_without_listing"))
            .unionByName(kind(s.join(priced, "id", "left_anti"), "listing_without_prices")))


def stale_payloads(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                   max_age_days: int = 365) -> DataFrame:
    """Companies whose latest fundamentals fetch is older than a year before as_of."""
    as_of = as_of or _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)
    land = Landing(spark, tables_dir)
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {max_age_days} DAYS")
    ratios = land.ratio_payloads.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at")) \
        .withColumn("kind", F.lit("ratios"))
    stmts = land.statement_payloads.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at")) \
        .withColumn("kind", F.lit("statements"))
    return (ratios.unionByName(stmts).filter(F.col("last_fetched_at") < cutoff)
            .select("ticker", "kind", "last_fetched_at",
                    whole_days_between(F.col("last_fetched_at"), F.lit(as_of)).alias("age_days")))


def winner_signal_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a company beats the benchmark next year, learned from the screen."""
    from nordscreen.operators.model import winner_signal_model as fit_and_score

    pipe = _pipe(spark, tables_dir)
    return fit_and_score(pipe.screen, pipe.combined)


# DuckDB statements of what stale_payloads and duplicate_landings return, over
# views named after the landing tables.
STALE_PAYLOADS_SQL = """
WITH last AS (
  SELECT ticker, 'ratios' AS kind, max(fetched_at) AS last_fetched_at FROM ratio_payloads GROUP BY ticker
  UNION ALL
  SELECT ticker, 'statements' AS kind, max(fetched_at) AS last_fetched_at FROM statement_payloads GROUP BY ticker)
SELECT ticker, kind, last_fetched_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_fetched_at)) / 86400000000.0)
            AS INTEGER) AS age_days
FROM last
WHERE last_fetched_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
"""

DUPLICATE_LANDINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS extra_copies,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys"""
    for table, key in [("listing_files", "source"), ("listing_pages", "url"), ("ratio_payloads", "ticker"),
                       ("statement_payloads", "ticker"), ("daily_prices", "symbol")])
