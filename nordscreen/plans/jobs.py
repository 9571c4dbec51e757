"""Entry points: one function per job, each taking (spark, tables_dir).

``tables_dir`` holds the landing tables as ``<name>.parquet``. Every function
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.config import KEY_FINANCIALS, ScreenParams
from nordscreen.operators import prices as P
from nordscreen.operators import screen as S
from nordscreen.operators import universe as U
from nordscreen.operators import ratios as R
from nordscreen.operators import statements as ST
from nordscreen.operators.factors import price_factors as yearly_factors
from nordscreen.operators.labelled import labelled_metrics
from nordscreen.operators.labelled import source_labelled_panel as attach_metrics
from nordscreen.operators.store import VersionedTable
from nordscreen.plans.pipeline import Pipeline
from nordscreen.session import run_dir
from nordscreen.sources.tables import Landing


def _pipe(spark, tables_dir, **params) -> Pipeline:
    return Pipeline(spark, tables_dir, ScreenParams(**params))


# ------------------------------------------------------------------ listings

def listing_tsv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of non-empty tab-separated fields of the landed listing text files."""
    return U.listing_tsv_scan(Landing(spark, tables_dir).listing_files)


def listing_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fundamentals ids and quote symbols from listing files, plus benchmark rows."""
    return _pipe(spark, tables_dir).universe


def listing_html_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cells of the listed-companies table of each latest listing page."""
    return U.listing_html_extract(Landing(spark, tables_dir).listing_pages)


def listing_page_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fundamentals ids and quote symbols from the latest listing pages."""
    return U.listing_page_universe(Landing(spark, tables_dir).listing_pages)


def universe_sources_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page universe when pages yield companies, else the file universe."""
    land = Landing(spark, tables_dir)
    return U.universe_sources_merged(U.listing_page_universe(land.listing_pages),
                                     U.listing_universe(land.listing_files))


def listing_source_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies found only in pages or only in files, or with different symbols."""
    land = Landing(spark, tables_dir)
    return U.listing_source_diff(U.listing_page_universe(land.listing_pages),
                                 U.listing_universe(land.listing_files))


def listing_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each company joined and left each listing page."""
    return U.listing_membership(Landing(spark, tables_dir).listing_pages)


def symbol_to_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quote symbol and fundamentals id pairs of the listings."""
    return _pipe(spark, tables_dir).pairs


# ------------------------------------------------------------------ prices

def resolved_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per symbol and trading day across all deliveries, stored and read back."""
    table = VersionedTable(spark, run_dir(spark, "resolved-prices"), ["symbol", "trade_date"])
    return table.write(P.resolved_prices(Landing(spark, tables_dir).daily_prices))


def price_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved adjusted closes of listed symbols and the benchmark over the screen years."""
    pipe = _pipe(spark, tables_dir)
    return P.price_scan(pipe.landing.daily_prices, pipe.symbols, pipe.params)


def year_end_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved prices of the last December week of each screen year."""
    return _pipe(spark, tables_dir).window


def year_end_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean year-end price per listed symbol and screen year."""
    return _pipe(spark, tables_dir).eoy


def annual_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of year-end prices, bridging unpriced years."""
    return _pipe(spark, tables_dir).returns


def benchmark_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-years whose return beat the benchmark's by more than the margin."""
    return _pipe(spark, tables_dir).winners


def price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end price, return and winner flag per listed company and year."""
    return _pipe(spark, tables_dir).price_panel


def price_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum, volatility, beta, drawdown and traded value per listed symbol and year."""
    pipe = _pipe(spark, tables_dir)
    listed = pipe.landing.daily_prices.join(pipe.symbols, "symbol", "left_semi")
    return yearly_factors(P.resolved_prices(listed), pipe.params)


def price_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days whose adjusted close changed between deliveries."""
    return P.price_restatements(Landing(spark, tables_dir).daily_prices)


def late_price_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price deliveries that landed more than a month after their last trading day."""
    return P.late_price_batches(Landing(spark, tables_dir).daily_prices)


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbol-years missing many trading days or the whole year-end window."""
    pipe = _pipe(spark, tables_dir)
    return P.price_gaps(P.price_scan(pipe.landing.daily_prices, pipe.symbols, pipe.params), pipe.params)


def zero_return_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbol-years whose return is zero only because the year had no price."""
    from pyspark.sql import Window

    pipe = _pipe(spark, tables_dir)
    w = Window.partitionBy("ticker", "symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    bench = F.broadcast(P.benchmark_returns(pipe.returns, pipe.params.benchmark))
    return (pipe.price_panel
            .withColumn("last_priced_year", F.max(F.when(F.col("eoy_price").isNotNull(), F.col("year"))).over(w))
            .filter(F.col("eoy_price").isNull() & F.col("annual_return").isNotNull())
            .join(bench, "year", "left")
            .select("ticker", "symbol", "year", F.col("last_priced_year").cast("int"), "benchmark_return",
                    "winner_12m"))


# ------------------------------------------------------------------ key ratios

def ratio_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered, trimmed lines of each company's latest key-ratio export."""
    return _pipe(spark, tables_dir).ratios.lines().withColumnRenamed("doc", "ticker")


def ratio_section_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled blocks of CSV data rows of each latest export."""
    return _pipe(spark, tables_dir).ratios.blocks().withColumnRenamed("doc", "ticker")


def ratio_section_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export blocks that match the expected layout, with their section names."""
    return _pipe(spark, tables_dir).ratios.selected().withColumnRenamed("doc", "ticker")


def ratio_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long typed facts of every accepted latest key-ratio export."""
    return _pipe(spark, tables_dir).ratio_facts.select(*R.FACT_COLUMNS)


def ratio_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company and fiscal year with the thirteen key-ratio inputs."""
    return _pipe(spark, tables_dir).ratio_panel


def ratio_wide_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted export's facts pivoted into a map per company and fiscal year."""
    return R.ratio_wide_panel(_pipe(spark, tables_dir).ratios.facts_with_position())


def metric_label_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric label with its storage name, normalised name and currency."""
    return R.metric_label_catalog(_pipe(spark, tables_dir).ratio_facts)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose latest export or statement set cannot be used, with the rule, stored and read back."""
    table = VersionedTable(spark, run_dir(spark, "ingest-rejects"), ["ticker", "stage"])
    return table.write(_pipe(spark, tables_dir).rejects)


# ------------------------------------------------------------------ statements

def statement_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered line-item tree of every latest usable statement payload."""
    return _pipe(spark, tables_dir).statements.line_items()


def statement_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-period values of each statement line."""
    return _pipe(spark, tables_dir).statements.values()


def statement_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal-year-end month, currency and period range of each accepted company."""
    return _pipe(spark, tables_dir).statements.units()


def statement_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company and balance-sheet period with the six statement inputs."""
    return _pipe(spark, tables_dir).statement_panel.drop("period_end")


def statement_wide_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted statement set as a map of named values per company and period."""
    return ST.statement_wide_panel(_pipe(spark, tables_dir).statements)[0]


def share_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income-statement 'Basic' and 'Diluted' lines renamed to per-share and share-count."""
    return ST.share_label_split(_pipe(spark, tables_dir).statements.line_items())


def statement_item_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full title path from the root of every statement line."""
    return ST.statement_item_paths(_pipe(spark, tables_dir).statements)


def statement_title_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement line titles per statement type with company counts and depth."""
    st = _pipe(spark, tables_dir).statements
    with_data = (st.values().groupBy("ticker", "statement", "line_no")
                 .agg(F.max(F.col("value").isNotNull()).alias("has_value")))
    return (st.line_items().join(with_data, ["ticker", "statement", "line_no"], "left")
            .groupBy("statement", "title")
            .agg(F.countDistinct("ticker").alias("companies"), F.count("*").alias("lines"),
                 F.max(F.col("parent_no") == F.col("line_no")).alias("root"),
                 F.count_if(F.coalesce("has_value", F.lit(False))).alias("with_data")))


def ticker_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's reporting currencies across statement periods."""
    from pyspark.sql import Window

    panel = _pipe(spark, tables_dir).statement_panel.filter(F.col("currency").isNotNull())
    per = panel.groupBy("ticker", "currency").agg(F.countDistinct("year").cast("int").alias("years"))
    return per.withColumn("currencies", F.count("*").over(Window.partitionBy("ticker")).cast("int")) \
        .select("ticker", "currency", "currencies", "years")


# ------------------------------------------------------------------ panel and screen

def combined_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio, price and statement panels joined into one zero-filled table."""
    return _pipe(spark, tables_dir).combined


def screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation ratios, Piotroski-style signals, score and sort keys per company-year."""
    return _pipe(spark, tables_dir).screen


def screen_end_year_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen with fiscal periods keyed by the calendar year in which they end."""
    return _pipe(spark, tables_dir, year_basis="end").screen


#: Debt and current liabilities as the balance sheet's amounts; the key ratios give percentages.
BALANCE_SHEET_AMOUNTS = {
    "short_term_debt": ("bs", "Short-term debt"),
    "long_term_debt": ("bs", "Long-term debt"),
    "current_liabilities": ("bs", "Total current liabilities"),
}


def screen_input_mapping(spark: SparkSession, tables_dir: str,
                         inputs: dict[str, tuple[str, str]] = BALANCE_SHEET_AMOUNTS) -> DataFrame:
    """The screen with inputs taken from labels of the caller's choice, by default debt as amounts."""
    return Pipeline(spark, tables_dir, inputs=inputs).screen


def source_labelled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of the ratio, statement and price panels per company and year, named by source."""
    pipe = _pipe(spark, tables_dir)
    facts = pipe.ratios.facts_with_position()
    ratios = labelled_metrics(R.ratio_wide_panel(facts), R.wide_names(facts), ["block_no", "metric_no"], "1")
    statements = labelled_metrics(*ST.statement_wide_panel(pipe.statements), ["stmt_order", "line_no"], "2")
    return attach_metrics(pipe.combined, ratios, statements, pipe.price_panel)


def piotroski_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine signals, each shown separately, and their sum per company-year."""
    scored = S.piotroski_signals(_pipe(spark, tables_dir).combined)
    return scored.select(*S.PANEL_KEYS, *S.SIGNAL_COLUMNS, "piotroski_score")


def valuation_ratios_null_on_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen's valuation ratios with a zero divisor giving null."""
    out = S.valuation_ratios(_pipe(spark, tables_dir).combined, on_zero="null")
    return out.select(*S.PANEL_KEYS, *S.VALUATION_COLUMNS)


def fiscal_year_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether key-ratio and statement periods end in the same fiscal month."""
    pipe = _pipe(spark, tables_dir)
    ratio_month = (pipe.ratio_facts.filter((F.col("section") == KEY_FINANCIALS) & (F.col("period_no") == 0))
                   .groupBy("ticker").agg(F.month(F.first("period_end")).alias("ratio_month")))
    units = pipe.statements.units().select("ticker", F.col("fiscal_year_end").alias("statement_month"),
                                           F.month("first_period_end").alias("period_month"))
    return (ratio_month.join(units, "ticker")
            .select("ticker", F.col("ratio_month").cast("int"), F.col("statement_month").cast("int"),
                    F.col("period_month").cast("int"),
                    ((F.col("ratio_month") == F.col("statement_month"))
                     & (F.col("statement_month") == F.col("period_month"))).alias("aligned")))


def currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing, key-ratio and statement currency of each listed company."""
    pipe = _pipe(spark, tables_dir)
    listed = (pipe.universe.filter(F.col("ticker").isNotNull()).groupBy("ticker")
              .agg(F.min("currency").alias("listing_currency")))
    ratio = R.export_currencies(pipe.ratio_facts).withColumnRenamed("currency", "ratio_currency")
    stmt = pipe.statements.units().select("ticker", F.col("currency").alias("statement_currency"))
    out = listed.join(ratio, "ticker", "left").join(stmt, "ticker", "left")
    vals = F.filter(F.array("listing_currency", "ratio_currency", "statement_currency"), lambda x: x.isNotNull())
    return out.select("ticker", "listing_currency", "ratio_currency", "statement_currency",
                      (F.size(F.array_distinct(vals)) <= 1).alias("consistent"))


# ------------------------------------------------------------------ duplicates

def duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide ratio-panel columns that repeat a later column over the whole table."""
    from nordscreen.operators.dedup import ratio_duplicate_columns

    facts = _pipe(spark, tables_dir).ratios.facts_with_position()
    return ratio_duplicate_columns(R.ratio_wide_panel(facts), R.wide_names(facts))


def duplicate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement line items whose whole series repeats an earlier item of the company."""
    from nordscreen.operators.dedup import duplicate_series as find

    panel, names = ST.statement_wide_panel(_pipe(spark, tables_dir).statements)
    return find(panel, names)


def duplicate_free_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide ratio and statement panels without duplicate columns and series."""
    pipe = _pipe(spark, tables_dir)
    ratios = R.ratio_wide_panel(pipe.ratios.facts_with_position(), drop_duplicates=True)
    statements = ST.statement_wide_panel(pipe.statements, drop_duplicates=True)[0]
    columns = ["source", "ticker", "year", "period_end", "currency", "values"]
    return (ratios.withColumns({"source": F.lit("ratios"), "currency": F.lit(None).cast("string")}).select(*columns)
            .unionByName(statements.withColumn("source", F.lit("statements")).select(*columns)))


# ------------------------------------------------------------------ fetch history

def ratio_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each key-ratio fact with the interval it was current."""
    from nordscreen.operators.history import ratio_fact_history as history

    return history(Landing(spark, tables_dir).ratio_payloads)


def payload_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How re-fetched key-ratio exports changed between their last two versions."""
    from nordscreen.operators.history import payload_revisions as revisions

    return revisions(Landing(spark, tables_dir).ratio_payloads)


# ------------------------------------------------------------------ quarantines

def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines quarantined for having too few fields for their exchange."""
    return U.listing_rejects(Landing(spark, tables_dir).listing_files)


def statement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unusable latest statement payload with the rule it fails."""
    return _pipe(spark, tables_dir).statements.statement_rejects()
