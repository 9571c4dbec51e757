"""Analyses around the screen: a simulated portfolio, related symbols, figures
reported twice, and what changed the screen. Each takes (spark, tables_dir)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.operators import peers, portfolio, reconciliation
from nordscreen.operators.history import screen_changes
from nordscreen.operators.prices import resolved_prices
from nordscreen.operators.ratios import export_currencies, ratio_wide_panel
from nordscreen.operators.statements import statement_wide_panel
from nordscreen.plans.pipeline import Pipeline
from nordscreen.plans.storage_jobs import point_in_time_pipeline
from nordscreen.session import shared_dir

#: Tables whose new rows can change the screen.
SCREEN_SOURCES = ["daily_prices", "listing_files", "ratio_payloads", "statement_payloads"]


def _listed_prices(pipe: Pipeline) -> DataFrame:
    """Resolved prices of the listed symbols and the benchmark, written once for the steps that read them."""
    shared_dir(pipe.spark)
    return (resolved_prices(pipe.landing.daily_prices.join(pipe.symbols, "symbol", "left_semi"))
            .select("symbol", "trade_date", "adj_close").checkpoint())


def portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value of the screen's 30 best companies, renewed every July, beside the benchmark's."""
    pipe = Pipeline(spark, tables_dir, ScreenParams(year_basis="end"))
    ranked = pipe.screen.select("symbol", "year", F.col("value_quality_sort_key").alias("sort_key"))
    return portfolio.portfolio_backtest(_listed_prices(pipe), ranked, pipe.params)


def return_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed symbol the five others whose daily returns moved most like its own."""
    pipe = Pipeline(spark, tables_dir)
    return peers.return_peers(peers.daily_returns(_listed_prices(pipe), pipe.symbols, pipe.params))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six figures as the key-ratio exports and as the statements give them, with their difference and scale."""
    pipe = Pipeline(spark, tables_dir)
    facts = pipe.ratios.facts_with_position()
    currencies = export_currencies(facts).withColumnRenamed("currency", "export_currency")
    return reconciliation.source_reconciliation(ratio_wide_panel(facts), statement_wide_panel(pipe.statements)[0], currencies)


def screen_change_causes(spark: SparkSession, tables_dir: str,
                         first: _dt.datetime = _dt.datetime(2026, 12, 15, tzinfo=_dt.timezone.utc),
                         second: _dt.datetime = _dt.datetime(2027, 7, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Screen rows that differ between two moments, and the tables whose new rows alone alter them.

    Payloads are parsed once for each moment; the screens that take a single
    table as of the second moment share these parses.
    """
    shared_dir(spark)
    before, after = (point_in_time_pipeline(spark, tables_dir, moment) for moment in (first, second))
    alone = {table: before.with_table_of(after, table).screen.checkpoint() for table in SCREEN_SOURCES}
    return screen_changes(before.screen.checkpoint(), after.screen.checkpoint(), alone)
