"""Jobs that write stored tables: section, statement and unit tables, the
stored screen with its rejects, snapshots and point-in-time rebuilds.

Each (spark, tables_dir) entry point writes into a new run folder under the
cluster's shared folder (``spark.checkpoint.dir``); the library functions
below it take the store folder as an argument.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.operators import sinks
from nordscreen.operators import universe as U
from nordscreen.operators.documents import company_documents as documents_of, publish_documents
from nordscreen.operators.store import VersionedTable
from nordscreen.plans.pipeline import Pipeline
from nordscreen.session import run_dir
from nordscreen.sources.tables import Landing


def store_ratio_tables(pipe: Pipeline, root: str, prefix: str = "") -> DataFrame:
    """Upserts the accepted latest key-ratio facts into the section tables."""
    return sinks.RatioStore(pipe.spark, root).upsert(pipe.ratio_facts, prefix)


def store_statement_tables(pipe: Pipeline, root: str, prefix: str = "") -> DataFrame:
    """Upserts accepted statement sets into the statement tables and the unit table."""
    st = pipe.statements
    rows = sinks.statement_table_rows(st.accepted_lines(), st.accepted_values(), prefix, pipe.params.as_of)
    sinks.unit_store(pipe.spark, root, prefix).upsert(sinks.unit_rows(st.units()), ["ticker"])
    return sinks.statement_store(pipe.spark, root).upsert(rows, sinks.STATEMENT_KEYS)


def ratio_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-ratio sections stored as tables keyed by ticker and period, read back long."""
    return store_ratio_tables(Pipeline(spark, tables_dir), run_dir(spark, "ratio-tables"))


def statement_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements stored as tables keyed by ticker and line id with eight year columns."""
    return store_statement_tables(Pipeline(spark, tables_dir), run_dir(spark, "statement-tables"))


def unit_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal-year-end month and currency per company, stored keyed by ticker."""
    pipe = Pipeline(spark, tables_dir)
    store = sinks.unit_store(spark, run_dir(spark, "unit-table"))
    return store.upsert(sinks.unit_rows(pipe.statements.units()), ["ticker"])


def panel_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen written partitioned by year and read back."""
    path = run_dir(spark, "screen-snapshot")
    return sinks.write_snapshot(Pipeline(spark, tables_dir).screen, path)


def company_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per listed company with its screen history, written as JSON and read back."""
    pipe = Pipeline(spark, tables_dir)
    documents = documents_of(pipe.screen, pipe.universe, U.listing_sectors(pipe.landing.listing_files))
    return publish_documents(documents, run_dir(spark, "company-documents"))


def run_screen(pipe: Pipeline, root: str) -> DataFrame:
    """The whole chain in one job: writes the rejects table and the stored
    screen (a full new version each run, so rerunning on unchanged input gives
    identical tables) and returns the stored screen. Both outputs read the
    same checkpointed payload parses, so no payload is parsed twice."""
    VersionedTable(pipe.spark, f"{root}/ingest_rejects", ["ticker", "stage"]).write(pipe.rejects)
    return sinks.screen_store(pipe.spark, root).write(pipe.screen)


def raw_to_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listings, exports, statements and prices to the stored screen, with rejects."""
    return run_screen(Pipeline(spark, tables_dir), run_dir(spark, "raw-to-screen"))


def point_in_time_pipeline(spark: SparkSession, tables_dir: str, landed_by: _dt.datetime,
                           params: ScreenParams = ScreenParams()) -> Pipeline:
    """The pipeline over only the rows that had landed by ``landed_by``."""
    return Pipeline(spark, tables_dir, params, Landing(spark, tables_dir, as_of_landing=landed_by))


def point_in_time_screen(spark: SparkSession, tables_dir: str,
                         landed_by: _dt.datetime = _dt.datetime(2026, 12, 31, tzinfo=_dt.timezone.utc)
                         ) -> DataFrame:
    """The screen as it could have been computed at ``landed_by`` (by default the
    last day of the final screen year, before its year-end prices and the
    following spring's exports landed)."""
    return point_in_time_pipeline(spark, tables_dir, landed_by).screen


def screen_table_upsert(stored_root: str, new: DataFrame) -> DataFrame:
    """Merges a freshly computed screen into the stored screen table as a new version."""
    return sinks.screen_store(new.sparkSession, stored_root).upsert(new)


def changed_scope(spark: SparkSession, tables_dir: str, since: _dt.datetime) -> DataFrame:
    """Tickers touched by rows that landed at or after ``since``: new fetches of
    their exports or statements, new listing files naming them, and new price
    deliveries of their symbols."""
    land = Landing(spark, tables_dir)
    new_ratio = land.ratio_payloads.filter(F.col("fetched_at") >= F.lit(since)).select("ticker")
    new_stmt = land.statement_payloads.filter(F.col("fetched_at") >= F.lit(since)).select("ticker")
    full = Pipeline(spark, tables_dir)
    new_files = Landing(spark, tables_dir).listing_files.filter(F.col("landed_at") >= F.lit(since))
    from nordscreen.operators.universe import listing_universe

    new_listed = listing_universe(new_files).filter(F.col("ticker").isNotNull()).select("ticker")
    new_symbols = land.daily_prices.filter(F.col("loaded_at") >= F.lit(since)).select("symbol").distinct()
    # The stored screen holds no benchmark-relative column, so only deliveries
    # of a company's own symbols touch it.
    by_price = full.pairs.join(new_symbols, "symbol", "left_semi").select("ticker")
    return new_ratio.unionByName(new_stmt).unionByName(new_listed).unionByName(by_price).distinct()


class ScopedLanding(Landing):
    """The landing tables restricted to what a set of tickers' screen rows read:
    their exports and statements, and the prices of the symbols they are
    listed under (listing files stay whole, so symbol pairs are complete)."""

    def __init__(self, spark: SparkSession, base_dir: str, tickers: DataFrame):
        super().__init__(spark, base_dir)
        self.tickers = tickers

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name in ("ratio_payloads", "statement_payloads"):
            return df.join(self.tickers, "ticker", "left_semi")
        if name == "daily_prices":
            full = Pipeline(self.spark, self.base_dir)
            symbols = full.pairs.join(self.tickers, "ticker", "left_semi").select("symbol")
            return df.join(symbols, "symbol", "left_semi")
        return df


def refresh_screen(spark: SparkSession, tables_dir: str, stored_root: str, since: _dt.datetime) -> DataFrame:
    """Refreshes the stored screen after rows landed at or after ``since``.

    Only tickers touched by new rows are recomputed, from inputs restricted to
    those tickers (their payloads are the only ones parsed); their stored rows
    are replaced by what the full inputs now produce (so rows no longer
    produced disappear) and all other stored rows stay.
    """
    scope = changed_scope(spark, tables_dir, since)
    fresh = Pipeline(spark, tables_dir, landing=ScopedLanding(spark, tables_dir, scope)).screen
    return sinks.screen_store(spark, stored_root).delete_and_upsert(fresh, scope, ["ticker"])
