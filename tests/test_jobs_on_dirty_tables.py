"""Every job on the small dirty copy of the tables (nulls, repeated rows and
repeated keys): it runs, has the expected columns, and its key is unique."""
import os

import pytest
from pyspark.sql import functions as F

from nordscreen.plans import jobs, reports, storage_jobs

SCREEN_KEY = ["ticker", "year", "symbol", "currency"]
CASES = [
    (jobs.listing_tsv_scan, ["source", "row_no"]),
    (jobs.listing_universe, ["source", "row_no"]),
    (jobs.listing_html_extract, ["url", "row_no"]),
    (jobs.listing_page_universe, ["url", "row_no"]),
    (jobs.universe_sources_merged, ["source", "row_no"]),
    (jobs.listing_source_diff, ["ticker"]),
    (jobs.symbol_to_ticker, ["symbol", "ticker"]),
    (jobs.price_scan, ["symbol", "trade_date"]),
    (jobs.year_end_window, ["symbol", "trade_date"]),
    (jobs.year_end_price, ["symbol", "year"]),
    (jobs.annual_return, ["symbol", "year"]),
    (jobs.benchmark_winner, ["symbol", "year"]),
    (jobs.price_panel, ["ticker", "symbol", "year"]),
    (jobs.price_gaps, ["symbol", "year"]),
    (jobs.zero_return_years, ["ticker", "symbol", "year"]),
    (jobs.ratio_export_lines, ["ticker", "line_no"]),
    (jobs.ratio_section_split, ["ticker", "block_no", "row_no"]),
    (jobs.ratio_section_select, ["ticker", "block_no"]),
    (jobs.ratio_facts, ["ticker", "section", "metric_no", "period_no"]),
    (jobs.ratio_panel, ["ticker", "year"]),
    (jobs.ratio_wide_panel, ["ticker", "year"]),
    (jobs.metric_label_catalog, ["section", "metric"]),
    (jobs.ingest_rejects, ["ticker", "stage"]),
    (jobs.statement_line_items, ["ticker", "statement", "line_no"]),
    (jobs.statement_values, ["ticker", "statement", "line_no", "period_no"]),
    (jobs.statement_units, ["ticker"]),
    (jobs.statement_panel, ["ticker", "year"]),
    (jobs.statement_wide_panel, ["ticker", "year"]),
    (jobs.share_label_split, ["ticker", "line_no"]),
    (jobs.statement_item_paths, ["ticker", "statement", "line_no"]),
    (jobs.statement_title_catalog, ["statement", "title"]),
    (jobs.ticker_currency, ["ticker", "currency"]),
    (jobs.combined_panel, SCREEN_KEY),
    (jobs.screen, SCREEN_KEY),
    (jobs.screen_end_year_basis, SCREEN_KEY),
    (jobs.piotroski_score, SCREEN_KEY),
    (jobs.valuation_ratios_null_on_zero, SCREEN_KEY),
    (jobs.fiscal_year_alignment, ["ticker"]),
    (jobs.currency_mismatch, ["ticker"]),
    (jobs.duplicate_columns, ["column_name"]),
    (jobs.duplicate_series, ["ticker", "column_name"]),
    (jobs.ratio_fact_history, ["ticker", "section", "metric_no", "period_no", "valid_from"]),
    (jobs.payload_revisions, ["ticker"]),
    (reports.top_value_quality, ["year", "rank"]),
    (reports.top_quality_by_exchange, ["exchange", "year", "rank"]),
    (reports.score_distribution, ["year", "piotroski_score"]),
    (reports.score_transitions, ["year", "from_score", "to_score"]),
    (reports.sector_score_summary, ["sector", "year"]),
    (reports.winner_rate_by_score, ["year", "piotroski_score"]),
    (reports.score_portfolio_returns, ["year"]),
    (reports.exchange_excess_returns, ["exchange", "year"]),
    (reports.cumulative_excess_returns, ["symbol", "year"]),
    (reports.approx_symbols_per_year, ["year"]),
    (reports.approx_return_quantiles, ["year"]),
    (reports.approx_sort_key_deciles, ["year", "decile"]),
    (reports.coverage_report, ["ticker"]),
    (reports.listing_conflicts, ["ticker"]),
    (reports.orphan_ids, ["kind", "id"]),
    (storage_jobs.ratio_table_upsert, ["table_name", "ticker", "period", "column_name"]),
    (storage_jobs.statement_table_upsert, ["table_name", "ticker", "id"]),
    (storage_jobs.unit_table_upsert, ["ticker"]),
    (storage_jobs.panel_snapshot, SCREEN_KEY),
    (storage_jobs.raw_to_screen, SCREEN_KEY),
    (storage_jobs.point_in_time_screen, SCREEN_KEY),
]


@pytest.mark.parametrize("job,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_key_is_unique(spark, odd_dir, job, key):
    df = job(spark, odd_dir)
    assert set(key) <= set(df.columns)
    dupes = df.groupBy(*key).count().filter(F.col("count") > 1)
    assert dupes.count() == 0


def test_screen_rows_follow_ratio_panel(spark, odd_dir):
    panel = jobs.ratio_panel(spark, odd_dir).select("ticker", "year").distinct()
    rows = jobs.screen(spark, odd_dir).select("ticker", "year").distinct()
    assert rows.subtract(panel).count() == 0 and panel.subtract(rows).count() == 0


def test_point_in_time_after_everything_equals_screen(spark, odd_dir):
    import datetime as dt

    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = storage_jobs.point_in_time_pipeline(spark, odd_dir, late).screen
    b = jobs.screen(spark, odd_dir)
    na = a.na.fill("x").fillna(-1.0)
    nb = b.na.fill("x").fillna(-1.0)
    assert na.exceptAll(nb).count() == 0 and nb.exceptAll(na).count() == 0
