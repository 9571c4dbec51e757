"""Reports and audits on small hand-worked panels."""
import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nordscreen.config import RATIO_COLUMNS, STATEMENT_COLUMNS, ScreenParams
from nordscreen.operators.prices import price_gaps
from nordscreen.operators.screen import combined_panel
from nordscreen.plans import jobs, reports

KEYS = "ticker string, year int, symbol string, currency string"
SCREEN = [
    ("A", 2016, "A.ST", "SEK", 8, math.inf, 0), ("A", 2017, "A.ST", "SEK", 5, 50.0, 1), ("A", 2018, "A.ST", "SEK", 8, 80.0, 0),
    ("B", 2016, "B.OL", None, 8, math.nan, 0), ("B", 2017, "B.OL", None, 3, 30.0, 0),
    ("C", 2016, None, "SEK", 7, 70.0, 0), ("C", 2018, None, "SEK", 7, 70.0, 0),
    ("A2", 2016, "A.ST", "SEK", 7, 70.0, 0),
]
RETURNS = [
    ("A.ST", 2016, 10.0, None), ("A.ST", 2017, 12.0, 0.2), ("A.ST", 2018, None, 0.0),
    ("B.OL", 2016, None, None), ("B.OL", 2017, None, None), ("B.OL", 2018, 5.0, None),
    ("^GDAXI", 2016, 100.0, None), ("^GDAXI", 2017, 110.0, 0.1), ("^GDAXI", 2018, 121.0, 0.1),
]
PRICES = [("A", "A.ST", 2016, 10.0, None, 0), ("A", "A.ST", 2017, 12.0, 0.2, 1), ("A", "A.ST", 2018, None, 0.0, 0),
          ("A2", "A.ST", 2017, 12.0, 0.2, 1), ("B", "B.OL", 2017, None, None, 0), ("B", "B.OL", 2018, 5.0, -0.1, 0)]
LISTED = [
    ("stockholm", 1, "A", "A.ST", "Alpha", "SEK", False), ("nordic", 1, "A", "A.ST", "Alpha ", "SEK", False),
    ("stockholm", 2, "A2", "A.ST", "Alpha", "SEK", False), ("oslo", 1, "B", "B.OL", "Beta", None, False),
    ("oslo", 2, None, None, "Short", None, False), ("benchmark", 0, None, "^GDAXI", None, None, True),
]
FIELDS = [("stockholm", 1, ["", "", "", "", "Banks"]), ("nordic", 1, ["", "", "", "", "Banks"]),
          ("stockholm", 2, ["", "", "", "", "Banks"]), ("oslo", 1, ["", "", "Oil"])]


@pytest.fixture()
def pipe(spark, monkeypatch):
    """Hand-made stages in place of those built from landing tables."""
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)

    screen = make(SCREEN, KEYS + ", piotroski_score int, quality_sort_key double, winner_12m int")
    universe = make(LISTED, "source string, row_no int, ticker string, symbol string, name string, currency string, is_benchmark boolean")
    units = [("A", "SEK", 12, dt.date(2016, 12, 31)), ("B", "NOK", 6, dt.date(2016, 12, 31))]
    facts = [("A", "SEK", "Key Financials", 0, dt.date(2016, 12, 31)), ("A", "SEK", "Key Financials", 1, dt.date(2017, 11, 30)),
             ("B", "EUR", "Key Financials", 0, dt.date(2016, 6, 30))]
    stages = SimpleNamespace(
        params=ScreenParams(), screen=screen, combined=screen, universe=universe,
        returns=make(RETURNS, "symbol string, year int, eoy_price double, annual_return double"),
        price_panel=make(PRICES, "ticker string, symbol string, year int, eoy_price double, annual_return double, winner_12m int"),
        exchanges=lambda: universe.filter("ticker IS NOT NULL").select("ticker", F.col("source").alias("exchange")),
        eoy=make([("A.ST", 2016), ("A.ST", 2017)], "symbol string, year int"),
        pairs=make([("A.ST", "A"), ("A.ST", "A2"), ("B.OL", "B")], "symbol string, ticker string"),
        ratios=SimpleNamespace(accepted=lambda: make([("A",)], "doc string")),
        ratio_facts=make(facts, "ticker string, currency string, section string, period_no int, period_end date"),
        statements=SimpleNamespace(
            accepted_tickers=lambda: make([("A",), ("B",)], "ticker string"),
            units=lambda: make(units, "ticker string, currency string, fiscal_year_end int, first_period_end date")),
        statement_panel=make([("A", 2016, "SEK"), ("A", 2017, "SEK"), ("A", 2018, "EUR"), ("B", 2016, None)],
                             "ticker string, year int, currency string"),
        landing=SimpleNamespace(
            listing_files=make(FIELDS, "source string, row_no int, fields array<string>"),
            ratio_payloads=make([("A",), ("X",), ("X",)], "ticker string"),
            statement_payloads=make([("A",), ("Y",)], "ticker string"),
            daily_prices=make([("A.ST",), ("Z",), ("^GDAXI",)], "symbol string")))
    for module in (reports, jobs):
        monkeypatch.setattr(module, "_pipe", lambda *_: stages)
    monkeypatch.setattr(reports.S, "piotroski_signals", lambda combined: combined)
    monkeypatch.setattr(reports.U, "listing_tsv_scan", lambda files: files)
    return stages


EXPECTED = [
    (reports.score_distribution, [(2016, 8, 2, 2, 0.5), (2016, 7, 2, 2, 0.5), (2017, 5, 1, 1, 0.5), (2017, 3, 1, 1, 0.5),
                                  (2018, 8, 1, 1, 0.5), (2018, 7, 1, 1, 0.5)]),
    # C skips a year and A2 has only one, so neither makes a pair.
    (reports.score_transitions, [(2016, 8, 5, 1), (2017, 5, 8, 1), (2016, 8, 3, 1)]),
    (reports.winner_rate_by_score, [(2016, 8, 2, 1, 0.5), (2017, 5, 1, 0, 0.0)]),
    # B has no return in 2017 and C no symbol; A.ST counts once for each of its tickers.
    (reports.score_portfolio_returns, [(2016, 2, 0.2, 0.1, 0.1)]),
    (reports.exchange_excess_returns, [
        ("stockholm", 2017, 2, 0.2, 2, 0.1, 0.1), ("stockholm", 2018, 1, 0.0, 0, 0.1, -0.1),
        ("nordic", 2017, 1, 0.2, 1, 0.1, 0.1), ("nordic", 2018, 1, 0.0, 0, 0.1, -0.1), ("oslo", 2018, 1, -0.1, 0, 0.1, -0.2)]),
    (reports.cumulative_excess_returns, [
        ("A.ST", 2017, 1.2, 1.1, 0.1, 2), ("A.ST", 2018, 1.2, 1.21, -0.01, 2),
        ("B.OL", 2017, 1.0, 1.1, -0.1, 0), ("B.OL", 2018, 1.0, 1.21, -0.21, 1)]),
    (reports.sector_score_summary, [
        ("Banks", 2016, 2, 7.5, 1.0), ("Banks", 2017, 1, 5.0, 0.0), ("Banks", 2018, 1, 8.0, 1.0), ("Oil", 2016, 1, 8.0, 1.0),
        ("Oil", 2017, 1, 3.0, 0.0), (None, 2016, 1, 7.0, 1.0), (None, 2018, 1, 7.0, 1.0)]),
    (reports.coverage_report, [("A", True, True, 2, 3), ("A2", False, False, 2, 1), ("B", False, True, 0, 2)]),
    (reports.listing_conflicts, [("A", 2, 1, 2, 1)]),
    (reports.orphan_ids, [
        ("export_without_listing", "X"), ("statements_without_listing", "Y"), ("listing_without_export", "A2"),
        ("listing_without_export", "B"), ("prices_without_listing", "Z"), ("listing_without_prices", "B.OL")]),
    (jobs.zero_return_years, [("A", "A.ST", 2018, 2017, 0.1, 0)]),
    (jobs.currency_mismatch, [("A", "SEK", "SEK", "SEK", True), ("A2", "SEK", None, None, True), ("B", None, "EUR", "NOK", False)]),
    (jobs.fiscal_year_alignment, [("A", 12, 12, 12, True), ("B", 6, 6, 12, False)]),
    (jobs.ticker_currency, [("A", "SEK", 2, 2), ("A", "EUR", 2, 1)]),
]


def same_rows(got, expected):
    def rounded(row):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    return sorted(map(rounded, got), key=repr) == sorted(map(rounded, expected), key=repr)


@pytest.mark.parametrize("job,expected", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_report_by_hand(spark, pipe, job, expected):
    got = job(spark, "").collect()
    assert same_rows(got, expected), got


def test_best_of_each_exchange(spark, pipe):
    got = reports.top_quality_by_exchange(spark, "", k=1).collect()
    best = [(2016, 1, "A", "A.ST", "SEK", math.inf), (2017, 1, "A", "A.ST", "SEK", 50.0), (2018, 1, "A", "A.ST", "SEK", 80.0)]
    assert same_rows(got, [(e, *row) for e in ("stockholm", "nordic") for row in best] + [("oslo", 2017, 1, "B", "B.OL", None, 30.0)]), got


def test_deciles_leave_out_what_is_not_finite(spark, pipe):
    keys = [float(i) for i in range(1, 11)] + [math.inf, -math.inf, math.nan]
    pipe.screen = spark.createDataFrame([(2020, k) for k in keys], "year int, value_quality_sort_key double")
    got = reports.approx_sort_key_deciles(spark, "").collect()
    assert same_rows(got, [(2020, d, 10, float(d)) for d in range(1, 10)]), got


def test_gaps_count_the_benchmarks_days(spark):
    days = [dt.date(2020, 1, d) for d in range(1, 10)] + [dt.date(2020, 12, 28)]
    priced = {"^GDAXI": days, "SIX": days[:3] + days[9:], "FIVE": days[:4] + days[9:], "EARLY": days[:9]}
    rows = [(s, d, 1.0) for s, own in priced.items() for d in own]
    got = price_gaps(spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double")).collect()
    assert same_rows(got, [("SIX", 2020, 4, 6, 1), ("EARLY", 2020, 9, 1, 0)]), got


def test_currencies_spread_over_all_years_and_gaps_become_zero(spark):
    def filled(rows, schema, columns, value):
        return spark.createDataFrame(rows, schema).select("*", *[F.lit(value).alias(c) for c in columns])

    ratios = filled([("A", 2016), ("A", 2017), ("B", 2016)], "ticker string, year int", RATIO_COLUMNS, 2.0)
    statements = filled([("A", 2017, "SEK"), ("A", 2018, "EUR"), ("B", 2015, None)], "ticker string, year int, currency string",
                        STATEMENT_COLUMNS, 3.0)
    prices = spark.createDataFrame([("A", 2016, "A.ST", 9.0, 1), ("A", 2016, "B.ST", None, 0)],
                                   "ticker string, year int, symbol string, eoy_price double, winner_12m int")
    got = combined_panel(ratios, prices, statements).select(
        "ticker", "year", "symbol", "currency", "eps", "cash", "eoy_price", "winner_12m").collect()
    expected = [("B", 2016, None, None, 2.0, 0.0, 0.0, 0)]
    for currency in ("SEK", "EUR"):
        expected += [("A", 2016, "A.ST", currency, 2.0, 0.0, 9.0, 1), ("A", 2016, "B.ST", currency, 2.0, 0.0, 0.0, 0),
                     ("A", 2017, None, currency, 2.0, 3.0, 0.0, 0)]
    assert same_rows(got, expected), got
