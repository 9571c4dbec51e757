"""Rows that are short, unclosed or half written don't stop or change a job."""
import datetime as dt

from pyspark.sql import functions as F

from nordscreen.functions.symbols import fundamentals_id, quote_symbol
from nordscreen.operators.model import winner_examples
from nordscreen.operators.prices import resolved_prices
from nordscreen.sources.html_extract import listing_rows


def test_short_listing_rows_give_null_ids(spark):
    rows = [("oslo", ["A"]), ("stockholm", ["A", "B C"]), ("stockholm", ["A", "B C", "SEK", "SE1"])]
    got = spark.createDataFrame(rows, "source string, fields array<string>").select(
        fundamentals_id(F.col("source"), F.col("fields")), quote_symbol(F.col("source"), F.col("fields"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("SE1", "B-C.ST")]


def test_listing_rows_without_end_tags():
    page = "<table id=listedCompanies><tr><th>Name<th>Symbol<th>Link<tr><td>A<td>B<td>x<tr><td>C</td><td>D<td>x</table>"
    assert listing_rows(page) == [["A", "B"], ["C", "D"]]


def test_pairs_keep_missing_currencies(spark):
    keys = "ticker string, year int, symbol string, currency string"
    rows = [("A", y, "A.ST", c) for y in (2020, 2021, 2022) for c in (None, "SEK")]
    screen = spark.createDataFrame(rows, keys)
    combined = spark.createDataFrame([(*r, r[1] == 2021) for r in rows], keys + ", winner_12m boolean")
    got = {(r.year, r.currency): r.label for r in winner_examples(screen, combined).collect()}
    assert got == {(2020, None): 1, (2020, "SEK"): 1, (2021, None): 0, (2021, "SEK"): 0}


def test_latest_delivery_wins_and_its_nulls_stay(spark):
    day, early, late = dt.date(2024, 1, 2), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1, 0, 0, 0, 1)
    rows = [("A", day, 1.0, 1.0, 5, 9, early), ("A", day, 2.0, None, None, 3, late), ("A", day, 3.0, 3.0, 6, 2, late)]
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double, close double, volume long, batch_id long, loaded_at timestamp")
    assert [tuple(r) for r in resolved_prices(prices).collect()] == [("A", day, 2.0, None, None, 3)]
