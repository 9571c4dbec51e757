"""Screen inputs bound by the caller, metrics named by source, duplicates left out, and yearly factors."""
import datetime as dt
import math
import os

import pytest

from nordscreen.config import bind_inputs
from nordscreen.operators.dedup import without_duplicate_columns, without_duplicate_series
from nordscreen.operators.factors import price_factors
from nordscreen.operators.labelled import labelled_metrics, source_labelled_panel
from nordscreen.plans import jobs

WIDE = "ticker string, year int, period_end date, values map<string, double>"


def test_unknown_inputs_are_refused():
    assert ("bs", "Debt", "long_term_debt") in bind_inputs({"long_term_debt": ("bs", "Debt")})[1]
    for changes in ({"debt": ("bs", "Debt")}, {"long_term_debt": ("balance", "Debt")}):
        with pytest.raises(ValueError):
            bind_inputs(changes)


def test_amounts_change_only_what_depends_on_them(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    keys = ["ticker", "year", "symbol", "currency"]
    by_default = jobs.screen(spark, tables).cache()
    assert jobs.screen_input_mapping(spark, tables, {}).exceptAll(by_default).isEmpty()
    amounts = jobs.screen_input_mapping(spark, tables).cache()
    same = [*keys, "book_value", "ebit", "eps_yield"]
    assert amounts.select(same).exceptAll(by_default.select(same)).isEmpty()
    assert amounts.count() == by_default.count()
    assert not amounts.select("enterprise_value").exceptAll(by_default.select("enterprise_value")).isEmpty()


def test_metrics_keep_apart_by_source(spark):
    wide = spark.createDataFrame([("A", 2020, None, {"RevenueSEK": 1.0, "revenue": None, "Other": 3.0})], WIDE)
    names = spark.createDataFrame([("A", "revenue", 1), ("A", "RevenueSEK", 2), ("A", "Other", 3)], "ticker string, column_name string, line_no int")
    first, second = (labelled_metrics(wide, names, ["line_no"], s) for s in "12")
    combined = spark.createDataFrame([("A", 2020, "A.ST", "SEK"), ("A", 2021, None, None)], "ticker string, year int, symbol string, currency string")
    prices = spark.createDataFrame([("A", 2020, "A.ST", None, 1)], "ticker string, year int, symbol string, eoy_price double, winner_12m int")
    got = {r.year: r["values"] for r in source_labelled_panel(combined, first, second, prices).collect()}
    assert got == {2021: {}, 2020: {"REVENUE1": 0.0, "REVENUE1#2": 1.0, "OTHER1": 3.0, "REVENUE2": 0.0, "REVENUE2#2": 1.0,
                                    "OTHER2": 3.0, "12MWINNER3": 1.0, "EOY_PRICE3": 0.0}}


def test_duplicates_are_judged_over_the_table_and_per_company(spark):
    day = dt.date(2020, 12, 31)
    rows = [("A", 2020, day, {"x": 1.0, "y": 1.0, "z": 2.0}), ("B", 2020, day, {"x": 3.0, "y": 3.0, "z": 3.0}), ("C", 2020, day, {})]
    wide = spark.createDataFrame(rows, WIDE)
    order = "ticker string, column_name string, block_no int, metric_no int, stmt_order int, moved boolean, line_no int"
    names = spark.createDataFrame([(t, c, 0, i, 1, False, i) for t in "AB" for i, c in enumerate("xyz")], order)
    columns = {r.ticker: set(r["values"]) for r in without_duplicate_columns(wide, names).collect()}
    assert columns == {"A": {"y", "z"}, "B": {"y", "z"}, "C": set()}
    series = {r.ticker: set(r["values"]) for r in without_duplicate_series(wide, names).collect()}
    assert series == {"A": {"x", "z"}, "B": {"x"}, "C": set()}


def test_factors_by_hand(spark):
    days = [dt.date(2019, 12, 30), dt.date(2020, 1, 2), dt.date(2020, 6, 1), dt.date(2020, 12, 30)]
    rows = [("A", d, p, p, 10) for d, p in zip(days, (10.0, 11.0, 0.0, 9.9))]
    rows += [("^GDAXI", d, p, p, None) for d, p in zip(days, (100.0, 120.0, 130.0, 96.0))]
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double, close double, volume long")
    first, second = price_factors(prices).orderBy("year").collect()
    assert tuple(first) == ("A", 2019, 1, None, None, None, 0.0, 100.0)
    assert (second.symbol, second.days) == ("A", 2)
    expected = (0.1, math.sqrt(0.02 * 252), 0.5, -0.1, 104.5)
    assert (second.momentum, second.volatility, second.beta, second.max_drawdown, second.traded_value) == pytest.approx(expected)
