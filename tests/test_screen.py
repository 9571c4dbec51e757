"""The screen on a hand-worked three-year company, infinities included."""
import math

from pyspark.sql import functions as F

from nordscreen.config import RATIO_COLUMNS, STATEMENT_COLUMNS
from nordscreen.operators.screen import COMBINED_COLUMNS, screen, valuation_ratios

INPUTS = {
    "basic_shares": [100, 100, 100], "book_value_per_share": [5, 6, 6], "eoy_price": [10, 12, 0],
    "short_term_debt": [50, 50, 50], "long_term_debt": [200, 150, 150], "cash": [250, 200, 200],
    "ebitda": [120, 180, -30], "revenue": [900, 1000, 700], "operating_expenses": [800, 850, 760],
    "eps": [0.5, 0.6, -0.4], "assets": [1000, 1100, 800], "current_liabilities": [200, 200, 200],
    "roa": [5, 6, -5], "operating_cash_flow": [80, 90, -10], "net_income": [50, 60, -40],
    "current_ratio": [1.5, 1.6, 1.2], "shares_mil": [100, 100, 110], "gross_margin": [40, 41, 35],
    "asset_turnover": [0.9, 1.0, 0.8], "roic": [10, 12, -4],
}


def panel(spark):
    rows = []
    for i, year in enumerate([2014, 2015, 2016]):
        r = {"ticker": "X", "year": year, "symbol": "X.ST", "currency": "SEK", "winner_12m": 0}
        r.update({k: float(v[i]) for k, v in INPUTS.items()})
        rows.append(r)
    cols = COMBINED_COLUMNS
    schema = ", ".join(f"{c} {'string' if c in ('ticker', 'symbol', 'currency') else 'int' if c in ('year', 'winner_12m') else 'double'}"
                       for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_worked_screen(spark):
    out = {r.year: r for r in screen(panel(spark)).collect()}
    a, b, c = out[2014], out[2015], out[2016]
    assert (a.book_value, b.book_value, c.book_value) == (500, 600, 600)
    assert (a.enterprise_value, b.enterprise_value, c.enterprise_value) == (1000, 1200, 0)
    assert a.book_to_market == 0.5 and b.book_to_market == 0.5 and c.book_to_market == math.inf
    assert a.ebitda_yield == 0.12 and b.ebitda_yield == 0.15 and c.ebitda_yield == -math.inf
    assert (a.ebit, b.ebit, c.ebit) == (100, 150, -60)
    assert a.ebit_yield == 0.1 and b.ebit_yield == 0.125 and c.ebit_yield == -math.inf
    assert math.isclose(a.eps_yield, 0.05) and math.isclose(b.eps_yield, 0.05) and c.eps_yield == -math.inf
    assert math.isclose(a.roce, 0.15) and math.isclose(b.roce, 0.2) and math.isclose(c.roce, -0.05)
    assert (a.signals, b.signals, c.signals) == ("110100000", "111111111", "000100000")
    assert (a.piotroski_score, b.piotroski_score, c.piotroski_score) == (3, 9, 1)
    assert (a.quality_sort_key, b.quality_sort_key, c.quality_sort_key) == (30, 108, -4)
    assert math.isclose(a.value_quality_sort_key, 3.6) and math.isclose(b.value_quality_sort_key, 16.2)
    assert c.value_quality_sort_key == math.inf


def test_score_is_sum_of_signals(spark):
    rows = screen(panel(spark)).collect()
    assert all(sum(int(ch) for ch in r.signals) == r.piotroski_score for r in rows)


def test_null_on_zero_has_no_infinity(spark):
    out = valuation_ratios(panel(spark), on_zero="null").filter(F.col("year") == 2016).first()
    assert out.book_to_market is None and out.ebitda_yield is None and out.eps_yield is None


def test_missing_inputs_score_zero_then_one(spark):
    df = panel(spark)
    zeroed = df.select(*[F.lit(0.0).alias(c) if c in RATIO_COLUMNS + STATEMENT_COLUMNS + ["eoy_price"]
                         else F.col(c) for c in df.columns])
    scores = [r.piotroski_score for r in screen(zeroed).orderBy("year").collect()]
    assert scores == [0, 1, 1]
