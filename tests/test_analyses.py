"""Simulated portfolio, return peers, reconciled figures and causes of screen changes against plain versions."""
import datetime as dt
import math
import random

import numpy as np
import pytest

from nordscreen.config import ScreenParams
from nordscreen.operators.peers import daily_returns, return_peers
from nordscreen.operators.portfolio import portfolio_backtest
from nordscreen.operators.reconciliation import source_reconciliation
from nordscreen.plans import analyses, storage_jobs

INDEX = "^GDAXI"
PRICES = "symbol string, trade_date date, adj_close double"


def walks(rng, symbols, first, n_days, missing):
    """Made-up prices: {symbol: {date: price}}."""
    out = {}
    for symbol in symbols:
        price, out[symbol] = 100.0, {}
        for i in range(n_days):
            price *= 1 + rng.uniform(-0.05, 0.05)
            if symbol == INDEX or rng.random() >= missing:
                out[symbol][first + dt.timedelta(i)] = price
    return out


def table(spark, prices):
    return spark.createDataFrame([(s, d, p) for s, days in prices.items() for d, p in days.items()], PRICES)


def simulated(prices, keys, holdings):
    rows, shares, last, value = [], {}, {}, 1.0
    for day in sorted({d for days in prices.values() for d in days}):
        last |= {s: days[day] for s, days in prices.items() if day in days}
        if day not in prices[INDEX]:
            continue
        bought = None
        if shares:
            value = sum(n * last[s] for s, n in shares.items())
        if day.month == 7 and not any(d.month == 7 and d.year == day.year and d < day for d in prices[INDEX]):
            best = {}
            for s, year, key in keys:
                if year == day.year - 1 and day in prices.get(s, {}) and key is not None and math.isfinite(key):
                    best[s] = max(key, best.get(s, -math.inf))
            picked = sorted(best, key=lambda s: (-best[s], s))[:holdings]
            if picked:
                old = {s: n * last[s] / value for s, n in shares.items()}
                bought = sum(max(0.0, 1 / len(picked) - old.get(s, 0.0)) for s in picked)
                shares = {s: value / len(picked) / last[s] for s in picked}
        if shares:
            start = rows[0][2] if rows else prices[INDEX][day]
            rows.append((day, value, start if not rows else prices[INDEX][day], len(shares), bought))
    return [(d, v, i / rows[0][2], n, b) for d, v, i, n, b in rows]


def test_portfolio_equals_a_plain_simulation(spark):
    rng = random.Random(3)
    symbols = [f"S{i}" for i in range(7)]
    prices = walks(rng, [INDEX, *symbols], dt.date(2019, 6, 1), 1300, 0.2)
    for day in [d for d in prices[INDEX] if rng.random() < 0.1]:
        del prices[INDEX][day]
    keys = [(s, year, rng.choice([1.0, 2.0, rng.random(), math.inf, math.nan, None])) for s in [*symbols, *symbols, "GONE"] for year in (2018, 2019, 2021)]
    want = simulated(prices, keys, 3)
    odd = spark.createDataFrame([("S1", dt.date(2018, 1, 1), math.nan), ("S1", dt.date(2018, 1, 2), -1.0), ("S2", dt.date(2018, 1, 1), None)], PRICES)
    ranked = spark.createDataFrame(keys, "symbol string, year int, sort_key double")
    got = portfolio_backtest(table(spark, prices).unionByName(odd), ranked, holdings=3).orderBy("trade_date").collect()
    assert [(r.trade_date, r.holdings) for r in got] == [(w[0], w[3]) for w in want]
    assert np.allclose([(r.value, r.benchmark_value) for r in got], [w[1:3] for w in want], rtol=1e-9)
    assert [r.turnover and round(r.turnover, 9) for r in got] == [w[4] and round(w[4], 9) for w in want]
    assert sum(r.turnover is not None for r in got) == 3 and got[0].turnover == 1
    assert portfolio_backtest(table(spark, prices), ranked.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4, 100])
def test_peers_equal_pairwise_correlations(spark, block):
    rng = random.Random(4)
    symbols = [f"S{i:02}" for i in range(14)]
    prices = walks(rng, [INDEX, *symbols], dt.date(2020, 1, 1), 200, 0.15)
    prices["FLAT"] = {d: 5.0 for d in prices[INDEX]}
    prices["TWIN"] = {d: p * 3.7 for d, p in prices["S03"].items()}
    prices["NEW"] = dict(list(prices["S05"].items())[-20:])
    days = sorted(prices[INDEX])
    returns = {s: {b: p[b] / p[a] - 1 for a, b in zip(days, days[1:]) if a in p and b in p} for s, p in prices.items() if s != INDEX}
    want = {}
    for s, mine in returns.items():
        found = []
        for other, its in returns.items():
            common = sorted(mine.keys() & its.keys())
            x, y = [mine[d] for d in common], [its[d] for d in common]
            if s != other and len(common) >= 60 and np.ptp(x) > 0 and np.ptp(y) > 0:
                found.append((-round(np.corrcoef(x, y)[0, 1], 9), other, len(common)))
        want |= {(s, i + 1): (other, -c, n) for i, (c, other, n) in enumerate(sorted(found)[:5])}
    listed = spark.createDataFrame([(s,) for s in [*prices, "UNPRICED", "S01"]], "symbol string")
    found = return_peers(daily_returns(table(spark, prices), listed, ScreenParams()), least_days=60, block=block).collect()
    got = {(r.symbol, r["rank"]): (r.peer, r.correlation, r.days) for r in found}
    assert got.keys() == want.keys() and not any(s in ("FLAT", "NEW") for s, _ in got)
    assert all(got[k][::2] == want[k][::2] and abs(got[k][1] - want[k][1]) < 3e-9 for k in want)
    assert got["TWIN", 1][:2] == ("S03", 1.0)


def test_peers_of_more_blocks_copy_no_returns(spark):
    returns = spark.createDataFrame([(f"S{i}", [(0, 0.1)]) for i in range(40)], "symbol string, returns array<struct<day_no: int, change: double>>")
    plan = return_peers(returns, block=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "explode" not in plan
    assert return_peers(returns.limit(0)).count() == 0


def test_reconciled_figures(spark):
    day = dt.date(2022, 12, 31)
    wide = "ticker string, period_end date, values map<string,double>"
    ratios = spark.createDataFrame([("A", day, {"REVENUEMIL": 5.0, "EARNINGSPERSHARE": 0.0, "NETINCOMEMIL": 2.0, "SHARESMIL": None}),
                                    ("B", day, {"REVENUEMIL": 1.0})], wide)
    statements = spark.createDataFrame([("A", day, {"Revenue": 4_000_000.0, "Basic_eps": 0.0, "Netincome": -1.0, "Basic_nos": 3.0}, "SEK"),
                                        ("A", dt.date(2021, 12, 31), {}, "SEK")], wide + ", currency string")
    currencies = spark.createDataFrame([("A", "EUR")], "ticker string, export_currency string")
    got = {r.figure: tuple(r)[3:] for r in source_reconciliation(ratios, statements, currencies).collect()}
    assert got == {"revenue": (5.0, 4e6, (4e6 - 5) / 4e6, 6, False), "operating_income": (None, None, None, None, False),
                   "net_income": (2.0, -1.0, 1.5, 0, False), "operating_cash_flow": (None, None, None, None, False),
                   "eps": (0.0, 0.0, 0.0, None, False), "shares": (None, 3.0, None, None, False)}


def test_screen_changes_name_their_sources(spark, small_dir):
    moments = [dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc), dt.datetime(2027, 7, 1, tzinfo=dt.timezone.utc)]
    before, after = ({(r.ticker, r.year, r.symbol, r.currency): r for r in storage_jobs.point_in_time_screen(spark, small_dir, m).collect()}
                     for m in moments)

    def same(a, b):
        return a == b or isinstance(a, float) and isinstance(b, float) and (math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9))

    want = {}
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            want[key] = ("added" if key in after else "removed", [])
        else:
            columns = [c for c in sorted(before[key].asDict()) if not same(before[key][c], after[key][c])]
            if columns:
                want[key] = ("changed", columns)
    rows = analyses.screen_change_causes(spark, small_dir, *moments).collect()
    assert want and {tuple(r)[:4]: (r.change, r.changed_columns) for r in rows} == want
    assert all(r.causes == sorted(r.causes) and set(r.causes) <= set(analyses.SCREEN_SOURCES) for r in rows) and any(r.causes for r in rows)
    assert analyses.screen_change_causes(spark, small_dir, moments[1], moments[1]).count() == 0
