"""The combined company-by-year panel and the screen measures on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import RATIO_COLUMNS, STATEMENT_COLUMNS
from nordscreen.functions import div, div_or_null

PANEL_KEYS = ["ticker", "year", "symbol", "currency"]
SERIES_KEYS = ["ticker", "symbol", "currency"]
COMBINED_COLUMNS = (PANEL_KEYS + RATIO_COLUMNS + STATEMENT_COLUMNS + ["eoy_price", "winner_12m"])
VALUATION_COLUMNS = ["book_value", "enterprise_value", "book_to_market", "ebitda_yield", "ebit",
                     "ebit_yield", "eps_yield", "roce"]
SCREEN_COLUMNS = PANEL_KEYS + VALUATION_COLUMNS + ["signals", "piotroski_score", "quality_sort_key",
                                                  "value_quality_sort_key"]
SIGNAL_COLUMNS = [f"s{i}" for i in range(1, 10)]


def combined_panel(ratio_panel: DataFrame, price_panel: DataFrame, statement_panel: DataFrame,
                   currencies: DataFrame | None = None) -> DataFrame:
    """Ratio rows with prices and statement inputs attached by (ticker, year),
    one row per listed symbol and per reporting currency, then zero-filled.

    The ratio panel decides which rows exist. Currency is spread over all of a
    company's years: each distinct non-null statement currency of the ticker
    gives one row. ``currencies`` has these pairs where they are known without
    the panel. Numbers missing after the joins become 0; symbol and currency
    stay null.
    """
    numeric = RATIO_COLUMNS + STATEMENT_COLUMNS + ["eoy_price"]
    prices = price_panel.select("ticker", "year", "symbol", "eoy_price", "winner_12m")
    stmts = statement_panel.select("ticker", "year", *[c for c in numeric if c in statement_panel.columns])
    if currencies is None:
        currencies = statement_panel.filter(F.col("currency").isNotNull()).select("ticker", "currency").distinct()
    joined = (ratio_panel.select("ticker", "year", *[c for c in numeric if c in ratio_panel.columns])
              .join(prices, ["ticker", "year"], "left")
              .join(stmts, ["ticker", "year"], "left")
              .join(currencies, "ticker", "left"))
    return joined.select(
        *PANEL_KEYS,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        F.coalesce(F.col("winner_12m"), F.lit(0)).cast("int").alias("winner_12m"),
    ).select(*COMBINED_COLUMNS)


def valuation_ratios(panel: DataFrame, on_zero: str = "inf") -> DataFrame:
    """Adds the eight valuation columns. ``on_zero='inf'`` gives +inf, -inf or NaN
    on a zero divisor (the screen's rule, with +inf ebitda yield cleared to 0);
    ``on_zero='null'`` gives null instead. Three projections in all."""
    if on_zero not in ("inf", "null"):
        raise ValueError("on_zero must be 'inf' or 'null'")
    d = div if on_zero == "inf" else div_or_null
    shares, price = F.col("basic_shares"), F.col("eoy_price")
    ev = F.when((shares == 0) | (price == 0), F.lit(0.0)).otherwise(
        shares * price + F.col("short_term_debt") + F.col("long_term_debt") - F.col("cash"))
    base = panel.withColumns({"book_value": shares * F.col("book_value_per_share"), "enterprise_value": ev})
    ebitda_yield = d(F.col("ebitda"), F.col("enterprise_value"))
    if on_zero == "inf":
        ebitda_yield = F.when(ebitda_yield == F.lit(float("inf")), F.lit(0.0)).otherwise(ebitda_yield)
    ratios = base.withColumns({
        "book_to_market": d(F.col("book_value"), F.col("enterprise_value")),
        "ebitda_yield": ebitda_yield,
        "ebit": F.col("revenue") - F.col("operating_expenses"),
        "eps_yield": d(F.col("eps"), F.col("eoy_price")),
        "roce": d(F.col("ebitda"), F.col("assets") - F.col("current_liabilities")),
    })
    return ratios.withColumn("ebit_yield", d(F.col("ebit"), F.col("enterprise_value")))


def piotroski_signals(panel: DataFrame) -> DataFrame:
    """Adds s1..s9 and piotroski_score.

    prev(x) is x in the previous row by year of the same (ticker, symbol,
    currency), so year gaps are bridged; without a previous row a signal is 0.
    All six lags share one window and one exchange.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")

    def prev(c):
        return F.lag(c).over(w)

    def flag(cond):
        return F.when(cond, 1).otherwise(0).cast("int")

    signals = [
        flag(F.col("roa") > 0),
        flag(F.col("operating_cash_flow") > 0),
        flag(F.col("roa") > prev("roa")),
        flag(F.col("operating_cash_flow") > F.col("net_income")),
        flag(F.col("long_term_debt") < prev("long_term_debt")),
        flag(F.col("current_ratio") > prev("current_ratio")),
        flag(F.col("shares_mil") <= prev("shares_mil")),
        flag(F.col("gross_margin") > prev("gross_margin")),
        flag(F.col("asset_turnover") > prev("asset_turnover")),
    ]
    out = panel.select("*", *[s.alias(n) for s, n in zip(signals, SIGNAL_COLUMNS)])
    score = sum((F.col(n) for n in SIGNAL_COLUMNS[1:]), F.col(SIGNAL_COLUMNS[0]))
    return out.withColumn("piotroski_score", score.cast("int"))


def screen(panel: DataFrame) -> DataFrame:
    """Valuation ratios, the nine signals as a digit string, the score and the
    two sort keys for every row of the combined panel."""
    scored = piotroski_signals(valuation_ratios(panel, "inf"))
    return scored.select(
        *PANEL_KEYS, *VALUATION_COLUMNS,
        F.concat(*[F.col(n).cast("string") for n in SIGNAL_COLUMNS]).alias("signals"),
        "piotroski_score",
        (F.col("piotroski_score") * F.col("roic")).alias("quality_sort_key"),
        (F.col("ebitda_yield") * F.col("roic") * F.col("piotroski_score")).alias("value_quality_sort_key"))
