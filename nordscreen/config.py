"""Parameters of the screen, with the defaults the screen was designed around."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Benchmark index symbol appended to every listing, and the margin a stock must
# beat the benchmark's annual return by to count as a winner.
BENCHMARK_SYMBOL = "^GDAXI"
WINNER_MARGIN = 0.05

# The screen covers the eleven calendar years before as_of.
AS_OF = _dt.date(2027, 1, 1)
SCREEN_YEARS = 11

# Year-end price window: trading days from 25 to 31 December.
YEAR_END_FIRST_DAY = 25
YEAR_END_LAST_DAY = 31

# Currency codes removed from metric labels when labels are normalised,
# in the order they are removed.
LABEL_CURRENCIES = ["SEK", "EUR", "NOK", "USD", "DKK", "GBP"]

# Currency codes recognised as the currency word of a metric label.
KNOWN_CURRENCIES = ["SEK", "EUR", "NOK", "USD", "DKK", "GBP", "ISK"]

# Exchange words looked for (in this order) in a listing source name.
EXCHANGES = ["stockholm", "helsinki", "copenhagen", "oslo", "nordic"]

# Layout of a key-ratio export: block position, expected block title and the
# name the kept section gets (None: the block is never kept).
RATIO_LAYOUT = [
    (0, "Financials", "Key Financials"),
    (1, "Key Ratios -> Profitability", "Key Margins % of Sales"),
    (2, "Key Ratios -> Profitability", "Key Profitability"),
    (3, "Key Ratios -> Growth", None),
    (4, "Revenue %", "Key Revenue %"),
    (5, "Operating Income %", "Key Operating Income %"),
    (6, "Net Income %", "Key Net Income %"),
    (7, "EPS %", "Key EPS %"),
    (8, "Key Ratios -> Cash Flow", "Key Cash Flow Ratios"),
    (9, "Key Ratios -> Financial Health", "Key Balance Sheet Items (in %)"),
    (10, "Key Ratios -> Financial Health", "Key Liquidity/Financial Health"),
    (11, "Key Ratios -> Efficiency Ratios", "Key Efficiency Ratios"),
]
RATIO_MIN_BLOCKS = 12
KEY_FINANCIALS = "Key Financials"

# Screen inputs taken from the key-ratio export: (section, normalised label, column).
RATIO_INPUTS = [
    ("Key Financials", "BOOKVALUEPERSHARE*", "book_value_per_share"),
    ("Key Financials", "EARNINGSPERSHARE", "eps"),
    ("Key Financials", "OPERATINGCASHFLOWMIL", "operating_cash_flow"),
    ("Key Financials", "NETINCOMEMIL", "net_income"),
    ("Key Financials", "SHARESMIL", "shares_mil"),
    ("Key Financials", "GROSSMARGIN%", "gross_margin"),
    ("Key Balance Sheet Items (in %)", "SHORT-TERMDEBT", "short_term_debt"),
    ("Key Balance Sheet Items (in %)", "LONG-TERMDEBT", "long_term_debt"),
    ("Key Balance Sheet Items (in %)", "TOTALCURRENTLIABILITIES", "current_liabilities"),
    ("Key Liquidity/Financial Health", "CURRENTRATIO", "current_ratio"),
    ("Key Profitability", "RETURNONASSETS%", "roa"),
    ("Key Profitability", "RETURNONINVESTEDCAPITAL%", "roic"),
    ("Key Efficiency Ratios", "ASSETTURNOVER", "asset_turnover"),
]

# Screen inputs taken from the annual statements: (statement, title compared
# without spaces and case, column). 'Basic_nos' is the income statement's second
# 'Basic' line, which counts shares.
STATEMENT_INPUTS = [
    ("is", "revenue", "revenue"),
    ("is", "operatingexpenses", "operating_expenses"),
    ("is", "ebitda", "ebitda"),
    ("is", "Basic_nos", "basic_shares"),
    ("bs", "cashandcashequivalents", "cash"),
    ("bs", "assets", "assets"),
]
STATEMENTS = ["is", "bs", "cf"]
# Order in which statements are laid side by side in the wide statement panel.
STATEMENT_PANEL_ORDER = ["bs", "cf", "is"]
# Stored statement table names per statement type.
STATEMENT_TABLES = {"is": "income_statement", "bs": "balance_sheet", "cf": "cash_flow"}

RATIO_COLUMNS = [c for _, _, c in RATIO_INPUTS]
STATEMENT_COLUMNS = [c for _, _, c in STATEMENT_INPUTS]


def bind_inputs(changes: dict[str, tuple[str, str]] | None = None):
    """(ratio inputs, statement inputs) of the screen, each (source, label, column).

    ``changes`` binds columns to other labels than the default ones. A source is
    a section of the key-ratio export or one of the statements 'is', 'bs', 'cf'.
    """
    bound = {column: (source, label) for source, label, column in RATIO_INPUTS + STATEMENT_INPUTS}
    sources = {section for _, _, section in RATIO_LAYOUT if section} | set(STATEMENTS)
    for column, (source, _) in (changes or {}).items():
        if column not in bound or source not in sources:
            raise ValueError(f"no screen input '{column}' or no source '{source}'")
    rows = [(source, label, column) for column, (source, label) in (bound | (changes or {})).items()]
    return [r for r in rows if r[0] not in STATEMENTS], [r for r in rows if r[0] in STATEMENTS]


@dataclass(frozen=True)
class ScreenParams:
    """Run parameters of the price panel and the screen."""

    as_of: _dt.date = AS_OF
    years: int = SCREEN_YEARS
    benchmark: str = BENCHMARK_SYMBOL
    margin: float = WINNER_MARGIN
    year_basis: str = "start"  # 'start': year in which a fiscal period starts; 'end': in which it ends
    window_first_day: int = YEAR_END_FIRST_DAY
    window_last_day: int = YEAR_END_LAST_DAY

    @property
    def first_year(self) -> int:
        return self.as_of.year - self.years

    @property
    def last_year(self) -> int:
        return self.as_of.year - 1
