"""Every input and stored value of exports and statements worked out by hand. All documents are made up for the test."""
import datetime as dt
import json
from decimal import Decimal

from nordscreen.config import RATIO_LAYOUT
from nordscreen.operators import sinks
from nordscreen.operators.ratios import RatioParse, ratio_panel, ratio_wide_panel
from nordscreen.operators.statements import StatementParse, statement_panel, statement_wide_panel

FETCHED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
PERIODS = ["2020-12", "2021-12", "2022-12", "2023-12", "TTM"]
#: Labels of each kept block; {} stands for the company's currency.
LABELS = {0: ["Revenue {} Mil", "Gross Margin %", "Net Income {} Mil", "Earnings Per Share {}", "Shares Mil",
              "Book Value Per Share * {}", "Operating Cash Flow {} Mil"],
          2: ["Return on Assets %", "Return on Invested Capital %"], 9: ["Short-Term Debt", "Total Current Liabilities", "Long-Term Debt"],
          10: ["Current Ratio", "Current Ratio"], 11: ["Asset Turnover"]}
#: The panel's inputs as (block, number of the label within it).
INPUTS = {"gross_margin": (0, 1), "net_income": (0, 2), "eps": (0, 3), "shares_mil": (0, 4), "book_value_per_share": (0, 5),
          "operating_cash_flow": (0, 6), "roa": (2, 0), "roic": (2, 1), "short_term_debt": (9, 0), "current_liabilities": (9, 1),
          "long_term_debt": (9, 2), "current_ratio": (10, 0), "asset_turnover": (11, 0)}


def value(block, label, period, base):
    return base + 1000 * block + 10 * label + period + 0.5


def export(currency, base):
    lines = ["Made-up export"]
    for block, title, _ in RATIO_LAYOUT:
        lines += ["" if block in (2, 10) else title, "Financials," * (block == 0) + "Header," * (block > 0) + ",".join(PERIODS)]
        for i, label in enumerate(LABELS.get(block, ["Other"])):
            cells = [f'"{value(block, i, p, base):,}"' for p in range(5)]
            lines.append(",".join([label.format(currency), *cells]))
    return "\n".join(lines)


def parsed_exports(spark):
    rows = [("S", FETCHED, export("SEK", 0)), ("E", FETCHED, export("EUR", 100_000))]
    return RatioParse(spark.createDataFrame(rows, "ticker string, fetched_at timestamp, payload string"))


def test_all_thirteen_inputs_of_two_currencies(spark):
    got = {(r.ticker, r.period_label): r for r in ratio_panel(parsed_exports(spark).facts()).collect()}
    assert set(got) == {(t, p) for t in "SE" for p in PERIODS}
    for (ticker, label), row in got.items():
        period = PERIODS.index(label)
        assert row.year == 2020 + period and row.period_end == dt.date(2020 + period, 12, 31)
        for name, (block, i) in INPUTS.items():
            assert row[name] == value(block, i, period, 0 if ticker == "S" else 100_000), name


def test_wide_panel_keeps_all_metrics_and_numbers_repeats(spark):
    got = {(r.ticker, r.period_label): r["values"] for r in ratio_wide_panel(parsed_exports(spark).facts_with_position()).collect()}
    assert len(got) == 10 and got["S", "TTM"].keys() == got["E", "2020-12"].keys()
    row = got["E", "2021-12"]
    assert row["REVENUEMIL"] == value(0, 0, 1, 100_000) and row["CURRENTRATIO"] == value(10, 0, 1, 100_000)
    assert row["CURRENTRATIO#Key Liquidity/Financial Health#2"] == value(10, 1, 1, 100_000)


def test_stored_sections_hold_decimals_by_currency(spark, scratch):
    store = sinks.RatioStore(spark, scratch)
    facts = parsed_exports(spark).facts()
    for _ in range(2):
        got = {tuple(r)[:4]: r.value for r in store.upsert(facts, "k_").collect()}
    day = dt.date(2021, 12, 31)
    assert got["k_key_financials_sek", "S", day, "revenue_sek_mil"] == Decimal("1.50000")
    assert got["k_key_financials_eur", "E", day, "earnings_per_share_eur"] == Decimal("100031.50000")
    assert got["k_key_liquidity_per_financial_health", "S", day, "current_ratio"] == Decimal("10001.50000")
    wide = store.section_table("k_key_financials_sek")
    assert {r.ticker for r in wide.collect()} == {"S"}
    assert wide.schema["gross_margin_percent"].metadata == {"comment": "Gross Margin %"}


def statement(currency, lines):
    """A made-up payload: (title, value of 2024, value of 2025) for each line."""
    labels = "".join(f'<div id="label_i{i}"><div>{title}</div></div>' for i, (title, *_) in enumerate(lines, 1))
    data = "".join(f'<div id="data_i{i}"><div rawvalue="{a}"></div><div rawvalue="{b}"></div></div>' for i, (_, a, b) in enumerate(lines, 1))
    return json.dumps({"result": f'<div class="left"><div><div id="unitsAndFiscalYear" fyenumber="12" currency="{currency}"></div>{labels}</div></div>'
                                 f'<div class="main"><div class="rf_table"><div id="Year"><div>2024-12</div><div>2025-12</div></div>{data}</div></div>'})


def parsed_statements(spark):
    rows = []
    for ticker, currency, base in (("S", "SEK", 0), ("E", "EUR", 5000)):
        income = ["Revenue", "Operating expenses", "EBITDA", "Basic", "Basic", "Other", "Other"]
        sheets = {"is": income, "bs": ["Cash and cash equivalents", "Assets", "Other"], "cf": ["Net income", "Other"]}
        for n, (kind, titles) in enumerate(sheets.items()):
            lines = [(t, base + 100 * n + i + 0.123456, base + 100 * n + i + 50) for i, t in enumerate(titles)]
            rows.append((ticker, kind, FETCHED, statement(currency, lines)))
    return StatementParse(spark.createDataFrame(rows, "ticker string, statement string, fetched_at timestamp, payload string"))


def test_all_statement_inputs(spark):
    parse = parsed_statements(spark)
    got = {(r.ticker, r.year): r for r in statement_panel(parse).collect()}
    assert set(got) == {(t, y) for t in "SE" for y in (2024, 2025)}
    row = got["E", 2025]
    assert (row.currency, row.revenue, row.operating_expenses, row.ebitda, row.basic_shares, row.cash, row.assets) == (
        "EUR", 5050, 5051, 5052, 5054, 5150, 5151)
    assert got["S", 2024].basic_shares == 4.123456
    assert sorted(map(tuple, parse.currencies().collect())) == [("E", "EUR"), ("S", "SEK")]


def test_wide_statement_panel_names_every_line(spark):
    panel, _ = statement_wide_panel(parsed_statements(spark))
    values = {(r.ticker, r.year): r["values"] for r in panel.collect()}["S", 2025]
    assert values == {"Cashandcashequivalents": 150, "Assets": 151, "Other": 152, "Netincome": 250, "Other#cf#2": 251, "Revenue": 50,
                      "Operatingexpenses": 51, "EBITDA": 52, "Basic_eps": 53, "Basic_nos": 54, "Other#is#3": 55, "Other#is#4": 56}


def test_stored_statements_replace_lines_of_the_same_company(spark, scratch):
    parse = parsed_statements(spark)
    rows = sinks.statement_table_rows(parse.accepted_lines(), parse.accepted_values())
    store = sinks.statement_store(spark, scratch)
    store.upsert(rows, sinks.STATEMENT_KEYS)
    got = {(r.table_name, r.ticker, r.id): r for r in store.upsert(rows.filter("ticker = 'E'"), sinks.STATEMENT_KEYS).collect()}
    assert len(got) == 24 and got["income_statement", "S", 0].year_2024 == Decimal("0.12346")
    row = got["balance_sheet", "E", 1]
    assert (row["item"], row.year_2024, row.year_2025, row.year_2026) == ("Assets", Decimal("5101.12346"), Decimal("5151.00000"), None)
