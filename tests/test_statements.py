"""Statement payloads: line-item tree, values, units and rejects.

The statement HTML here is made up for the test.
"""
import datetime as dt
import json

from pyspark.sql import functions as F

from nordscreen.operators.statements import StatementParse, share_label_split, statement_item_paths, statement_panel
from nordscreen.sources.html_extract import listing_rows, parse_statement

HTML = (
    '<div class="left"><div>'
    '<div id="unitsAndFiscalYear" fyenumber="12" currency="SEK"></div>'
    '<div id="label_i1"><div title="Revenue">Rev...</div></div>'
    '<div id="label_g1"><div>Earnings per share</div></div>'
    '<div class="r_content"><div id="label_i2"><div>Basic</div></div></div>'
    '<div id="label_g1_padding"></div>'
    '<div id="label_i9" style="display:none"><div>Hidden</div></div>'
    '<div id="label_g2"><div>Shares outstanding</div></div>'
    '<div class="r_content"><div id="label_i3"><div>Basic</div></div></div>'
    '</div></div>'
    '<div class="main"><div class="rf_table">'
    '<div id="Year"><div id="Y_1">2014-12</div><div id="Y_2">2015-12</div></div>'
    '<div id="data_i1"><div rawvalue="900"></div><div rawvalue="1000"></div></div>'
    '<div class="r_content"><div id="data_i2"><div rawvalue="0.5"></div><div rawvalue="&#8212;"></div></div></div>'
    '<div class="r_content"><div id="data_i3"><div rawvalue="100"></div><div rawvalue="100"></div></div></div>'
    '</div></div>'
)


def payload(html=HTML):
    return json.dumps({"result": html})


def test_parse_tree_and_values():
    res = parse_statement(payload())
    assert res["reason"] is None and res["fye"] == 12 and res["currency"] == "SEK"
    lines = [(no, parent, title, values) for no, parent, _, title, _, values in res["lines"]]
    assert lines == [(0, 0, "Revenue", [900.0, 1000.0]), (1, 1, "Earnings per share", None),
                     (2, 1, "Basic", [0.5, None]), (3, 3, "Shares outstanding", None),
                     (4, 3, "Basic", [100.0, 100.0])]


def test_unmatched_data_row_rejects():
    bad = HTML.replace('<div id="data_i1">', '<div id="data_i99"><div rawvalue="1"></div></div><div id="data_i1">')
    assert parse_statement(payload(bad))["reason"] == "data row without label"
    assert parse_statement('{"result": "<div class=') ["reason"] == "payload is not JSON"
    assert parse_statement(None)["reason"] == "payload is null"


def frame(spark, rows):
    ts = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(t, s, ts, p) for t, s, p in rows],
                                 "ticker string, statement string, fetched_at timestamp, payload string")


def test_panel_and_renames(spark):
    rows = [("A", s, payload()) for s in ("is", "bs", "cf")] + [("B", "is", payload()), ("B", "bs", None)]
    parse = StatementParse(frame(spark, rows))
    rejects = {r.ticker: r.reason for r in parse.rejects().collect()}
    assert set(rejects) == {"B"} and rejects["B"].startswith("missing statement")
    units = parse.units().collect()
    assert [(u.ticker, u.fiscal_year_end, u.currency, u.first_period_end, u.period_count) for u in units] == [
        ("A", 12, "SEK", dt.date(2014, 12, 31), 2)]
    panel = {r.year: r for r in statement_panel(parse).collect()}
    assert panel[2014].revenue == 900.0 and panel[2015].revenue == 1000.0
    assert panel[2014].basic_shares == 100.0 and panel[2014].currency == "SEK"
    renamed = {r.line_no: r.new_title for r in share_label_split(parse.line_items())
               .filter(F.col("ticker") == "A").collect()}
    assert renamed[2] == "Basic_eps" and renamed[4] == "Basic_nos"
    paths = {r.line_no: (r.root_no, r.depth, r.path) for r in statement_item_paths(parse)
             .filter((F.col("ticker") == "A") & (F.col("statement") == "is")).collect()}
    assert paths[2] == (1, 1, "Earnings per share > Basic") and paths[0] == (0, 0, "Revenue")


def test_listing_cells():
    page = ('<table id="listedCompanies"><tr><th>Name</th></tr>'
            '<tr><td>A &amp; B</td><td><span>X Y</span></td><td></td><td>a<b>b</b></td><td><a>PDF</a></td></tr>'
            '</table>')
    assert listing_rows(page) == [["A & B", "X Y", None, None]]
    assert listing_rows("<p>nothing</p>") is None
