"""Key-ratio exports: CSV round trip, layout matching and rejects.

Every export here is made up for the test.
"""
import datetime as dt

from pyspark.sql import functions as F

from nordscreen.config import RATIO_LAYOUT
from nordscreen.operators.ratios import RatioParse, ratio_panel

TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def export(currency="SEK", values=None, first="2016-09", blocks=12, cell="1,100", title0=None):
    """A made-up export with the full block layout."""
    values = values or {}
    periods = [f"{int(first[:4]) + i}-{first[5:]}" for i in range(3)] + ["TTM"]
    head = ",".join(periods)
    out = ["Key ratios export for Example AB"]
    if title0:
        out.append(title0)
    for no, title, _ in RATIO_LAYOUT[:blocks]:
        if no == 0:
            out.append(f"Financials,{head},x,y")
            out.append(f'Revenue {currency} Mil,"{cell}",2,,4,,')
            out.append(f"Book Value Per Share * {currency},{values.get('bvps', '5')},6,7,8,,")
            continue
        if no in (2, 10):
            out.append("")
        else:
            out.append(title)
        out.append(f"Header {no},{head},,")
        out.append(f"Metric {no},{no},{no + 1},{no + 2},{no + 3},,")
    return "\r\n".join(out) + "\n"


def payloads(spark, rows):
    return spark.createDataFrame([(t, TS + dt.timedelta(seconds=i), p) for i, (t, p) in enumerate(rows)],
                                 "ticker string, fetched_at timestamp, payload string")


def test_round_trip_facts(spark):
    parse = RatioParse(payloads(spark, [("A", export())]))
    facts = parse.facts().filter(F.col("section") == "Key Financials").orderBy("metric_no", "period_no").collect()
    revenue = [(r.period_end, r.period_label, r.value) for r in facts if r.metric_no == 0]
    assert revenue[:4] == [(dt.date(2016, 9, 30), "2016-09", 1100.0), (dt.date(2017, 9, 30), "2017-09", 2.0),
                           (dt.date(2018, 9, 30), "2018-09", None), (dt.date(2019, 9, 30), "TTM", 4.0)]
    assert {r.currency for r in facts} == {"SEK"}
    assert facts[0].year == 2015
    sections = [r.section for r in parse.selected().orderBy("block_no").collect()]
    assert sections[0] == "Key Financials" and "Key Profitability" in sections and len(sections) == 11
    assert parse.rejects().count() == 0


def test_ratio_panel_columns(spark):
    parse = RatioParse(payloads(spark, [("A", export(values={"bvps": "9.5"}))]))
    row = ratio_panel(parse.facts()).orderBy("year").first()
    assert row.book_value_per_share == 9.5 and row.period_label == "2016-09"


def test_rejects_do_not_touch_good_companies(spark):
    rows = [("GOOD", export()), ("NUM", export(cell="12d")), ("CUR", export(currency="")),
            ("SHORT", export(blocks=6)), ("NULL", None), ("HTML", "<html><body>error</body></html>")]
    parse = RatioParse(payloads(spark, rows))
    reasons = {r.ticker: r.reason for r in parse.rejects().collect()}
    assert set(reasons) == {"NUM", "CUR", "SHORT", "NULL", "HTML"}
    assert reasons["NUM"] == "non-numeric value" and reasons["SHORT"] == "fewer than 12 blocks"
    good_alone = RatioParse(payloads(spark, rows[:1])).facts().drop("fetched_at").collect()
    good_mixed = parse.facts().filter(F.col("ticker") == "GOOD").collect()
    assert sorted(good_alone) == sorted(good_mixed)


def test_latest_fetch_wins_even_if_rejected(spark):
    df = spark.createDataFrame([("A", TS, export()), ("A", TS + dt.timedelta(days=1), "")],
                               "ticker string, fetched_at timestamp, payload string")
    parse = RatioParse(df)
    assert parse.facts().count() == 0
    assert [r.reason for r in parse.rejects().collect()] == ["empty payload"]
