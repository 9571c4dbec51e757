"""Fact history, revisions and labels of successive exports. Every export here is made up for the test."""
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from nordscreen.operators.history import (
    extend_fact_history,
    extend_screen_history,
    fact_history_table,
    payload_revisions,
    ratio_fact_history,
    screen_history_table,
)
from nordscreen.operators.ratios import metric_label_catalog
from nordscreen.operators.screen import PANEL_KEYS, SCREEN_COLUMNS
from tests.test_ratios import export

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_extending_equals_rebuilding(spark, scratch):
    without_last = export(values={"bvps": "6"}).replace("Metric 11,11,12,13,14,,", "")
    fetches = [("A", 0, export()), ("B", 0, export()), ("A", 1, export()), ("B", 1, export(cell="12d")),
               ("A", 2, export(values={"bvps": "6"})), ("A", 3, without_last), ("C", 3, export()), ("A", 4, export())]
    rows = [(ticker, START + dt.timedelta(days=day), payload) for ticker, day, payload in fetches]
    payloads = spark.createDataFrame(rows, "ticker string, fetched_at timestamp, payload string")
    whole = sorted(map(repr, ratio_fact_history(payloads).collect()))
    table = fact_history_table(spark, f"{scratch}/history")
    cuts = [START + dt.timedelta(days=day) for day in (0, 2, 4, 5)]
    for first, end in zip(cuts, cuts[1:]):
        landed = payloads.filter((payloads.fetched_at >= first) & (payloads.fetched_at < end))
        extend_fact_history(table, landed)
    assert sorted(map(repr, table.read().collect())) == whole
    # All fetches come again, as after a run that was repeated.
    assert sorted(map(repr, extend_fact_history(table, payloads).collect())) == whole


def test_revisions_compare_the_last_two_versions(spark):
    plain, changed = export(), export(values={"bvps": "6"})
    fetched = {"CHANGED": [plain, plain, changed], "ONCE": [plain], "REJECTED": [plain, export(cell="12d")],
               "EMPTY": [plain, None], "SAME": [plain, plain]}
    rows = [(t, START + dt.timedelta(days=i), p) for t, payloads in fetched.items() for i, p in enumerate(payloads)]
    got = payload_revisions(spark.createDataFrame(rows, "ticker string, fetched_at timestamp, payload string")).collect()
    assert sorted((r.ticker, r.fetches, r.versions, r.changed_facts) for r in got) == [
        ("CHANGED", 3, 2, 1), ("EMPTY", 2, 2, None), ("REJECTED", 2, 2, None), ("SAME", 2, 1, None)]


def test_label_catalogue(spark):
    labels = [("Revenue SEK Mil", "A"), ("Revenue SEK Mil", "B"), ("Gross Margin %", "A"), ("Debt/Equity & ISK", "A")]
    facts = spark.createDataFrame([("Growth", *r) for r in labels], "section string, metric string, ticker string")
    assert sorted(map(tuple, metric_label_catalog(facts).collect())) == [
        ("Growth", "Debt/Equity & ISK", "debt_per_equity_and_isk", "DEBT/EQUITY&ISK", "ISK", 1),
        ("Growth", "Gross Margin %", "gross_margin_percent", "GROSSMARGIN%", None, 1),
        ("Growth", "Revenue SEK Mil", "revenue_sek_mil", "REVENUEMIL", "SEK", 2)]


def screen_rows(spark, values):
    """Screen rows of one made-up measure; the other columns are the same everywhere."""
    keys = "ticker string, year int, symbol string, currency string, roce double"
    others = [F.lit(None).cast("double").alias(c) for c in SCREEN_COLUMNS if c not in ("roce", "signals", "piotroski_score", *PANEL_KEYS)]
    return (spark.createDataFrame(values, keys).select("*", *others, F.lit("000000000").alias("signals"), F.lit(1).alias("piotroski_score"))
            .select(*SCREEN_COLUMNS))


def test_screen_versions_over_runs(spark, scratch):
    inf, nan = math.inf, math.nan
    runs = [[("A", 2020, "A.ST", None, 1.0), ("B", 2020, None, "SEK", nan), ("C", 2020, "C.ST", "SEK", inf), ("D", 2020, None, None, None)],
            [("A", 2020, "A.ST", None, 1.0 + 1e-12), ("B", 2020, None, "SEK", nan), ("C", 2020, "C.ST", "SEK", -inf)],
            [("A", 2020, "A.ST", None, 1.1), ("B", 2020, None, "SEK", nan), ("C", 2020, "C.ST", "SEK", -inf), ("D", 2020, None, None, None)]]
    table = screen_history_table(spark, f"{scratch}/screens")
    for i, rows in enumerate(runs):
        got = extend_screen_history(table, screen_rows(spark, rows), START + dt.timedelta(days=i))
    versions = {(r.ticker, str(r.roce), r.valid_from.day, r.valid_to and r.valid_to.day) for r in got.collect()}
    assert versions == {("A", "1.0", 1, 3), ("A", "1.1", 3, None), ("B", "nan", 1, None), ("C", "inf", 1, 2), ("C", "-inf", 2, None),
                        ("D", "None", 1, 2), ("D", "None", 3, None)}
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(table.path) for f in names)
    again = extend_screen_history(table, screen_rows(spark, runs[-1]), START + dt.timedelta(days=2))
    assert again.count() == len(versions)
    assert files == sorted(os.path.join(d, f) for d, _, names in os.walk(table.path) for f in names)
