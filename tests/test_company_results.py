"""Company documents, equal parts of a ranking, and returns by fifths of each measure."""
import json
import math
import os
import random
from collections import defaultdict

from nordscreen.operators.documents import company_documents, publish_documents
from nordscreen.operators.ranking import equal_groups
from nordscreen.plans import jobs, reports


def test_parts_of_a_ranking_are_equal(spark):
    rng = random.Random(1)
    sizes = {"hot": 3000, "few": 3, "ten": 10, "odd": 23}
    rows = [(g, rng.choice([-1.5, 0.0, 2.0, rng.random()]), i if i else None) for g, n in sizes.items() for i in range(n)]
    got = defaultdict(list)
    for r in equal_groups(spark.createDataFrame(rows, "g string, v double, id int").repartition(6), ["g"], ["v", "id"], 5).collect():
        got[r.g].append((r.v, -1 if r.id is None else r.id, r.part))
    for g, n in sizes.items():
        want = [part for part in range(5) for _ in range(n // 5 + (part < n % 5))]
        assert [p - 1 for _, _, p in sorted(got[g])] == want
    assert equal_groups(spark.createDataFrame([], "g string, v double"), ["g"], ["v"], 5).count() == 0


def test_documents_are_written_and_replaced(spark, scratch):
    # Companies made up for the test.
    screen = spark.createDataFrame(
        [("T1", 2021, "A.ST", "SEK", 5, math.inf, 0.5, math.nan, 1.0), ("T1", 2020, "A.ST", None, 4, 1.0, None, -0.5, -math.inf),
         ("T1", 2021, None, "SEK", 3, 1.0, 1.0, 1.0, 1.0), ("UNLISTED", 2020, None, None, 1, 0.0, 0.0, 0.0, 0.0)],
        "ticker string, year int, symbol string, currency string, piotroski_score int, book_to_market double, ebitda_yield double,"
        " roce double, value_quality_sort_key double")
    universe = spark.createDataFrame([("l/oslo_2", 0, "Later", "T1"), ("l/nordic_1", 7, "Second", "T1"), ("l/nordic_1", 3, "Åkerö \"&\" Ørn", "T1"),
                                      ("l/nordic_1", 4, "No screen", "T2"), ("l/nordic_1", 5, "No id", None)],
                                     "source string, row_no int, name string, ticker string")
    sectors = spark.createDataFrame([("l/nordic_1", 3, " Foods"), ("l/oslo_2", 0, "Energy")], "source string, row_no int, sector string")
    documents = company_documents(screen, universe, sectors)
    (got,) = publish_documents(documents, f"{scratch}/docs").collect()
    assert (got.ticker, got.name, got.exchange, got.sector) == ("T1", "Åkerö \"&\" Ørn", "nordic", " Foods")
    assert [tuple(h) for h in got.history] == [(2020, "A.ST", None, 4, 1.0, None, -0.5, None), (2021, None, "SEK", 3, 1.0, 1.0, 1.0, 1.0),
                                               (2021, "A.ST", "SEK", 5, None, 0.5, None, 1.0)]
    assert publish_documents(documents.limit(0), f"{scratch}/docs").count() == 0
    lines = [line for d, _, names in os.walk(scratch) for n in names if n.endswith(".json") for line in open(f"{d}/{n}", encoding="utf-8")]
    assert [json.loads(line)["name"] for line in lines] == ["Åkerö \"&\" Ørn"]


def test_fifths_equal_a_plain_ranking(spark, small_dir):
    returns = {(r.symbol, r.year): r.annual_return for r in jobs.annual_return(spark, small_dir).collect()}
    groups = defaultdict(list)
    for r in jobs.screen(spark, small_dir).collect():
        following = returns.get((r.symbol, r.year + 1))
        for measure in reports.RANKED_MEASURES:
            if following is not None and r[measure] is not None and math.isfinite(r[measure]):
                groups[measure, r.year].append((r[measure], r.ticker, r.symbol, r.currency or "", following))
    want = {}
    for (measure, year), rows in groups.items():
        rows.sort()
        start, bench = 0, returns["^GDAXI", year + 1]
        for part in range(5):
            members = rows[start:start + len(rows) // 5 + (part < len(rows) % 5)]
            start += len(members)
            if members:
                mean = math.fsum(m[-1] for m in members) / len(members)
                want[measure, year, part + 1] = (len(members), round(mean, 9), None if bench is None else round(mean - bench, 9))
    got = reports.measure_return_quintiles(spark, small_dir).collect()
    assert want and {tuple(r)[:3]: (r.members, round(r.mean_return, 9), r.excess and round(r.excess, 9)) for r in got} == want
