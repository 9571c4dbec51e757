"""Tables in buckets of keys: what a write replaces, and ingestion that is stopped and repeated."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.operators import prices as P
from nordscreen.operators.buckets import BucketTable
from nordscreen.operators.ratios import RatioParse
from nordscreen.sources.tables import read_table
from nordscreen.streaming import ingest

SCHEMA = "ticker string, line int, value double"


def files_by_bucket(path):
    return {d: sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")) for d in os.listdir(path) if d.startswith("_bucket=")}


def test_one_changed_company_rewrites_one_bucket(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "ticker")
    rows = {(f"T{i}", line): float(i) for i in range(200) for line in (1, 2)}
    table.upsert(spark.createDataFrame([(*k, v) for k, v in rows.items()], SCHEMA), ["ticker", "line"])
    before = files_by_bucket(table.path)
    got = table.upsert(spark.createDataFrame([("T7", 1, -1.0), ("T7", 3, None)], SCHEMA), ["ticker", "line"])
    after = files_by_bucket(table.path)
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    rows |= {("T7", 1): -1.0, ("T7", 3): None}
    assert {(r.ticker, r.line): r.value for r in got.collect()} == rows and got.count() == len(rows)


def test_null_keys_are_equal_and_whole_groups_are_replaced(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "ticker")
    table.upsert(spark.createDataFrame([("A", None, 1.0), ("A", 2, 2.0), ("B", None, 3.0)], SCHEMA), ["ticker", "line"])
    table.upsert(spark.createDataFrame([("A", None, 4.0)], SCHEMA), ["ticker", "line"])
    assert sorted(r.value for r in table.read().collect()) == [2.0, 3.0, 4.0]
    assert sorted(r.value for r in table.upsert(spark.createDataFrame([("A", 9, 5.0)], SCHEMA), ["ticker"]).collect()) == [3.0, 5.0]


def test_buckets_can_end_up_empty(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "ticker", F.length("ticker"))
    assert table.read() is None
    assert table.upsert(spark.createDataFrame([], SCHEMA), ["ticker"]).count() == 0
    table.upsert(spark.createDataFrame([("A", 1, 1.0), ("BB", 1, 2.0)], SCHEMA), ["ticker"])
    table.replace(spark.createDataFrame([], SCHEMA), [1])
    assert [tuple(r) for r in table.read().collect()] == [("BB", 1, 2.0)]


def deliveries(spark, rows):
    """Made-up prices: (symbol, day, price, batch, day of landing)."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, day, p, p, 1, b, at + dt.timedelta(days=landed)) for s, day, p, b, landed in rows],
                                 ingest.DAILY_PRICES_SCHEMA)


def test_late_prices_reach_only_their_year_and_the_returns_after_it(spark, scratch):
    days = [(s, dt.date(y, 12, d), float(y - 2000 + d), y, 0) for s in ("A.ST", "B.ST") for y in range(2020, 2024) for d in (27, 30)]
    params, symbols = ScreenParams(), spark.createDataFrame([("A.ST",), ("B.ST",), ("NONE.ST",)], "symbol string")
    late = [("A.ST", dt.date(2021, 12, 27), 90.0, 3000, 40)]
    stream = ingest.year_end_stream(spark, f"{scratch}/state", params)
    deliveries(spark, days).write.mode("append").parquet(f"{scratch}/arrival")
    stream.run(f"{scratch}/arrival")
    before = files_by_bucket(f"{scratch}/state/year_end")
    deliveries(spark, late).write.mode("append").parquet(f"{scratch}/arrival")
    stream.run(f"{scratch}/arrival")
    after = files_by_bucket(f"{scratch}/state/year_end")
    (changed,) = [int(b.split("=")[1]) for b in before if before[b] != after[b]]
    assert changed // 16 == 2021
    window = P.year_end_window(deliveries(spark, days + late), symbols, params)
    want = P.annual_return(P.year_end_price(window), symbols, params)
    assert sorted(map(repr, ingest.year_end_returns(stream, symbols, params).collect())) == sorted(map(repr, want.collect()))


def test_a_run_that_breaks_off_is_repeated(spark, scratch, monkeypatch):
    rows = [("A.ST", dt.date(2024, 1, d), float(d), d, d) for d in range(1, 20)]
    stream = ingest.price_batch_ingest(spark, f"{scratch}/state")
    deliveries(spark, rows[:10]).write.mode("append").parquet(f"{scratch}/arrival")
    stream.run(f"{scratch}/arrival")
    deliveries(spark, rows[10:] + rows[:3]).write.mode("append").parquet(f"{scratch}/arrival")
    # The arrivals are logged, but their results aren't written.
    monkeypatch.setattr(BucketTable, "replace", lambda *args: 1 / 0)
    with pytest.raises(Exception):
        stream.run(f"{scratch}/arrival")
    monkeypatch.undo()
    assert ingest.resolved_price_table(stream).count() == 10
    again = ingest.price_batch_ingest(spark, f"{scratch}/state")
    again.run(f"{scratch}/arrival")
    want = P.resolved_prices(deliveries(spark, rows))
    assert sorted(map(repr, ingest.resolved_price_table(again).collect())) == sorted(map(repr, want.collect()))


def test_a_delivery_in_many_files_is_logged_in_few(spark, scratch):
    rows = [("A.ST", dt.date(2024, 1 + d // 28, 1 + d % 28), float(d), d, d % 20) for d in range(300)]
    deliveries(spark, rows).repartition(6).write.parquet(f"{scratch}/arrival")
    stream = ingest.price_batch_ingest(spark, f"{scratch}/state")
    stream.run(f"{scratch}/arrival")
    (files,) = files_by_bucket(f"{scratch}/state/log").values()
    assert len(files) == 1 and ingest.resolved_price_table(stream).count() == 300


def test_only_arriving_companies_are_parsed_again(spark, scratch, small_dir, monkeypatch):
    parsed = []

    class Recorded(RatioParse):
        def __init__(self, payloads):
            parsed.append({r.ticker for r in payloads.select("ticker").collect()})
            super().__init__(payloads)

    monkeypatch.setattr(ingest, "RatioParse", Recorded)
    stream = ingest.ratio_ingest(spark, f"{scratch}/state", buckets=1)
    payloads = read_table(spark, small_dir, "ratio_payloads").select("ticker", "fetched_at", "payload")
    payloads.write.parquet(f"{scratch}/arrival")
    stream.run(f"{scratch}/arrival")
    company = min(r.ticker for r in stream.result("facts", ingest.RATIO_FACT_SCHEMA).select("ticker").distinct().collect())
    everything = payloads
    for payload in ("", "no export, made up for this test"):
        later = everything.groupBy().agg(F.lit(company).alias("ticker"), (F.max("fetched_at") + F.expr("interval 1 day")).alias("fetched_at"), F.lit(payload).alias("payload"))
        later = spark.createDataFrame(later.collect(), payloads.schema)
        everything = everything.unionByName(later)
        later.write.mode("append").parquet(f"{scratch}/arrival")
        stream.run(f"{scratch}/arrival")
        whole = RatioParse(everything)
        for name, schema, want in (("facts", ingest.RATIO_FACT_SCHEMA, whole.facts()), ("rejects", ingest.REJECT_SCHEMA, whole.rejects())):
            got = stream.result(name, schema)
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))
        # Next time the stored buckets count as lost, so all companies are parsed.
        monkeypatch.setattr(BucketTable, "stored_buckets", lambda table: set())
    assert parsed[1] == {company} and parsed[2] == parsed[0] != {company}
