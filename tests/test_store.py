"""Versioned tables and keyed upserts."""
from nordscreen.operators import sinks
from nordscreen.operators.store import VersionedTable
from nordscreen.plans.pipeline import Pipeline
from nordscreen.plans.storage_jobs import run_screen


def test_unit_upsert_replaces_by_ticker(spark, scratch):
    store = sinks.unit_store(spark, scratch)
    schema = "ticker string, fiscal_year_end int, currency string"
    store.upsert(spark.createDataFrame([("X", 12, "SEK"), ("Y", 6, "EUR")], schema), ["ticker"])
    for _ in range(2):
        out = store.upsert(spark.createDataFrame([("X", 9, "NOK")], schema), ["ticker"])
        assert sorted(map(tuple, out.collect())) == [("X", 9, "NOK"), ("Y", 6, "EUR")]


def test_null_keys_compare_equal(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", ["ticker", "symbol"])
    schema = "ticker string, symbol string, v double"
    table.upsert(spark.createDataFrame([("A", None, 1.0), ("B", "b", 2.0)], schema))
    out = table.upsert(spark.createDataFrame([("A", None, 3.0)], schema))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("A", None, 3.0), ("B", "b", 2.0)], key=str)


def test_disjoint_merges_commute(spark, scratch):
    schema = "ticker string, symbol string, v double"
    a = spark.createDataFrame([("A", "a", 1.0)], schema)
    b = spark.createDataFrame([("B", "b", 2.0)], schema)
    t1 = VersionedTable(spark, f"{scratch}/one", ["ticker", "symbol"])
    t2 = VersionedTable(spark, f"{scratch}/two", ["ticker", "symbol"])
    t1.upsert(a)
    r1 = t1.upsert(b)
    t2.upsert(b)
    r2 = t2.upsert(a)
    assert sorted(map(tuple, r1.collect())) == sorted(map(tuple, r2.collect()))


def test_snapshot_round_trip_keeps_non_finite(spark, scratch):
    rows = [("A", 2020, float("inf")), ("A", 2021, float("nan")), ("B", 2020, -1.0)]
    df = spark.createDataFrame(rows, "ticker string, year int, v double")
    back = sinks.write_snapshot(df, f"{scratch}/snap")
    assert back.schema == df.schema
    got = sorted((r.ticker, r.year, str(r.v)) for r in back.collect())
    assert got == [("A", 2020, "inf"), ("A", 2021, "nan"), ("B", 2020, "-1.0")]
    assert sinks.write_snapshot(df, f"{scratch}/snap").count() == 3


def test_publish_to_embedded_database(spark, scratch):
    schema = "ticker string, fiscal_year_end int, currency string"
    df = spark.createDataFrame([("X", 9, "NOK"), ("Y", 6, "EUR")], schema)
    url = f"jdbc:derby:memory:units{abs(hash(scratch))};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.publish_jdbc(df, url, "UNITS", props)
    back = spark.read.jdbc(url, "UNITS", properties=props)
    assert sorted(map(tuple, back.collect())) == [("X", 9, "NOK"), ("Y", 6, "EUR")]


def test_source_suffixed_names(spark):
    df = spark.createDataFrame([("A", 2020, 1.0, 0)], "ticker string, year int, roa double, winner_12m int")
    assert sinks.with_source_suffixed_names(df).columns == ["ticker", "year", "RETURNONASSETS%1", "12MWINNER3"]


def test_storing_the_screen_twice_changes_nothing(spark, small_dir, scratch):
    first, second = (sorted(map(repr, run_screen(Pipeline(spark, small_dir), scratch).collect())) for _ in range(2))
    assert first and first == second
