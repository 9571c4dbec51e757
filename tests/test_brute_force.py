"""Operators checked against brute-force Python versions on small built rows."""
import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nordscreen.operators.dedup import duplicate_columns
from nordscreen.operators.ranking import top_k_per_group


def test_top_k_matches_a_plain_ranking(spark):
    rng = random.Random(3)
    rows = [(rng.choice([2020, 2021, 2022]), f"T{i:03d}", rng.choice([1.0, 2.0, float("inf"), -5.0, 0.5]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "year int, ticker string, v double")
    order = [F.col("v").desc(), F.col("ticker").asc()]
    got = top_k_per_group(df, ["year"], order, 7, ["ticker"], buckets=5)
    plain = (df.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
             .filter(F.col("rank") <= 7))
    assert sorted(map(tuple, got.select("year", "rank", "ticker").collect())) == \
        sorted(map(tuple, plain.select("year", "rank", "ticker").collect()))


def brute_duplicates(table, order):
    """Pairwise: a column is reported when a later column equals it; kept = last equal column."""
    out = {}
    for i, a in enumerate(order):
        later = [b for b in order[i + 1:] if all(r.get(a) == r.get(b) for r in table)]
        if later:
            out[a] = later[-1]
    return out


def test_duplicate_columns_match_pairwise_search(spark):
    rng = random.Random(11)
    names = [f"c{i}" for i in range(12)]
    base = {n: rng.choice(["x", "y", "z", "null"]) for n in names}
    table = []
    for r in range(25):
        row = {}
        for n in names:
            kind = base[n]
            row[n] = None if kind == "null" else {"x": float(r), "y": float(r % 3), "z": float(r * 2)}[kind]
        table.append(row)
    table[4]["c5"] = 99.0  # one odd cell breaks an otherwise equal column
    cells = spark.createDataFrame([(i, n, v) for i, row in enumerate(table) for n, v in row.items() if v is not None],
                                  "row int, column_name string, value double")
    columns = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, position int")
    got = {r.column_name: r.kept_column for r in duplicate_columns(cells, columns, ["row"]).collect()}
    assert got == brute_duplicates(table, names)


def test_fact_history_matches_a_replay(spark):
    from nordscreen.operators.history import FACT_KEY, ratio_fact_history
    from tests.test_ratios import export

    t0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    fetches = [export(values={"bvps": "5"}), export(values={"bvps": "5"}), export(cell="12d"),
               export(values={"bvps": "6"}), export(blocks=12, values={"bvps": "6"}).replace(
                   "Metric 11,11,12,13,14,,", "")]
    rows = [("A", t0 + dt.timedelta(days=30 * i), p) for i, p in enumerate(fetches)]
    hist = ratio_fact_history(spark.createDataFrame(rows, "ticker string, fetched_at timestamp, payload string"))
    bvps = [(r.valid_from.date(), r.valid_to.date() if r.valid_to else None, r.value)
            for r in hist.filter((F.col("section") == "Key Financials") & (F.col("metric_no") == 1)
                                 & (F.col("period_no") == 0)).orderBy("valid_from").collect()]
    d = [(t0 + dt.timedelta(days=30 * i)).date() for i in range(5)]
    # Fetch 2 is rejected and skipped; fetch 3 changes the value.
    assert bvps == [(d[0], d[3], 5.0), (d[3], None, 6.0)]
    dropped = hist.filter((F.col("section") == "Key Efficiency Ratios") & (F.col("period_no") == 0)).collect()
    assert [(r.valid_from.date(), r.valid_to.date() if r.valid_to else None) for r in dropped] == [(d[0], d[4])]
    keys = hist.groupBy(*FACT_KEY, "valid_from").count().filter("count > 1").count()
    assert keys == 0


def test_approximate_statistics_within_their_bounds(spark, mid_dir):
    import math

    from nordscreen.operators import prices as P
    from nordscreen.plans import jobs, reports
    from nordscreen.sources.tables import Landing

    resolved = P.resolved_prices(Landing(spark, mid_dir).daily_prices).filter(F.col("adj_close").isNotNull())
    exact = {r.year: r.n for r in resolved.groupBy(F.year("trade_date").alias("year"))
             .agg(F.countDistinct("symbol").alias("n")).collect()}
    approx = {r.year: r.symbols_estimate for r in reports.approx_symbols_per_year(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    returns = jobs.annual_return(spark, mid_dir).filter((F.col("symbol") != "^GDAXI")
                                                        & F.col("annual_return").isNotNull())
    values = {}
    for r in returns.collect():
        values.setdefault(r.year, []).append(r.annual_return)
    for r in reports.approx_return_quantiles(spark, mid_dir).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            want_rank = math.ceil(q * n)
            assert got in vals
            got_rank = vals.index(got) + 1
            assert abs(got_rank - want_rank) <= max(1, 0.01 * n)
