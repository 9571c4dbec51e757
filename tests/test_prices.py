"""Year-end prices, bridged returns and winner flags on a hand-worked series."""
import datetime as dt

from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.operators import prices as P

PARAMS = ScreenParams(as_of=dt.date(2017, 1, 1), years=4)  # years 2013 to 2016


def deliveries(spark):
    ts = dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("A", dt.date(2013, 12, 27), 99.0), ("A", dt.date(2013, 12, 30), 101.0),
            ("A", dt.date(2014, 12, 29), 120.0), ("A", dt.date(2016, 12, 28), 150.0),
            ("A", dt.date(2015, 6, 1), 130.0),
            ("^B", dt.date(2013, 12, 30), 1000.0), ("^B", dt.date(2014, 12, 30), 1100.0),
            ("^B", dt.date(2015, 12, 30), 990.0), ("^B", dt.date(2016, 12, 30), 1287.0)]
    return spark.createDataFrame([(s, d, p, p, 1, 1, ts) for s, d, p in rows],
                                 "symbol string, trade_date date, adj_close double, close double, "
                                 "volume bigint, batch_id bigint, loaded_at timestamp")


def test_worked_price_case(spark):
    params = ScreenParams(as_of=PARAMS.as_of, years=PARAMS.years, benchmark="^B")
    symbols = spark.createDataFrame([("A",), ("^B",)], "symbol string")
    eoy = P.year_end_price(P.year_end_window(deliveries(spark), symbols, params))
    returns = P.annual_return(eoy, symbols, params)
    wins = {r.year: r for r in P.benchmark_winner(returns, params).collect()}
    assert wins[2013].annual_return is None and wins[2013].winner_12m == 0
    assert abs(wins[2014].annual_return - 0.2) < 1e-12 and wins[2014].winner_12m == 1
    assert wins[2015].annual_return == 0 and wins[2015].winner_12m == 1
    assert abs(wins[2016].annual_return - 0.25) < 1e-12 and wins[2016].winner_12m == 0
    prices = {r.year: r.eoy_price for r in returns.filter(F.col("symbol") == "A").collect()}
    assert prices == {2013: 100.0, 2014: 120.0, 2015: None, 2016: 150.0}


def test_resolution_latest_delivery_wins_and_ignores_order(spark):
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", dt.date(2019, 12, 30), 1.0, 7, base), ("A", dt.date(2019, 12, 30), 2.0, 8, base),
            ("A", dt.date(2019, 12, 30), 3.0, 1, base + dt.timedelta(days=40)),
            ("A", dt.date(2019, 12, 30), 3.0, 1, base + dt.timedelta(days=40))]
    df = spark.createDataFrame([(s, d, p, p, None, b, t) for s, d, p, b, t in rows],
                               "symbol string, trade_date date, adj_close double, close double, "
                               "volume bigint, batch_id bigint, loaded_at timestamp")
    got = P.resolved_prices(df).first()
    assert (got.adj_close, got.batch_id) == (3.0, 1)
    earlier = spark.createDataFrame([("A", dt.date(2019, 12, 30), 9.0, 9.0, None, 99, base - dt.timedelta(days=1))],
                                    df.schema)
    assert P.resolved_prices(df.unionByName(earlier).repartition(3)).first().adj_close == 3.0
    same_time = P.resolved_prices(df.limit(2)).first()
    assert (same_time.adj_close, same_time.batch_id) == (2.0, 8)
