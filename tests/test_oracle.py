"""Jobs compared with independent DuckDB statements over the same tables."""
import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from nordscreen.operators import prices
from nordscreen.plans import jobs, reports
from nordscreen.sources import ratio_exports
from nordscreen.sources.tables import LANDING_TABLES

CASES = [
    ("resolved_prices", jobs.resolved_prices, prices.RESOLVED_PRICES_SQL),
    ("price_restatements", jobs.price_restatements, prices.PRICE_RESTATEMENTS_SQL),
    ("late_price_batches", jobs.late_price_batches, prices.LATE_PRICE_BATCHES_SQL),
    ("stale_payloads", reports.stale_payloads, reports.STALE_PAYLOADS_SQL),
    ("duplicate_landings", reports.duplicate_landings, reports.DUPLICATE_LANDINGS_SQL),
    ("ratio_export_lines", jobs.ratio_export_lines, ratio_exports.RATIO_EXPORT_LINES_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    tables_dir = os.path.join(data_root, folder)
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, tables_dir).collect())
    want = Counter(tuple(norm(v) for v in r) for r in duck(tables_dir, sql))
    assert got == want
