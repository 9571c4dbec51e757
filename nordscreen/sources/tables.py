"""Access to the landing tables of a directory and the latest-fetch rule."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = ["listing_files", "listing_pages", "ratio_payloads", "statement_payloads", "daily_prices"]

# Time column that says when a row of each landing table arrived.
ARRIVAL_COLUMN = {
    "listing_files": "landed_at",
    "listing_pages": "fetched_at",
    "ratio_payloads": "fetched_at",
    "statement_payloads": "fetched_at",
    "daily_prices": "loaded_at",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landing table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Landing:
    """The landing tables of one directory, optionally cut at an arrival time.

    ``as_of_landing`` keeps only rows that had arrived by then, which rebuilds
    the inputs as they stood at a past moment.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of_landing=None, before=None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of_landing = as_of_landing
        self.before = before

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        col = F.col(ARRIVAL_COLUMN[name])
        if self.as_of_landing is not None:
            df = df.filter(col <= F.lit(self.as_of_landing))
        if self.before is not None:
            df = df.filter(col < F.lit(self.before))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES:
            return self.table(name)
        raise AttributeError(name)


def latest_fetch(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """The row with the greatest ``order`` value per key.

    Rows that tie on the key and ``order`` are exact copies in the landing
    tables, so any of them may stand for all. Payloads are small but slow to
    parse: dealing them into a fixed number of partitions keeps adaptive
    execution from giving them all to one task. The aggregation uses the same
    partitions.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.repartition(partitions, *keys).groupBy(*keys)
            .agg(F.max_by(packed, F.col(order)).alias("_latest"))
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in others]))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` where nulls compare equal."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
