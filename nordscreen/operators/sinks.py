"""Stored tables of the screen: key-ratio sections, statements, units, the
screen itself and year-partitioned snapshots.

Key-ratio sections have one table each, with a column per metric. They are
kept in one long dataset (``table_name`` selects a table) in buckets of tickers,
so that a changed company rewrites one bucket, with a column catalogue holding each column's comment, so all sections are
written by one job and a new metric never rewrites a schema; the wide form of
any section is one pivot away (:meth:`RatioStore.section_table`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordscreen.config import AS_OF, KEY_FINANCIALS, STATEMENT_TABLES
from nordscreen.functions import label_slug, storage_decimal
from nordscreen.operators.buckets import BucketTable
from nordscreen.operators.store import VersionedTable

RATIO_TABLE_KEYS = ["table_name", "ticker", "period", "column_name"]
RATIO_ROW_KEYS = ["table_name", "ticker", "period"]


def ratio_table_rows(facts: DataFrame, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Long rows of the section tables and their column catalogue.

    Table name: prefix + label_slug(section), where the Key Financials section
    is named with its currency, so each currency has its own table. Column:
    label_slug(metric); the first metric of a section with a given column name
    wins. Values are DECIMAL(20,5) with half-even rounding.
    """
    section = F.when(F.col("section") == KEY_FINANCIALS,
                     F.concat_ws(" ", F.col("section"), F.col("currency"))).otherwise(F.col("section"))
    # Names are made once for each metric of a company, not for each of its periods.
    keys = ["ticker", "section", "currency", "metric", "metric_no"]
    named = (facts.select(*keys).distinct()
             .withColumn("table_name", F.concat(F.lit(prefix), label_slug(section)))
             .withColumn("column_name", label_slug(F.col("metric"))))
    first = Window.partitionBy("table_name", "ticker", "column_name").orderBy("metric_no")
    firsts = (named.withColumn("_rank", F.rank().over(first)).filter(F.col("_rank") == 1)
              .dropna(subset=["table_name", "ticker", "column_name", "metric_no"])
              .select(*[F.col(k).alias(f"_{k}") for k in keys], "table_name", "column_name"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "currency" else F.col(k) == F.col(f"_{k}") for k in keys]
    rows = (facts.join(firsts, same)
            .select("table_name", "ticker", F.col("period_end").alias("period"), "column_name",
                    storage_decimal(F.col("value")).alias("value")))
    catalog = (named.groupBy("table_name", "column_name")
               .agg(F.min_by("metric", "metric_no").alias("comment"), F.min("metric_no").alias("position")))
    return rows, catalog


class RatioStore:
    """The stored key-ratio section tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = BucketTable(spark, f"{root}/ratio_sections", "ticker")
        self.columns = VersionedTable(spark, f"{root}/ratio_columns", ["table_name", "column_name"])

    def upsert(self, facts: DataFrame, prefix: str = "") -> DataFrame:
        """Creates tables and columns as needed and replaces whole rows by
        (table, ticker, period)."""
        rows, catalog = ratio_table_rows(facts, prefix)
        self.columns.upsert(catalog)
        return self.rows.upsert(rows, RATIO_ROW_KEYS).select(*RATIO_TABLE_KEYS, "value")

    def read(self) -> DataFrame | None:
        return self.rows.read()

    def section_table(self, table_name: str) -> DataFrame:
        """One section table in wide form: (ticker, period, <column>...), each
        column carrying the metric label as its comment."""
        catalog = self.columns.read().filter(F.col("table_name") == table_name)
        cols = [(r["column_name"], r["comment"]) for r in catalog.orderBy("position").collect()]
        long = self.rows.read().filter(F.col("table_name") == table_name)
        wide = (long.groupBy("ticker", "period")
                .pivot("column_name", [c for c, _ in cols]).agg(F.first("value")))
        return wide.select("ticker", "period",
                           *[F.col(f"`{c}`").alias(c, metadata={"comment": label}) for c, label in cols])


STATEMENT_KEYS = ["table_name", "ticker", "id"]


def statement_year_columns(as_of: _dt.date = AS_OF) -> list[int]:
    """Eight stored years: Y-6 to Y+1 where Y is the year of as_of."""
    return list(range(as_of.year - 6, as_of.year + 2))


def statement_table_rows(line_items: DataFrame, values: DataFrame, prefix: str = "",
                         as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per ticker and line of each statement, with eight year columns
    holding the value whose period ends in that calendar year."""
    names = F.create_map(*[x for k, v in STATEMENT_TABLES.items() for x in (F.lit(k), F.lit(v))])
    years = statement_year_columns(as_of)
    vals = values.withColumn("y", F.year("period_end"))
    per_line = (vals.groupBy("ticker", "statement", "line_no")
                .agg(*[F.first(F.when(F.col("y") == y, F.col("value")), ignorenulls=True).alias(f"year_{y}")
                       for y in years]))
    return (line_items.join(per_line, ["ticker", "statement", "line_no"], "left")
            .select(F.concat(F.lit(prefix), names[F.col("statement")]).alias("table_name"), "ticker",
                    F.col("line_no").alias("id"), F.col("parent_no").alias("parent_id"),
                    F.col("title").alias("item"),
                    *[storage_decimal(F.col(f"year_{y}")).alias(f"year_{y}") for y in years]))


def statement_store(spark: SparkSession, root: str) -> BucketTable:
    return BucketTable(spark, f"{root}/statements", "ticker")


def unit_store(spark: SparkSession, root: str, prefix: str = "") -> BucketTable:
    return BucketTable(spark, f"{root}/{prefix}unit", "ticker")


def unit_rows(units: DataFrame) -> DataFrame:
    return units.select("ticker", "fiscal_year_end", "currency")


def screen_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/screen", ["ticker", "year", "symbol", "currency"])


def write_snapshot(screen: DataFrame, path: str) -> DataFrame:
    """Writes the screen partitioned by year as a new version of the snapshot
    at ``path`` (so a rewrite replaces the earlier snapshot for readers; no
    files are removed) and reads it back with the same columns and types."""
    table = VersionedTable(screen.sparkSession, path, ["ticker", "year", "symbol", "currency"], ["year"])
    table.write(screen)
    return read_snapshot(screen.sparkSession, path, screen.schema)


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest snapshot version at ``path``."""
    table = VersionedTable(spark, path, ["ticker", "year", "symbol", "currency"], ["year"])
    return table.read(schema).select(*schema.fieldNames())


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10000) -> None:
    """Publishes a stored table to a database through JDBC.

    The JDBC writer has no keyed upsert, so the merge happens in the versioned
    store and the merged table is published whole; ``batch_size`` rows go per
    round trip.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="overwrite", properties=props)


# Column names of the combined panel in the upper-case, source-suffixed style
# (label without spaces or currency, plus 1 for key ratios, 2 for statements,
# 3 for prices), for callers that keep spreadsheets keyed on those names.
SOURCE_SUFFIXED_NAMES = {
    "basic_shares": "BASIC_NOS2",
    "book_value_per_share": "BOOKVALUEPERSHARE*1",
    "eoy_price": "EOY_PRICE3",
    "short_term_debt": "SHORT-TERMDEBT1",
    "long_term_debt": "LONG-TERMDEBT1",
    "cash": "CASHANDCASHEQUIVALENTS2",
    "ebitda": "EBITDA2",
    "revenue": "REVENUE2",
    "operating_expenses": "OPERATINGEXPENSES2",
    "eps": "EARNINGSPERSHARE1",
    "assets": "ASSETS2",
    "current_liabilities": "TOTALCURRENTLIABILITIES1",
    "roa": "RETURNONASSETS%1",
    "operating_cash_flow": "OPERATINGCASHFLOWMIL1",
    "net_income": "NETINCOMEMIL1",
    "current_ratio": "CURRENTRATIO1",
    "shares_mil": "SHARESMIL1",
    "gross_margin": "GROSSMARGIN%1",
    "asset_turnover": "ASSETTURNOVER1",
    "roic": "RETURNONINVESTEDCAPITAL%1",
    "winner_12m": "12MWINNER3",
}


def with_source_suffixed_names(panel: DataFrame) -> DataFrame:
    """The combined panel with its input columns renamed to the source-suffixed style."""
    return panel.select(*[F.col(c).alias(SOURCE_SUFFIXED_NAMES.get(c, c)) for c in panel.columns])
