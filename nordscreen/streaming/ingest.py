"""Restartable ingesters for each landing table, built on :class:`BucketedIngest`.

Each takes the root folder of its stored state (log, results, stream
checkpoint) and processes whatever has arrived in an arrival folder of
parquet files with the landing table's schema. Running again after new files
arrive, or after a stop, resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nordscreen.config import ScreenParams
from nordscreen.operators import prices as P
from nordscreen.operators import sinks
from nordscreen.operators.ratios import FACT_COLUMNS, RatioParse
from nordscreen.operators.statements import StatementParse
from nordscreen.operators.universe import listing_universe_parts
from nordscreen.operators.buckets import BUCKET, BUCKETS, bucket_of
from nordscreen.streaming.incremental import BucketedIngest


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, F64, I64, I32, TS = StringType(), DateType(), DoubleType(), LongType(), IntegerType(), TimestampType()

DAILY_PRICES_SCHEMA = _schema(("symbol", S), ("trade_date", D), ("adj_close", F64), ("close", F64),
                              ("volume", I64), ("batch_id", I64), ("loaded_at", TS))
RESOLVED_SCHEMA = _schema(("symbol", S), ("trade_date", D), ("adj_close", F64), ("close", F64),
                          ("volume", I64), ("batch_id", I64))
YEAR_END_SCHEMA = _schema(("symbol", S), ("year", I32), ("eoy_price", F64))
RATIO_PAYLOADS_SCHEMA = _schema(("ticker", S), ("fetched_at", TS), ("payload", S))
STATEMENT_PAYLOADS_SCHEMA = _schema(("ticker", S), ("statement", S), ("fetched_at", TS), ("payload", S))
LISTING_FILES_SCHEMA = _schema(("source", S), ("body", BinaryType()), ("landed_at", TS))
RATIO_FACT_SCHEMA = _schema(("ticker", S), ("section", S), ("metric", S), ("metric_no", I32), ("period_no", I32),
                            ("period_label", S), ("period_end", D), ("year", I32), ("value", F64),
                            ("currency", S))
REJECT_SCHEMA = _schema(("ticker", S), ("stage", S), ("reason", S))
UNIVERSE_SCHEMA = _schema(("source", S), ("row_no", I32), ("name", S), ("ticker", S), ("symbol", S),
                          ("currency", S), ("is_benchmark", BooleanType()))


# ------------------------------------------------------------------ prices

def _year_bucket(buckets: int) -> Column:
    """One bucket per year and group of symbols: a delivery of some symbols' year touches only these.

    The benchmark comes with every delivery, but only one year of it at a time.
    """
    return (F.year("trade_date") * buckets + bucket_of("symbol", buckets)).cast("int")


def price_batch_ingest(spark: SparkSession, root: str, buckets: int = BUCKETS) -> BucketedIngest:
    """Price deliveries -> the stored resolved price table (greatest loaded_at,
    then batch_id, per symbol and day)."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        # Few logged rows repeat: dealing them out first sorts them once, not before and after the exchange.
        return {"resolved": P.resolved_prices(rows.repartition("symbol", "trade_date")).withColumn(BUCKET, _year_bucket(buckets))}

    return BucketedIngest(spark, root, DAILY_PRICES_SCHEMA, "symbol", compute, _year_bucket(buckets))


def resolved_price_table(ingest: BucketedIngest) -> DataFrame:
    return ingest.result("resolved", RESOLVED_SCHEMA)


def year_end_stream(spark: SparkSession, root: str, params: ScreenParams = ScreenParams(),
                    buckets: int = BUCKETS) -> BucketedIngest:
    """Price deliveries -> stored year-end prices of every delivered symbol.

    Only year-end-window rows are logged. A late or corrected delivery
    recomputes the years and symbols that it covers.
    """
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        window = P.resolved_prices(rows).filter("adj_close IS NOT NULL").withColumn("year", F.year("trade_date"))
        prices = P.year_end_price(window).drop("days")
        return {"year_end": prices.withColumn(BUCKET, (F.col("year") * buckets + bucket_of("symbol", buckets)).cast("int"))}

    return BucketedIngest(spark, root, DAILY_PRICES_SCHEMA, "symbol", compute, _year_bucket(buckets),
                          lambda batch: P.year_end_filter(batch, params))


def year_end_returns(ingest: BucketedIngest, symbols: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Year-end prices and annual returns of the given symbols, from the stored
    year-end prices: a corrected year moves the returns after it, too."""
    return P.annual_return(ingest.result("year_end", YEAR_END_SCHEMA), symbols, params)


# ------------------------------------------------------------------ key ratios and statements

def ratio_ingest(spark: SparkSession, root: str, buckets: int = BUCKETS, prefix: str = "") -> BucketedIngest:
    """Key-ratio fetches -> stored facts, section-table rows and rejects of the
    latest fetch per ticker."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        parse = RatioParse(rows.drop(BUCKET))
        facts = parse.facts()
        section_rows, _ = sinks.ratio_table_rows(facts, prefix)
        return {"facts": facts.select(*FACT_COLUMNS), "sections": section_rows, "rejects": parse.rejects()}

    return BucketedIngest(spark, root, RATIO_PAYLOADS_SCHEMA, "ticker", compute, bucket_of("ticker", buckets),
                          by_key=("facts", "sections", "rejects"))


def statement_ingest(spark: SparkSession, root: str, params: ScreenParams = ScreenParams(),
                     buckets: int = BUCKETS, prefix: str = "") -> BucketedIngest:
    """Statement fetches -> stored statement-table rows, unit rows and rejects of
    the latest is, bs and cf per ticker."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        st = StatementParse(rows.drop(BUCKET))
        table_rows = sinks.statement_table_rows(st.accepted_lines(), st.accepted_values(), prefix, params.as_of)
        return {"statements": table_rows, "units": sinks.unit_rows(st.units()), "rejects": st.rejects()}

    return BucketedIngest(spark, root, STATEMENT_PAYLOADS_SCHEMA, "ticker", compute, bucket_of("ticker", buckets),
                          by_key=("statements", "units", "rejects"))


def statement_table_schema(params: ScreenParams = ScreenParams()) -> StructType:
    years = [(f"year_{y}", DecimalType(20, 5)) for y in sinks.statement_year_columns(params.as_of)]
    return _schema(("table_name", S), ("ticker", S), ("id", I32), ("parent_id", I32), ("item", S), *years)


# ------------------------------------------------------------------ listings

def listing_ingest(spark: SparkSession, root: str, buckets: int = BUCKETS) -> BucketedIngest:
    """Listing files -> the stored universe and quarantined rows, per source."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        universe, rejects = listing_universe_parts(rows.drop(BUCKET).dropDuplicates(["source", "body"]))
        return {"universe": universe, "rejects": rejects}

    return BucketedIngest(spark, root, LISTING_FILES_SCHEMA, "source", compute, bucket_of("source", buckets))


