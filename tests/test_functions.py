import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from nordscreen.functions import (
    div,
    div_or_null,
    fiscal_period_end,
    label_currency,
    label_normalize,
    label_slug,
    mil_currency,
    parse_decimal,
    quote_symbol,
    fundamentals_id,
    storage_decimal,
)


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_label_slug(spark):
    assert one(spark, label_slug(F.lit("Free Cash Flow/Sales % R&D"))) == "free_cash_flow_per_sales_percent_r_and_d"
    assert one(spark, label_slug(F.lit("Key Balance Sheet Items (in %)"))) == "key_balance_sheet_items_in_percent"


def test_label_normalize_and_currency(spark):
    assert one(spark, label_normalize(F.lit("Book Value Per Share * SEK"))) == "BOOKVALUEPERSHARE*"
    assert one(spark, label_normalize(F.lit("Revenue ISK Mil"))) == "REVENUEISKMIL"
    assert one(spark, mil_currency(F.lit("Revenue SEK Mil"))) == "SEK"
    assert one(spark, mil_currency(F.lit("Revenue Mil"))) is None
    assert one(spark, label_currency(F.lit("Dividends NOK"))) == "NOK"
    assert one(spark, label_currency(F.lit("Revenue ISK Mil"))) == "ISK"
    assert one(spark, label_currency(F.lit("Gross Margin %"))) is None


def test_storage_decimal_rounds_half_even(spark):
    assert one(spark, storage_decimal(F.lit(0.015625))) == Decimal("0.01562")
    assert one(spark, storage_decimal(F.lit(float("inf")))) is None
    assert one(spark, storage_decimal(F.lit(None).cast("double"))) is None


def test_fiscal_period_end_leap_year(spark):
    assert one(spark, fiscal_period_end(F.lit("2015-02"), F.lit(0))) == dt.date(2015, 2, 28)
    assert one(spark, fiscal_period_end(F.lit("2015-02"), F.lit(1))) == dt.date(2016, 2, 29)
    assert one(spark, fiscal_period_end(F.lit("TTM"), F.lit(0))) is None


def test_parse_decimal_is_strict(spark):
    assert one(spark, parse_decimal(F.lit("12d"))) is None
    assert one(spark, parse_decimal(F.lit("-1.5e3"))) == -1500.0
    assert one(spark, parse_decimal(F.lit(".5"))) == 0.5


def test_div_zero_divisor(spark):
    row = spark.range(1).select(
        div(F.lit(1.0), F.lit(0.0)).alias("a"), div(F.lit(-1.0), F.lit(0.0)).alias("b"),
        div(F.lit(0.0), F.lit(0.0)).alias("c"), div(F.lit(1.0), F.lit(4.0)).alias("d"),
        div_or_null(F.lit(1.0), F.lit(0.0)).alias("e")).first()
    assert row.a == math.inf and row.b == -math.inf and math.isnan(row.c) and row.d == 0.25 and row.e is None


def test_listing_ids_and_symbols(spark):
    rows = [("stockholm.txt", ["x", "AAA B", "SEK", "SE01"]), ("stockholm.txt", ["x", "BBB", "EUR", "FI02"]),
            ("copenhagen.txt", ["x", "CCC A", "EUR", "DK03"]), ("nordic.txt", ["x", "DDDo", "NOK", "NO04"]),
            ("nordic.txt", ["x", "EEE", "ISK", "IS05"]), ("oslo.txt", ["x", "OSE: FFF"])]
    df = spark.createDataFrame(rows, "source string, fields array<string>")
    got = df.select(fundamentals_id(F.col("source"), F.col("fields")).alias("t"),
                    quote_symbol(F.col("source"), F.col("fields")).alias("s")).collect()
    assert [(r.t, r.s) for r in got] == [("SE01", "AAA-B.ST"), ("FI02", "BBB.HE"), ("DK03", "CCC-A.CO"),
                                         ("NO04", "DDD.OL"), ("IS05", "EEE.ST"), ("XOSL:FFF", "FFF.OL")]
