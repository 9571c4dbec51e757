"""Listing expressions: fundamentals ids, quote symbols and exchanges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nordscreen.config import EXCHANGES

# Quote-symbol suffix by listing currency; other currencies use '.ST'.
CURRENCY_SUFFIX = {"SEK": ".ST", "EUR": ".HE", "DKK": ".CO", "NOK": ".OL"}
DEFAULT_SUFFIX = ".ST"


def _is_oslo(source: Column) -> Column:
    return source.contains("oslo")


def fundamentals_id(source: Column, fields: Column) -> Column:
    """Fundamentals id of a listing row: 'XOSL:<symbol>' for Oslo sources, else
    the fourth field (the ISIN). ``fields`` is 0-based positional."""
    return F.when(_is_oslo(source),
                  F.replace(F.get(fields, F.lit(1)), F.lit("OSE: "), F.lit("XOSL:"))
                  ).otherwise(F.get(fields, F.lit(3)))


def quote_symbol(source: Column, fields: Column) -> Column:
    """Quote symbol of a listing row.

    Oslo: the symbol without 'OSE: ' plus '.OL'. Copenhagen sources: plus '.CO'.
    Otherwise by currency (SEK '.ST', EUR '.HE', DKK '.CO', NOK '.OL' with every
    lower-case 'o' removed, anything else '.ST'); outside Oslo spaces become '-'.
    """
    symbol = F.get(fields, F.lit(1))
    currency = F.get(fields, F.lit(2))
    oslo = F.concat(F.replace(symbol, F.lit("OSE: "), F.lit("")), F.lit(".OL"))
    by_currency = (
        F.when(currency == "SEK", F.concat(symbol, F.lit(CURRENCY_SUFFIX["SEK"])))
        .when(currency == "EUR", F.concat(symbol, F.lit(CURRENCY_SUFFIX["EUR"])))
        .when(currency == "DKK", F.concat(symbol, F.lit(CURRENCY_SUFFIX["DKK"])))
        .when(currency == "NOK", F.concat(F.replace(symbol, F.lit("o"), F.lit("")),
                                          F.lit(CURRENCY_SUFFIX["NOK"])))
        .when(currency.isNotNull(), F.concat(symbol, F.lit(DEFAULT_SUFFIX)))
    )
    other = F.when(source.contains("copenhagen"), F.concat(symbol, F.lit(".CO"))).otherwise(by_currency)
    return F.when(_is_oslo(source), oslo).otherwise(F.replace(other, F.lit(" "), F.lit("-")))


def exchange_of(source: Column) -> Column:
    """First exchange word contained in a listing source name, else null."""
    expr = None
    for name in EXCHANGES:
        expr = (F.when(source.contains(name), F.lit(name)) if expr is None
                else expr.when(source.contains(name), F.lit(name)))
    return expr
