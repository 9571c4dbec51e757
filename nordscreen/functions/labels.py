"""Metric-label expressions: storage names, normalised names and currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nordscreen.config import KNOWN_CURRENCIES, LABEL_CURRENCIES


def label_slug(label: Column) -> Column:
    """Storage column name of a label.

    Lower-case; '/' becomes ' per ', '&' ' and ', '%' ' percent '; each run of
    characters outside a-z and 0-9 becomes '_'; edge underscores are removed.
    """
    s = F.lower(label)
    s = F.replace(s, F.lit("/"), F.lit(" per "))
    s = F.replace(s, F.lit("&"), F.lit(" and "))
    s = F.replace(s, F.lit("%"), F.lit(" percent "))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def label_normalize(label: Column, currencies: list[str] | None = None) -> Column:
    """Currency-free label: spaces removed, then each currency code removed as a
    case-sensitive substring in the given order, then upper-cased."""
    s = F.replace(label, F.lit(" "), F.lit(""))
    for code in currencies or LABEL_CURRENCIES:
        s = F.replace(s, F.lit(code), F.lit(""))
    return F.upper(s)


def mil_currency(label: Column) -> Column:
    """Currency of a label shaped like 'Revenue SEK Mil'; null when it does not match."""
    pattern = r"^.* ([A-Z]+) Mil$"
    return F.when(label.rlike(pattern), F.regexp_extract(label, pattern, 1))


def label_currency(label: Column, currencies: list[str] | None = None) -> Column:
    """Last space-separated word of a label that is a known currency code, else null."""
    codes = F.array(*[F.lit(c) for c in (currencies or KNOWN_CURRENCIES)])
    words = F.filter(F.split(label, " "), lambda w: F.array_contains(codes, w))
    return F.when(F.size(words) > 0, F.element_at(words, -1))
