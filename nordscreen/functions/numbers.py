"""Numeric expressions: strict decimal parsing, guarded division, storage decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """The number written in ``text``, or null when it is not a plain decimal.

    ``try_cast`` alone accepts text such as '12d', so the pattern is checked first.
    """
    return F.when(is_decimal_text(text), text.try_cast("double"))


def div(a: Column, b: Column) -> Column:
    """a / b with IEEE results on a zero divisor: +inf, -inf, or NaN for 0/0."""
    return (
        F.when(b == 0,
               F.when(a > 0, F.lit(float("inf")))
               .when(a < 0, F.lit(float("-inf")))
               .otherwise(F.lit(float("nan"))))
        .otherwise(a / b)
    )


def div_or_null(a: Column, b: Column) -> Column:
    """a / b, null when b is zero."""
    return F.when(b != 0, a / b)


def storage_decimal(x: Column) -> Column:
    """Five decimal places with half-even rounding as DECIMAL(20,5); null when the
    value is missing, non-finite or out of range."""
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(1e15))
    return F.when(finite, F.bround(x, 5).try_cast("decimal(20,5)"))
