"""Column expressions shared by the jobs: labels, numbers, dates and symbols."""

from nordscreen.functions.labels import (
    label_currency,
    label_normalize,
    label_slug,
    mil_currency,
)
from nordscreen.functions.numbers import (
    DECIMAL_PATTERN,
    div,
    div_or_null,
    is_decimal_text,
    parse_decimal,
    storage_decimal,
)
from nordscreen.functions.dates import (
    fiscal_period_end,
    panel_year,
    utc_date,
    whole_days_between,
)
from nordscreen.functions.symbols import exchange_of, fundamentals_id, quote_symbol

__all__ = [
    "DECIMAL_PATTERN",
    "div",
    "div_or_null",
    "exchange_of",
    "fiscal_period_end",
    "fundamentals_id",
    "is_decimal_text",
    "label_currency",
    "label_normalize",
    "label_slug",
    "mil_currency",
    "panel_year",
    "parse_decimal",
    "quote_symbol",
    "storage_decimal",
    "utc_date",
    "whole_days_between",
]
