"""One nested document per listed company, for search indexes and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordscreen.functions import exchange_of
from nordscreen.operators.store import VersionedTable

HISTORY_COLUMNS = ["year", "symbol", "currency", "piotroski_score", "book_to_market", "ebitda_yield", "roce",
                   "value_quality_sort_key"]


def company_documents(screen: DataFrame, universe: DataFrame, sectors: DataFrame) -> DataFrame:
    """(ticker, name, exchange, sector, history) of every listed company with screen rows.

    Name, exchange and sector come from the company's first listing row, by
    source and row number; ``sectors`` gives the sector of each row. ``history``
    holds the company's screen rows by year, symbol and currency, nulls first.
    Infinite values and NaN, for which JSON has no form, are null there.
    """
    listed = (universe.filter("ticker IS NOT NULL").join(sectors, ["source", "row_no"], "left").groupBy("ticker")
              .agg(F.min_by(F.struct("name", exchange_of(F.col("source")).alias("exchange"), "sector"),
                            F.struct("source", "row_no")).alias("listing")))
    kinds = dict(screen.dtypes)
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) if kinds[c] == "double" else F.col(c) for c in HISTORY_COLUMNS]
    history = screen.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(*finite))).alias("history"))
    return listed.join(history, "ticker").select("ticker", "listing.*", "history")


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Writes the documents as JSON, one object per line, and returns them read back.

    They become the newest version under ``path``, which readers take instead of all earlier ones.
    """
    return VersionedTable(documents.sparkSession, path, ["ticker"], file_format="json").write(documents)
