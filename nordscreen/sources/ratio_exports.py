"""Key-ratio CSV exports: latest fetch, ordered lines and titled CSV blocks.

All of this is column and window work keyed by ticker. The latest-fetch
aggregation already hash-partitions the payloads by ticker, so the per-document
windows below reuse that partitioning and only sort within partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.sources.tables import latest_fetch

# Runs of white space at either end of a line (Unicode-aware; U+FEFF is not white space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A comma outside double quotes: an even number of quotes follows it.
_CSV_SPLIT = r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"


def latest_exports(ratio_payloads: DataFrame) -> DataFrame:
    """(ticker, fetched_at, payload) of the latest fetch per ticker."""
    return latest_fetch(ratio_payloads.select("ticker", "fetched_at", "payload"), ["ticker"])


def export_lines(exports: DataFrame, key: str = "ticker") -> DataFrame:
    """Ordered, trimmed lines of each export: (key, line_no, line).

    The payload is split at '\\n' (a final line break starts no line); each line
    loses surrounding white space, '\\r' included. Null or empty payloads give no rows.
    """
    body = F.regexp_replace(F.col("payload"), r"\n\z", "")
    return (exports
            .filter(F.col("payload").isNotNull() & (F.length("payload") > 0))
            .select(key, F.posexplode(F.split(body, "\n")).alias("line_no", "raw"))
            .select(key, F.col("line_no").cast("int"),
                    F.regexp_replace("raw", _EDGE_SPACE, "").alias("line")))


def csv_cells(line):
    """A CSV line as fields: split at commas outside quotes, enclosing quotes
    removed, doubled quotes inside quotes read as one."""
    return F.transform(
        F.split(line, _CSV_SPLIT),
        lambda f: F.when(f.rlike(r'^".*"$'),
                         F.replace(F.regexp_extract(f, r'^"(.*)"$', 1), F.lit('""'), F.lit('"')))
        .otherwise(f))


def section_blocks(lines: DataFrame, key: str = "ticker") -> DataFrame:
    """Titled blocks of CSV data rows, with one flag row per ticker.

    A data line has at least five commas (quoted ones included). Any other line
    ends the current block and, unless blank, becomes the title of the blocks
    that follow. Output: (ticker, block_no, title, row_no, cells) plus
    ``untitled`` marking tickers with a data line before any title.
    """
    w = Window.partitionBy(key).orderBy("line_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_ticker = Window.partitionBy(key)
    is_data = F.regexp_count(F.col("line"), F.lit(",")) >= 5
    # Blocks are runs of consecutive data lines, so a row's number within its
    # block is its distance from the run's first line; every window here
    # shares the one (ticker, line_no) sort.
    flagged = lines.withColumns({
        "is_data": is_data,
        "title_line": F.when(~is_data & (F.col("line") != ""), F.col("line")),
    })
    started = flagged.withColumn(
        "starts", F.col("is_data") & ~F.coalesce(F.lag("is_data").over(w), F.lit(False)))
    runs = started.withColumns({
        "run": F.sum(F.col("starts").cast("int")).over(running),
        "run_start": F.max(F.when(F.col("starts"), F.col("line_no"))).over(running),
        "title": F.last("title_line", ignorenulls=True).over(running),
    })
    marked = (runs.withColumn("untitled", F.max(F.col("is_data") & F.col("title").isNull()).over(per_ticker))
              .filter("is_data"))
    return marked.select(key, "untitled",
                         (F.col("run") - 1).cast("int").alias("block_no"),
                         "title",
                         (F.col("line_no") - F.col("run_start")).cast("int").alias("row_no"),
                         csv_cells(F.col("line")).alias("cells"))


def section_split(lines: DataFrame, key: str = "ticker") -> DataFrame:
    """Blocks of documents whose data lines all follow a title:
    (key, block_no, title, row_no, cells)."""
    return (section_blocks(lines, key).filter(~F.col("untitled"))
            .select(key, "block_no", "title", "row_no", "cells"))


# DuckDB statement of what the export-lines job returns, over a view named
# ratio_payloads (white space trimmed: space, tab, line breaks, U+0085, U+00A0).
RATIO_EXPORT_LINES_SQL = r"""
WITH ranked AS (
  SELECT ticker, payload, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn
  FROM ratio_payloads),
latest AS (
  SELECT ticker,
         CASE WHEN suffix(payload, chr(10)) THEN left(payload, length(payload) - 1) ELSE payload END AS body
  FROM ranked WHERE rn = 1 AND payload IS NOT NULL AND length(payload) > 0),
parts AS (SELECT ticker, string_split(body, chr(10)) AS lines FROM latest)
SELECT ticker, CAST(i - 1 AS INTEGER) AS line_no,
       trim(lines[i], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160)) AS line
FROM parts, range(1, len(lines) + 1) AS t(i)
"""
