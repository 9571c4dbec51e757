"""Listings to the company universe: fundamentals ids and quote symbols."""

from __future__ import annotations

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import BENCHMARK_SYMBOL
from nordscreen.functions import fundamentals_id, quote_symbol
from nordscreen.sources import html_extract
from nordscreen.sources.tables import latest_fetch

register_pickle_by_value(html_extract)

UNIVERSE_COLUMNS = ["source", "row_no", "name", "ticker", "symbol", "currency", "is_benchmark"]


def decode_utf8_dropping_invalid(body):
    """Bytes decoded as UTF-8 with invalid byte sequences dropped.

    Decoding marks these with U+FFFD. The text's own ones stand aside as the
    noncharacter U+FFFF until the marks are removed.
    """
    mark, aside = F.lit("\ufffd"), F.lit("\uffff")
    decoded = F.make_valid_utf8(F.replace(F.expr(f"cast({body} as string)"), mark, aside))
    return F.replace(F.replace(decoded, mark, F.lit("")), aside, mark)


def listing_file_rows(listing_files: DataFrame) -> DataFrame:
    """(source, rows): the kept lines of every '.txt' listing file as arrays of
    non-empty tab-separated fields, in file order.

    Lines split at '\\n' lose one trailing '\\r'; empty fields are dropped, so
    later fields shift left; lines with no field left are dropped. All of it
    is array work inside the file's own row: no window and no shuffle.
    """
    text = (listing_files.filter(F.col("source").endswith(".txt"))
            .select("source", decode_utf8_dropping_invalid("body").alias("text")))
    fields = F.transform(F.split("text", "\n"),
                         lambda line: F.array_remove(F.split(F.regexp_replace(line, r"\r\z", ""), "\t"), ""))
    return text.select("source", F.filter(fields, lambda f: F.size(f) > 0).alias("rows"))


def listing_tsv_scan(listing_files: DataFrame) -> DataFrame:
    """Rows of non-empty tab-separated fields of every '.txt' listing file:
    (source, row_no, fields), row_no counting kept lines from 0."""
    return (listing_file_rows(listing_files)
            .select("source", F.posexplode("rows").alias("row_no", "fields"))
            .select("source", F.col("row_no").cast("int"), "fields"))


def listing_sectors(listing_files: DataFrame) -> DataFrame:
    """(source, row_no, sector) of every kept listing line; the sector is the last field that its exchange defines."""
    sector = F.when(F.col("source").contains("oslo"), F.get("fields", 2)).otherwise(F.get("fields", 4))
    return listing_tsv_scan(listing_files).select("source", "row_no", sector.alias("sector"))


def _required_fields(source):
    return F.when(source.contains("oslo"), F.lit(2)).otherwise(F.lit(4))


def _universe_rows(rows: DataFrame, source_col: str) -> DataFrame:
    src = F.col(source_col)
    return rows.select(
        F.col(source_col).alias("source"), "row_no",
        F.get("fields", 0).alias("name"),
        fundamentals_id(src, F.col("fields")).alias("ticker"),
        quote_symbol(src, F.col("fields")).alias("symbol"),
        F.when(~src.contains("oslo"), F.get("fields", 2)).alias("currency"),
        F.lit(False).alias("is_benchmark"))


def _benchmark_rows(counts: DataFrame, benchmark: str) -> DataFrame:
    return counts.select(
        "source", F.col("n").cast("int").alias("row_no"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("ticker"), F.lit(benchmark).alias("symbol"),
        F.lit(None).cast("string").alias("currency"), F.lit(True).alias("is_benchmark"))


def listing_universe(listing_files: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """One row per kept listing line plus a benchmark row per file.

    Rows with too few fields for their exchange are quarantined (see
    :func:`listing_rejects`) and keep their row number out of the universe.
    """
    return listing_universe_parts(listing_files, benchmark)[0]


def listing_universe_parts(listing_files: DataFrame, benchmark: str = BENCHMARK_SYMBOL):
    """(universe, rejects) of the listing files."""
    files = listing_file_rows(listing_files)
    rows = (files.select("source", F.posexplode("rows").alias("row_no", "fields"))
            .withColumn("row_no", F.col("row_no").cast("int")))
    enough = F.size("fields") >= _required_fields(F.col("source"))
    good = _universe_rows(rows.filter(enough), "source")
    counts = files.select("source", F.size("rows").alias("n"))
    universe = good.unionByName(_benchmark_rows(counts, benchmark))
    rejects = rows.filter(~enough).select("source", "row_no", "fields",
                                          F.lit("too few fields").alias("reason"))
    return universe, rejects


def listing_rejects(listing_files: DataFrame) -> DataFrame:
    """Listing lines quarantined for having too few fields."""
    return listing_universe_parts(listing_files)[1]


def latest_pages(listing_pages: DataFrame) -> DataFrame:
    return latest_fetch(listing_pages.select("url", "fetched_at", "html"), ["url"])


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, usable, rows) of each page, parsed in Python workers."""
    return (pages.select("url", "fetched_at", "html")
            .mapInArrow(html_extract.listing_page_batches, html_extract.LISTING_PAGE_SCHEMA))


def listing_html_extract(listing_pages: DataFrame) -> DataFrame:
    """Raw cell values of each latest page's listed-companies table: (url, row_no, cells)."""
    parsed = parse_listing_pages(latest_pages(listing_pages))
    return (parsed.select("url", F.posexplode("rows").alias("row_no", "cells"))
            .select("url", F.col("row_no").cast("int"), "cells"))


def listing_page_universe(listing_pages: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Universe rows from the latest listing pages: one per table row, fields by
    position, plus a benchmark row per usable page."""
    parsed = parse_listing_pages(latest_pages(listing_pages))
    rows = (parsed.filter("usable")
            .select("url", F.posexplode("rows").alias("row_no", "fields"))
            .withColumn("row_no", F.col("row_no").cast("int")))
    good = _universe_rows(rows, "url").withColumnRenamed("source", "url")
    counts = parsed.filter("usable").select("url", F.size("rows").alias("n"))
    bench = _benchmark_rows(counts.withColumnRenamed("url", "source"), benchmark).withColumnRenamed("source", "url")
    return good.unionByName(bench)


def listing_membership(listing_pages: DataFrame) -> DataFrame:
    """When companies were listed: (url, ticker, valid_from, valid_to), one row per unbroken presence on a page.

    Every fetch with at least one ticker is a full snapshot of its page;
    others are skipped. A presence runs from the first fetch that shows the
    ticker to the first later one that doesn't, and is open (valid_to null)
    while the latest fetch shows it. No-break spaces count as spaces, so that
    spacing delists nobody. Copies of a fetch count once.
    """
    parsed = parse_listing_pages(listing_pages.dropDuplicates(["url", "fetched_at"])).filter("usable")
    cells = F.transform("cells", lambda c: F.replace(c, F.lit("\u00a0"), F.lit(" ")))
    rows = parsed.select("url", "fetched_at", F.explode("rows").alias("cells")).select("url", "fetched_at", cells.alias("fields"))
    shown = (rows.select("url", "fetched_at", fundamentals_id(F.col("url"), F.col("fields")).alias("ticker"))
             .filter("ticker IS NOT NULL").distinct())
    # One row per fetch: the windows over a page's fetches hold no companies.
    in_turn = Window.partitionBy("url").orderBy("fetched_at")
    fetches = (shown.select("url", "fetched_at").distinct()
               .withColumns({"fetch_no": F.row_number().over(in_turn), "next_fetch": F.lead("fetched_at").over(in_turn)}))
    # Fetches in a row keep the same distance to the number of times a ticker was seen.
    seen = F.row_number().over(Window.partitionBy("url", "ticker").orderBy("fetch_no"))
    return (shown.join(fetches, ["url", "fetched_at"]).withColumn("presence", F.col("fetch_no") - seen)
            .groupBy("url", "ticker", "presence")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_fetch", "fetch_no").alias("valid_to"))
            .drop("presence"))


def symbol_to_ticker(universe: DataFrame) -> DataFrame:
    """Distinct (symbol, ticker) pairs of non-benchmark rows with both ids."""
    return (universe.filter(~F.col("is_benchmark") & F.col("symbol").isNotNull() & F.col("ticker").isNotNull())
            .select("symbol", "ticker").distinct())


def universe_symbols(universe: DataFrame) -> DataFrame:
    """Distinct quote symbols of the universe, benchmark included."""
    return universe.filter(F.col("symbol").isNotNull()).select("symbol").distinct()


def universe_sources_merged(page_universe: DataFrame, file_universe: DataFrame) -> DataFrame:
    """The page universe when any page yields a company row, else the file universe.

    The choice is made once for the whole universe with an EXISTS subquery, so
    no row is pulled to the driver and the two sides are never joined.
    """
    pages_win = page_universe.filter(~F.col("is_benchmark")).exists()
    pages = (page_universe.withColumnRenamed("url", "source")
             .select(F.lit("pages").alias("origin"), *UNIVERSE_COLUMNS).filter(pages_win))
    files = file_universe.select(F.lit("files").alias("origin"), *UNIVERSE_COLUMNS).filter(~pages_win)
    return pages.unionByName(files)


def listing_source_diff(page_universe: DataFrame, file_universe: DataFrame) -> DataFrame:
    """Tickers found in only one of pages and files, or with different symbol sets."""
    def sets(df, prefix):
        return (df.filter(~F.col("is_benchmark") & F.col("ticker").isNotNull())
                .groupBy("ticker")
                .agg(F.array_sort(F.collect_set("symbol")).alias(f"{prefix}_symbols"))
                .withColumn(f"in_{prefix}", F.lit(True)))
    p = sets(page_universe, "pages")
    f = sets(file_universe, "files")
    empty = F.array().cast("array<string>")
    out = (p.join(f, "ticker", "full")
           .select("ticker",
                   F.coalesce("in_pages", F.lit(False)).alias("in_pages"),
                   F.coalesce("in_files", F.lit(False)).alias("in_files"),
                   F.coalesce("pages_symbols", empty).alias("page_symbols"),
                   F.coalesce("files_symbols", empty).alias("file_symbols")))
    return out.filter(~F.col("in_pages") | ~F.col("in_files") | (F.col("page_symbols") != F.col("file_symbols")))
