"""Key-ratio exports to typed facts, rejects, the ratio panel and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordscreen.config import (
    KEY_FINANCIALS,
    RATIO_INPUTS,
    RATIO_LAYOUT,
    RATIO_MIN_BLOCKS,
)
from nordscreen.functions import (
    fiscal_period_end,
    is_decimal_text,
    label_currency,
    label_normalize,
    label_slug,
    mil_currency,
    panel_year,
)
from nordscreen.operators.dedup import without_duplicate_columns
from nordscreen.session import shared_dir
from nordscreen.sources.ratio_exports import export_lines, latest_exports, section_blocks, section_split

_PERIOD = r"^\d{4}-\d{2}$"


def layout_table(spark: SparkSession, layout=None) -> DataFrame:
    """The expected export layout as a small table (block_no, expected, section)."""
    rows = [(b, t, s) for b, t, s in (layout or RATIO_LAYOUT) if s is not None]
    return spark.createDataFrame(rows, "block_no int, expected string, section string")


def _clean_value(cell):
    """Cell text with thousands commas and surrounding white space removed."""
    return F.regexp_replace(F.replace(cell, F.lit(","), F.lit("")), r"(?U)^\s+|\s+$", "")


class RatioParse:
    """Every derived table of one set of key-ratio payloads.

    Built lazily from one DataFrame of payload rows. The latest-fetch
    aggregation hash-partitions the documents by ticker; every later step is a
    window or aggregation keyed by the document (or the document and block),
    which that partitioning already satisfies, so parsing a document never
    shuffles again. The layout table has one row per block position and is
    broadcast. ``by_fetch=True`` parses every distinct fetch instead of the
    latest one, with ``fetched_at`` as part of the document key.
    """

    def __init__(self, ratio_payloads: DataFrame, layout=None, by_fetch: bool = False,
                 materialize: bool = True):
        self.spark = ratio_payloads.sparkSession
        self.materialize = materialize
        self.layout = layout or RATIO_LAYOUT
        self.by_fetch = by_fetch
        if by_fetch:
            docs = (ratio_payloads.select("ticker", "fetched_at", "payload").dropDuplicates()
                    .withColumn("doc", F.concat_ws("|", "ticker", F.unix_micros("fetched_at").cast("string"))))
        else:
            docs = latest_exports(ratio_payloads).withColumn("doc", F.col("ticker"))
        self.exports = docs
        self._annotated_df = None

    # Document key: the ticker, or the ticker and fetch time when parsing every fetch.
    @property
    def _doc_cols(self):
        return ["ticker", "fetched_at"] if self.by_fetch else ["ticker"]

    def lines(self) -> DataFrame:
        """(doc, line_no, line) of every document."""
        return export_lines(self.exports, key="doc")

    def _annotated(self) -> DataFrame:
        """Block rows of every document with document- and block-level facts
        attached by windows, and the layout match.

        The result is written once to the shared checkpoint folder (still
        partitioned by document), so the kept rows, the block selection and
        the per-document status all read it instead of re-running the windows,
        and a lost executor never forces the parse to run again.
        """
        if self._annotated_df is None:
            annotated = self._build_annotated()
            if self.materialize:
                shared_dir(self.spark)
                annotated = annotated.checkpoint(eager=True)
            self._annotated_df = annotated
        return self._annotated_df

    def _build_annotated(self) -> DataFrame:
        doc = Window.partitionBy("doc")
        blk = Window.partitionBy("doc", "block_no")
        first_row = F.col("row_no") == 0
        header = first_row & F.coalesce(F.get("cells", 1).rlike(_PERIOD), F.lit(False))
        layout = F.broadcast(layout_table(self.spark, self.layout))
        rows = (section_blocks(self.lines(), key="doc")
                .withColumns({
                    "n_blocks": F.max("block_no").over(doc) + 1,
                    "header": F.max(F.when((F.col("block_no") == 0) & first_row, F.col("cells"))).over(doc),
                    "head": F.max(F.when(first_row, F.get("cells", 0))).over(blk),
                    "n_periods": F.max(F.size("cells")).over(blk) - 1,
                    "has_header": F.max(header).over(blk),
                    "is_header": header,
                })
                .join(layout, "block_no", "left"))
        kept = ((~F.col("untitled")) & (F.col("n_blocks") >= RATIO_MIN_BLOCKS) & F.col("section").isNotNull()
                & ((F.col("title") == F.col("expected")) | (F.col("head") == F.col("expected"))))
        rows = rows.withColumn("kept", F.coalesce(kept, F.lit(False)))
        # A row for each document, also for those without data: whatever is asked about a document later needs no payload.
        blank = F.col("payload").isNull() | (F.regexp_replace("payload", r"(?U)\s+", "") == "")
        return rows.unionByName(self.exports.select("doc", *self._doc_cols, blank.alias("blank")), allowMissingColumns=True)

    def blocks(self) -> DataFrame:
        """(doc, block_no, title, row_no, cells) for documents with titled data."""
        return section_split(self.lines(), key="doc")

    def selected(self) -> DataFrame:
        """Kept blocks of documents with at least the layout's number of blocks:
        (doc, block_no, section).

        A block is kept when its title equals the expected one. Exports that
        carry the first section's name inline, as the first cell of the block's
        header row after a document title line, match on that cell instead.
        """
        return (self._annotated().filter(F.col("kept") & (F.col("row_no") == 0))
                .select("doc", "block_no", "section"))

    def _kept_rows(self) -> DataFrame:
        """Metric rows of kept blocks (header row dropped) with period headers."""
        return (self._annotated().filter(F.col("kept") & ~F.col("is_header"))
                .withColumn("metric_no", (F.col("row_no") - F.col("has_header").cast("int")).cast("int"))
                .select("doc", "block_no", "section", "metric_no", F.get("cells", 0).alias("metric"), "cells",
                        "n_periods", F.get("header", 1).alias("first_period"), "header"))

    def _status(self) -> DataFrame:
        """(doc, ticker, reason, currency) of every document (plus fetched_at when by fetch); null reason when usable."""
        rows = self._annotated()
        metric = F.col("kept") & ~F.col("is_header")
        bad = F.exists(F.slice("cells", F.lit(2), F.greatest(F.size("cells"), F.lit(1))),
                       lambda c: (_clean_value(c) != "") & ~is_decimal_text(_clean_value(c)))
        first_kf = (metric & (F.col("section") == KEY_FINANCIALS)
                    & (F.col("row_no") - F.col("has_header").cast("int") == 0))
        per_doc = (rows.groupBy("doc")
                   .agg(*[F.max(c).alias(c) for c in [*self._doc_cols, "blank"]], F.max("untitled").alias("untitled"), F.max("n_blocks").alias("n_blocks"),
                        F.max(F.get("header", 1).rlike(_PERIOD)).alias("period_ok"),
                        F.max(metric & bad).alias("bad_value"),
                        F.max(F.when(first_kf, mil_currency(F.get("cells", 0)))).alias("currency")))
        reason = (F.when(F.col("blank"), F.lit("empty payload"))
                  .when(F.coalesce(F.col("untitled"), F.lit(False)), F.lit("data line before any title"))
                  .when(F.coalesce(F.col("n_blocks"), F.lit(0)) < RATIO_MIN_BLOCKS,
                        F.lit(f"fewer than {RATIO_MIN_BLOCKS} blocks"))
                  .when(~F.coalesce(F.col("period_ok"), F.lit(False)), F.lit("no YYYY-MM period header"))
                  .when(F.coalesce(F.col("bad_value"), F.lit(False)), F.lit("non-numeric value"))
                  .when(F.col("currency").isNull(), F.lit("first Key Financials label names no currency")))
        return per_doc.select("doc", *self._doc_cols, reason.alias("reason"), "currency")

    def rejects(self) -> DataFrame:
        """(ticker, stage, reason) of rejected documents (plus fetched_at when by fetch)."""
        return (self._status().filter(F.col("reason").isNotNull())
                .select(*self._doc_cols, F.lit("ratios").alias("stage"), "reason"))

    def accepted(self) -> DataFrame:
        """(doc, ticker, currency) of usable documents (plus fetched_at when by fetch)."""
        return self._status().filter(F.col("reason").isNull()).drop("reason")

    def facts_with_position(self) -> DataFrame:
        """Facts of accepted documents, with the block position for ordering."""
        clean = _clean_value(F.get("cells", F.col("period_no") + 1))
        facts = (self._kept_rows()
                 .join(self.accepted(), "doc")
                 .select("*", F.explode(F.sequence(F.lit(0), F.col("n_periods") - 1)).alias("_pn"))
                 .withColumn("period_no", F.col("_pn").cast("int"))
                 .withColumns({
                     "value": F.when(clean != "", clean.try_cast("double")),
                     "period_end": fiscal_period_end(F.col("first_period"), F.col("period_no")),
                     "period_label": F.get("header", F.col("period_no") + 1),
                 }))
        return (facts.select(*self._doc_cols, "block_no", "section", "metric", "metric_no", "period_no",
                        "period_label", "period_end", panel_year(F.col("period_end")).alias("year"),
                        "value", "currency"))

    def facts(self) -> DataFrame:
        return self.facts_with_position().drop("block_no")


FACT_COLUMNS = ["ticker", "section", "metric", "metric_no", "period_no", "period_label",
                "period_end", "year", "value", "currency"]


def ratio_panel(facts: DataFrame, year_basis: str = "start", inputs=RATIO_INPUTS) -> DataFrame:
    """One row per ticker and Key Financials period with the ratio inputs.

    Each input is the first fact (by metric_no) of its section whose normalised
    label matches. One aggregation keyed by (ticker, period_no).
    """
    norm = label_normalize(F.col("metric"))
    wanted = F.lit(False)
    for section, label, _ in inputs:
        wanted = wanted | ((F.col("section") == section) & (norm == label_normalize(F.lit(label))))
    picked = facts.filter((F.col("section") == KEY_FINANCIALS) | wanted).withColumn("norm", norm)
    aggs = [F.max(F.col("section") == KEY_FINANCIALS).alias("_kf"),
            F.first(F.when(F.col("section") == KEY_FINANCIALS, F.col("period_end")), ignorenulls=True).alias("period_end"),
            F.first(F.when(F.col("section") == KEY_FINANCIALS, F.col("period_label")), ignorenulls=True).alias("period_label"),
            F.first(F.when(F.col("section") == KEY_FINANCIALS, F.col("period_no")), ignorenulls=True).alias("_pn")]
    for section, label, name in inputs:
        hit = (F.col("section") == section) & (F.col("norm") == label_normalize(F.lit(label)))
        aggs.append(F.min_by(F.col("value"), F.when(hit, F.col("metric_no"))).alias(name))
    out = (picked.groupBy("ticker", "period_no").agg(*aggs).filter("_kf")
           .withColumn("year", panel_year(F.col("period_end"), year_basis)))
    return out.select("ticker", F.col("year").cast("int"), "period_end", "period_label",
                      *[F.col(n).cast("double") for _, _, n in inputs])


def export_currencies(facts: DataFrame) -> DataFrame:
    """(ticker, currency) of every company with facts; an accepted export names one currency.

    Distinct pairs are found by hashing. To take the first or greatest string
    of a group, Spark would sort all facts of a task in its memory.
    """
    return facts.select("ticker", "currency").distinct()


def wide_names(facts_pos: DataFrame) -> DataFrame:
    """Column name of every (ticker, block_no, metric_no) in the wide ratio panel.

    The first fact of a ticker with a given normalised label keeps it; later
    ones get label + '#' + section + '#' + n, n counting repeats from 2.
    """
    metrics = (facts_pos.select("ticker", "block_no", "section", "metric_no", "metric").distinct()
               .withColumn("norm", label_normalize(F.col("metric"))))
    w = Window.partitionBy("ticker", "norm").orderBy("block_no", "metric_no")
    n = F.row_number().over(w)
    return metrics.withColumn(
        "column_name",
        F.when(n == 1, F.col("norm")).otherwise(F.concat_ws("#", "norm", "section", n.cast("string"))))


def ratio_wide_panel(facts_pos: DataFrame, drop_duplicates: bool = False) -> DataFrame:
    """One row per ticker and Key Financials period; ``values`` maps column
    names to values (nulls kept). ``drop_duplicates`` leaves out columns that
    repeat a later one over the whole table."""
    names = wide_names(facts_pos)
    named = facts_pos.join(names.select("ticker", "block_no", "metric_no", "column_name"),
                           ["ticker", "block_no", "metric_no"])
    kf = (facts_pos.filter(F.col("section") == KEY_FINANCIALS)
          .select("ticker", "period_no", "year", "period_end", "period_label").distinct())
    vals = (named.groupBy("ticker", "period_no")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("values")))
    panel = (kf.join(vals, ["ticker", "period_no"], "left")
             .select("ticker", "year", "period_end", "period_label",
                     F.coalesce("values", F.create_map().cast("map<string,double>")).alias("values")))
    return without_duplicate_columns(panel, names) if drop_duplicates else panel


def metric_label_catalog(facts: DataFrame) -> DataFrame:
    """One row per (section, metric) label with its storage name, normalised name,
    named currency and number of companies."""
    return (facts.groupBy("section", "metric").agg(F.countDistinct("ticker").alias("companies"))
            .select("section", "metric", label_slug(F.col("metric")).alias("column_name"),
                    label_normalize(F.col("metric")).alias("normalised"),
                    label_currency(F.col("metric")).alias("label_currency"), "companies"))
