"""Annual statements: line items, values, units, rejects and the statement panels."""

from __future__ import annotations

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import STATEMENT_INPUTS, STATEMENT_PANEL_ORDER, STATEMENTS
from nordscreen.functions import fiscal_period_end, panel_year
from nordscreen.operators.dedup import without_duplicate_series
from nordscreen.session import shared_dir
from nordscreen.sources import html_extract
from nordscreen.sources.tables import latest_fetch

register_pickle_by_value(html_extract)


def parse_statements(payloads: DataFrame) -> DataFrame:
    """Parse each (ticker, statement, fetched_at, payload) row once, in Python
    workers, into reason, units, period headers and line items."""
    return (payloads.select("ticker", "statement", "fetched_at", "payload")
            .mapInArrow(html_extract.statement_batches, html_extract.STATEMENT_SCHEMA))


class StatementParse:
    """Every derived table of one set of statement payloads (latest fetch per
    ticker and statement), sharing one parse pass."""

    def __init__(self, statement_payloads: DataFrame, materialize: bool = True):
        spark = statement_payloads.sparkSession
        latest = latest_fetch(statement_payloads.select("ticker", "statement", "fetched_at", "payload"),
                              ["ticker", "statement"])
        # Spread the payloads over all shuffle partitions before the Python
        # parse (a size-based coalesce would put small inputs in one task), and
        # keep them co-located by ticker for the ticker-keyed steps after it.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        parsed = parse_statements(latest.repartition(parts, "ticker"))
        if materialize:
            # Every statement table reads the parse; writing it once to the
            # shared checkpoint folder means each payload is parsed once, and a
            # lost executor never forces a re-parse of finished partitions.
            shared_dir(spark)
            parsed = parsed.checkpoint(eager=True)
        self.parsed = parsed

    def statement_rejects(self) -> DataFrame:
        """(ticker, statement, reason) of statements whose latest payload is unusable."""
        return self.parsed.filter(F.col("reason").isNotNull()).select("ticker", "statement", "reason")

    def rejects(self) -> DataFrame:
        """(ticker, stage 'statements', reason): a missing statement or the first
        unusable one, in the order is, bs, cf."""
        order = F.array(*[F.lit(s) for s in STATEMENTS])
        per = (self.parsed.groupBy("ticker")
               .agg(F.collect_set("statement").alias("have"),
                    F.min_by(F.concat_ws(": ", "statement", "reason"),
                             F.when(F.col("reason").isNotNull(), F.array_position(order, F.col("statement"))))
                    .alias("bad")))
        missing = F.array_except(order, F.col("have"))
        reason = (F.when(F.size(missing) > 0, F.concat(F.lit("missing statement: "), F.array_join(missing, ",")))
                  .when(F.col("bad").isNotNull(), F.col("bad")))
        return (per.select("ticker", F.lit("statements").alias("stage"), reason.alias("reason"))
                .filter(F.col("reason").isNotNull()))

    def good(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNull())

    def accepted_tickers(self) -> DataFrame:
        """Tickers whose latest is, bs and cf payloads are all usable."""
        return (self.parsed.groupBy("ticker")
                .agg(F.count_if(F.col("reason").isNull() & F.col("statement").isin(*STATEMENTS)).alias("n"))
                .filter(F.col("n") == len(STATEMENTS)).select("ticker"))

    def line_items(self) -> DataFrame:
        """(ticker, statement, line_no, parent_no, label_id, title) of usable statements."""
        return (self.good().select("ticker", "statement", F.explode("lines").alias("l"))
                .select("ticker", "statement", "l.line_no", "l.parent_no", "l.label_id", "l.title"))

    def values(self) -> DataFrame:
        """One row per line and period: (ticker, statement, line_no, period_no,
        period_label, period_end, value); lines without data hold nulls."""
        lines = self.good().select("ticker", "statement", "periods", F.explode("lines").alias("l"))
        return (lines
                .select("ticker", "statement", "periods", "l.line_no", "l.values",
                        F.posexplode("periods").alias("period_no", "period_label"))
                .select("ticker", "statement", "line_no", F.col("period_no").cast("int"), "period_label",
                        fiscal_period_end(F.get("periods", 0), F.col("period_no")).alias("period_end"),
                        F.get("values", F.col("period_no")).alias("value")))

    def units(self) -> DataFrame:
        """(ticker, fiscal_year_end, currency, first_period_end, period_count) from
        the cash-flow statement of accepted tickers."""
        cf = self.good().filter(F.col("statement") == "cf")
        return (cf.join(self.accepted_tickers(), "ticker", "left_semi")
                .select("ticker", "fiscal_year_end", "currency",
                        fiscal_period_end(F.get("periods", 0), F.lit(0)).alias("first_period_end"),
                        F.size("periods").cast("int").alias("period_count")))

    def currencies(self) -> DataFrame:
        """(ticker, currency) of the companies in the statement panel, without the panel's work."""
        counted = F.count_if(F.col("statement").isin(*STATEMENTS))
        dated = F.count_if((F.col("statement") == "bs") & fiscal_period_end(F.get("periods", 0), F.lit(0)).isNotNull())
        return (self.good().groupBy("ticker")
                .agg(counted.alias("n"), dated.alias("dated"), F.max(F.when(F.col("statement") == "cf", F.col("currency"))).alias("currency"))
                .filter((F.col("n") == len(STATEMENTS)) & (F.col("dated") > 0) & F.col("currency").isNotNull()).select("ticker", "currency"))

    def accepted_values(self) -> DataFrame:
        return self.values().join(self.accepted_tickers(), "ticker", "left_semi")

    def accepted_lines(self) -> DataFrame:
        return self.line_items().join(self.accepted_tickers(), "ticker", "left_semi")


def share_label_split(line_items: DataFrame) -> DataFrame:
    """Income-statement lines with 'Basic' and 'Diluted' renamed: the first of
    each per ticker gets '_eps' (per-share), every later one '_nos' (share count)."""
    is_lines = line_items.filter(F.col("statement") == "is")
    w = Window.partitionBy("ticker", "title").orderBy("line_no")
    split = F.col("title").isin("Basic", "Diluted")
    rank = F.row_number().over(w)
    return is_lines.select(
        "ticker", "line_no", "title",
        F.when(split & (rank == 1), F.concat("title", F.lit("_eps")))
        .when(split, F.concat("title", F.lit("_nos"))).otherwise(F.col("title")).alias("new_title"),
        split.alias("moved"))


def statement_panel(parse: StatementParse, year_basis: str = "start", inputs=STATEMENT_INPUTS) -> DataFrame:
    """One row per accepted ticker and balance-sheet period with the statement
    inputs and the reporting currency.

    Titles compare without spaces and case; a repeated title takes the lowest
    line_no; 'Basic_nos' is the second income-statement line titled 'Basic'.
    Inputs are picked inside each statement's own row, so only one value per
    input and period leaves it, and every later step is keyed by ticker.
    """
    def picked(statement, title):
        wanted = title.replace(" ", "").lower()
        if (statement, wanted) == ("is", "basic_nos"):
            line = F.get(F.filter("lines", lambda x: x["title"] == "Basic"), 1)
        else:
            line = F.get(F.filter("lines", lambda x: F.lower(F.replace(x["title"], F.lit(" "), F.lit(""))) == wanted), 0)
        return F.when(F.col("statement") == statement, line["values"])

    names = [name for _, _, name in inputs]
    company = Window.partitionBy("ticker")
    rows = (parse.good().filter(F.col("statement").isin(*STATEMENTS))
            .select("ticker", "statement", "periods", "currency", *[picked(s, t).alias(n) for s, t, n in inputs])
            .withColumns({"statements": F.count("*").over(company),
                          "currency": F.max(F.when(F.col("statement") == "cf", F.col("currency"))).over(company)})
            .filter(F.col("statements") == len(STATEMENTS))
            .select("*", F.posexplode("periods").alias("period_no", "period_label")))
    return (rows.groupBy("ticker", fiscal_period_end(F.get("periods", 0), F.col("period_no")).alias("period_end"))
            .agg(F.max(F.col("statement") == "bs").alias("in_balance_sheet"), F.max("currency").alias("currency"),
                 *[F.max(F.get(n, F.col("period_no"))).alias(n) for n in names])
            .filter(F.col("in_balance_sheet") & F.col("period_end").isNotNull())
            .select("ticker", panel_year(F.col("period_end"), year_basis).cast("int").alias("year"),
                    "period_end", "currency", *names))


def statement_item_paths(parse: "StatementParse") -> DataFrame:
    """Full title path from the root of every line: (ticker, statement, line_no,
    root_no, depth, path).

    A parent always comes before its children within one statement, so one
    ordered fold over the statement's own line array resolves every path; no
    join or shuffle is needed and statements never link to each other.
    """
    empty = F.array().cast("array<struct<root_no:int,depth:int,path:string>>")

    def step(acc, line):
        parent = F.get(acc, line["parent_no"])
        is_root = (line["parent_no"] == line["line_no"]) | parent.isNull()
        entry = F.when(is_root, F.struct(line["line_no"].alias("root_no"), F.lit(0).alias("depth"),
                                         line["title"].alias("path")))
        entry = entry.otherwise(F.struct(parent["root_no"].alias("root_no"),
                                         (parent["depth"] + 1).alias("depth"),
                                         F.concat_ws(" > ", parent["path"], line["title"]).alias("path")))
        return F.concat(acc, F.array(entry))

    folded = parse.good().select("ticker", "statement", "lines",
                                 F.aggregate("lines", empty, step).alias("paths"))
    return (folded.select("ticker", "statement", F.arrays_zip("lines", "paths").alias("z"))
            .select("ticker", "statement", F.explode("z").alias("z"))
            .select("ticker", "statement", F.col("z.lines.line_no").alias("line_no"),
                    F.col("z.paths.root_no").cast("int").alias("root_no"),
                    F.col("z.paths.depth").cast("int").alias("depth"), F.col("z.paths.path").alias("path")))


def statement_wide_panel(parse: StatementParse, year_basis: str = "start",
                         drop_duplicates: bool = False) -> tuple[DataFrame, DataFrame]:
    """One row per accepted ticker and balance-sheet period; ``values`` maps each
    line's name (title without spaces, Basic/Diluted renamed) to its value.

    Returns (panel, names) where names lists (ticker, column_name, order) in
    the order the panel lays them out (bs, cf, is; renamed lines last in is).
    ``drop_duplicates`` leaves out a company's names whose whole series repeats
    an earlier one.
    """
    lines = parse.accepted_lines()
    renamed = share_label_split(lines).select("ticker", "line_no", "new_title", "moved")
    order = F.array(*[F.lit(s) for s in STATEMENT_PANEL_ORDER])
    named = (lines.join(renamed.withColumn("statement", F.lit("is")), ["ticker", "statement", "line_no"], "left")
             .withColumn("name", F.replace(F.coalesce("new_title", "title"), F.lit(" "), F.lit("")))
             .withColumn("stmt_order", F.array_position(order, F.col("statement")))
             .withColumn("moved", F.coalesce("moved", F.lit(False))))
    w = Window.partitionBy("ticker", "name").orderBy("stmt_order", "line_no")
    n = F.row_number().over(w)
    named = named.withColumn("column_name", F.when(n == 1, F.col("name"))
                             .otherwise(F.concat_ws("#", "name", "statement", n.cast("string"))))
    vals = parse.accepted_values().join(named.select("ticker", "statement", "line_no", "column_name"),
                                        ["ticker", "statement", "line_no"])
    bs_periods = (vals.filter(F.col("statement") == "bs").select("ticker", "period_end")
                  .filter(F.col("period_end").isNotNull()).distinct())
    maps = (vals.join(bs_periods, ["ticker", "period_end"], "left_semi")
            .groupBy("ticker", "period_end")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("values")))
    units = parse.units().select("ticker", "currency")
    panel = (bs_periods.join(maps, ["ticker", "period_end"], "left").join(units, "ticker", "left")
             .select("ticker", panel_year(F.col("period_end"), year_basis).cast("int").alias("year"),
                     "period_end", "currency",
                     F.coalesce("values", F.create_map().cast("map<string,double>")).alias("values")))
    names = named.select("ticker", "column_name", "stmt_order", "moved", "line_no")
    return (without_duplicate_series(panel, names) if drop_duplicates else panel), names
