"""Duplicate columns and duplicate series, found without comparing all pairs.

Columns are grouped by a content fingerprint computed in one aggregation;
every member of a group is then checked exactly against one representative
(a join keyed by group and row), so the work grows with the number of cells,
never with the square of the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _fingerprint(cells: DataFrame, column: str, row_keys: list[str]) -> DataFrame:
    """(column, n, fp1, fp2) over the non-null cells of each column."""
    h1 = F.xxhash64(*[F.col(k) for k in row_keys], F.col("value"))
    h2 = F.xxhash64(F.lit("second"), F.col("value"), *[F.col(k) for k in row_keys])
    return cells.groupBy(column).agg(F.count("*").alias("n"), F.bit_xor(h1).alias("fp1"),
                                     F.bit_xor(h2).alias("fp2"))


def duplicate_columns(cells: DataFrame, columns: DataFrame, row_keys: list[str]) -> DataFrame:
    """Columns whose values repeat a later column's over the whole table.

    ``cells``: (row_keys..., column_name, value), one row per non-null cell.
    ``columns``: (column_name, position) of every column, all-null ones included.
    Returns (column_name, kept_column): every column of a group of equal columns
    except the last by position, with the last one.
    """
    fp = (columns.join(_fingerprint(cells, "column_name", row_keys), "column_name", "left")
          .select("column_name", "position", F.coalesce("n", F.lit(0)).alias("n"),
                  F.coalesce("fp1", F.lit(0)).alias("fp1"), F.coalesce("fp2", F.lit(0)).alias("fp2")))
    group = Window.partitionBy("n", "fp1", "fp2")
    fp = (fp.withColumn("rep", F.max_by("column_name", "position").over(group))
          .withColumn("size", F.count("*").over(group))
          .filter(F.col("size") > 1))
    member_cells = cells.join(fp.select("column_name", "rep"), "column_name")
    rep_cells = (cells.join(fp.select(F.col("column_name").alias("rep")).distinct(),
                            F.col("column_name") == F.col("rep"))
                 .select("rep", *row_keys, F.col("value").alias("rep_value")))
    mismatch = (member_cells.join(rep_cells, ["rep", *row_keys], "left")
                .filter(~F.col("value").eqNullSafe(F.col("rep_value")))
                .select("column_name").distinct())
    confirmed = fp.join(mismatch, "column_name", "left_anti")
    last = Window.partitionBy("rep")
    return (confirmed.withColumn("kept_column", F.max_by("column_name", "position").over(last))
            .filter(F.col("column_name") != F.col("kept_column"))
            .select("column_name", "kept_column"))


def ratio_duplicate_columns(wide_panel: DataFrame, names: DataFrame) -> DataFrame:
    """Duplicate columns of the wide ratio panel.

    ``names``: (ticker, block_no, metric_no, column_name) from the facts; column
    order is first appearance over tickers sorted by ticker, then section
    position, then metric_no.
    """
    cells = (wide_panel.select("ticker", "year", F.explode("values").alias("column_name", "value"))
             .filter(F.col("value").isNotNull()))
    columns = (names.groupBy("column_name")
               .agg(F.min(F.struct("ticker", "block_no", "metric_no")).alias("position")))
    return duplicate_columns(cells, columns, ["ticker", "year"])


def duplicate_series(wide_panel: DataFrame, names: DataFrame) -> DataFrame:
    """Within each company, names whose whole series repeats an earlier name's.

    ``names``: (ticker, column_name, stmt_order, moved, line_no) giving the
    panel's name order. A series is the set of non-null (period_end, value)
    pairs; absent and null compare equal. Each company's series are short (one
    value per reported period), so they are compared as sorted arrays.
    """
    cells = (wide_panel.select("ticker", "period_end", F.explode("values").alias("column_name", "value"))
             .filter(F.col("value").isNotNull()))
    series = (cells.groupBy("ticker", "column_name")
              .agg(F.array_sort(F.collect_list(F.struct("period_end", "value"))).alias("series")))
    empty = F.array().cast("array<struct<period_end:date,value:double>>")
    ordered = (names.select("ticker", "column_name", "stmt_order", "moved", "line_no").distinct()
               .join(series, ["ticker", "column_name"], "left")
               .withColumn("series", F.coalesce("series", empty)))
    w = Window.partitionBy("ticker", "series").orderBy("stmt_order", "moved", "line_no")
    return (ordered.withColumn("first_column", F.first("column_name").over(w))
            .filter(F.col("column_name") != F.col("first_column"))
            .select("ticker", "column_name", "first_column"))


def without_duplicate_columns(wide_panel: DataFrame, names: DataFrame) -> DataFrame:
    """The wide ratio panel without the columns that :func:`ratio_duplicate_columns` finds.

    The list of dropped names is one value, as long as the exports have different labels.
    """
    dropped = ratio_duplicate_columns(wide_panel, names).agg(F.collect_set("column_name"))
    return _without_names(wide_panel.withColumn("_dropped", dropped.scalar()), wide_panel.columns)


def without_duplicate_series(wide_panel: DataFrame, names: DataFrame) -> DataFrame:
    """The wide statement panel without the names that :func:`duplicate_series` finds for each company."""
    dropped = duplicate_series(wide_panel, names).groupBy("ticker").agg(F.collect_set("column_name").alias("_dropped"))
    return _without_names(wide_panel.join(dropped, "ticker", "left"), wide_panel.columns)


def _without_names(panel: DataFrame, columns: list[str]) -> DataFrame:
    dropped = F.coalesce("_dropped", F.array().cast("array<string>"))
    return (panel.withColumn("_dropped", dropped)
            .withColumn("values", F.map_filter("values", lambda name, _: ~F.array_contains("_dropped", name)))
            .select(*columns))
