"""One table with every metric of the three panels, named by source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import LABEL_CURRENCIES


def source_label(name, source: str):
    """A metric's name with its source's digit, without currencies, in upper case."""
    return F.upper(reduce(lambda text, currency: F.replace(text, F.lit(currency), F.lit("")), LABEL_CURRENCIES,
                          F.concat(name, F.lit(source))))


def labelled_metrics(wide_panel: DataFrame, names: DataFrame, order: list[str], source: str) -> DataFrame:
    """(ticker, year, metrics) of a wide panel, with names as :func:`source_label` gives them.

    Of names that become equal within a row, the first by ``order`` keeps its
    name and later ones get '#2', '#3' and so on. Null values become 0.
    """
    places = names.groupBy("ticker", "column_name").agg(F.min(F.struct(*order)).alias("place"))
    same = Window.partitionBy("ticker", "year", "label").orderBy("place", "column_name")
    return (wide_panel.select("ticker", "year", F.explode("values").alias("column_name", "value"))
            .join(places, ["ticker", "column_name"], "left")
            .withColumn("label", source_label(F.col("column_name"), source))
            .withColumn("n", F.row_number().over(same))
            .withColumn("label", F.when(F.col("n") == 1, F.col("label")).otherwise(F.concat_ws("#", "label", "n")))
            .groupBy("ticker", "year")
            .agg(F.map_from_entries(F.collect_list(F.struct("label", F.coalesce("value", F.lit(0.0))))).alias("metrics")))


def source_labelled_panel(combined: DataFrame, ratio_metrics: DataFrame, statement_metrics: DataFrame,
                          price_panel: DataFrame) -> DataFrame:
    """The combined panel's rows with a map of every metric attached to them.

    Key ratios end in 1, statements in 2 and prices in 3; a panel without a row
    for a company and year adds nothing.
    """
    prices = price_panel.select("ticker", "year", "symbol", F.create_map(
        source_label(F.lit("12mWinner"), "3"), F.coalesce(F.col("winner_12m").cast("double"), F.lit(0.0)),
        source_label(F.lit("eoy_price"), "3"), F.coalesce("eoy_price", F.lit(0.0))).alias("price_metrics"))
    none = F.create_map().cast("map<string,double>")
    return (combined.select("ticker", "year", "symbol", "currency")
            .join(ratio_metrics.withColumnRenamed("metrics", "ratio_metrics"), ["ticker", "year"], "left")
            .join(statement_metrics.withColumnRenamed("metrics", "statement_metrics"), ["ticker", "year"], "left")
            .join(prices, ["ticker", "year", "symbol"], "left")
            .select("ticker", "year", "symbol", "currency", F.map_concat(
                *[F.coalesce(c, none) for c in ("ratio_metrics", "statement_metrics", "price_metrics")]).alias("values")))
