"""Figures that key-ratio exports and annual statements both report, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Figure, its name in the wide ratio panel, and its name in the wide statement panel.
SHARED_FIGURES = [
    ("revenue", "REVENUEMIL", "Revenue"),
    ("operating_income", "OPERATINGINCOMEMIL", "Operatingincome"),
    ("net_income", "NETINCOMEMIL", "Netincome"),
    ("operating_cash_flow", "OPERATINGCASHFLOWMIL", "Operatingcashflow"),
    ("eps", "EARNINGSPERSHARE", "Basic_eps"),
    ("shares", "SHARESMIL", "Basic_nos"),
]


def source_reconciliation(ratio_panel: DataFrame, statement_panel: DataFrame, export_currencies: DataFrame) -> DataFrame:
    """One row per company, period found in both wide panels, and shared figure.

    difference is relative to the larger absolute value. scale is the nearest
    power of ten between the two: 6 where one source counts units and the other
    millions. ``export_currencies`` has (ticker, export_currency).
    """
    ratios = ratio_panel.select("ticker", "period_end", F.col("values").alias("ratios"))
    statements = statement_panel.select("ticker", "period_end", "currency", F.col("values").alias("statements"))
    figures = F.array(*[F.struct(F.lit(figure).alias("figure"), F.try_element_at("ratios", F.lit(ratio)).alias("ratio_value"),
                                 F.try_element_at("statements", F.lit(line)).alias("statement_value"))
                        for figure, ratio, line in SHARED_FIGURES])
    ratio, statement = F.col("ratio_value"), F.col("statement_value")
    larger = F.greatest(F.abs(ratio), F.abs(statement))
    return (ratios.join(statements, ["ticker", "period_end"]).join(export_currencies, "ticker", "left")
            .select("ticker", "period_end", F.inline(figures), (F.col("export_currency") == F.col("currency")).alias("same_currency"))
            .select("ticker", "period_end", "figure", "ratio_value", "statement_value",
                    F.when((ratio == 0) & (statement == 0), 0.0)
                    .when(ratio.isNotNull() & statement.isNotNull(), F.try_divide(F.abs(ratio - statement), larger)).alias("difference"),
                    F.round(F.log10(F.abs(F.try_divide(statement, ratio)))).cast("int").alias("scale"), "same_currency"))
