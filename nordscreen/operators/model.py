"""A logistic model of next-year benchmark wins from the screen's measures.

Training and scoring run on Spark ML; the examples are the screen rows paired
with the same company series one year later. Non-finite ratios (the screen
keeps inf and NaN on zero divisors) are read as missing: the value becomes 0
and a missing flag is added, so the model never sees an infinity.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.operators.screen import SERIES_KEYS, SIGNAL_COLUMNS, VALUATION_COLUMNS


def _finite(c: str):
    x = F.col(c).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def winner_examples(screen: DataFrame, combined: DataFrame) -> DataFrame:
    """Screen rows with non-null symbol paired with the next year's row of the
    same (ticker, symbol, currency), where a missing currency equals a missing one;
    label = that row's winner flag."""
    keys = ["ticker", "year", "symbol", "currency"]
    flags = combined.select(*[F.col(k).alias(f"_{k}") for k in keys], "winner_12m")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows = screen.filter(F.col("symbol").isNotNull()).join(flags, same).drop(*[f"_{k}" for k in keys])
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    return (rows.withColumn("_next_year", F.lead("year").over(w))
            .withColumn("label", F.lead("winner_12m").over(w).cast("double"))
            .filter(F.col("_next_year") == F.col("year") + 1)
            .drop("_next_year"))


def feature_columns(examples: DataFrame) -> tuple[DataFrame, list[str]]:
    """The nine signals, the score and the valuation ratios as model inputs."""
    signals = F.split(F.col("signals"), "")
    out = examples
    names = []
    for i, s in enumerate(SIGNAL_COLUMNS):
        out = out.withColumn(f"f_{s}", F.get(signals, i).cast("double"))
        names.append(f"f_{s}")
    out = out.withColumn("f_score", F.col("piotroski_score").cast("double"))
    names.append("f_score")
    for c in VALUATION_COLUMNS:
        out = (out.withColumn(f"f_{c}", F.coalesce(_finite(c), F.lit(0.0)))
               .withColumn(f"m_{c}", _finite(c).isNull().cast("double")))
        names += [f"f_{c}", f"m_{c}"]
    return out, names


def winner_signal_model(screen: DataFrame, combined: DataFrame, train_until: int = 2022,
                        score_years: tuple[int, int] = (2023, 2025), reg: float = 2.0) -> DataFrame:
    """Trains on examples of years <= ``train_until`` and returns the winning
    probability of every paired row in ``score_years``. L-BFGS fitting is
    deterministic, so the same data gives the same output:
    (ticker, year, symbol, currency, probability)."""
    examples, names = feature_columns(winner_examples(screen, combined))
    train = examples.filter(F.col("year") <= train_until)
    score = examples.filter(F.col("year").between(*score_years))
    assembler = VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=50, standardization=False)
    model = MLPipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("ticker", "year", "symbol", "currency",
                         vector_to_array("probability")[1].alias("probability"))
