"""Running totals over tables of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nordscreen.llm.storage import stored


def running_total(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows before each row of its group.

    Rows are dealt out by range of (group, order), so a group that holds most of
    the table spans many tasks: each task sums its own stretch, and the totals of
    earlier stretches are added. The order columns should tell rows apart; rows
    that tie keep some order of their own. Nulls form a group and come first.
    """
    # Dealing by range reads its input twice, so the input is stored first.
    dealt = stored(stored(df.withColumn("_value", value), "unplaced").repartitionByRange(*[F.col(c) for c in group + order])
                   .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "running")
    stretch = W.partitionBy("_part", *group)
    inside = dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(
        stretch.orderBy(*order, "_row").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    totals = dealt.groupBy("_part", *group).agg(F.sum("_value").alias("_total"))
    earlier = totals.withColumn("_before", F.coalesce(F.sum("_total").over(
        W.partitionBy(*[F.col(c) for c in group] or [F.lit(0)]).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    earlier = earlier.select(F.col("_part").alias("_p"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], "_before")
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return inside.join(earlier, same).withColumn(name, F.col("_inside") + F.col("_before")).select(*df.columns, name)
