"""Top-k and equal parts per group without a hot partition.

Ranking with one window partitioned by a coarse key (a year has a whole
market's rows) sorts every row of that key in one task. Here each group is
first cut to its top k inside ``buckets`` hash buckets of the rows, then the
at most ``k * buckets`` survivors per group are ranked. The result is exact:
every row of a group's top k is also in the top k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.session import shared_dir


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    bucket_cols: list[str], buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total
    order on the rows, ties broken), with the rank in ``rank_col``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_local", F.row_number().over(local)).filter(F.col("_local") <= k)
            .withColumn(rank_col, F.row_number().over(final).cast("int")).filter(F.col(rank_col) <= k)
            .drop("_bucket", "_local"))


def equal_groups(df: DataFrame, groups: list[str], order: list[str], n: int, name: str = "part") -> DataFrame:
    """``df`` with ``name`` (1 to ``n``): each group cut in order into ``n`` parts
    whose sizes differ by at most one, larger parts first.

    ``order`` ranks the rows ascending, nulls first, and should tell them apart;
    group columns hold no nulls. The rows are dealt out by range, so a group
    that holds most of the table spans many tasks: each task numbers its own
    stretch, and the sizes of earlier stretches are added.
    """
    shared_dir(df.sparkSession)
    # Dealing by range reads its input twice, so the input is stored first.
    dealt = df.checkpoint().repartitionByRange(*groups, *order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    place = F.row_number().over(Window.partitionBy("_stretch", *groups).orderBy(*order)) - 1
    whole = Window.partitionBy(*groups)
    before = F.sum("_size").over(whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1))
    stretches = (dealt.groupBy("_stretch", *groups).agg(F.count("*").alias("_size"))
                 .withColumns({"_before": F.coalesce(before, F.lit(0)), "_total": F.sum("_size").over(whole)}).drop("_size"))
    least, larger = F.expr(f"_total div {n}"), F.col("_total") % n
    in_larger = larger * (least + 1)
    numbered = (dealt.withColumn("_place", place).join(stretches, ["_stretch", *groups])
                .withColumn("_place", F.col("_place") + F.col("_before")))
    part = (F.when(F.col("_place") < in_larger, F.floor(F.col("_place") / (least + 1)))
            .otherwise(larger + F.floor((F.col("_place") - in_larger) / least)) + 1)
    return numbered.select(*df.columns, part.cast("int").alias(name))
