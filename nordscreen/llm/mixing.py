"""Mixing document sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are laid on a line,
each as long as its expected number of copies; one random offset is added, and
a document is taken once for every integer boundary that it crosses. So the
copies of a document differ from their expectation by less than one, and since
documents lie in order of size, the words taken follow the target closely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nordscreen.llm.running import running_total
from nordscreen.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, n_docs) with each source's ``target``.

    Sources in order of code points, null last, have the weights in turn and
    share ``share`` times all words by weight. A target stops at ``most`` times
    its source's size; the excess goes to the others by weight. That comes down
    to one level: sources whose cap per weight lies below it are capped, and the
    others get weight times level.

    The window runs over one row per source.
    """
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(most))
    total = W.partitionBy()
    ranked = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
              .withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(total) * F.lit(float(share))))
    before = W.orderBy("ratio").rowsBetween(W.unboundedPreceding, -1)
    onwards = W.orderBy("ratio").rowsBetween(0, W.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    found = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(total)["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * found, F.col("cap")))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
                offsets: int = 16) -> DataFrame:
    """(key, source, size, source_size, target, copies, taken) for every document.

    size counts words (a null text has none); taken is size times copies. Each
    source draws ``offsets`` random offsets from ``seed`` and its name, and uses
    the one whose words come nearest to its target. The same table and seed give
    the same mix. A null source is a source of its own.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    placed = stored(running_total(sized, ["source"], ["size", "key"], F.lit(1), "rank"), "placed")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    placed = placed.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "t.source_size", "t.target", "t.rate")

    def offset(i: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "source"), F.lit(1 << 30)) / float(1 << 30)

    def copies(start: Column) -> Column:
        return F.floor((F.col("rank") + 1) * F.col("rate") + start) - F.floor(F.col("rank") * F.col("rate") + start)

    missed = [F.struct(F.abs(F.sum(copies(offset(i)) * F.col("size")) - F.first("target")).alias("by"),
                       F.first(offset(i)).alias("offset")) for i in range(offsets)]
    best = placed.groupBy("source").agg(F.least(*missed)["offset"].alias("offset") if offsets > 1
                                        else missed[0]["offset"].alias("offset"))
    return (placed.alias("d").join(best.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
            .withColumn("copies", copies(F.col("offset")).cast("long"))
            .select(F.col("key").alias(key), F.col("d.source").alias("source"), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it. ``key`` must be unique."""
    taken = mix_sources(docs, key, **options).filter("copies > 0").select(F.col(key).alias("_key"), F.col("copies").alias("_copies"))
    return (docs.join(taken, F.col(key) == F.col("_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
