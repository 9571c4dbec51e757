"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference vectors (pivots), nearest first.
Vectors that point the same way share most of them. An inverted list holds, for
each pivot, the vectors that have it; two vectors are compared exactly, in
double precision, if they share enough pivots. The comparison takes place in the
list of the first pivot that both have, so every pair is looked at once.

The number of pivots grows with the square root of the number of vectors. So do
the lists, and a list that holds more is cut into chunks, which are compared
chunk by chunk in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.components import connected_components
from nordscreen.llm.storage import stored

#: Vectors of a chunk of an inverted list.
CHUNK = 2000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, unit vector) of every vector that has a direction."""
    v = F.col("v").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("v")).filter(F.col("v").isNotNull() & finite)
    largest = F.aggregate(v, F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    rows = rows.withColumn("largest", largest).filter("largest > 0")
    rows = rows.withColumn("v", F.transform(v, lambda x: x / F.col("largest")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    return rows.withColumn("norm", norm).select("key", F.transform("v", lambda x: x / F.col("norm")).alias("v"))


def nearest_pivots(rows: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """``rows`` with ``order``: the numbers of the ``nearest`` pivots, nearest first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column("v")) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                bounds = pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1])
                yield batch.append_column("order", pa.ListArray.from_arrays(bounds, pa.array(order.reshape(-1).astype(np.int32))))

    return rows.mapInArrow(run, T.StructType(rows.schema.fields + [T.StructField("order", T.ArrayType(T.IntegerType()))]))


def _compare(pivot: int, left: pa.Table, right: pa.Table | None, least: float, shared: int, n_pivots: int) -> pa.Table:
    """Link counts and local components of two chunks of one pivot's list (or of one chunk with itself)."""
    sides = [left] if right is None else [left, right]
    orders = [_matrix(s["order"].combine_chunks()).astype(np.int64) for s in sides]
    has = []
    for order in orders:
        member = np.zeros((len(order), n_pivots), np.float32)
        np.put_along_axis(member, order, 1, 1)
        has.append(member)
    before = [member[:, :pivot] for member in has]
    vectors = [_matrix(s["v"].combine_chunks()) for s in sides]
    a, b = 0, len(sides) - 1
    linked = ((has[a] @ has[b].T >= shared) & (before[a] @ before[b].T == 0) & (vectors[a] @ vectors[b].T >= least))
    if right is None:
        np.fill_diagonal(linked, False)
    keys = pa.concat_arrays([s["key"].combine_chunks() for s in sides])
    copies = [s["copies"].to_numpy() for s in sides]
    links = linked @ copies[b] if right is None else np.concatenate([linked @ copies[b], linked.T @ copies[a]])
    # Every row takes the smallest label among its neighbours until none changes.
    n = linked.shape[0]
    labels = np.arange(len(keys))
    while True:
        new = labels.copy()
        other = labels if right is None else labels[n:]
        new[:n] = np.minimum(new[:n], np.where(linked, other[None, :], len(keys)).min(1, initial=len(keys)))
        if right is not None:
            new[n:] = np.minimum(new[n:], np.where(linked, new[:n, None], len(keys)).min(0, initial=len(keys)))
        if (new == labels).all():
            break
        labels = new
    kept = pa.array(np.flatnonzero(links > 0))
    return pa.table({"key": keys.take(kept), "links": pa.array(links.astype(np.int64)).take(kept),
                     "peer": keys.take(pa.array(labels)).take(kept)})


def _groups_of_one_length(rows: DataFrame, least: float, nearest: int, shared: int) -> DataFrame:
    """(_key, n_links, component) of every one of ``rows``: (key, unit vector), all vectors of the same length."""
    distinct = stored(rows.groupBy("v").agg(F.min("key").alias("key"), F.count("*").alias("copies")), "distinct")
    n_pivots = math.isqrt(distinct.count()) + nearest
    chosen = distinct.orderBy(F.xxhash64("key"), "key").limit(n_pivots).select("v").toArrow()["v"].combine_chunks()
    pivots = _matrix(chosen)
    nearest, n_pivots = min(nearest, len(pivots)), len(pivots)
    needed = min(shared, nearest)
    indexed = stored(nearest_pivots(distinct, pivots, nearest), "indexed")
    lists = indexed.select(F.explode("order").alias("pivot"), "key", "copies", "v", "order")
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    dealt = lists.join(F.broadcast(sizes), "pivot").withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "pivot", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "chunk", "key", "copies", "v", "order")

    def compare(group: pa.Table) -> pa.Table:
        pivot, a, b = (group[c][0].as_py() for c in ("pivot", "a", "b"))
        sides = [group.filter(pa.compute.equal(group["chunk"], c)) for c in ({a, b} if a != b else {a})]
        return _compare(pivot, sides[0], sides[1] if len(sides) > 1 else None, least, needed, n_pivots)

    schema = T.StructType([T.StructField("key", distinct.schema["key"].dataType), T.StructField("links", T.LongType()),
                           T.StructField("peer", distinct.schema["key"].dataType)])
    found = stored(dealt.groupBy("pivot", "a", "b").applyInArrow(compare, schema), "found")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("key", "peer"), "key", "peer")
    named = (distinct.join(links, "key", "left").join(groups.withColumnRenamed("id", "key"), "key", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component")))
    return rows.join(named, "v").select(F.col("key").alias("_key"), "n_links", "component")


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, nearest: int = 8,
                  shared: int = 3) -> DataFrame:
    """(key, n_links, component_id, kept) for every vector.

    n_links counts the other vectors found with cosine ``least`` or more;
    component_id is the smallest key reachable over such links; kept marks the
    vector that stands for its component. A vector that is null, zero, or holds
    a null or non-finite component links with nothing. Vectors of each length are
    compared among themselves. Exact copies are compared once for all of them.
    ``key`` must be unique.
    """
    rows = stored(usable_vectors(vectors, key, vector).withColumn("size", F.size("v")), "vectors")
    columns = [F.col(key).alias(key)]
    lengths = [r[0] for r in rows.select("size").distinct().orderBy("size").collect()]
    if not lengths:
        return vectors.select(*columns, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    by_length = [_groups_of_one_length(rows.filter(F.col("size") == n).drop("size"), least, nearest, shared) for n in lengths]
    per_row = reduce(DataFrame.unionByName, by_length)
    component = F.coalesce("component", key)
    return vectors.select(*columns).join(per_row, F.col(key) == F.col("_key"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col(key) == component).alias("kept"))
