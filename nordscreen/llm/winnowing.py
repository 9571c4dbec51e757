"""Benchmark decontamination by winnowing.

Both sides are cut into words, and every window of word grams keeps the gram
with the smallest hash. A span of ``span`` words that occurs on both sides holds
a whole such window, so both sides keep the same gram of it: joining the kept
grams finds every shared span of that length. Each joined gram fixes how the
benchmark item lies along the document; the words are then compared along that
line to find the full extent of what they share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.storage import stored
from nordscreen.llm.words import BY_SYMBOLS, gram_hashes, starts_within, text_slices, word_hashes, words

#: Size of the table that keeps grams of no benchmark item out of the join: 2^22 places, 512 kB.
PLACES = 1 << 22
GRAMS = "array<struct<hash: bigint, at: int>>"


def winnow(hashes: np.ndarray, offsets: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(gram hashes, starts) kept from the texts' word hashes: the first smallest of every window.

    A window is the ``span - gram + 1`` grams within ``span`` consecutive words
    of one text.
    """
    grams = gram_hashes(hashes, gram)
    window = span - gram + 1
    n = len(grams) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least, place = grams[:n].copy(), np.arange(n)
    for back in range(1, window):
        smaller = grams[back:back + n] < least
        least[smaller] = grams[back:back + n][smaller]
        place[smaller] = np.flatnonzero(smaller) + back
    kept = np.zeros(len(grams), bool)
    kept[place[starts_within(offsets, span, n)]] = True
    at = np.flatnonzero(kept)
    return grams[at], at


def short_grams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every gram of ``size`` words, for items that are shorter than a span."""
    grams = gram_hashes(hashes, size)
    at = np.flatnonzero(starts_within(offsets, size, len(grams))) if len(grams) else np.zeros(0, np.int64)
    return grams[at] + np.uint64(size), at


def _gram_lists(hashes: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> pa.Array:
    order = np.argsort(at, kind="stable")
    hashes, at = hashes[order], at[order]
    bounds = np.searchsorted(at, offsets)
    local = at - np.repeat(offsets[:-1], np.diff(bounds))
    grams = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(local.astype(np.int32))], ["hash", "at"])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), grams)


def _binary_lists(hashes: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> pa.Array:
    return pa.array([hashes[a:b].tobytes() if w else None for a, b, w in zip(offsets[:-1].tolist(), offsets[1:].tolist(), wanted)],
                    pa.binary())


def fingerprint_items(items: DataFrame, item_key: str, text: str, span: int, gram: int) -> DataFrame:
    """(item, n_words, words, grams) of every benchmark item that has words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, offsets = words(batch.column("text"), BY_SYMBOLS)
            hashes, sizes = word_hashes(found), np.diff(offsets)
            kept = [winnow(hashes, offsets, span, gram)]
            for size in np.unique(sizes[(sizes > 0) & (sizes < span)]):
                own, at = short_grams(hashes, offsets, int(size))
                whole = np.isin(at, offsets[:-1][sizes == size])
                kept.append((own[whole], at[whole]))
            grams = _gram_lists(np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept]), offsets)
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(sizes.astype(np.int32)),
                                              _binary_lists(hashes, offsets, sizes > 0), grams], ["item", "n_words", "words", "grams"])

    schema = T.StructType([T.StructField("item", items.schema[item_key].dataType), T.StructField("n_words", T.IntegerType()),
                           T.StructField("words", T.BinaryType()), T.StructField("grams", T._parse_datatype_string(GRAMS))])
    return items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).mapInArrow(run, schema).filter("n_words > 0")


def find_overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", span: int = 10, gram: int = 5) -> DataFrame:
    """(key, n_words, n_hit, items) for every document.

    n_hit counts the document's words inside any run of ``span`` words that an
    item has too (for a shorter item: inside the whole item); items lists the
    keys of those items, sorted as strings. Case and symbols don't count. A null
    text has no words, and an item without words occurs nowhere. ``key`` must be
    unique.
    """
    wanted = stored(fingerprint_items(items, item_key, item_text, span, gram), "items")
    item_grams = stored(wanted.select("item", F.explode("grams").alias("g")).select("item", "g.hash", "g.at"), "item_grams")
    short = sorted(r[0] for r in wanted.filter(F.col("n_words") < span).select("n_words").distinct().collect())
    filled = np.zeros(PLACES, bool)
    places = item_grams.select(F.pmod("hash", F.lit(PLACES)).cast("int").alias("place")).distinct().toArrow()["place"]
    filled[places.to_numpy()] = True
    table = np.packbits(filled)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.unpackbits(table).astype(bool)
        for batch in text_slices(batches, "text"):
            found, offsets = words(batch.column("text"), BY_SYMBOLS)
            hashes = word_hashes(found)
            kept = [winnow(hashes, offsets, span, gram), *[short_grams(hashes, offsets, size) for size in short]]
            grams, at = np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])
            likely = filled[grams & np.uint64(PLACES - 1)]
            lists = _gram_lists(grams[likely], at[likely], offsets)
            counts = np.diff(lists.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(offsets)),
                                              _binary_lists(hashes, offsets, counts > 0), lists], ["key", "n_words", "words", "grams"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("words", T.BinaryType()), T.StructField("grams", T._parse_datatype_string(GRAMS))])
    scanned = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema), "scanned")
    hits = scanned.filter(F.size("grams") > 0).select("key", F.explode("grams").alias("g")).select("key", "g.hash", "g.at")
    lines = (hits.join(item_grams.withColumnRenamed("at", "item_at"), "hash")
             .select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    compared = (lines.join(wanted.select("item", F.col("words").alias("item_words")), "item")
                .join(scanned.select("key", "words"), "key"))
    runs = compared.mapInArrow(_shared_runs(span), T.StructType([
        compared.schema["key"], compared.schema["item"], T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    runs = stored(runs, "runs")
    w = "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans = runs.select("key", "start", "end").distinct().withColumn("_before", F.expr(f"coalesce(max(end) OVER ({w}), 0)"))
    covered = spans.groupBy("key").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "_before"))).alias("n_hit"))
    named = runs.groupBy("key").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (scanned.select("key", "n_words").join(covered, "key", "left").join(named, "key", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _shared_runs(span: int):
    """Batches of (document words, item words, shift) turned into the runs of equal words that are long enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends = [], [], []
            columns = (batch.column(c) for c in ("words", "item_words", "shift"))
            for i, (doc, item, shift) in enumerate(zip(*columns)):
                doc, item, shift = np.frombuffer(doc.as_buffer(), np.uint64), np.frombuffer(item.as_buffer(), np.uint64), shift.as_py()
                first, last = max(shift, 0), min(shift + len(item), len(doc))
                same = np.concatenate([[False], doc[first:last] == item[first - shift:last - shift], [False]])
                edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
                for a, b in edges[edges[:, 1] - edges[:, 0] >= min(span, len(item))]:
                    rows.append(i)
                    starts.append(first + a)
                    ends.append(first + b)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(rows), batch.column("item").take(rows),
                                              pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["key", "item", "start", "end"])
    return run


def clean_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that share no span with any benchmark item."""
    hit = find_overlaps(docs, items, key, **options).filter("n_hit > 0").select(F.col(key).alias("_key"))
    return docs.join(hit, F.col(key) == F.col("_key"), "left_anti")
