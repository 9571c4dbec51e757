"""Frequent phrases and collocations, counted by dynamic itemset counting.

The texts are dealt into shards that are scanned one after the other, in a
circle. All words are counted from the first scan on. As soon as the two
phrases that a longer one begins and ends with have both reached the threshold,
the longer one is counted too, from the next shard until it has seen each shard
once. So short and long phrases are counted in the same scans, and no phrase is
counted that can't reach the threshold.

Tasks learn what to count from a table with one byte for each of ``SLOTS`` hash
values: the scan from which phrases with that hash count as frequent. Its size
doesn't depend on the texts. Phrases that share a slot may let a rare phrase be
counted; they never keep a frequent one out. A phrase counts as frequent no
earlier than it is counted itself, whatever its slot says, so every count covers
a full circle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nordscreen.llm.storage import stored
from nordscreen.llm.words import text_bytes, text_slices, word_hashes
from nordscreen.session import run_dir

NO_GROUP = "und"
SLOTS = 1 << 24
NEVER = 255
COUNTS = "grp string, phrase string, begun int, count long"
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def piece_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(all words of the texts in order, the text each lies in, whether the next word follows in the same piece).

    Pieces end at ``.,;:!?`` and line ends, words also at spaces and tabs; A-Z are lower-cased.
    """
    data, offsets = text_bytes(column)
    kind = _KIND[data]
    inside = kind == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    ends = np.append(np.add.reduceat(inside, starts, dtype=np.int64), 0) if len(starts) else np.zeros(1, np.int64)
    ends = np.concatenate([[0], np.cumsum(ends[:-1])])
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    texts = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, offsets)))
    breaks = np.searchsorted(starts, np.flatnonzero(kind == _BREAK))
    follows = np.ones(len(starts), bool)
    follows[breaks[breaks > 0] - 1] = False
    follows[:-1] &= texts[1:] == texts[:-1]
    follows[-1:] = False
    return found, texts, follows


def _phrase_keys(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each place in ``at`` on."""
    key = np.full(len(at), size, np.uint64)
    for i in range(size):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i]
        key ^= key >> np.uint64(29)
    key *= np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _group_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``piece_words`` of a batch, and word hashes that differ between groups."""
    found, texts, follows = piece_words(batch.column("text"))
    groups = batch.column("grp").dictionary_encode()
    # Hashed otherwise than words: else the word "de" in the group "en" would equal the word "en" in the group "de".
    seeds = np.array([xxhash.xxh3_64_intdigest(g, seed=1) for g in groups.dictionary.to_pylist()] or [0], np.uint64)
    return found, texts, follows, word_hashes(found) + seeds[groups.indices.to_numpy()][texts]


def count_phrases(batch: pa.RecordBatch, scan: int, circle: int, longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences in one batch of all phrases that are due in this scan, with the scan that began to count them.

    The row with an empty phrase holds the number of words of each group.
    """
    found, texts, follows, hashes = _group_words(batch)

    def counts(at: np.ndarray, keys: np.ndarray, size: int, begun: np.ndarray) -> pa.RecordBatch:
        coded = pa.array(keys).dictionary_encode()
        numbers = coded.indices.to_numpy()
        first = np.zeros(len(coded.dictionary), np.int64)
        first[numbers[::-1]] = np.arange(len(at))[::-1]
        places = at[first]
        phrase = pc.binary_join_element_wise(*[found.take(pa.array(places + i)) for i in range(size)], pa.scalar(b" ", pa.large_binary()))
        return pa.RecordBatch.from_arrays(
            [batch.column("grp").take(pa.array(texts[places])), phrase.cast(pa.large_string()).cast(pa.string()),
             pa.array(begun[first].astype(np.int32)), pa.array(np.bincount(numbers, minlength=len(first)))],
            ["grp", "phrase", "begun", "count"])

    at = np.arange(len(found))
    keys = _phrase_keys(hashes, at, 1)
    if scan < circle and len(at):
        yield counts(at, keys, 1, np.zeros(len(at), np.uint8))
        totals = np.bincount(texts, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("grp"), pa.array([""] * len(totals)), pa.array(np.zeros(len(totals), np.int32)), pa.array(totals)],
            ["grp", "phrase", "begun", "count"])
    since = frequent[keys & np.uint64(len(frequent) - 1)]
    for size in range(2, longest + 1):
        begun = np.maximum(since[:-1], since[1:])
        at = np.flatnonzero((begun != NEVER) & follows[:-1])
        if not len(at):
            return
        begun, keys = begun[at], _phrase_keys(hashes, at, size)
        due = begun.astype(np.int64) + circle > scan
        if due.any():
            yield counts(at[due], keys[due], size, begun[due])
        since = np.full(len(found), NEVER, np.uint8)
        since[at] = np.maximum(begun, frequent[keys & np.uint64(len(frequent) - 1)])


@lru_cache(maxsize=1)
def _unpacked(table: bytes) -> np.ndarray:
    """The table of frequent slots as the worker uses it; it outlives the task."""
    return np.frombuffer(zlib.decompress(table), np.uint8)


def _slots(phrases: DataFrame, among: int) -> np.ndarray:
    """The distinct slots of phrases; at most ``among`` numbers, however many phrases there are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, texts, _, hashes = _group_words(batch)
                sizes = np.bincount(texts, minlength=batch.num_rows)
                first = np.cumsum(sizes) - sizes
                slots = [(_phrase_keys(hashes, first[sizes == n], n) & np.uint64(among - 1)).astype(np.int32) for n in np.unique(sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(slots)))], ["slot"])

    distinct = phrases.select("grp", F.col("phrase").alias("text")).mapInArrow(run, "slot int").distinct()
    return distinct.toArrow().column("slot").to_numpy()


def frequent_phrases(docs: DataFrame, least: int, longest: int = 5, text: str = "text", group: str = "lang",
                     shards: int = 3, slots: int = SLOTS) -> DataFrame:
    """(grp, phrase, count) of all phrases of 1 to ``longest`` words with at least ``least`` occurrences in their group.

    The words of a phrase follow each other within a piece of a text (see
    ``piece_words``) and are joined by spaces; overlapping occurrences count.
    The row with an empty phrase holds the number of words of its group. Rows
    without a group form the group ``und``; null texts have no words. Equal
    rows all count. ``slots``, a power of two, is the size of the table that
    tells tasks what to count; it never changes the result.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "shards")
    (docs.select(F.coalesce(F.col(group).cast("string"), F.lit(NO_GROUP)).alias("grp"), F.col(text).alias("text"))
     .filter("text is not null").withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int"))
     .write.partitionBy("shard").parquet(path))
    dealt = spark.read.schema("grp string, text string, shard int").parquet(path)
    frequent = np.full(slots, NEVER, np.uint8)
    open_counts, results, scan, last_news = None, [], 0, 0
    while scan < last_news + shards:
        known = spark.sparkContext.broadcast(zlib.compress(frequent, 1))

        def run(batches: Iterable[pa.RecordBatch], scan: int = scan, known=known) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                yield from count_phrases(batch, scan, shards, longest, _unpacked(known.value))

        counts = dealt.filter(F.col("shard") == scan % shards).select("grp", "text").mapInArrow(run, COUNTS)
        counts = counts if open_counts is None else counts.unionByName(open_counts)
        scan += 1
        complete, enough = F.col("begun") + shards <= scan, (F.col("count") >= least) | (F.col("phrase") == "")
        counts = stored(counts.groupBy("grp", "phrase", "begun").agg(F.sum("count").alias("count")).filter(enough | ~complete), "counts")
        open_counts = counts.filter(~complete)
        results.append(counts.filter(complete))
        reached = _slots(counts.filter((F.col("count") >= least) & (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest)), slots)
        news = reached[frequent[reached] == NEVER]
        if len(news):
            frequent = frequent.copy()
            frequent[news] = scan
            last_news = scan
        known.destroy()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("grp", "phrase", "count")


def collocations(phrases: DataFrame, top: int, absorbing_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together most often for how frequent their parts are.

    Takes the result of ``frequent_phrases``. With a, l, r the occurrences of a
    phrase and of the two parts of one of its cuts, and n the words of the
    group, a cut's score is floor(1000 a n / (l r)); a phrase has the score of
    its weakest cut, the first one of equals. Phrases inside a longer one that
    has at least ``absorbing_percent`` of their occurrences are left out. Ranks
    go by score, then occurrences, then the phrase's bytes.
    """
    phrases = stored(phrases, "phrases")
    parts = phrases.filter("phrase != ''")
    totals = phrases.filter("phrase = ''").select("grp", F.col("count").alias("n"))
    long = parts.withColumn("words", F.split("phrase", " ", -1)).filter("size(words) > 1")

    inner = long.select("grp", "count", F.expr(
        "explode(flatten(transform(sequence(2, size(words)), k -> transform(sequence(1, size(words) - k + 1),"
        " i -> array_join(slice(words, i, k), ' ')))))").alias("phrase"), F.col("phrase").alias("longer")).filter("phrase != longer")
    inner = inner.groupBy("grp", "phrase").agg(F.max("count").alias("longer_count"))
    kept = long.join(inner, ["grp", "phrase"], "left").filter(
        F.col("longer_count").isNull() | (100 * F.col("longer_count") < absorbing_percent * F.col("count")))

    cuts = kept.select("grp", "phrase", F.col("count").alias("a"), "words", F.expr("explode(sequence(1, size(words) - 1))").alias("k"))
    cuts = cuts.withColumns({"left": F.expr("array_join(slice(words, 1, k), ' ')"),
                             "right": F.expr("array_join(slice(words, k + 1, size(words)), ' ')")}).drop("words")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("grp", F.col("phrase").alias(side), F.col("count").alias(name)), ["grp", side])
    # Counts are summed into the groups' few totals, so these are small whatever the number of groups' words.
    cuts = cuts.join(totals, "grp").withColumn("score", F.expr(
        "(cast(1000 * cast(a as decimal(18, 0)) as decimal(21, 0)) * cast(n as decimal(16, 0)))"
        " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    weakest = cuts.groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("grp", "phrase", "cut.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = W.partitionBy("grp", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = weakest.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("grp").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return best.select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
