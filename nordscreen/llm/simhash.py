"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set. Documents whose fingerprints differ in few bits are linked,
and linked documents form components.

Every distinct fingerprint gets a table of its Hamming distances to fixed
reference fingerprints (pivots). By the triangle inequality two fingerprints
that differ in ``d`` bits have pivot distances that differ by ``d`` at most, so
a pair whose largest difference is above the limit is discarded without
comparing the fingerprints; the survivors are compared exactly.

Pivot distances alone would not keep most pairs apart early enough: distances
of unrelated fingerprints to one pivot lie within a few bits of each other. So
pairs are formed only between fingerprints that agree on half of six bit
blocks, which any two that differ in three bits do; nothing is lost by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.components import connected_components
from nordscreen.llm.storage import stored
from nordscreen.llm.words import BY_WHITE_SPACE, SPACE, starts_within, text_slices, words

SHINGLE_SEED = 42
BLOCKS = 6
PIVOTS = [xxhash.xxh3_64_intdigest(f"pivot {i}") for i in range(8)]

# The multipliers of XXH64.
_M1, _M2, _M3, _M4, _M5 = (np.uint64(m) for m in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SHINGLE_SEED) -> np.ndarray:
    """XXH64 of many byte spans of ``data``; all spans under 32 bytes advance together."""
    size = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,)).copy()
    out = np.uint64(seed) + _M5 + size.astype(np.uint64)
    place = starts.copy()
    for eight in range(8, 32, 8):
        own = np.flatnonzero(size >= eight)
        lane = _turn(at[place[own]] * _M2, 31) * _M1
        out[own] = _turn(out[own] ^ lane, 27) * _M1 + _M4
        place[own] += 8
    own = np.flatnonzero(size & 4)
    out[own] = _turn(out[own] ^ (at[place[own]] & np.uint64(0xFFFFFFFF)) * _M1, 23) * _M2 + _M3
    place[own] += 4
    for rest in (1, 2, 3):
        own = np.flatnonzero((size & 3) >= rest)
        out[own] = _turn(out[own] ^ (at[place[own]] & np.uint64(0xFF)) * _M5, 11) * _M1
        place[own] += 1
    out = (out ^ (out >> np.uint64(33))) * _M2
    out = (out ^ (out >> np.uint64(29))) * _M3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(size >= 32):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes(), seed)
    return out


def text_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of every text of a column; zero for a null or a text without words."""
    found, offsets = words(column, BY_WHITE_SPACE)
    out = np.zeros(len(column), np.uint64)
    if not len(found):
        return out
    ends = np.frombuffer(found.buffers()[1], np.int64)[1:len(found) + 1]
    data = np.insert(np.frombuffer(found.buffers()[2], np.uint8), ends, SPACE)
    ends = ends + np.arange(len(ends))
    starts = np.concatenate([[0], ends[:-1] + 1])
    n_words = np.diff(offsets)
    n_grams = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.flatnonzero(starts_within(offsets, shingle_words, len(found)))
    first = first[first <= len(found) - shingle_words]
    short = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    begins = np.concatenate([first, offsets[short]])
    lasts = np.concatenate([first + shingle_words, offsets[short + 1]]) - 1
    order = np.argsort(begins, kind="stable")
    hashes = hash_spans(data, starts[begins[order]], ends[lasts[order]])
    bounds = np.concatenate([[0], np.cumsum(n_grams)])
    for i in np.flatnonzero(n_grams):
        own = hashes[bounds[i]:bounds[i + 1]]
        ones = np.zeros(64, np.int64)
        for part in range(0, len(own), 1 << 16):
            bits = np.unpackbits(own[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(own), bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, fingerprint as a long) for every document, over its whole text.

    A-Z is lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            prints = text_fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivot_table(fingerprint: Column) -> Column:
    """Hamming distances to the pivots, one byte each, in one long."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        distance = F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(pivot)))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * i))
    return packed


def _pivots_within(left: Column, right: Column, most: int) -> Column:
    """Whether no pivot distance differs by more than ``most``."""
    near = F.lit(True)
    for i in range(len(PIVOTS)):
        a, b = (F.shiftrightunsigned(x, 8 * i).bitwiseAND(F.lit(0xFF)) for x in (left, right))
        near = near & (F.abs(a - b) <= most)
    return near


def _block_keys(fingerprint: Column, most: int) -> Column:
    """One key for each choice of blocks on which two fingerprints within ``most`` bits may agree."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    keys = []
    for choice in combinations(range(BLOCKS), BLOCKS - most):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in choice)
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), fingerprint.bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return F.explode(F.array(*keys))


def fingerprint_links(distinct: DataFrame, most: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``most`` bits."""
    if not 0 <= most < BLOCKS:
        raise ValueError(f"most must lie between 0 and {BLOCKS - 1}")
    f = F.col("fingerprint")
    keyed = distinct.select(f, _pivot_table(f).alias("pivots"), _block_keys(f, most).alias("block"))
    keyed = keyed.select("fingerprint", "pivots", "block.choice", "block.bits")
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & _pivots_within(F.col("a.pivots"), F.col("b.pivots"), most)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   most: int = 3) -> DataFrame:
    """(key, fingerprint in hex, component_id) for every document.

    component_id is the smallest key among the documents reachable over links.
    A null or blank text has fingerprint zero and is linked like any other.
    Exact copies share one fingerprint, so groups of copies cost one row in the
    search for links, whatever their size.
    """
    prints = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct")
    groups = connected_components(fingerprint_links(distinct, most))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
