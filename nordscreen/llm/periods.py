"""Stretches of a text that repeat with a fixed period, and the text without the repeats.

Every such run holds copies of a Lyndon word as long as its period: a word that
is smaller than all its own endings, for the usual order of the alphabet or the
reversed one. The first phase of Baier's suffix sorter puts the places of a
text into groups by the longest Lyndon word that begins there. A place whose
group also holds the place one word length further on begins two equal Lyndon
words in a row, and comparing the text with itself at that distance, to both
sides, gives the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.words import SPACE, WHITE_SPACE, gram_hashes, starts_within, text_slices, words

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_AS_WRITTEN[WHITE_SPACE] = SPACE


def lyndon_groups(letters: list[int]) -> tuple[list[int], list[int]]:
    """(group of each place, length of the longest Lyndon word that begins there), for letters 0, 1, 2 and so on.

    Groups begin as the places of one letter and have their turn in descending
    order. Each place of the group at hand passes its word to the nearest place
    before it that is still to come. Places of one group that receive equally
    many words move to a new group just above their old one.
    """
    n, top = len(letters), max(letters, default=-1)
    group, length = list(letters), [1] * n
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, letter in enumerate(letters):
        members[letter].append(place)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    # Neighbours among the places still to come. The entry past the end takes what is written for either end.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    turn = top
    while turn >= 0:
        receivers: list[list[int]] = []
        last = size = -1
        for place in members[turn]:
            if group[place] == turn:
                size = length[place]
                back, ahead = before[place], after[place]
                after[back], before[ahead] = ahead, back
                if back == last:
                    if back >= 0:
                        receivers[-1][1] += 1
                elif back >= 0:
                    receivers.append([back, 1])
                last = back
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in receivers:
            moves.setdefault((times, group[place]), []).append(place)
            length[place] += times * size
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, higher = len(members), above[old]
            members.append(moves[times, old])
            below.append(old)
            above.append(higher)
            below[higher] = above[old] = new
            for place in members[new]:
                group[place] = new
        turn = below[turn]
    return group, length


def _equal_ahead(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from places ``a`` < ``b`` on are equal, going forwards (``step`` 1) or backwards (-1)."""
    total, block = 0, 32
    while True:
        size = min(block, len(codes) - b if step > 0 else a + 1)
        if size <= 0:
            return total
        if step > 0:
            differ = np.flatnonzero(codes[a:a + size] != codes[b:b + size])
        else:
            differ = np.flatnonzero((codes[a - size + 1:a + 1] != codes[b - size + 1:b + 1])[::-1])
        if len(differ):
            return total + int(differ[0])
        total, a, b, block = total + size, a + step * size, b + step * size, block * 2


def find_runs(codes: np.ndarray, least: int, exponent: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least`` words and ``exponent`` periods in a list of word numbers.

    ``exponent`` is 3 or more: such a run holds two equal Lyndon words in a row
    that begin inside it.
    """
    letters = np.unique(codes, return_inverse=True)[1]
    found = set()
    for order in (letters, letters.max(initial=0) - letters):
        group, length = (np.array(x, np.int64) for x in lyndon_groups(order.tolist()))
        places = np.arange(len(codes))
        following = places + length
        twice = np.zeros(len(codes), bool)
        inside = following < len(codes)
        twice[inside] = group[following[inside]] == group[inside]
        # One comparison serves all words in a row, so only the first of each row is compared.
        again = np.zeros(len(codes), bool)
        again[following[twice]] = True
        for place in np.flatnonzero(twice & ~again).tolist():
            period = int(length[place])
            start = place - _equal_ahead(codes, place - 1, place + period - 1, -1)
            size = place + period + _equal_ahead(codes, place, place + period, 1) - start
            if size >= max(least, exponent * period):
                found.add((start, size, period))
    return found


def _stretches(codes: np.ndarray, offsets: np.ndarray, least: int, exponent: int) -> list[tuple[int, int]]:
    """(first word, end) of the stretches that can hold runs; each run lies within one of them.

    With at least ``exponent`` periods, every ``size`` consecutive words of a
    run occur again one period before or after, in the same text. All other
    places are ruled out by counting.
    """
    size = least - 2 * least // exponent + 1
    grams = gram_hashes(codes.astype(np.uint64), size)
    if not len(grams):
        return []
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    numbers = pa.array(grams + texts[:len(grams)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).dictionary_encode().indices.to_numpy()
    repeated = (np.bincount(numbers)[numbers] > 1) & starts_within(offsets, size, len(grams))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    # Neighbouring texts can touch; the last places of a text begin no full gram, so a stretch never spans two.
    return [(a, b + size - 1) for a, b in edges.reshape(-1, 2).tolist() if b + size - 1 - a >= least]


def periodic_runs(docs: DataFrame, least: int = 24, exponent: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) for every document.

    ``runs`` holds start, length and smallest period, in words, of every stretch
    that repeats with a period, has at least ``least`` words and ``exponent``
    (3 or more) periods, and can't be extended; ordered by start, then period.
    Words end at ASCII white space and count from 0. ``collapsed`` is the text
    without what repeats: of each run only the first period stays, and the
    words are joined by spaces. A null or blank text has no runs and collapses
    to an empty one. Rows with equal or null keys are all kept.
    """
    if exponent < 3:
        raise ValueError("exponent must be 3 or more")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            found, offsets = words(batch.column("text"), _AS_WRITTEN)
            codes = found.dictionary_encode().indices.to_numpy()
            runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            kept = np.ones(len(codes), bool)
            for a, b in _stretches(codes, offsets, least, exponent):
                doc = int(np.searchsorted(offsets, a, side="right")) - 1
                for start, size, period in sorted(find_runs(codes[a:b], least, exponent), key=lambda r: (r[0], r[2])):
                    runs[doc].append({"start": int(a + start - offsets[doc]), "length": size, "period": period})
                    kept[a + start + period:a + start + size] = False
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found.filter(pa.array(kept)).cast(pa.large_string()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(runs, pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))),
                 pc.binary_join(lists, " ")], ["key", "runs", "collapsed"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed", T.StringType())])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
