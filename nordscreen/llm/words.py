"""Words of Arrow text columns, found for a whole column at a time.

The text operators of this package run inside Spark's Arrow batches. They cut
texts into words with byte tables: every byte of a column is looked up once,
and a run of non-separator bytes within one text is a word. Bytes from 0x80 on
are always word bytes, so a word never cuts a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACE = 0x20
WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


def _lowering_table(separators: Iterable[int]) -> np.ndarray:
    """Byte table that lower-cases A-Z and maps each separator to a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = SPACE
    return table


#: Words end at ASCII white space.
BY_WHITE_SPACE = _lowering_table(WHITE_SPACE)
#: Words hold ASCII letters, digits and non-ASCII characters only.
BY_SYMBOLS = _lowering_table(c for c in range(128) if not chr(c).isalnum())


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``limit`` bytes of text.

    A single text longer than ``limit`` stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's start in them (one more entry for the end).

    A null is an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words begin among them."""
    data, offsets = text_bytes(column)
    data = table[data]
    inside = data != SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    kept = np.concatenate([[0], np.cumsum(inside)])
    ends = np.append(kept[starts], kept[-1]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return found, np.searchsorted(starts, offsets)


def word_hashes(found: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    if not len(found):
        return np.zeros(0, np.uint64)
    coded = found.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()]


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive word hashes (one entry for each start)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for j in range(k):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def starts_within(offsets: np.ndarray, k: int, n: int) -> np.ndarray:
    """For each of ``n`` starts, whether ``k`` consecutive words stay within one text."""
    inside = np.ones(n, bool)
    for back in range(1, k):
        cut = offsets[1:-1] - back
        cut = cut[(cut >= 0) & (cut < n)]
        inside[cut] = False
    return inside
