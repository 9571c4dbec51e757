"""Token ids in compact files, written and read by Spark.

Ids are stored in blocks of 128. A block keeps its smallest id once and every
id's distance from it in the number of bits that 90 % of them need; the upper
bits of the others go to a list of exceptions. An index says where each block
begins, so a reader can start at any of them. One row holds one document, rows
lie in ascending order of the document key, and the container is Parquet, so
the files can lie in any store that Spark reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.running import running_total
from nordscreen.llm.tokens import piece_encoder, read_definition
from nordscreen.llm.words import text_slices

BLOCK = 128
FITTING = 0.9
#: Documents that a task decodes at a time.
READ_ROWS = 500
PARTS = ["least", "widths", "block_starts", "packed", "exception_counts", "exception_places", "exception_bits"]


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def _bytes_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of the rows' stretches of ``values``; ``ends`` counts values."""
    raw = np.ascontiguousarray(values).view(np.uint8)
    offsets = (ends * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def _column_values(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column end to end, and each row's start in them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return raw.copy().view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def _places(width: int) -> Iterator[tuple[int, int, int]]:
    """(id in block, 64-bit word, shift) for ids of ``width`` bits packed end to end."""
    for i in range(BLOCK):
        yield i, *divmod(i * width, 64)


def pack_ids(ids: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """The stored columns of rows whose ids are ``ids[starts[i]:starts[i + 1]]``."""
    sizes = np.diff(starts)
    n_blocks = -(-sizes // BLOCK)
    block_ends = np.concatenate([[0], np.cumsum(n_blocks)])
    padded = np.repeat(block_ends[:-1] * BLOCK - starts[:-1], sizes) + np.arange(len(ids))
    own = np.zeros(block_ends[-1] * BLOCK, bool)
    own[padded] = True
    blocks = np.full(len(own), np.iinfo(np.uint32).max, np.uint32)
    blocks[padded] = ids
    blocks = blocks.reshape(-1, BLOCK)
    least = blocks.min(1)
    rest = np.where(own.reshape(-1, BLOCK), blocks - least[:, None], 0).astype(np.uint64)
    widths = _widths(np.sort(rest, 1)[:, int(BLOCK * FITTING)]) if len(rest) else np.zeros(0, np.int64)
    over = rest >> widths.astype(np.uint64)[:, None]
    rows, places = np.nonzero(over)
    words = np.concatenate([[0], np.cumsum(2 * widths)])
    packed = np.zeros(words[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        low = (rest[mine] & np.uint64((1 << int(width)) - 1)).T.copy()
        out = np.zeros((2 * width, len(mine)), np.uint64)
        for i, word, shift in _places(int(width)):
            out[word] |= low[i] << np.uint64(shift)
            if shift + width > 64:
                out[word + 1] |= low[i] >> np.uint64(64 - shift)
        packed[words[mine][:, None] + np.arange(2 * width)] = out.T
    odd = np.bincount(rows, minlength=len(rest))
    odd_ends = np.concatenate([[0], np.cumsum(odd)])[block_ends]
    return dict(zip(PARTS, [
        _bytes_column(least, block_ends), _bytes_column(widths.astype(np.uint8), block_ends),
        _bytes_column((words[:-1] - np.repeat(words[block_ends[:-1]], n_blocks)).astype(np.uint32), block_ends),
        _bytes_column(packed, words[block_ends]), _bytes_column(odd.astype(np.uint8), block_ends),
        _bytes_column(places.astype(np.uint8), odd_ends), _bytes_column(over[rows, places].astype(np.uint32), odd_ends)]))


def unpack_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch's rows end to end, and each row's start in them."""
    least, block_ends = _column_values(batch.column("least"), np.uint32)
    widths = _column_values(batch.column("widths"), np.uint8)[0].astype(np.int64)
    inner = _column_values(batch.column("block_starts"), np.uint32)[0].astype(np.int64)
    packed, packed_ends = _column_values(batch.column("packed"), np.uint64)
    words = inner + np.repeat(packed_ends[:-1], np.diff(block_ends))
    rest = np.zeros((len(least), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        stored_words = packed[words[mine][:, None] + np.arange(2 * width)].T.copy()
        out = np.empty((BLOCK, len(mine)), np.uint64)
        for i, word, shift in _places(int(width)):
            out[i] = stored_words[word] >> np.uint64(shift)
            if shift + width > 64:
                out[i] |= stored_words[word + 1] << np.uint64(64 - shift)
        rest[mine] = out.T & np.uint64((1 << int(width)) - 1)
    odd = _column_values(batch.column("exception_counts"), np.uint8)[0]
    rows = np.repeat(np.arange(len(least)), odd)
    places = _column_values(batch.column("exception_places"), np.uint8)[0]
    upper = _column_values(batch.column("exception_bits"), np.uint32)[0].astype(np.uint64)
    rest[rows, places] |= upper << widths[rows].astype(np.uint64)
    sizes = batch.column("n_tokens").to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.repeat(block_ends[:-1] * BLOCK - starts[:-1], sizes) + np.arange(starts[-1])
    return (rest + least[:, None]).astype(np.uint32).reshape(-1)[padded], starts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in ascending order of ``key``.

    A null text is empty, so its row holds the end id alone. Rows with equal or
    null keys are all kept.
    """
    definition = read_definition(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in text_slices(batches, "text", 2 << 20):
            ids, starts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype(np.uint32)
            starts = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_pydict(
                {"key": batch.column("key"), "n_tokens": pa.array(np.diff(starts))} | pack_ids(ids, starts))

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
                           *[T.StructField(p, T.BinaryType()) for p in PARTS]])
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
     .sortWithinPartitions("key").mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, n_tokens, ids_crc32, start) of every document, from the decoded ids of the files at ``path``.

    ids_crc32 is the checksum of the ids as little-endian 32-bit integers; start
    counts the ids of all documents before this one.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, READ_ROWS) for b in batches for at in range(0, b.num_rows, READ_ROWS)):
            ids, starts = unpack_ids(batch)
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                             ["key", "n_tokens", "ids_crc32"])

    stored_rows = spark.read.parquet(path)
    schema = T.StructType([T.StructField("key", stored_rows.schema["key"].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return running_total(stored_rows.mapInArrow(run, schema), [], ["key"], F.col("n_tokens"), "start")
