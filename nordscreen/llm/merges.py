"""Byte-pair encoding by merge ranks, and decoding.

A piece of text starts as a doubly linked list of one symbol a byte. A priority
queue holds the neighbours that a merge rule joins, the rule of lowest rank
first. Joining two of them makes their old entries in the queue stale; those
are skipped when they come up. Decoding strings the symbols' bytes together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.tokens import PieceEncoder, read_definition
from nordscreen.llm.words import text_slices

#: What a byte-level tokenizer never merges across, as its definition states it.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Rows that a task decodes at a time.
DECODED_ROWS = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeRules:
    """A byte-level tokenizer's symbols and merge rules, read from its definition."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, letters = content["model"], byte_letters()
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = {number: bytes(letters[c] for c in symbol) for symbol, number in vocabulary.items()}
        self.strings |= {number: symbol.encode() for symbol, number in self.special.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        #: For each left symbol: right symbol to the rank of their merge. And the joined symbol of each rank.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(self.strings) + 1)]
        self.joined: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocabulary[left]][vocabulary[right]] = rank
            self.joined.append(vocabulary[left + right])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The symbols of a piece after all merges; of equal ranks the leftmost merges first."""
        first, ranks, joined_of = self.first, self.ranks, self.joined
        symbols = [first[b] for b in piece]
        n = len(symbols)
        # An entry is a rank and a place, as one number.
        bits = n.bit_length()
        place = (1 << bits) - 1
        queue = [ranks[left][right] << bits | i for i, (left, right) in enumerate(zip(symbols, symbols[1:])) if right in ranks[left]]
        if not queue:
            return symbols
        heapify(queue)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        symbols.append(-1)
        while queue:
            entry = heappop(queue)
            i = entry & place
            left, j = symbols[i], after[i]
            if left < 0:
                continue
            rank = ranks[left].get(symbols[j])
            # Stale: a neighbour has changed since, and what stands here now joins to something else or not at all.
            if rank is None or joined_of[rank] != joined_of[entry >> bits]:
                continue
            symbols[i] = joined = joined_of[rank]
            symbols[j] = -1
            after[i] = ahead = after[j]
            before[ahead] = i
            right = symbols[ahead]
            if right in ranks[joined]:
                heappush(queue, ranks[joined][right] << bits | i)
            back = before[i]
            if back >= 0 and joined in ranks[symbols[back]]:
                heappush(queue, ranks[symbols[back]][joined] << bits | back)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self.specials.split(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in PIECES.findall(part):
                    ids += self.encode_piece(piece.encode())
        return ids

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[SimpleNamespace]:
        """``encode`` for many texts, in the form that ``PieceEncoder`` asks of a tokenizer."""
        return [SimpleNamespace(ids=self.encode(t)) for t in texts]


@lru_cache(maxsize=2)
def merge_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder that merges each distinct piece of text once; it outlives the task."""
    encoder = PieceEncoder(definition)
    encoder.tokenizer = MergeRules(definition)
    return encoder


@lru_cache(maxsize=2)
def symbol_bytes(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all symbols end to end, start of each id's bytes)."""
    strings = MergeRules(definition).strings
    ordered = [strings.get(i, b"") for i in range(max(strings) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in ordered])])


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every document: the ids of the whole text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the .json file of a byte-level BPE tokenizer. A null or
    empty text has no ids. Rows with equal or null keys are all kept.
    """
    definition = read_definition(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(definition)
        for batch in text_slices(batches, "text", 2 << 20):
            ids, starts = encoder.encode(batch.column("text"))
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                           [None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("key"), packed.cast(pa.binary())], ["key", "ids"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, text) for every row of ids as ``encode_texts`` gives them.

    Ids without a symbol add nothing, and bytes that form no UTF-8 character
    become U+FFFD. Null ids give an empty text.
    """
    definition = read_definition(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, places = symbol_bytes(definition)
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            texts = []
            for packed in batch.column("ids"):
                numbers = np.frombuffer(packed.as_buffer() or b"", "<u4").astype(np.int64)
                numbers = numbers[numbers < len(places) - 1]
                sizes = places[numbers + 1] - places[numbers]
                ends = np.cumsum(sizes)
                at = np.repeat(places[numbers] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
                texts.append(data[at].tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("ids"), pa.array(texts, pa.string())], ["key", "ids", "text"])

    schema = T.StructType([T.StructField("key", encoded.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("text", T.StringType())])
    return (encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(run, schema)
            .withColumnRenamed("key", key).withColumnRenamed("ids", ids))
