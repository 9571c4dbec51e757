"""Token ids of whole texts, with every distinct piece encoded once.

A byte-level BPE tokenizer never joins characters across the border between a
visible character and the white space after it, nor between a letter and the
symbol after it. So a text's ids are those of its pieces, end to end, where a
piece is a word with the white space before it, or symbols. Pieces repeat a
great deal: each worker encodes a piece the first time it meets it and looks it
up afterwards.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from nordscreen.llm.words import text_bytes

#: Pieces a worker remembers for good: those it met first. Later ones are forgotten after the batch that holds them.
REMEMBERED = 400_000
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])


def piece_starts(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text's start, at a space or line end after a visible character, and at one of
    ``symbols`` after a letter.

    White space beyond ASCII begins with the bytes C2, E1 9A, E2 80, E2 81 or
    E3 80; after a character that begins so, no piece starts.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    starts = (data == 0x20) | (data == 0x0A)
    starts[1:] &= ~_WHITE[data[:-1]]
    at = np.flatnonzero(starts)
    wide = at[(at > 1) & (data[at - 1] >= 0x80)]
    second, first = data[wide - 2].astype(np.int32), data[np.maximum(wide - 3, 0)].astype(np.int32)
    doubtful = (second == 0xC2) | np.isin((first << 8) | second, [0xE19A, 0xE280, 0xE281, 0xE380])
    starts[wide[doubtful]] = False
    starts[1:] |= symbols[data[1:]] & _LETTER[data[:-1]]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """A tokenizer with the ids of the pieces seen so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Symbols within a special token's string don't end a piece, so that the string stays whole.
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.symbols = np.array([0x20 < c < 127 and not chr(c).isalnum() and chr(c) not in special for c in range(256)])
        self.known: dict[bytes, int] = {}
        self.latest: list[bytes] = []
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _forget_latest(self) -> None:
        for piece in self.latest:
            del self.known[piece]
        self.ends = self.ends[:len(self.known) + 1]
        self.ids = self.ids[:self.ends[-1]]
        self.latest = []

    def _learn(self, pieces: list[bytes]) -> None:
        encoded = [e.ids for at in range(0, len(pieces), 10_000) for e in self.tokenizer.encode_batch_fast(
            [p.decode() for p in pieces[at:at + 10_000]], add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, new])

    def pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start of each piece in the column's bytes, its number among those known, first piece of each text)."""
        data, offsets = text_bytes(column)
        starts = piece_starts(data, offsets, self.symbols)
        bounds = np.append(starts, len(data))
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget_latest()
        self.latest = [p for p in distinct if p not in self.known]
        if self.latest:
            self._learn(self.latest)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return starts, numbers[coded.indices.to_numpy()] if len(starts) else numbers, np.searchsorted(starts, offsets)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's start in them (one more entry for the end)."""
        _, numbers, firsts = self.pieces(column)
        begins, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[firsts]


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content; it outlives the task."""
    return PieceEncoder(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer's .json file, sent to the tasks so that only the caller needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
