"""Exact token counts at every prefix of every text.

The ids of a prefix are those of a shorter prefix and one last token. Of the
tokens that a prefix ends with, exactly one can stand after the last token of
what comes before it; so one pass over a text finds the last token, and with it
the count, at each character. Questions of length, truncation and budget are
then read from the table; no text is encoded again.

Words repeat a great deal: each worker fills the table of a word once and looks
it up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.merges import PIECES, MergeRules
from nordscreen.llm.tokens import PieceEncoder, read_definition
from nordscreen.llm.words import text_bytes, text_slices

#: Pairs of tokens of which a worker remembers whether one can follow the other.
REMEMBERED_PAIRS = 2_000_000
_WHITE_RUNS = regex.compile(r"\s+")


class PrefixCounter:
    """Token counts at every character of a text, by last tokens."""

    def __init__(self, definition: str):
        self.rules = MergeRules(definition)
        special = set(self.rules.special.values())
        self.tokens = {s: i for i, s in self.rules.strings.items() if i not in special}
        self.longest = max(map(len, self.tokens))
        self.follows: dict[tuple[int, int], bool] = {}
        #: The latest piece, with the last token and the count of each of its prefixes.
        self.latest: tuple[bytes, list[int], list[int]] = b"", [-1], [0]

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether the two stay as they are when their strings are encoded together."""
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) >= REMEMBERED_PAIRS:
                self.follows.clear()
            strings = self.rules.strings
            known = self.follows[before, token] = self.rules.encode_piece(strings[before] + strings[token]) == [before, token]
        return known

    def _piece(self, piece: str) -> list[int]:
        """Counts at every character of a piece that merges don't leave."""
        data, tokens, longest, can_follow = piece.encode(), self.tokens, self.longest, self._can_follow
        latest, last, counts = self.latest
        same = next((i for i, (a, b) in enumerate(zip(data, latest)) if a != b), min(len(data), len(latest)))
        last, counts, start = last[:same + 1], counts[:same + 1], 0
        for end in range(same + 1, len(data) + 1):
            # Mostly the last token grows or a new one begins, so these are tried first; only one can fit.
            token = tokens.get(data[start:end])
            if token is None or start and not can_follow(last[start], token):
                for start in chain(range(end - 1, start, -1), range(start - 1, max(0, end - longest) - 1, -1)):
                    token = tokens.get(data[start:end])
                    if token is not None and (not start or can_follow(last[start], token)):
                        break
            last.append(token)
            counts.append(counts[start] + 1)
        self.latest = data, last, counts
        if len(data) > len(piece):
            return [n for n, after in zip(counts[1:], [*data[1:], 0]) if after & 0xC0 != 0x80]
        return counts[1:]

    def _plain(self, text: str) -> list[int]:
        """Counts at every character of a text without special tokens."""
        out: list[int] = []
        for piece in PIECES.findall(text):
            before, found = out[-1] if out else 0, self._piece(piece)
            if piece in ("'re", "'ve", "'ll"):
                # Without its last letter, this is an apostrophe and a letter.
                found[1] = 2
            out += [before + n for n in found] if before else found
        # White space that ends a prefix is one piece, also where its last character belongs to the next word later.
        for white in _WHITE_RUNS.finditer(text):
            start, end = white.span()
            if end - start > 1:
                before = out[start - 1] if start else 0
                out[start:end] = [before + n for n in self._piece(white[0])]
        return out

    def counts(self, text: str) -> list[int]:
        """Tokens of the text's first character, of its first two, and so on; a special token's string is one token."""
        special = self.rules.special
        if not any(s in text for s in special):
            return self._plain(text)
        out: list[int] = []
        parts = self.rules.specials.split(text)
        for part, mark in zip(parts[::2], [*parts[1::2], ""]):
            before = out[-1] if out else 0
            out += [before + n for n in self._plain(part + mark[:-1])]
            if mark:
                out.append((out[-len(mark)] if len(out) >= len(mark) else 0) + 1)
        return out

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[SimpleNamespace]:
        """``counts`` for many texts, in the form that ``PieceEncoder`` asks of a tokenizer.

        Taken in alphabetical order, words share their beginnings with the one before.
        """
        found = {t: SimpleNamespace(ids=self.counts(t)) for t in sorted(texts)}
        return [found[t] for t in texts]


@lru_cache(maxsize=2)
def prefix_counter(definition: str) -> PieceEncoder:
    """The worker's counter that fills the table of each distinct piece of text once; it outlives the task."""
    encoder = PieceEncoder(definition)
    encoder.tokenizer = PrefixCounter(definition)
    return encoder


def prefix_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, ends, counts) for every document.

    ``ends`` holds the lengths in UTF-8 bytes of the text's prefixes, one for
    each character, ``counts`` the tokens that the byte-level tokenizer file at
    ``tokenizer`` gives for each of them; the last entries are those of the
    whole text. Both are empty for a null or empty text.
    """
    definition = read_definition(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(definition)
        for batch in text_slices(batches, "text", 1 << 20):
            column = batch.column("text")
            data, offsets = text_bytes(column)
            _, numbers, firsts = counter.pieces(column)
            begins, sizes = counter.ends[numbers], counter.ends[numbers + 1] - counter.ends[numbers]
            totals = np.concatenate([[0], np.cumsum(counter.ids[begins + sizes - 1], dtype=np.int64)])
            before = totals[:-1] - np.repeat(totals[firsts[:-1]], np.diff(firsts))
            places = np.concatenate([[0], np.cumsum(sizes)])
            counts = counter.ids[np.repeat(begins - places[:-1], sizes) + np.arange(places[-1])] + np.repeat(before, sizes)
            ends = np.append(np.flatnonzero(data[1:] & 0xC0 != 0x80) + 1, len(data))[:len(counts)]
            bounds = places[firsts]
            ends = ends - np.repeat(offsets[:-1], np.diff(bounds))
            bounds = pa.array(bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(bounds, pa.array(ends.astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))], ["key", "n_bytes", "ends", "counts"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("ends", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
            .withColumnRenamed("key", key))


def n_tokens() -> Column:
    """Tokens of the whole text, from a row of ``prefix_counts``."""
    return F.coalesce(F.get("counts", F.size("counts") - 1), F.lit(0)).cast("long")


def bytes_within(budget: int) -> Column:
    """Length in bytes of the longest prefix that has at most ``budget`` tokens.

    A further character can lower the count, where it completes a longer token.
    """
    last = F.array_max(F.transform("counts", lambda count, place: F.when(count <= budget, place)))
    return F.coalesce(F.get("ends", F.when(n_tokens() <= budget, F.size("counts") - 1).otherwise(last)), F.lit(0)).cast("long")
