"""Exact text likelihoods under a hidden Markov language model.

Latent states emit symbols. The most frequent words are symbols of their own;
any other word belongs to the symbol of its ending, and shares that symbol's
probability by its own count. Baum-Welch statistics are gathered over the whole
training corpus, task by task, and added up. A text's likelihood is summed over
all state sequences by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.storage import stored
from nordscreen.llm.words import BY_WHITE_SPACE, text_slices, word_hashes, words

#: Symbols fit 16 bits: the end of a text, frequent words, endings.
N_WORDS, N_ENDINGS = 32_000, 1021
N_SYMBOLS = 1 + N_WORDS + N_ENDINGS
#: Frequent words whose counts every task knows; other words' counts are joined.
N_COUNTED = 262_144
#: Words of a training stretch, and stretches that advance together.
STRETCH, TOGETHER = 128, 4096


@dataclass
class Vocabulary:
    """Training counts: of all tokens, of the frequent words by sorted hash, and of the rest by ending."""

    n_tokens: int
    n_distinct: int
    n_texts: int
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_logs: np.ndarray


@dataclass
class Model:
    """Start, transition (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _endings(found: pa.Array) -> np.ndarray:
    """The class of each word's last bytes."""
    if not len(found):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(found.buffers()[1], np.int64)[1:len(found) + 1]
    data = np.frombuffer(found.buffers()[2], np.uint8).astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    last = data[ends - 1]
    return (last + 256 * np.where(sizes > 1, data[np.maximum(ends - 2, 0)], 0)
            + 65536 * np.where(sizes > 2, data[np.maximum(ends - 3, 0)], 0)) % N_ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(hash, ending, count) of every distinct word. Each task adds up its own texts first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def added() -> pa.Table:
            return pa.concat_tables(held).group_by(["hash", "ending"]).aggregate([("count", "sum")]).rename_columns(["hash", "ending", "count"])

        for batch in text_slices(batches, "text"):
            found, _ = words(batch.column("text"), BY_WHITE_SPACE)
            hashes, first, counts = np.unique(word_hashes(found), return_index=True, return_counts=True)
            held.append(pa.table({"hash": hashes.view(np.int64), "ending": _endings(found)[first].astype(np.int32), "count": counts}))
            if sum(map(len, held)) > 2_000_000:
                held = [added()]
                if len(held[0]) > 1_000_000:
                    yield from held.pop().to_batches()
        if held:
            yield from added().to_batches()

    return (docs.select(F.col(text).alias("text")).mapInArrow(run, "hash long, ending int, count long")
            .groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("count").alias("count")))


def read_vocabulary(counted: DataFrame, n_texts: int) -> Vocabulary:
    """The bounded part of the word counts that every task uses."""
    top = counted.orderBy(F.desc("count"), "hash").limit(N_COUNTED).toArrow()
    hashes, counts = top["hash"].to_numpy(), top["count"].to_numpy()
    endings, rank = top["ending"].to_numpy(), np.arange(len(top))
    symbols = np.where(rank < N_WORDS, 1 + rank, 1 + N_WORDS + endings)
    rest = np.zeros((N_ENDINGS, 2))
    for row in counted.groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("n")).collect():
        rest[row["ending"]] = row["count"], row["n"]
    total, distinct = rest.sum(0).astype(int)
    np.subtract.at(rest, endings[:N_WORDS], np.column_stack([counts[:N_WORDS], np.ones(min(len(top), N_WORDS))]))
    order = np.argsort(hashes)
    return Vocabulary(int(total) + n_texts, int(distinct) + (n_texts > 0), n_texts, hashes[order], counts[order],
                      symbols[order].astype(np.uint16), np.log10(rest.sum(1) + 1))


def encode_texts(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Rows of (key, train, text) as symbols, with the sums over words whose counts are known.

    ``rare`` and ``rare_counts`` list the other distinct words of the text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, offsets = words(batch.column("text"), BY_WHITE_SPACE)
            hashes, endings = word_hashes(found).view(np.int64), _endings(found)
            n = len(batch)
            owner = np.repeat(np.arange(n), np.diff(offsets))
            symbols, count = 1 + N_WORDS + endings, np.zeros(len(hashes), np.int64)
            if len(known.hashes):
                at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
                frequent = known.hashes[at] == hashes
                symbols = np.where(frequent, known.symbols[at], symbols)
                count = np.where(frequent, known.counts[at], 0)
            logs = np.log10(count + 1.0)
            shared = np.where(symbols > N_WORDS, logs - known.ending_logs[endings], 0)
            symbols = np.insert(symbols, offsets[1:], 0).astype(np.uint16)
            bounds = ((offsets + np.arange(n + 1)) * 2).astype(np.int32)
            rare = np.flatnonzero(count == 0)
            order = rare[np.lexsort((hashes[rare], owner[rare]))]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
            firsts = np.flatnonzero(new)
            lists = pa.array(np.searchsorted(owner[order[firsts]], np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "train": batch.column("train"), "n_tokens": pa.array(np.diff(offsets) + 1),
                "symbols": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(symbols)]),
                "n_known": pa.array(np.bincount(owner, count > 0, n).astype(np.int64) + (known.n_texts > 0)),
                "log_counts": pa.array(np.bincount(owner, logs, n) + np.log10(known.n_texts + 1)),
                "log_shares": pa.array(np.bincount(owner, shared, n)),
                "rare": pa.ListArray.from_arrays(lists, pa.array(hashes[order[firsts]])),
                "rare_counts": pa.ListArray.from_arrays(lists, pa.array(np.diff(firsts, append=len(order))))})

    schema = T.StructType([docs.schema["key"], docs.schema["train"],
                           *T._parse_datatype_string("n_tokens long, symbols binary, n_known long, log_counts double, "
                                                     "log_shares double, rare array<long>, rare_counts array<long>").fields])
    return docs.mapInArrow(run, schema)


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].copy().view(np.uint16), (offsets - offsets[0]) // 2


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions of the stretches ``symbols[start:start + size]`` (forward and backward pass)."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = [int((sizes > t).sum()) for t in range(int(sizes[0]))]
    ahead, tokens, scales = [], [], []
    for t, n in enumerate(active):
        tokens.append(symbols[starts[:n] + t])
        now = (ahead[-1][:n] @ model.move if t else model.start) * model.emit[tokens[-1]]
        scales.append(now.sum(1, keepdims=True))
        ahead.append(now / scales[-1])
    moves, back = np.zeros_like(model.move), np.ones((active[-1], len(model.start)))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        if t + 1 < len(active):
            later = active[t + 1]
            weighed = model.emit[tokens[t + 1]] * back / scales[t + 1]
            moves += ahead[t][:later].T @ weighed
            back = np.ones((n, len(model.start)))
            back[:later] = weighed @ model.move.T
        ahead[t] = ahead[t] * back
    states, all_tokens = np.concatenate(ahead), np.concatenate(tokens)
    emitted = np.column_stack([np.bincount(all_tokens, states[:, k], N_SYMBOLS) for k in range(states.shape[1])])
    return ahead[0].sum(0), moves * model.move, emitted


def log_likelihoods(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of every text's symbols, by the scaled forward recursion over its whole length."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    logs = np.zeros(len(sizes))
    now = None
    ending = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left") if len(sizes) else []
    for t, n in enumerate(ending):
        now = (now[:n] @ model.move if t else model.start) * model.emit[symbols[starts[:n] + t]]
        scale = now.sum(1)
        logs[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(sizes))
    out[order] = logs
    return out


def _start_model(shares: np.ndarray, states: int, seed: int) -> Model:
    noise = np.random.default_rng(seed).gamma(1.0, size=(len(shares), states))
    emit = shares[:, None] * noise
    stay = 0.9 if states > 1 else 1.0
    move = np.full((states, states), (1 - stay) / max(states - 1, 1))
    np.fill_diagonal(move, stay)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(0))


def train(encoded: DataFrame, states: int = 8, rounds: int = 8, seed: int = 5) -> Model:
    """Baum-Welch over the training rows' symbols, cut into stretches of ``STRETCH`` words.

    Every task adds up its expected counts; a second layer of tasks adds up
    theirs, so that a few rows of fixed size reach the caller in each round.
    """
    sizes = (states, states * states, N_SYMBOLS * states)

    def gather(model: Model | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(sum(sizes))
            for batch in batches:
                if not batch.num_rows:
                    continue
                symbols, offsets = _symbols(batch.column("symbols"))
                if model is None:
                    sums[sum(sizes[:2]):][:N_SYMBOLS] += np.bincount(symbols, minlength=N_SYMBOLS)
                    continue
                pieces = -(-np.diff(offsets) // STRETCH)
                inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(offsets[:-1], pieces) + inner * STRETCH
                lengths = np.minimum(np.repeat(offsets[1:], pieces) - starts, STRETCH)
                for at in range(0, len(starts), TOGETHER):
                    found = expected_counts(model, symbols, starts[at:at + TOGETHER], lengths[at:at + TOGETHER])
                    sums += np.concatenate([x.reshape(-1) for x in found])
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})
        return run

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(sizes))
        for batch in batches:
            for row in batch.column("sums"):
                sums += np.frombuffer(row.as_buffer())
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    def total(model: Model | None) -> list[np.ndarray]:
        rows = (encoded.filter("train").select("symbols").mapInArrow(gather(model), "sums binary")
                .repartition(8).mapInArrow(add, "sums binary").toArrow()["sums"])
        sums = sum((np.frombuffer(r.as_buffer()) for r in rows), np.zeros(sum(sizes)))
        return np.split(sums, np.cumsum(sizes)[:-1])

    shares = total(None)[2][:N_SYMBOLS] + 0.5
    shares /= shares.sum()
    model = _start_model(shares, states, seed)
    for _ in range(rounds):
        start, move, emit = total(model)
        start, move, emit = start + 1, move.reshape(states, states) + 1, emit.reshape(N_SYMBOLS, states) + 1000 * shares[:, None]
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = 8,
                rounds: int = 8) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The words of a text are its runs without white space, A-Z lower-cased, and
    an end token follows. The model and all counts come from the documents that
    are not ``held_out``. base_score is the text's log10 probability by word
    counts alone, plus one each; score is that by the hidden Markov model. A null
    text is empty. ``key`` must be unique.
    """
    rows = docs.select(F.col(key).alias("key"), (~held_out).alias("train"), F.col(text).alias("text"))
    counted = stored(count_words(rows.filter("train"), "text"), "word_counts")
    known = read_vocabulary(counted, rows.filter("train").count())
    encoded = stored(encode_texts(rows, known), "encoded")
    model = train(encoded, states, rounds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logs = log_likelihoods(model, *_symbols(batch.column("symbols")))
                yield batch.drop_columns(["symbols"]).append_column("log_symbols", pa.array(logs))

    rare = (encoded.select("key", F.explode(F.arrays_zip("rare", "rare_counts")).alias("r"))
            .select("key", F.col("r.rare").alias("hash"), F.col("r.rare_counts").alias("n"))
            .join(counted.select("hash", "count"), "hash").groupBy("key")
            .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_logs")))
    kept = ["key", "train", "n_tokens", "n_known", "log_counts", "log_shares"]
    scored = encoded.select(*kept, "symbols")
    scored = scored.mapInArrow(run, T.StructType([scored.schema[c] for c in kept] + [T.StructField("log_symbols", T.DoubleType())]))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "key", "left").select(
        F.col("key").alias(key), (~F.col("train")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * float(np.log10(known.n_tokens + known.n_distinct + 1))).alias("base_score"),
        (F.col("log_symbols") + F.col("log_shares") + rare_logs).alias("score"))
