"""Document quality by regularised quadratic discriminant analysis.

A document is described by a few transformed statistics of its text. Each class
of labelled documents has a mean and a covariance of them, shrunk towards its
diagonal so that it stays well conditioned. A document's score compares the two
log densities, each from a Mahalanobis distance by a Cholesky factor that is
computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.words import BY_WHITE_SPACE, text_bytes, text_slices, words

STATISTICS = ["log_words", "word_length", "distinct_words", "upper", "digits", "symbols", "stops", "line_ends", "longest_repeat"]
_SYMBOLS = [ord(c) for c in "#$%&*!|<>{}[]=+~^_@/\\"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over the whole text. Shares are put on a logit scale."""
    data, offsets = text_bytes(column)
    n, sizes = len(column), np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(n) * 256, sizes) + data, minlength=n * 256).reshape(n, 256)
    found, firsts = words(column, BY_WHITE_SPACE)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(n), n_words)
    codes = found.dictionary_encode().indices.to_numpy().astype(np.int64) if len(found) else np.zeros(0, np.int64)
    pairs, repeats = np.unique(owner << 32 | codes, return_counts=True)
    n_distinct = np.bincount(pairs >> 32, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, pairs >> 32, repeats)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    visible = sizes - counts[:, [0x20, *range(9, 14)]].sum(1)
    return np.column_stack([
        np.log1p(n_words), np.log((visible + 1) / (n_words + 1)), np.log((n_distinct + 1) / (n_words + 1) ** 0.8),
        share(counts[:, 65:91].sum(1), visible), share(counts[:, 48:58].sum(1), visible),
        share(counts[:, _SYMBOLS].sum(1), visible), share(counts[:, [ord("."), ord(",")]].sum(1), n_words),
        share(counts[:, 10], n_words), share(most, n_words)])


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, statistics) for every document. A null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = text_statistics(batch.column("text"))
            bounds = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(bounds, pa.array(rows.reshape(-1)))],
                                             ["key", "statistics"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


@dataclass
class Discriminant:
    """Two Gaussian densities: means, inverse Cholesky factors of the covariances, and log weights."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, label: str, shrinkage: float = 0.1) -> Discriminant:
    """Fit to rows of (statistics, label 0 or 1); rows with another label don't count.

    The tasks add up counts, sums and products; only those sums reach the
    caller. Covariances are shrunk towards their diagonal, and the diagonal is
    raised a little, by ``shrinkage``. A class without rows makes the other one
    certain; without any rows every probability is 0.5.
    """
    size = len(STATISTICS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = rows[labels == c]
                sums[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).reshape(-1)])
        yield pa.RecordBatch.from_pydict({"label": pa.array([0, 1], pa.int32()), "sums": sums.tolist()})

    added = (labelled.filter(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int").alias("label"))
             .mapInArrow(run, "label int, sums array<double>")
             .select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect())
    sums = np.zeros((2, 1 + size + size * size))
    for row in added:
        sums[row["label"], row["pos"]] = row["sum"]
    counts = sums[:, 0]
    if not counts.all():
        constants = np.where(counts > 0, 0.0, -1e6) if counts.any() else np.zeros(2)
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), constants)
    means, factors, constants = [], [], []
    for n, row in zip(counts, sums):
        mean = row[1:1 + size] / n
        covariance = row[1 + size:].reshape(size, size) / n - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0))
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal + 0.01 * np.eye(size)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        means.append(mean)
        factors.append(factor)
        constants.append(np.log(n / counts.sum()) + np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score_documents(statistics: DataFrame, model: Discriminant, key: str = "doc_id") -> DataFrame:
    """(key, score) for every row of ``document_statistics``: the probability of class 1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(model.probabilities(rows))], [key, "score"])

    return statistics.mapInArrow(run, T.StructType([statistics.schema[key], T.StructField("score", T.DoubleType())]))
