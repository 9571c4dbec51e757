"""Symbols whose daily returns move alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams
from nordscreen.session import shared_dir

#: Returns that differ by no more than this are equal but for rounding.
SAME_RETURN = 1e-12


def daily_returns(prices: DataFrame, symbols: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """(symbol, returns) with ``returns`` an array of (day_no, change).

    Days are those on which the benchmark has a price, numbered from 0; a change
    needs a finite price above 0 on a day and on the one before it.
    """
    priced = prices.filter((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf"))
                           & F.year("trade_date").between(params.first_year, params.last_year))
    # One row of at most a few thousand dates.
    calendar = (priced.filter(F.col("symbol") == params.benchmark).agg(F.array_sort(F.collect_set("trade_date")).alias("days"))
                .select(F.posexplode("days").alias("day_no", "trade_date")))
    series = Window.partitionBy("symbol").orderBy("day_no")
    listed = symbols.filter(F.col("symbol") != params.benchmark).select("symbol").distinct()
    return (priced.join(listed, "symbol", "left_semi").join(F.broadcast(calendar), "trade_date")
            .withColumns({"before": F.lag("day_no").over(series), "change": F.col("adj_close") / F.lag("adj_close").over(series) - 1})
            .filter("before = day_no - 1")
            .groupBy("symbol").agg(F.collect_list(F.struct("day_no", "change")).alias("returns")))


def correlations(left: np.ndarray, right: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """(correlation, common days) of each row of ``left`` with each of ``right``; NaN marks missing returns.

    The correlation is NaN for fewer than ``least_days`` common days, or if one
    side's returns are all equal on them.
    """
    (a, in_a), (b, in_b) = ((np.where(known, side - mean, 0.0), known.astype(float)) for side in (left, right)
                            for known in [~np.isnan(side)]
                            for mean in [np.nansum(side, 1, keepdims=True) / np.maximum(known.sum(1, keepdims=True), 1)])
    days = in_a @ in_b.T
    n = np.maximum(days, 1)
    sum_a, sum_b, squares_a, squares_b = a @ in_b.T, in_a @ b.T, (a * a) @ in_b.T, in_a @ (b * b).T
    spread_a, spread_b = squares_a - sum_a ** 2 / n, squares_b - sum_b ** 2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    found[days < least_days] = np.nan
    # Where little spread is left of the sums, they have lost digits: these pairs are worked out one by one.
    for i, j in np.argwhere((days >= least_days) & ((spread_a <= 1e-6 * squares_a) | (spread_b <= 1e-6 * squares_b))):
        both = (in_a[i] * in_b[j]) > 0
        x, y = left[i, both], right[j, both]
        found[i, j] = np.nan if min(np.ptp(x), np.ptp(y)) <= SAME_RETURN else np.corrcoef(x, y)[0, 1]
    return found, days.astype(np.int64)


def _packed_blocks(returns: DataFrame, blocks: int, days: int) -> DataFrame:
    """(side, symbols, changes): one row for each block of symbols, ``changes`` holding a float64 row of ``days`` for each."""
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("symbol").combine_chunks()
        cells = group["returns"].combine_chunks()
        row = np.repeat(np.arange(len(group)), pa.compute.list_value_length(cells).to_numpy())
        day, change = (pa.compute.struct_field(cells.flatten(), i).to_numpy() for i in (0, 1))
        table = np.full((len(group), days), np.nan)
        table[row, day] = change
        return pa.table({"side": group["side"][:1], "symbols": pa.array([group["symbol"].to_pylist()], pa.list_(pa.string())),
                         "changes": pa.array([table.tobytes()], pa.binary())})

    side = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    return returns.withColumn("side", side).groupBy("side").applyInArrow(pack, "side int, symbols array<string>, changes binary")


def return_peers(returns: DataFrame, peers: int = 5, least_days: int = 250, block: int = 1000) -> DataFrame:
    """(symbol, rank, peer, correlation, days): the symbols whose returns correlate most with each symbol's.

    Every pair is compared over the days that both have. Symbols are packed into
    blocks of about ``block``, which are stored once and read from there for
    each pair of blocks, so the returns are shuffled once however many blocks
    there are. A task compares two blocks by matrix products and passes on only
    the best peers of each symbol. Correlations are rounded to 9 decimals, ties
    go by peer.
    """
    shared_dir(returns.sparkSession)
    returns = returns.checkpoint()
    n_symbols, last_day = returns.agg(F.count("*"), F.max(F.array_max("returns.day_no"))).first()
    days = (last_day or 0) + 1
    blocks = max(1, -(-n_symbols // block))
    packed = _packed_blocks(returns, blocks, days).repartition(blocks, "side").checkpoint()

    def best_peers(names: pa.Array, its: pa.Array, found: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
        # Stable, so equal correlations stay in order of the peers' names.
        best = np.argsort(np.where(np.isnan(found), np.inf, -found), axis=1, kind="stable")[:, :peers]
        at = np.repeat(np.arange(len(names)), best.shape[1])
        best = best.ravel()
        known = ~np.isnan(found[at, best])
        at, best = at[known], best[known]
        return pa.RecordBatch.from_arrays([names.take(pa.array(at)), its.take(pa.array(best)), pa.array(found[at, best]), pa.array(common[at, best])],
                                          ["symbol", "peer", "correlation", "days"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                names, its = (batch.column(c)[i].values for c in ("symbols", "other_symbols"))
                mine, others = (np.frombuffer(batch.column(c)[i].as_buffer(), np.float64).reshape(-1, days) for c in ("changes", "other_changes"))
                found, common = correlations(mine, others, least_days)
                found = np.round(found, 9) + 0.0
                if batch.column("side")[i] == batch.column("other_side")[i]:
                    np.fill_diagonal(found, np.nan)
                else:
                    yield best_peers(its, names, found.T, common.T)
                yield best_peers(names, its, found, common)

    others = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
    best = (packed.join(others, F.col("side") <= F.col("other_side"))
            .mapInArrow(compare, "symbol string, peer string, correlation double, days long"))
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= peers)
            .select("symbol", "rank", "peer", "correlation", "days"))
