"""Fact versions over successive key-ratio fetches, screen versions over successive runs, and revision statistics."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordscreen.operators.buckets import BucketTable
from nordscreen.operators.ratios import RatioParse
from nordscreen.operators.screen import PANEL_KEYS, SCREEN_COLUMNS
from nordscreen.operators.store import VersionedTable
from nordscreen.session import shared_dir
from nordscreen.sources.tables import null_safe_keys

FACT_KEY = ["ticker", "section", "metric_no", "period_no"]


#: Earlier than any fetch: when the versions left open by a stored history count as seen.
BEFORE_ALL = "0001-01-02 00:00:00"


def ratio_fact_history(ratio_payloads: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Every version of each key-ratio fact with the interval it was current.

    Accepted fetches of a ticker are taken in fetched_at order (rejected ones
    are skipped). A version starts when a fetch gives the fact a value
    different from its previous version (null counts as a value) or gives it
    while it has no open version; it ends at the next version's start or at
    the first later accepted fetch that lacks the fact. Only windows keyed by
    ticker or by fact are used; no fact is paired with every fetch.

    ``open_versions`` are the current versions of a history of earlier fetches.
    Those of the tickers with an accepted fetch come back too, closed where a
    fetch supersedes them.
    """
    parse = RatioParse(ratio_payloads, by_fetch=True)
    facts = parse.facts_with_position()
    accepted = parse.accepted().select("ticker", "fetched_at")
    seen = facts.select(*FACT_KEY, "fetched_at", "metric", "period_end", "value", F.col("fetched_at").alias("opened_at"))
    if open_versions is not None:
        before = F.lit(BEFORE_ALL).cast("timestamp").alias("fetched_at")
        accepted = accepted.unionByName(accepted.select("ticker", before).distinct())
        seen = seen.unionByName(open_versions.select(*FACT_KEY, before, "metric", "period_end", "value",
                                                     F.col("valid_from").alias("opened_at")))
    per_ticker = Window.partitionBy("ticker").orderBy("fetched_at")
    fetches = (accepted.withColumn("prev_fetch", F.lag("fetched_at").over(per_ticker))
               .withColumn("next_fetch", F.lead("fetched_at").over(per_ticker)))
    per_fact = Window.partitionBy(*FACT_KEY).orderBy("fetched_at")
    obs = (seen.join(fetches, ["ticker", "fetched_at"])
           .withColumn("prev_obs_at", F.lag("fetched_at").over(per_fact))
           .withColumn("prev_value", F.lag("value").over(per_fact))
           .withColumn("next_obs_at", F.lead("fetched_at").over(per_fact))
           .withColumn("next_value", F.lead("value").over(per_fact)))
    starts = (F.col("prev_obs_at").isNull()
              | ~F.col("prev_obs_at").eqNullSafe(F.col("prev_fetch"))
              | ~F.col("prev_value").eqNullSafe(F.col("value")))
    present_next = F.col("next_obs_at").eqNullSafe(F.col("next_fetch"))
    closes = (F.when(F.col("next_fetch").isNull(), F.lit(None))
              .when(~present_next, F.col("next_fetch"))
              .when(~F.col("next_value").eqNullSafe(F.col("value")), F.col("next_fetch")))
    runs = (obs.withColumn("starts", starts).withColumn("closes_at", closes)
            .withColumn("version_no", F.sum(F.col("starts").cast("int")).over(
                per_fact.rowsBetween(Window.unboundedPreceding, 0))))
    per_version = Window.partitionBy(*FACT_KEY, "version_no")
    return (runs.withColumn("valid_to", F.max("closes_at").over(per_version))
            .filter("starts")
            .select(*FACT_KEY, "metric", "period_end", "value", F.col("opened_at").alias("valid_from"),
                    "valid_to"))


def fact_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored history under ``path``."""
    return VersionedTable(spark, path, [*FACT_KEY, "valid_from"])


def extend_fact_history(table: VersionedTable, ratio_payloads: DataFrame) -> DataFrame:
    """Adds new fetches to a stored history: closes the versions that they
    supersede, appends theirs, and returns the whole history read back.

    A ticker's fetches up to its last stored change are repeats and are skipped;
    later ones that were added before change nothing. So a run may be repeated.
    Fetches must arrive in order: for one that comes late, rebuild the history
    from all payloads.
    """
    stored = table.read()
    if stored is None:
        return table.write(ratio_fact_history(ratio_payloads))
    changed = stored.groupBy("ticker").agg(F.max(F.greatest("valid_from", "valid_to")).alias("_changed_at"))
    new = (ratio_payloads.join(changed, "ticker", "left")
           .filter(F.col("_changed_at").isNull() | (F.col("fetched_at") > F.col("_changed_at"))).drop("_changed_at"))
    return table.upsert(ratio_fact_history(new, stored.filter("valid_to IS NULL")).checkpoint())


#: Doubles whose relative difference is at most this are the same measure computed again.
SAME_MEASURE = 1e-9


def _same(old: Column, new: Column, kind: str) -> Column:
    """Whether two values are equal: null to null, NaN to NaN, doubles up to ``SAME_MEASURE``."""
    if kind != "double":
        return old.eqNullSafe(new)
    close = F.abs(old - new) <= SAME_MEASURE * F.greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | F.coalesce(close & (F.abs(old) < float("inf")) & (F.abs(new) < float("inf")), F.lit(False))


def screen_history_table(spark: SparkSession, path: str) -> BucketTable:
    """The stored screen history under ``path``, in buckets of tickers."""
    return BucketTable(spark, path, "ticker")


def extend_screen_history(table: BucketTable, screen: DataFrame, run_at: _dt.datetime) -> DataFrame:
    """Adds the screen of the run at ``run_at`` to a stored history and returns the whole history.

    A row's version is open (valid_to null) as long as runs yield the row with
    the same values. Another value, or no such row any more, closes it at
    ``run_at``; new and changed rows open a version. Only the buckets of such
    rows are written, so repeating the latest run writes nothing. Runs are
    added in order of their time; rows are told apart by ticker, year, symbol
    and currency, where nulls are equal.
    """
    at = F.lit(run_at).cast("timestamp")
    shared_dir(screen.sparkSession)
    new = screen.select(*SCREEN_COLUMNS).checkpoint()
    opened = new.withColumns({"valid_from": at, "valid_to": F.lit(None).cast("timestamp")})
    stored = table.read()
    if stored is None:
        return table.upsert(opened, [*PANEL_KEYS, "valid_from"])
    current = stored.filter("valid_to IS NULL")
    old, now = current.alias("old"), new.alias("now")
    values = [(c, kind) for c, kind in new.dtypes if c not in PANEL_KEYS]
    same = reduce(and_, [_same(F.col(f"old.{c}"), F.col(f"now.{c}"), kind) for c, kind in values])
    keys = reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"now.{k}")) for k in PANEL_KEYS])
    unchanged = old.join(now, keys).filter(same).select(*[F.col(f"now.{k}") for k in PANEL_KEYS]).checkpoint()
    closed = (current.join(unchanged, null_safe_keys(current, unchanged, PANEL_KEYS), "left_anti")
              .withColumn("valid_to", at))
    fresh = opened.join(unchanged, null_safe_keys(opened, unchanged, PANEL_KEYS), "left_anti")
    changes = closed.select(*opened.columns).unionByName(fresh)
    return table.upsert(changes, [*PANEL_KEYS, "valid_from"])


def screen_changes(before: DataFrame, after: DataFrame, alone: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between two screens, told apart by ticker, year, symbol and currency, where nulls are equal.

    ``alone`` has, by table name, the screen with only that table's newer rows
    added to the inputs of ``before``: the table is among a row's ``causes`` if
    that screen differs from ``before`` there. All screens meet in one
    aggregation by key.
    """
    screens = {"before": before, "after": after} | {f"with_{name}": screen for name, screen in alone.items()}
    kinds = {c: kind for c, kind in before.dtypes if c in SCREEN_COLUMNS and c not in PANEL_KEYS}
    tagged = [screen.select(*PANEL_KEYS, F.lit(name).alias("_screen"), F.struct(*kinds).alias("_row")) for name, screen in screens.items()]
    rows = reduce(DataFrame.unionByName, tagged).groupBy(*PANEL_KEYS).agg(
        *[F.max(F.when(F.col("_screen") == name, F.col("_row"))).alias(name) for name in screens])

    def differing(name: str) -> Column:
        return F.array_compact(F.array(*[F.when(~_same(F.col("before")[c], F.col(name)[c], kinds[c]), F.lit(c)) for c in sorted(kinds)]))

    def differs(name: str) -> Column:
        return (F.col("before").isNull() != F.col(name).isNull()) | (F.size(differing(name)) > 0)

    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return (rows.filter((F.col("before").isNotNull() | F.col("after").isNotNull()) & differs("after"))
            .select(*PANEL_KEYS, change.alias("change"), F.when(change == "changed", differing("after")).otherwise(none).alias("changed_columns"),
                    F.array_compact(F.array(*[F.when(differs(f"with_{name}"), F.lit(name)) for name in sorted(alone)])).alias("causes"),
                    F.col("before.piotroski_score").alias("score_before"), F.col("after.piotroski_score").alias("score_after")))


def payload_revisions(ratio_payloads: DataFrame) -> DataFrame:
    """Fetch and version counts per re-fetched ticker, and how many facts differ
    between its last two versions. Payloads are compared by their SHA-256; only
    the two versions that are parsed are read as text."""
    rows = ratio_payloads.select("ticker", "fetched_at", F.sha2("payload", 256).alias("digest")).dropDuplicates()
    per_ticker = (rows.groupBy("ticker")
                  .agg(F.countDistinct("fetched_at").cast("int").alias("fetches"),
                       (F.countDistinct("digest") + F.max(F.col("digest").isNull().cast("int")))
                       .cast("int").alias("versions"),
                       F.min("fetched_at").alias("first_fetched_at"),
                       F.max("fetched_at").alias("last_fetched_at"),
                       F.max_by("digest", "fetched_at").alias("last_digest"))
                  .filter(F.col("fetches") >= 2))
    prev = (rows.join(per_ticker.select("ticker", "last_fetched_at", "last_digest"), "ticker")
            .filter(~F.col("digest").eqNullSafe(F.col("last_digest")))
            .groupBy("ticker").agg(F.max("fetched_at").alias("prev_fetched_at")))
    pair = per_ticker.join(prev, "ticker", "left")
    wanted = (pair.filter(F.col("prev_fetched_at").isNotNull())
              .select("ticker", F.explode(F.array("last_fetched_at", "prev_fetched_at")).alias("fetched_at")))
    docs = ratio_payloads.join(wanted, ["ticker", "fetched_at"], "left_semi")
    parse = RatioParse(docs, by_fetch=True)
    ok = parse.accepted().groupBy("ticker").agg(F.count("*").alias("n_ok"))
    facts = parse.facts().select("ticker", "fetched_at", "section", "metric_no", "period_no", "value")
    last = facts.join(pair.select("ticker", F.col("last_fetched_at").alias("fetched_at")), ["ticker", "fetched_at"])
    prv = facts.join(pair.select("ticker", F.col("prev_fetched_at").alias("fetched_at")), ["ticker", "fetched_at"])
    key = ["ticker", "section", "metric_no", "period_no"]
    diff = (last.select(*key, F.col("value").alias("a"), F.lit(True).alias("in_a"))
            .join(prv.select(*key, F.col("value").alias("b"), F.lit(True).alias("in_b")), key, "full")
            .filter(F.col("in_a").isNull() | F.col("in_b").isNull() | ~F.col("a").eqNullSafe(F.col("b")))
            .groupBy("ticker").agg(F.count("*").alias("n_diff")))
    changed = (F.when(F.col("prev_fetched_at").isNull() | (F.coalesce("n_ok", F.lit(0)) < 2), F.lit(None))
               .otherwise(F.coalesce("n_diff", F.lit(0))).cast("int"))
    return (pair.join(ok, "ticker", "left").join(diff, "ticker", "left")
            .select("ticker", "fetches", "versions", "first_fetched_at", "last_fetched_at",
                    changed.alias("changed_facts")))
