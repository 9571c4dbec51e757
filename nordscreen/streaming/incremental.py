"""Incremental ingestion with Structured Streaming that survives stops and restarts.

Landed rows arrive as files in an arrival folder. A streaming query over that
folder (``trigger(availableNow=True)``) hands each micro-batch to
``foreachBatch``, and the query's checkpoint records which files were
processed, so a run that stops anywhere resumes where it left off and repeats
the micro-batch that it was in.

Every micro-batch does two steps that may both be repeated:

1. append its rows to a log of all arrivals, in folders by bucket; rows that
   come again are the exact repeats that the latest-wins rules expect;
2. compute the results of the buckets that the micro-batch touched from all
   logged rows of these buckets, and replace those buckets. Where results
   depend on one key only, those of keys that the micro-batch lacks are copied.

So the stored results always equal one full run over the rows that have
arrived, whatever their order, and work and writes are in proportion to the
touched buckets, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nordscreen.operators.buckets import BUCKET, BucketTable, bucket_numbers, bucket_of


def run_until_caught_up(source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Runs a streaming query over everything that has arrived, then stops."""
    query = (source.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BucketedIngest:
    """Arrival folder -> log of arrivals -> result tables, bucket by bucket.

    ``compute(rows) -> {name: DataFrame}`` turns all logged rows of some
    buckets into results. ``bucket`` gives the bucket number of an arriving row,
    and of a result row that doesn't carry its own. ``by_key`` names all
    results if those of a key come from the rows of that key alone: then only
    arriving keys are computed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str,
                 compute: Callable[[DataFrame], dict[str, DataFrame]], bucket: Column | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, by_key: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.compute = compute
        self.bucket = bucket_of(key) if bucket is None else bucket
        self.prepare = prepare
        self.by_key = by_key

    def table(self, name: str) -> BucketTable:
        return BucketTable(self.spark, f"{self.root}/{name}", self.key, self.bucket)

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        rows = rows.withColumn(BUCKET, self.bucket)
        touched = bucket_numbers(rows)
        if not touched:
            return
        log = f"{self.root}/log"
        # Without this, every task would write a small file into each bucket's folder.
        rows.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(log)
        with_bucket = StructType([*self.schema.fields]).add(BUCKET, "integer")
        logged = self.spark.read.schema(with_bucket).parquet(log).filter(F.col(BUCKET).isin(touched))
        if not self.by_key:
            for name, result in self.compute(logged).items():
                self.table(name).replace(result, touched)
            return
        # A write that broke off may have left a bucket without its folder: such a bucket is computed whole.
        complete = set.intersection(*[self.table(name).stored_buckets() for name in self.by_key])
        complete = [b for b in touched if b in complete]
        keys = rows.select(F.col(self.key).alias("_arrived")).distinct()
        arrived = F.col(self.key) == F.col("_arrived")
        in_complete = F.col(BUCKET).isin(complete)
        renewed = logged.filter(~in_complete).unionByName(logged.filter(in_complete).join(keys, arrived, "left_semi")) if complete else logged
        for name, result in self.compute(renewed).items():
            result = result.withColumn(BUCKET, self.bucket)
            if complete:
                others = self.table(name).read_buckets(result.drop(BUCKET).schema, complete)
                result = result.unionByName(others.join(keys, arrived, "left_anti"))
            self.table(name).replace(result, touched)

    def run(self, arrival_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Processes every file that has arrived and is not yet recorded in the checkpoint."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        run_until_caught_up(reader.parquet(arrival_dir), self._process, f"{self.root}/_checkpoint")

    def result(self, name: str, schema: StructType) -> DataFrame:
        """The stored result ``name`` (empty if never written)."""
        stored = self.table(name).read(schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored.select(*schema.fieldNames())
