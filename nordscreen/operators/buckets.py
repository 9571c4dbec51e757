"""Parquet tables in one folder per bucket of keys, of which a write replaces only those it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nordscreen.operators.store import list_children
from nordscreen.session import run_dir
from nordscreen.sources.tables import null_safe_keys

BUCKET = "_bucket"
BUCKETS = 16


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket number of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_numbers(rows: DataFrame) -> list[int]:
    """The distinct bucket numbers of ``rows``: no more than the table has buckets."""
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]


class BucketTable:
    """A table under ``path`` whose rows lie in the folder of their bucket.

    ``bucket`` gives a row's number; ``key`` is a column that no row leaves
    null. Spark's dynamic partition overwrite replaces the folders of the
    buckets that a write touches and leaves all others as they are. It moves
    the finished folders into place one by one: should the driver die in that
    moment, repeat the write.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, bucket: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.bucket = bucket_of(key) if bucket is None else bucket

    def _stored(self, schema: StructType | None = None) -> DataFrame | None:
        if not any(name.startswith(BUCKET) for name in list_children(self.spark, self.path)):
            return None
        reader = self.spark.read
        return (reader if schema is None else reader.schema(StructType([*schema.fields]).add(BUCKET, "integer"))).parquet(self.path)

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """All rows, or None when the table was never written."""
        stored = self._stored(schema)
        return None if stored is None else stored.filter(F.col(self.key).isNotNull()).drop(BUCKET)

    def stored_buckets(self) -> set[int]:
        """Numbers of the buckets that have been written."""
        return {int(name.split("=")[1]) for name in list_children(self.spark, self.path) if name.startswith(f"{BUCKET}=")}

    def read_buckets(self, schema: StructType, numbers: list[int]) -> DataFrame:
        """All rows of some stored buckets, with their bucket number."""
        return self._stored(schema).filter(F.col(BUCKET).isin(numbers) & F.col(self.key).isNotNull())

    def replace(self, rows: DataFrame, touched: list[int]) -> None:
        """Makes ``rows`` the whole content of the ``touched`` buckets, which may end up empty.

        ``rows`` may carry their bucket number already. They may come from this table:
        Spark replaces its folders once all rows are written elsewhere.
        """
        placed = rows if BUCKET in rows.columns else rows.withColumn(BUCKET, self.bucket)
        # A bucket without rows has no folder to replace the old one, so each bucket also gets a row of nulls.
        held = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
        (placed.unionByName(held, allowMissingColumns=True).hint("rebalance", BUCKET)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))

    def upsert(self, new: DataFrame, replace_keys: list[str]) -> DataFrame:
        """Replaces stored rows that agree with an incoming row in ``replace_keys``
        (nulls are equal), keeps all others, and returns the table.

        Only the buckets of incoming rows are read and written. The merged rows
        are first stored under the shared folder: a write that broke off can be
        repeated from there with :meth:`replace`.
        """
        incoming = new.withColumn(BUCKET, self.bucket)
        merged_path = run_dir(self.spark, "merged")
        incoming.write.parquet(f"{merged_path}/new")
        incoming = self.spark.read.schema(incoming.schema).parquet(f"{merged_path}/new")
        touched = bucket_numbers(incoming)
        stored = self._stored()
        if touched and stored is not None:
            old = stored.filter(F.col(BUCKET).isin(touched) & F.col(self.key).isNotNull())
            keys = incoming.select(*replace_keys).distinct()
            old.join(keys, null_safe_keys(old, keys, replace_keys), "left_anti").write.parquet(f"{merged_path}/kept")
            incoming = incoming.unionByName(self.spark.read.schema(old.schema).parquet(f"{merged_path}/kept"), allowMissingColumns=True)
        if not touched:
            return incoming.drop(BUCKET) if stored is None else self.read().select(*new.columns)
        self.replace(incoming, touched)
        return self.read().select(*new.columns)
