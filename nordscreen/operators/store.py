"""Versioned tables with keyed upserts.

A table is a folder of numbered versions (``v=000001``, ``v=000002``, ...).
Readers use the newest version that finished writing (it has ``_SUCCESS``);
a write always goes to a new version, so a job never overwrites the files it
is reading and a writer that dies half-way leaves the previous version in
place. Paths go through Hadoop's FileSystem API, so any shared file system
the cluster uses works.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from nordscreen.sources.tables import null_safe_keys

_VERSION = re.compile(r"^v=(\d+)$")


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """One stored table under ``path``, replaced row-wise by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partition_by: list[str] | None = None,
                 file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.partition_by = partition_by or []
        self.file_format = file_format

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v:06d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, schema=None) -> DataFrame | None:
        """The newest complete version, or None when the table was never written."""
        vs = self.versions()
        if not vs:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(self.file_format).load(self._version_path(vs[-1]))

    def write(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` as the next version and returns it read back."""
        vs = self.versions()
        nxt = (vs[-1] + 1) if vs else 1
        # A version folder left by a writer that died has no _SUCCESS; skip past it.
        while path_exists(self.spark, self._version_path(nxt)):
            nxt += 1
        writer = df.write.format(self.file_format).mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self._version_path(nxt))
        return self.read(df.schema if not self.partition_by else None).select(*df.columns)

    def upsert(self, new: DataFrame, replace_keys: list[str] | None = None) -> DataFrame:
        """Replaces stored rows whose ``replace_keys`` (default: the table keys)
        match an incoming row, keeps every other stored row, and writes the
        result as a new version. Nulls in key columns compare equal, so
        upserting the same rows twice equals upserting them once."""
        keys = replace_keys or self.keys
        old = self.read()
        if old is None:
            merged = new
        else:
            incoming = new.select(*keys).distinct()
            kept = old.join(incoming, null_safe_keys(old, incoming, keys), "left_anti")
            merged = kept.unionByName(new, allowMissingColumns=True)
        return self.write(merged.select(*new.columns, *[c for c in merged.columns if c not in new.columns]))

    def delete_and_upsert(self, new: DataFrame, scope: DataFrame, scope_keys: list[str]) -> DataFrame:
        """Replaces every stored row whose ``scope_keys`` appear in ``scope`` with
        the rows of ``new`` (rows that are no longer produced disappear), keeps
        the rest, and writes the result as a new version."""
        old = self.read()
        if old is None:
            merged = new
        else:
            kept = old.join(scope, null_safe_keys(old, scope, scope_keys), "left_anti")
            merged = kept.unionByName(new, allowMissingColumns=True)
        return self.write(merged.select(*new.columns))
