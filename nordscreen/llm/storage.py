"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nordscreen.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint folder, and read from there.

    Later reads don't repeat the work behind it, and a lost executor loses none
    of it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
