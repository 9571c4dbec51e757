"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps;
the last one writes the token files and returns their index. Every stage works
on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.llm.mixing import mixed_documents
from nordscreen.llm.queries import quality_scores, token_file_index
from nordscreen.llm.simhash import simhash_groups
from nordscreen.llm.storage import stored
from nordscreen.llm.winnowing import clean_documents
from nordscreen.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    good = quality_scores(spark, sf_dir, docs).filter("predicted = 1").select(F.col("doc_id").alias("_key"))
    return docs.join(good, F.col("doc_id") == F.col("_key"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    firsts = simhash_groups(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return docs.join(firsts, F.col("doc_id") == F.col("_key"), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files and return the index of what they hold."""
    return token_file_index(spark, sf_dir, docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and reread as the next one's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
