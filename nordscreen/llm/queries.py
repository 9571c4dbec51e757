"""The corpus operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.llm.hidden_markov import score_texts
from nordscreen.llm.merges import decode_ids, encode_texts
from nordscreen.llm.mixing import mix_sources
from nordscreen.llm.periods import periodic_runs
from nordscreen.llm.personal_data import find_personal_data
from nordscreen.llm.phrases import collocations, frequent_phrases
from nordscreen.llm.pivots import vector_groups
from nordscreen.llm.quality import document_statistics, fit_discriminant, score_documents
from nordscreen.llm.simhash import simhash_groups
from nordscreen.llm.storage import stored
from nordscreen.llm.token_counts import bytes_within, n_tokens, prefix_counts
from nordscreen.llm.token_files import read_token_files, write_token_files
from nordscreen.llm.winnowing import find_overlaps
from nordscreen.session import run_dir
from nordscreen.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
TOKEN_LIMIT = 1024
ACCEPTED_SCORE = 0.7
PHRASE_OCCURRENCES = 100
PHRASES_A_LANGUAGE = 2000


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def remainder(key: str, of: int):
    """A fixed remainder of each key, to hold some rows out of training."""
    return F.crc32(F.col(key).cast("string")) % of


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document, linked at three differing bits or fewer."""
    return simhash_groups(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives its sources their target weights."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents") if docs is None else docs
    statistics = stored(document_statistics(docs), "statistics")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    training = statistics.filter(remainder("doc_id", 4) != 2).join(labels, "doc_id")
    scored = score_documents(statistics, fit_discriminant(training, "label"))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and index what they hold."""
    docs = read_table(spark, sf_dir, "documents") if docs is None else docs
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path(), END_ID)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in how many items."""
    found = find_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits the token limit."""
    counts = prefix_counts(read_table(spark, sf_dir, "documents"), tokenizer_path())
    return counts.select("doc_id", "n_bytes", n_tokens().alias("n_tokens"), (n_tokens() > TOKEN_LIMIT).alias("over_limit"),
                         bytes_within(TOKEN_LIMIT).alias("bytes_within_limit"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, sf_dir, "documents"), remainder("doc_id", 7) == 2)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all vectors at cosine 0.95 or more."""
    return vector_groups(read_table(spark, sf_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language: phrases far more frequent than their parts suggest."""
    phrases = frequent_phrases(read_table(spark, sf_dir, "documents"), PHRASE_OCCURRENCES)
    return collocations(phrases, PHRASES_A_LANGUAGE).withColumnRenamed("grp", "lang")


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most periods, and digests of all runs and of the text without repeats."""
    runs = periodic_runs(docs)
    # Runs come ordered by start, then period, so the first of equals stays.
    longest = F.expr("aggregate(runs, get(runs, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return (runs.withColumns({"n_runs": F.size("runs").cast("long"), "top": longest}).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_path()), tokenizer_path())
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
