"""Queries that apply each training-data operator to its whole table.

Each takes the session and the folder of input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.decontamination import find_benchmark_passages
from alertloom.llm.language_model import score_texts
from alertloom.llm.neighbours import nearest_neighbours
from alertloom.llm.packing import pack
from alertloom.llm.resampling import resample
from alertloom.llm.secrets import find_secrets
from alertloom.llm.sharding import assign_shards
from alertloom.llm.simhash import near_duplicates
from alertloom.llm.source_terms import compare_sources
from alertloom.llm.token_totals import commit, counted, inserts, totals
from alertloom.llm.token_files import read_token_files, write_token_files
from alertloom.llm.tokens import read_definition
from alertloom.llm.toxicity import fit, score
from alertloom.session import work_path

TOXIC = 0.7  # score from which a document counts as toxic


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its fingerprint and the smallest id of its group of near-duplicates."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, max_bits=2)
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document, and whether the document was kept back from the fit."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score(docs, fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = ["assign", "access", "hex"]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item's text or nearly all of it, with the item and the place."""
    return find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer("byte_bpe_50k.json")).drop("ids")


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, of 40, and its place there; row counts differ by one at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after loading the whole corpus as one batch."""
    rows = counted(spark.read.parquet(f"{root}/documents.parquet"), tokenizer("byte_bpe_50k.json"), "byte_bpe_50k")
    path = work_path(spark, "token-totals")
    commit(path, "load", inserts(rows))
    return totals(spark, path)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from the compressed files."""
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a model of four fifths of them, and whether the document was kept back."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark's texts, and the rank of the tenth that a weighted draw picks."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language and the ten terms by which each source stands out most."""
    return compare_sources(spark.read.parquet(f"{root}/documents.parquet"))
