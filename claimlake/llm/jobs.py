"""Corpus jobs over a folder that holds the documents table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.collocations import collocations
from claimlake.llm.common import read_documents
from claimlake.llm.exact_dedup import exact_duplicates
from claimlake.llm.line_dedup import repeated_lines
from claimlake.llm.mixing import mixed, topic
from claimlake.llm.near_duplicates import near_duplicate_groups
from claimlake.llm.packing import pack_documents
from claimlake.llm.personal_data import KINDS, personal_data_spans
from claimlake.llm.quality import quality_verdicts
from claimlake.llm.sharding import hilbert_shards
from claimlake.llm.simhash import simhash_groups
from claimlake.llm.token_counts import count_tokens
from claimlake.llm.toxicity import toxicity_scores

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)



def mix_attributes() -> dict[str, Column]:
    """What the mix balances: the source, the language and the topic of a document."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of every document, its group of copies, and whether it is the occurrence that stays."""
    return repeated_lines(read_documents(spark, source_dir)).select(
        F.col("id").alias("doc_id"), "line", "group_id", "group_size", "kept")


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    groups = simhash_groups(read_documents(spark, source_dir), shingle=4, distance=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    counted = count_tokens(read_documents(spark, source_dir), vocabulary_path())
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three quarters of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scored = toxicity_scores(read_documents(spark, source_dir), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "votes")


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_duplicates(read_documents(spark, source_dir), keep="largest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measures of each document, and whether it passes the quality rules."""
    judged = quality_verdicts(read_documents(spark, source_dir), carry=["doc_id", "lang", "source"])
    return judged.select("doc_id", "quality.*")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = personal_data_spans(read_documents(spark, source_dir))
    certain = F.filter("spans", lambda s: s["certain"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS),
        F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability with which the mix keeps each document, and whether it does."""
    return mixed(read_documents(spark, source_dir), mix_attributes(), carry=["doc_id"]).select("doc_id", "mix.*")


def best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    packed = pack_documents(read_documents(spark, source_dir), vocabulary_path(), capacity=1024, end_id=2)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32(F.col("ids")).alias("ids_crc32"),
                         "sequence_id", "offset")


def sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents dealt into 16 shards of equal row counts, along a curve over source, language and size."""
    rows = read_documents(spark, source_dir).select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = hilbert_shards(rows, ["source", "lang", "size"], ["text_crc32", "doc_id"], shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(read_documents(spark, source_dir))


def minhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, and whether a document is the one that stays."""
    groups = near_duplicate_groups(read_documents(spark, source_dir), shingle=2, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
