"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, with the same
columns, and the last returns the packed pieces. A runner may store the result
of each stage and pass the stored rows on, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common import read_documents, stored
from claimlake.llm.jobs import mix_attributes, vocabulary_path
from claimlake.llm.line_dedup import without_repeated_lines
from claimlake.llm.mixing import mixed
from claimlake.llm.packing import pack_documents
from claimlake.llm.quality import quality_verdicts
from claimlake.llm.simhash import without_near_copies


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; a NULL or empty text fails."""
    return quality_verdicts(docs).where("quality.kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, all but one occurrence; ``n_chars`` follows the text."""
    cleaned = without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, shingle=4, distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixed(docs, mix_attributes()).where("mix.kept").select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what remains into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path(), capacity=1024, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_near_dedup),
    ("source mixing", source_mixing),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each returns."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
