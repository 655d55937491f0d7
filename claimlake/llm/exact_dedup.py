"""Exact deduplication of texts by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import ascii_lower, stored

#: Runs that one merge combines into the run of the level above.
FAN_IN = 16


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, a row key, the run it lies in and the SHA-256 of its lower-cased text."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.spark_partition_id().alias("run"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: ``id``, ``keep_id`` (the id that stays, the
    ``smallest`` or ``largest`` of the group), ``group_size``, ``kept`` and
    ``digest``. A NULL text counts as empty. A row without an id stays only
    when no row of its group has one; of rows that repeat an id and a text,
    one stays. Other columns are not read.

    Each partition of the input is a run of digests. A merge combines runs
    ``FAN_IN`` at a time and keeps one survivor and a count for each full
    digest, so that copies disappear at the lowest level where they meet and
    even a text that fills a third of the table sends one row per run. Only
    texts with copies are then matched with the documents again.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    has_id = F.col("id").isNotNull()
    survivor = (F.max(F.struct(has_id.alias("has"), "id", "row")) if keep == "largest"
                else F.min(F.struct((~has_id).alias("has"), "id", "row")))
    level = digests.groupBy("run", "digest").agg(survivor.alias("best"), F.count(F.lit(1)).alias("copies"))
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    pick = F.max("best") if keep == "largest" else F.min("best")
    while runs > 1:
        runs = -(-runs // FAN_IN)
        level = level.groupBy(F.floor(F.col("run") / FAN_IN).cast("int").alias("run"), "digest").agg(
            pick.alias("best"), F.sum("copies").alias("copies"))
    repeated = level.where("copies > 1").select("digest", "copies", F.col("best.id").alias("keep_id"),
                                                F.col("best.row").alias("keep_row"))
    alone = F.col("copies").isNull()
    return digests.join(repeated, "digest", "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "digest")
