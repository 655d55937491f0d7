"""Deduplication rules of the silver layer.

Key dedup keeps one row per key with a deterministic survivor: the row with
the smallest values over the remaining columns in schema order, NULLs last.
It is a partial-then-final aggregation, so each map task already reduces its
copies of a key to one row before anything is exchanged; a key repeated
millions of times costs one row of shuffle per map task.

Whole-row dedup collapses rows equal in every business column (NULL equal to
NULL) and keeps the smallest lineage values, again with partial aggregation
before the shuffle.

Tables that are written whole are first split into rows that have no copy,
which need no shuffle, and the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.specs import AUDIT_COLUMNS

#: Bits of the table that tells which rows may have a copy: 8 MB at any size of the data.
COPY_BITS = 1 << 26
#: Bits of a row's hash by which copies are counted.
HASH_BITS = 1 << 40


def survivor_order(df: DataFrame, key: str) -> list[str]:
    """Columns that decide the survivor: business columns after the key, then lineage."""
    business = [c for c in df.columns if c != key and c not in AUDIT_COLUMNS]
    return business + [c for c in AUDIT_COLUMNS if c in df.columns]


def keep_survivor(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per key (all NULL keys form one group); smallest ``order`` values win.

    Each column comes as two fields, is_null and value, so NULLs sort last, and the
    survivor is the minimum of one struct over all columns: an aggregation
    keyed on ``key`` alone, so Spark knows the result is unique per key and
    can drop a left join whose other columns a query never reads.
    """
    order = list(order) if order is not None else survivor_order(df, key)
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(
        *[e for i, c in enumerate(order) for e in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))],
        *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)],
    )
    picked = df.groupBy(key).agg(F.min(ranked).alias("_survivor"))
    place = {c: f"v{i}" for i, c in enumerate(order)} | {c: f"r{i}" for i, c in enumerate(rest)}
    return picked.select(*[F.col(c) if c == key else F.col(f"_survivor.{place[c]}").alias(c) for c in df.columns])


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every business column; lineage from the smallest copy."""
    business = [c for c in df.columns if c not in AUDIT_COLUMNS]
    audit = [c for c in AUDIT_COLUMNS if c in df.columns]
    if not audit:
        return df.distinct()
    agg = df.groupBy(*business).agg(F.min(F.struct(*audit)).alias("_lineage"))
    return agg.select(*business, *[F.col(f"_lineage.{c}").alias(c) for c in audit]).select(*df.columns)


def split_by_copies(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that no other row equals in ``columns``, and the rest.

    Only hashes of these columns are exchanged. Those that occur twice set a bit
    in a small table that every task gets. Rows that share a bit by chance are
    among the rest too, so that must still be deduplicated by its values.
    """
    mark = F.xxhash64(*columns).bitwiseAND(F.lit(HASH_BITS - 1))
    bit = F.col("_mark").bitwiseAND(F.lit(COPY_BITS - 1)) + 1
    repeated = df.select(mark.alias("_mark")).groupBy("_mark").count().where("count > 1").select(bit.alias("_bit"))
    bits = repeated.groupBy(F.bitmap_bucket_number("_bit").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    marked = df.withColumn("_mark", mark).withColumn("_bit", bit).withColumn("_part", F.bitmap_bucket_number("_bit")).join(
        F.broadcast(bits), "_part", "left")
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~shared).select(*df.columns), marked.where(shared).select(*df.columns)
