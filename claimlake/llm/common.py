"""What the corpus operators share: reading documents and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.session import new_run_dir, write_and_free

#: White space that separates words: the space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(df: DataFrame, label: str, **settings) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later jobs then reuse the rows instead of computing them again, and a lost
    executor costs no more than its own tasks. ``settings`` are those of
    ``write_and_free``.
    """
    return write_and_free(df, new_run_dir(df.sparkSession, label), compression="zstd", **settings)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stored`` for the steps of one job: its tables are removed at the end.

    What the job returns must have been stored by other means.
    """
    folders = []

    def store(df: DataFrame, label: str) -> DataFrame:
        folders.append(new_run_dir(spark, label))
        return write_and_free(df, folders[-1], compression="zstd")

    try:
        yield store
    finally:
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is.

    Texts of ASCII characters alone take the faster function; it would change capitals of other scripts.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())).otherwise(F.lower(text))
