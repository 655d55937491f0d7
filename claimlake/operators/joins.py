"""Join conditions with explicit NULL handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows with one key each that may be sent whole to all executors; more are matched by a shuffle.
SMALL_SET = 200_000


def shuffled(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the data, so that it is never sent whole through the driver.

    Spark guesses sizes from compressed files, which may be a twentieth of
    what the rows take in memory.
    """
    return df.hint("merge")


def spread_by_size(df: DataFrame, rows: int) -> DataFrame:
    """A side of a join of known size."""
    return df if rows <= SMALL_SET else shuffled(df)


def all_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """NULL-safe equality of every listed column."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
