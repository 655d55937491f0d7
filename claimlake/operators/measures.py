"""Shared building blocks for measures: rates, shares and ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate(numerator: Column, denominator: Column) -> Column:
    """100 * a / b in double; NULL when b is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def with_share(grouped: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Add each group's percentage of the total over all groups.

    The total is a scalar subquery over the grouped rows, so no rows are
    moved to a single partition to compute it.
    """
    total = grouped.select(F.sum(F.col(value))).scalar()
    return grouped.withColumn(name, rate(F.col(value), total))


def top_k(grouped: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank.

    The limit runs first (a distributed TakeOrderedAndProject); the rank is
    numbered over those k rows only.
    """
    limited = grouped.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def slice_measures(fact: DataFrame, measures: dict[str, Column], by: Sequence[str] = (),
                   where: Column | None = None) -> DataFrame:
    """Any measures by any attributes under an optional filter."""
    if where is not None:
        fact = fact.where(where)
    aggs = [expr.alias(name) for name, expr in measures.items()]
    return fact.groupBy(*by).agg(*aggs) if by else fact.agg(*aggs)


def with_unknown_ages(fact: DataFrame, dim_patient: DataFrame, unknown_label: str) -> DataFrame:
    """The fact with ``unknown_label`` as age group where no patient record tells an age."""
    known = dim_patient.where(F.col("patient_id").isNotNull() & F.col("age").isNotNull()).select(
        "patient_id", F.lit(True).alias("_age_known"))
    return fact.join(known, "patient_id", "left").withColumn(
        "age_group", F.when(F.col("_age_known"), F.col("age_group")).otherwise(F.lit(unknown_label))).drop("_age_known")
