"""Approximate measures and reproducible sampling.

Approximate distinct counts (HyperLogLog++) and quantiles (a mergeable
quantile summary) are partial aggregations: each map task builds a small
sketch and only sketches are shuffled, so their cost does not depend on how
rows are spread over groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.measures import rate

DISTINCT_RSD = 0.01          # relative standard deviation of the distinct estimate
QUANTILE_ACCURACY = 10_000   # rank error about 1 / accuracy of the group size
AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240101


def approx_distinct_patients_by_payer(fact_claims: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Claims and an estimate of distinct patients per payer (HyperLogLog++)."""
    return (fact_claims.groupBy("insurance_provider")
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients")))


def approx_billed_quantiles(fact_claims: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed amounts per payer."""
    amount = F.col("billed_amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (fact_claims.where(F.col("billed_amount").isNotNull())
            .groupBy("insurance_provider")
            .agg(F.count(F.lit(1)).alias("claim_count"), q.alias("_q"))
            .select("insurance_provider", "claim_count", F.col("_q")[0].alias("approx_median"),
                    F.col("_q")[1].alias("approx_p90"), F.col("_q")[2].alias("approx_p99")))


def frequent_items(df: DataFrame, column: str, min_share_pct: float = 1.0) -> DataFrame:
    """Values holding at least ``min_share_pct`` percent of rows, with their counts.

    Counts come from a partial aggregation (combined per map task), and the
    total is a scalar subquery over the same scan, so neither the values nor
    the total pass through one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    return (counts.where(F.col("approx_count") * 100.0 >= total * min_share_pct)
            .select(column, "approx_count", rate(F.col("approx_count"), total).alias("share")))


def approx_frequent_procedure_codes(procedures: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Procedure codes holding at least 1% (``min_share_pct``) of all procedures, with counts."""
    return frequent_items(procedures, "procedure_code", min_share_pct)


def sampled_claims_audit(fact_claims: DataFrame, fraction: float = AUDIT_FRACTION,
                         seed: int = AUDIT_SEED) -> DataFrame:
    """Each claim kept independently with probability ``fraction``.

    The draw is a seeded hash of the billing id mapped to [0, 1), so the
    same seed selects the same claims whatever the partitioning or order.
    """
    h = F.xxhash64(F.col("billing_id"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return (fact_claims.where(u < fraction)
            .select("billing_id", "insurance_provider", "claim_billing_date", "billed_amount",
                    "paid_amount", "claim_status"))
