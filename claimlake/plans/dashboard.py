"""All figures of the dashboard in one table, read from stored gold through the serving views."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimlake.operators import kpis

# Per page: each report, the facts it reads and the columns that name its rows.
PAGES: dict[str, list[tuple[Callable[..., DataFrame], tuple[str, ...], tuple[str, ...]]]] = {
    "claims": [
        (kpis.claims_summary, ("fact_claims", "fact_denials"), ()),
        (kpis.claim_status_share, ("fact_claims",), ("claim_status",)),
        (kpis.billed_by_payer, ("fact_claims",), ("insurance_provider",)),
        (kpis.billed_by_month, ("fact_claims",), ("claim_year", "claim_month")),
        (kpis.billed_by_gender, ("fact_claims",), ("gender",)),
    ],
    "denials": [
        (kpis.total_denied, ("fact_denials",), ()),
        (kpis.appeal_filed_rate, ("fact_denials",), ()),
        (kpis.appeal_success_rate, ("fact_denials",), ()),
        (kpis.top_denial_reasons, ("fact_denials",), ("denial_reason_description",)),
        (kpis.final_outcome_share, ("fact_denials",), ("final_outcome",)),
        (kpis.denied_by_payer, ("fact_denials",), ("insurance_provider",)),
        (kpis.denials_by_demographics, ("fact_denials",), ("grouping_set", "gender", "ethnicity")),
    ],
    "demographics": [
        (kpis.billed_by_state, ("fact_claims",), ("state",)),
        (kpis.claims_by_ethnicity, ("fact_claims",), ("ethnicity",)),
        (kpis.claims_by_age_group, ("fact_claims",), ("age_group",)),
        (kpis.claims_by_age_and_gender, ("fact_claims",), ("age_group", "gender")),
    ],
}
LABELS = 3


def _as_measures(page: str, report: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per report row and numeric column that is not part of its key."""
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    labels = [(F.col(keys[i]).cast("string") if i < len(keys) else F.lit(None).cast("string")).alias(f"label_{i + 1}") for i in range(LABELS)]
    named = rows.select(*labels, *[F.col(c).cast("double").alias(c) for c in numbers])
    long = named.unpivot([f"label_{i + 1}" for i in range(LABELS)], numbers, "measure", "value")
    return long.select(F.lit(page).alias("page"), F.lit(report).alias("report"), *[f"label_{i + 1}" for i in range(LABELS)], "measure", "value")


def dashboard_snapshot(spark: SparkSession) -> DataFrame:
    """Every report of every page over the current contents of the serving views.

    All are parts of one plan: each scans only the columns it shows of the
    stored facts, and no report joins or rebuilds anything.
    """
    return reduce(DataFrame.unionByName, (
        _as_measures(page, build.__name__, build(*map(spark.table, facts)), keys)
        for page, reports in PAGES.items() for build, facts, keys in reports))
