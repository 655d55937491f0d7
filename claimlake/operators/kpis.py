"""Dashboard measures over the gold facts.

A claim is one ``fact_claims`` row and a denial is one ``fact_denials`` row
(claim fan-out included). NULL labels form their own group. Sums stay in
decimal so totals are exact and independent of partitioning; rates and
shares are doubles. Every measure is a single aggregation that Spark splits
into a partial (map-side) and a final step, so hot labels such as the
dominant state or payer never concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.measures import rate, top_k, with_share

FILED = "YES"          # cleaned appeal_filed value meaning an appeal was filed
PAID_OUTCOME = "PAID"  # cleaned final_outcome value meaning the claim was paid
DENIED = "DENIED"      # cleaned claim_status value of a denied claim
READMITTED = "YES"     # cleaned readmitted_flag value of a readmission
#: Ranges into which amounts are counted each time they grow by a factor of e.
AMOUNT_RANGES = 128


def _count():
    return F.count(F.lit(1))


def claims_summary(fact_claims: DataFrame, fact_denials: DataFrame) -> DataFrame:
    """Total billed, total paid, claims and denials in one row.

    Both facts are stacked and aggregated once, rather than joining two
    one-row results.
    """
    claims = fact_claims.select("billed_amount", "paid_amount", F.lit(True).alias("_is_claim"))
    denials = fact_denials.select(F.lit(None).cast("decimal(18,2)").alias("billed_amount"),
                                  F.lit(None).cast("decimal(18,2)").alias("paid_amount"),
                                  F.lit(False).alias("_is_claim"))
    return claims.unionByName(denials).agg(
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.count_if(F.col("_is_claim")).alias("claim_count"),
        F.count_if(~F.col("_is_claim")).alias("denial_count"),
    )


def claim_status_share(fact_claims: DataFrame) -> DataFrame:
    """Claims and their percentage per claim status: the approval and denial rates."""
    grouped = fact_claims.groupBy("claim_status").agg(_count().alias("claim_count"))
    return with_share(grouped, "claim_count")


def billed_by_payer(fact_claims: DataFrame) -> DataFrame:
    """Total billed amount and claims per insurance payer, highest total first."""
    return (fact_claims.groupBy("insurance_provider")
            .agg(F.sum("billed_amount").alias("total_billed"), _count().alias("claim_count"))
            .orderBy(F.col("total_billed").desc_nulls_last(), F.col("insurance_provider").asc()))


def billed_by_month(fact_claims: DataFrame) -> DataFrame:
    """Billed amount and claims per billing month; years never merge, undated claims form one row."""
    # The month name is a function of the month, so grouping by it adds no groups.
    return (fact_claims.groupBy("claim_year", "claim_month", "claim_month_name")
            .agg(F.sum("billed_amount").alias("total_billed"), _count().alias("claim_count"))
            .orderBy(F.col("claim_year").asc_nulls_last(), F.col("claim_month").asc_nulls_last()))


def billed_by_gender(fact_claims: DataFrame) -> DataFrame:
    """Billed amount and claims per patient gender (unmatched patients in the NULL group)."""
    return fact_claims.groupBy("gender").agg(F.sum("billed_amount").alias("total_billed"),
                                             _count().alias("claim_count"))


def total_denied(fact_denials: DataFrame) -> DataFrame:
    """Denied amount over all denial rows; a claim number on two claims counts its denial twice."""
    return fact_denials.agg(F.sum("denied_amount").alias("total_denied"),
                            _count().alias("denial_count"))


def appeal_filed_rate(fact_denials: DataFrame) -> DataFrame:
    """Share of denials with an appeal filed."""
    filed = F.col("appeal_filed") == FILED
    return (fact_denials.agg(_count().alias("denial_count"), F.count_if(filed).alias("appealed_count"))
            .withColumn("appeal_filed_rate", rate(F.col("appealed_count"), F.col("denial_count"))))


def appeal_success_rate(fact_denials: DataFrame) -> DataFrame:
    """Share of appealed denials whose final outcome was payment."""
    filed = F.col("appeal_filed") == FILED
    paid = filed & (F.col("final_outcome") == PAID_OUTCOME)
    return (fact_denials.agg(F.count_if(filed).alias("appealed_count"),
                             F.count_if(paid).alias("paid_after_appeal_count"))
            .withColumn("appeal_success_rate",
                        rate(F.col("paid_after_appeal_count"), F.col("appealed_count"))))


def top_denial_reasons(fact_denials: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent descriptions as delivered (never cleaned), ties by text."""
    grouped = (fact_denials.where(F.col("denial_reason_description").isNotNull())
               .groupBy("denial_reason_description").agg(_count().alias("denial_count")))
    return top_k(grouped, [F.col("denial_count").desc(), F.col("denial_reason_description").asc()], k)


def final_outcome_share(fact_denials: DataFrame) -> DataFrame:
    """Denials and their percentage per final outcome, among denials that have one."""
    grouped = (fact_denials.where(F.col("final_outcome").isNotNull())
               .groupBy("final_outcome").agg(_count().alias("denial_count")))
    return with_share(grouped, "denial_count")


def denied_by_payer(fact_denials: DataFrame) -> DataFrame:
    """Denied amount and denials per payer of the denial's claim, highest first."""
    return (fact_denials.groupBy("insurance_provider")
            .agg(F.sum("denied_amount").alias("total_denied"), _count().alias("denial_count"))
            .orderBy(F.col("total_denied").desc_nulls_last(), F.col("insurance_provider").asc()))


def denials_by_demographics(fact_denials: DataFrame) -> DataFrame:
    """Counts and amounts by gender, by ethnicity and by both, in one pass."""
    gid = F.grouping_id()
    g = F.col("_gid")
    label = F.when(g == 1, "gender").when(g == 2, "ethnicity").otherwise("gender_ethnicity")
    return (fact_denials
            .groupingSets([["gender"], ["ethnicity"], ["gender", "ethnicity"]], "gender", "ethnicity")
            .agg(gid.alias("_gid"), _count().alias("denial_count"),
                 F.sum("denied_amount").alias("total_denied"))
            .select(label.alias("grouping_set"), "gender", "ethnicity", "denial_count",
                    "total_denied"))


def billed_by_state(fact_claims: DataFrame) -> DataFrame:
    """Billed amount, claims and share of the billed total per patient state as delivered."""
    grouped = fact_claims.groupBy("state").agg(F.sum("billed_amount").alias("total_billed"),
                                               _count().alias("claim_count"))
    return with_share(grouped, "total_billed")


def claims_by_ethnicity(fact_claims: DataFrame) -> DataFrame:
    """Claims per patient ethnicity."""
    return fact_claims.groupBy("ethnicity").agg(_count().alias("claim_count"))


def claims_by_age_group(fact_claims: DataFrame) -> DataFrame:
    """Claims and their percentage per patient age band."""
    return with_share(fact_claims.groupBy("age_group").agg(_count().alias("claim_count")),
                      "claim_count")


def claims_by_age_and_gender(fact_claims: DataFrame) -> DataFrame:
    """Claims per patient age band and gender."""
    return fact_claims.groupBy("age_group", "gender").agg(_count().alias("claim_count"))


def visit_trend(fact_encounters: DataFrame) -> DataFrame:
    """Encounters per visit month; undated encounters form one row."""
    return (fact_encounters.groupBy("visit_year", "visit_month")
            .agg(_count().alias("encounter_count"))
            .orderBy(F.col("visit_year").asc_nulls_last(), F.col("visit_month").asc_nulls_last()))


def readmission_rate(fact_encounters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of encounters carrying the supplied readmission flag (no date rule), overall or per ``by``."""
    flagged = F.col("readmitted_flag") == READMITTED
    return (fact_encounters.groupBy(*by)
            .agg(_count().alias("encounter_count"), F.count_if(flagged).alias("readmitted_count"))
            .withColumn("readmission_rate",
                        rate(F.col("readmitted_count"), F.col("encounter_count"))))


def average_length_of_stay(fact_encounters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean supplied length of stay over encounters that report one, overall or per ``by``."""
    return fact_encounters.groupBy(*by).agg(
        F.count("length_of_stay").alias("stay_count"),
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_length_of_stay"),
    )


def denial_trend(fact_denials: DataFrame) -> DataFrame:
    """Denials and denied amount per denial month."""
    return (fact_denials.groupBy("denial_year", "denial_month")
            .agg(_count().alias("denial_count"), F.sum("denied_amount").alias("total_denied"))
            .orderBy(F.col("denial_year").asc_nulls_last(), F.col("denial_month").asc_nulls_last()))


def payer_performance(fact_claims: DataFrame) -> DataFrame:
    """Per payer: billed, paid and unpaid totals, paid-to-billed ratio and claim denial rate."""
    denied = F.col("claim_status") == DENIED
    return (fact_claims.groupBy("insurance_provider")
            .agg(_count().alias("claim_count"),
                 F.sum("billed_amount").alias("total_billed"),
                 F.sum("paid_amount").alias("total_paid"),
                 F.sum("unpaid_amount").alias("total_unpaid"),
                 F.count_if(denied).alias("_denied"))
            .select("insurance_provider", "claim_count", "total_billed", "total_paid",
                    "total_unpaid",
                    rate(F.col("total_paid"), F.col("total_billed")).alias("paid_ratio"),
                    rate(F.col("_denied"), F.col("claim_count")).alias("denial_rate")))


def denial_rate_by_payer_month(fact_claims: DataFrame) -> DataFrame:
    """Claim denial rate per payer and billing month."""
    denied = F.col("claim_status") == DENIED
    return (fact_claims.groupBy("insurance_provider", "claim_year", "claim_month")
            .agg(_count().alias("claim_count"), F.count_if(denied).alias("denied_count"))
            .withColumn("denial_rate", rate(F.col("denied_count"), F.col("claim_count"))))


def payer_month_rollup(fact_claims: DataFrame) -> DataFrame:
    """Detail per payer and month, subtotal per payer and a grand total, in one pass."""
    keys = ("insurance_provider", "claim_year", "claim_month")
    gid = F.grouping_id()
    g = F.col("_gid")
    level = F.when(g == 0, "payer_month").when(g == 3, "payer").otherwise("total")
    return (fact_claims
            .groupingSets([list(keys), ["insurance_provider"], []], *keys)
            .agg(gid.alias("_gid"), _count().alias("claim_count"),
                 F.sum("billed_amount").alias("total_billed"),
                 F.sum("paid_amount").alias("total_paid"))
            .select(level.alias("level"), *keys, "claim_count", "total_billed", "total_paid"))


def cumulative_billed_by_day(fact_claims: DataFrame) -> DataFrame:
    """Daily billed amount and its running total within the calendar year.

    The running window is partitioned by year over daily totals, so each
    window partition holds at most 366 rows whatever the data volume.
    """
    daily = (fact_claims.where(F.col("claim_billing_date").isNotNull())
             .groupBy("claim_billing_date")
             .agg(_count().alias("claim_count"), F.sum("billed_amount").alias("daily_billed")))
    w = (Window.partitionBy(F.year("claim_billing_date")).orderBy("claim_billing_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_billed", F.sum("daily_billed").over(w))


def top_patients_by_billed(fact_claims: DataFrame, k: int = 100) -> DataFrame:
    """The k patient ids with the largest billed totals, ties by id."""
    grouped = (fact_claims.where(F.col("patient_id").isNotNull())
               .groupBy("patient_id")
               .agg(_count().alias("claim_count"), F.sum("billed_amount").alias("total_billed"))
               .where(F.col("total_billed").isNotNull()))
    return top_k(grouped, [F.col("total_billed").desc(), F.col("patient_id").asc()], k)


def _amount_range(amount: Column) -> Column:
    """A whole number that never falls as the amount rises; amounts in one range differ by less than 1%."""
    size = amount.cast("double")
    return (F.signum(size) * F.floor(F.log1p(F.abs(size)) * AMOUNT_RANGES)).cast("int")


def billed_amount_percentiles(fact_claims: DataFrame) -> DataFrame:
    """Exact median and 90th percentile per payer, linearly interpolated.

    Claims are counted per payer and amount range first. A running count over
    the ranges, a few thousand at most, tells which of them hold the wanted
    positions; only amounts of those ranges are put in order. So no task sorts
    all amounts of a payer, whatever share of the claims it holds.
    """
    payer, shares = "insurance_provider", {"median_billed": 0.5, "p90_billed": 0.9}
    values = fact_claims.where(F.col("billed_amount").isNotNull()).groupBy(
        payer, _amount_range(F.col("billed_amount")).alias("_range"), "billed_amount").agg(_count().alias("_m"))
    ranges = values.groupBy(payer, "_range").agg(F.sum("_m").alias("_in_range"))
    whole = Window.partitionBy(payer)
    places = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(p * (F.col("_n") - 1)), F.ceil(p * (F.col("_n") - 1)))
                                                  for p in shares.values()])))
    counted = ranges.withColumn("_n", F.sum("_in_range").over(whole)).withColumn(
        "_before", F.sum("_in_range").over(whole.orderBy("_range")) - F.col("_in_range"))
    holding = counted.select(F.col(payer).alias("_payer"), F.col("_range").alias("_held"), "_n", "_before", F.filter(
        places, lambda at: (at >= F.col("_before")) & (at < F.col("_before") + F.col("_in_range"))).alias("_at")).where(F.size("_at") > 0)
    within = values.join(holding, F.col(payer).eqNullSafe(F.col("_payer")) & (F.col("_range") == F.col("_held")))
    last = F.col("_before") + F.sum("_m").over(Window.partitionBy(payer, "_range").orderBy("billed_amount"))
    found = within.withColumn("_end", last).select(payer, "_n", F.col("billed_amount").cast("double").alias("_value"), F.explode(F.filter(
        "_at", lambda at: (at >= F.col("_end") - F.col("_m")) & (at < F.col("_end")))).alias("_place"))

    def percentile(p: float) -> Column:
        position = p * (F.col("_n") - 1)
        low, high = (F.max(F.when(F.col("_place") == at, F.col("_value"))) for at in (F.floor(position), F.ceil(position)))
        return low + (high - low) * F.max(position - F.floor(position))

    return found.groupBy(payer).agg(F.max("_n").alias("claim_count"), *[percentile(p).alias(name) for name, p in shares.items()])


def denial_recovery(fact_denials: DataFrame) -> DataFrame:
    """Denied amount won back through appeals, per payer and denial reason code.

    Recovered means an appealed denial whose final outcome is payment.
    """
    filed = F.col("appeal_filed") == FILED
    won = filed & (F.col("final_outcome") == PAID_OUTCOME)
    return (fact_denials.groupBy("insurance_provider", "denial_reason_code")
            .agg(_count().alias("denial_count"), F.count_if(filed).alias("appealed_count"),
                 F.sum("denied_amount").alias("total_denied"),
                 F.sum(F.when(won, F.col("denied_amount")).otherwise(0)).alias("recovered_amount"))
            .withColumn("recovery_rate", rate(F.col("recovered_amount"), F.col("total_denied"))))


def payer_mix_by_month(fact_claims: DataFrame) -> DataFrame:
    """Each payer's share of the month's billed amount and its change from the previous month.

    Shares are computed on (month, payer) totals: the month total is a window
    per month and the previous month's share a window per payer, both over
    already-aggregated rows (months x payers), never over claims.
    """
    monthly = (fact_claims.where(F.col("claim_year").isNotNull())
               .groupBy("claim_year", "claim_month", "insurance_provider")
               .agg(F.sum("billed_amount").alias("total_billed")))
    month_total = F.sum("total_billed").over(Window.partitionBy("claim_year", "claim_month"))
    shared = monthly.withColumn("billed_share", rate(F.col("total_billed"), month_total))
    by_payer = Window.partitionBy("insurance_provider").orderBy("claim_year", "claim_month")
    prev_year, prev_month = F.lag("claim_year").over(by_payer), F.lag("claim_month").over(by_payer)
    consecutive = (F.col("claim_year") * 12 + F.col("claim_month")) - (prev_year * 12 + prev_month) == 1
    change = F.when(consecutive, F.col("billed_share") - F.lag("billed_share").over(by_payer))
    return shared.withColumn("share_change", change)



# Age buckets of pending appeals, in days since the denial (upper bounds inclusive).
BACKLOG_BUCKETS = (("0-30", 30), ("31-90", 90), ("91-180", 180))
OLDEST_BACKLOG_BUCKET = "181+"


def appeal_backlog(fact_denials: DataFrame) -> DataFrame:
    """Appeals filed but not yet resolved, per payer and age of the denial.

    Age is counted in days from the denial date to the latest denial date in
    the data (a scalar subquery, so the as-of date never passes through one
    task with the rows); undated denials form the 'unknown' bucket.
    """
    as_of = fact_denials.select(F.max("denial_date")).scalar()
    age = F.datediff(as_of, F.col("denial_date"))
    bucket = F.when(F.col("denial_date").isNull(), "unknown")
    for label, upper in BACKLOG_BUCKETS:
        bucket = bucket.when(age <= upper, label)
    bucket = bucket.otherwise(OLDEST_BACKLOG_BUCKET)
    pending = fact_denials.where((F.col("appeal_filed") == FILED) & F.col("appeal_resolution_date").isNull())
    return (pending.groupBy("insurance_provider", bucket.alias("age_bucket"))
            .agg(_count().alias("pending_count"), F.sum("denied_amount").alias("pending_denied"),
                 F.min("denial_date").alias("oldest_denial_date")))


# Reference SQL (DuckDB dialect) for each measure, over the gold tables; made
# runnable against raw extracts by ``reference_sql.standalone``. Sums are cast
# to the widths Spark gives decimal sums, rates are doubles.

def _rate_sql(a: str, b: str) -> str:
    return f"CAST(100.0 * ({a}) AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


def _share_sql(x: str) -> str:
    return _rate_sql(x, f"SUM({x}) OVER ()")


CLAIMS_SUMMARY_SQL = """
SELECT CAST((SELECT SUM(billed_amount) FROM fact_claims) AS DECIMAL(28,2)) AS total_billed,
       CAST((SELECT SUM(paid_amount) FROM fact_claims) AS DECIMAL(28,2)) AS total_paid,
       (SELECT COUNT(*) FROM fact_claims) AS claim_count,
       (SELECT COUNT(*) FROM fact_denials) AS denial_count"""

CLAIM_STATUS_SHARE_SQL = f"""
SELECT claim_status, claim_count, {_share_sql('claim_count')} AS share
FROM (SELECT claim_status, COUNT(*) AS claim_count FROM fact_claims GROUP BY claim_status)"""

BILLED_BY_PAYER_SQL = """
SELECT insurance_provider, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed, COUNT(*) AS claim_count
FROM fact_claims GROUP BY insurance_provider
ORDER BY total_billed DESC NULLS LAST, insurance_provider"""

BILLED_BY_MONTH_SQL = """
SELECT claim_year, claim_month, claim_month_name, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed,
       COUNT(*) AS claim_count
FROM fact_claims GROUP BY claim_year, claim_month, claim_month_name
ORDER BY claim_year NULLS LAST, claim_month NULLS LAST"""

BILLED_BY_GENDER_SQL = """
SELECT gender, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed, COUNT(*) AS claim_count
FROM fact_claims GROUP BY gender"""

TOTAL_DENIED_SQL = """
SELECT CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied, COUNT(*) AS denial_count FROM fact_denials"""

APPEAL_FILED_RATE_SQL = f"""
SELECT denial_count, appealed_count, {_rate_sql('appealed_count', 'denial_count')} AS appeal_filed_rate
FROM (SELECT COUNT(*) AS denial_count, CAST(COUNT(*) FILTER (WHERE appeal_filed = 'YES') AS BIGINT) AS appealed_count
      FROM fact_denials)"""

APPEAL_SUCCESS_RATE_SQL = f"""
SELECT appealed_count, paid_after_appeal_count,
       {_rate_sql('paid_after_appeal_count', 'appealed_count')} AS appeal_success_rate
FROM (SELECT CAST(COUNT(*) FILTER (WHERE appeal_filed = 'YES') AS BIGINT) AS appealed_count,
             CAST(COUNT(*) FILTER (WHERE appeal_filed = 'YES' AND final_outcome = 'PAID') AS BIGINT) AS paid_after_appeal_count
      FROM fact_denials)"""

TOP_DENIAL_REASONS_SQL = """
SELECT denial_reason_description, denial_count,
       CAST(row_number() OVER (ORDER BY denial_count DESC, denial_reason_description) AS INTEGER) AS rank
FROM (SELECT denial_reason_description, COUNT(*) AS denial_count FROM fact_denials
      WHERE denial_reason_description IS NOT NULL GROUP BY denial_reason_description)
ORDER BY rank LIMIT 5"""

FINAL_OUTCOME_SHARE_SQL = f"""
SELECT final_outcome, denial_count, {_share_sql('denial_count')} AS share
FROM (SELECT final_outcome, COUNT(*) AS denial_count FROM fact_denials
      WHERE final_outcome IS NOT NULL GROUP BY final_outcome)"""

DENIED_BY_PAYER_SQL = """
SELECT insurance_provider, CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied, COUNT(*) AS denial_count
FROM fact_denials GROUP BY insurance_provider
ORDER BY total_denied DESC NULLS LAST, insurance_provider"""

DENIALS_BY_DEMOGRAPHICS_SQL = """
SELECT 'gender' AS grouping_set, gender, CAST(NULL AS VARCHAR) AS ethnicity, COUNT(*) AS denial_count,
       CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied FROM fact_denials GROUP BY gender
UNION ALL
SELECT 'ethnicity', NULL, ethnicity, COUNT(*), CAST(SUM(denied_amount) AS DECIMAL(28,2))
FROM fact_denials GROUP BY ethnicity
UNION ALL
SELECT 'gender_ethnicity', gender, ethnicity, COUNT(*), CAST(SUM(denied_amount) AS DECIMAL(28,2))
FROM fact_denials GROUP BY gender, ethnicity"""

BILLED_BY_STATE_SQL = f"""
SELECT state, total_billed, claim_count, {_share_sql('total_billed')} AS share
FROM (SELECT state, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed, COUNT(*) AS claim_count
      FROM fact_claims GROUP BY state)"""

CLAIMS_BY_ETHNICITY_SQL = "SELECT ethnicity, COUNT(*) AS claim_count FROM fact_claims GROUP BY ethnicity"

CLAIMS_BY_AGE_GROUP_SQL = f"""
SELECT age_group, claim_count, {_share_sql('claim_count')} AS share
FROM (SELECT age_group, COUNT(*) AS claim_count FROM fact_claims GROUP BY age_group)"""

CLAIMS_BY_AGE_AND_GENDER_SQL = """
SELECT age_group, gender, COUNT(*) AS claim_count FROM fact_claims GROUP BY age_group, gender"""

VISIT_TREND_SQL = """
SELECT visit_year, visit_month, COUNT(*) AS encounter_count FROM fact_encounters
GROUP BY visit_year, visit_month ORDER BY visit_year NULLS LAST, visit_month NULLS LAST"""

READMISSION_RATE_SQL = f"""
SELECT encounter_count, readmitted_count, {_rate_sql('readmitted_count', 'encounter_count')} AS readmission_rate
FROM (SELECT COUNT(*) AS encounter_count, CAST(COUNT(*) FILTER (WHERE readmitted_flag = 'YES') AS BIGINT) AS readmitted_count
      FROM fact_encounters)"""

AVERAGE_LENGTH_OF_STAY_SQL = """
SELECT COUNT(length_of_stay) AS stay_count, AVG(CAST(length_of_stay AS DOUBLE)) AS avg_length_of_stay
FROM fact_encounters"""

DENIAL_TREND_SQL = """
SELECT denial_year, denial_month, COUNT(*) AS denial_count, CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied
FROM fact_denials GROUP BY denial_year, denial_month ORDER BY denial_year NULLS LAST, denial_month NULLS LAST"""

PAYER_PERFORMANCE_SQL = f"""
SELECT insurance_provider, claim_count, total_billed, total_paid, total_unpaid,
       {_rate_sql('total_paid', 'total_billed')} AS paid_ratio, {_rate_sql('denied', 'claim_count')} AS denial_rate
FROM (SELECT insurance_provider, COUNT(*) AS claim_count,
             CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed,
             CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS total_paid,
             CAST(SUM(unpaid_amount) AS DECIMAL(29,2)) AS total_unpaid,
             COUNT(*) FILTER (WHERE claim_status = 'DENIED') AS denied
      FROM fact_claims GROUP BY insurance_provider)"""

DENIAL_RATE_BY_PAYER_MONTH_SQL = f"""
SELECT insurance_provider, claim_year, claim_month, claim_count, denied_count,
       {_rate_sql('denied_count', 'claim_count')} AS denial_rate
FROM (SELECT insurance_provider, claim_year, claim_month, COUNT(*) AS claim_count,
             CAST(COUNT(*) FILTER (WHERE claim_status = 'DENIED') AS BIGINT) AS denied_count
      FROM fact_claims GROUP BY insurance_provider, claim_year, claim_month)"""

PAYER_MONTH_ROLLUP_SQL = """
SELECT 'payer_month' AS level, insurance_provider, claim_year, claim_month, COUNT(*) AS claim_count,
       CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed, CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS total_paid
FROM fact_claims GROUP BY insurance_provider, claim_year, claim_month
UNION ALL
SELECT 'payer', insurance_provider, NULL, NULL, COUNT(*), CAST(SUM(billed_amount) AS DECIMAL(28,2)),
       CAST(SUM(paid_amount) AS DECIMAL(28,2))
FROM fact_claims GROUP BY insurance_provider
UNION ALL
SELECT 'total', NULL, NULL, NULL, COUNT(*), CAST(SUM(billed_amount) AS DECIMAL(28,2)),
       CAST(SUM(paid_amount) AS DECIMAL(28,2))
FROM fact_claims"""

CUMULATIVE_BILLED_BY_DAY_SQL = """
SELECT claim_billing_date, claim_count, daily_billed,
       CAST(SUM(daily_billed) OVER (PARTITION BY year(claim_billing_date) ORDER BY claim_billing_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_billed
FROM (SELECT claim_billing_date, COUNT(*) AS claim_count, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS daily_billed
      FROM fact_claims WHERE claim_billing_date IS NOT NULL GROUP BY claim_billing_date)"""

TOP_PATIENTS_BY_BILLED_SQL = """
SELECT patient_id, claim_count, total_billed,
       CAST(row_number() OVER (ORDER BY total_billed DESC, patient_id) AS INTEGER) AS rank
FROM (SELECT patient_id, COUNT(*) AS claim_count, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed
      FROM fact_claims WHERE patient_id IS NOT NULL GROUP BY patient_id)
WHERE total_billed IS NOT NULL ORDER BY rank LIMIT 100"""

BILLED_AMOUNT_PERCENTILES_SQL = """
SELECT insurance_provider, COUNT(*) AS claim_count,
       quantile_cont(CAST(billed_amount AS DOUBLE), 0.5) AS median_billed,
       quantile_cont(CAST(billed_amount AS DOUBLE), 0.9) AS p90_billed
FROM fact_claims WHERE billed_amount IS NOT NULL GROUP BY insurance_provider"""

DENIAL_RECOVERY_SQL = f"""
SELECT insurance_provider, denial_reason_code, COUNT(*) AS denial_count,
       COUNT(*) FILTER (WHERE appeal_filed = 'YES') AS appealed_count,
       CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied,
       CAST(COALESCE(SUM(denied_amount) FILTER (WHERE appeal_filed = 'YES' AND final_outcome = 'PAID'), 0) AS DECIMAL(28,2))
         AS recovered_amount,
       {_rate_sql("COALESCE(SUM(denied_amount) FILTER (WHERE appeal_filed = 'YES' AND final_outcome = 'PAID'), 0)",
                  "SUM(denied_amount)")} AS recovery_rate
FROM fact_denials GROUP BY insurance_provider, denial_reason_code"""

PAYER_MIX_BY_MONTH_SQL = f"""
WITH m AS (SELECT claim_year, claim_month, insurance_provider, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed
           FROM fact_claims WHERE claim_year IS NOT NULL GROUP BY ALL),
s AS (SELECT *, {_rate_sql('total_billed', 'SUM(total_billed) OVER (PARTITION BY claim_year, claim_month)')}
               AS billed_share FROM m)
SELECT s.*, CASE WHEN (claim_year * 12 + claim_month)
                      - lag(claim_year * 12 + claim_month) OVER w = 1
                 THEN billed_share - lag(billed_share) OVER w END AS share_change
FROM s WINDOW w AS (PARTITION BY insurance_provider ORDER BY claim_year, claim_month)"""

APPEAL_BACKLOG_SQL = """
SELECT insurance_provider,
       CASE WHEN denial_date IS NULL THEN 'unknown'
            WHEN (SELECT MAX(denial_date) FROM fact_denials) - denial_date <= 30 THEN '0-30'
            WHEN (SELECT MAX(denial_date) FROM fact_denials) - denial_date <= 90 THEN '31-90'
            WHEN (SELECT MAX(denial_date) FROM fact_denials) - denial_date <= 180 THEN '91-180'
            ELSE '181+' END AS age_bucket,
       COUNT(*) AS pending_count, CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS pending_denied,
       MIN(denial_date) AS oldest_denial_date
FROM fact_denials WHERE appeal_filed = 'YES' AND appeal_resolution_date IS NULL
GROUP BY ALL"""
