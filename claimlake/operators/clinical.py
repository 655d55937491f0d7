"""Clinical and operational analytics over silver and gold.

Per-patient sequences (episodes, readmissions) are computed over each
patient's *distinct dates*, never over raw rows: encounters are first reduced
to (patient, date, count) by a partial aggregation, so a patient with a huge
number of visits still yields a window partition no longer than the calendar.
Child tables are aggregated by encounter before they are joined, so every
join input is at most one row per encounter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.cleaning import strip_label
from claimlake.functions.keys import spread_null_key
from claimlake.operators.kpis import DENIED, FILED, READMITTED
from claimlake.operators.measures import rate, top_k

COMPLETED = "COMPLETED"      # cleaned lab status of a finished test
EPISODE_GAP_DAYS = 30        # a longer gap without visits starts a new episode
READMISSION_WINDOW_DAYS = 30


def _count() -> Column:
    return F.count(F.lit(1))


def care_episodes(encounters: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's visits grouped into episodes split by gaps over ``gap_days``."""
    days = (encounters.where(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("patient_id", "visit_date").agg(_count().alias("_n")))
    w = Window.partitionBy("patient_id").orderBy("visit_date")
    gap = F.datediff(F.col("visit_date"), F.lag("visit_date").over(w))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "episode_number",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (numbered.groupBy("patient_id", "episode_number")
            .agg(F.min("visit_date").alias("episode_start"), F.max("visit_date").alias("episode_end"),
                 F.sum("_n").alias("encounter_count")))


def readmissions_within_30_days(encounters: DataFrame,
                                window_days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Days from each encounter's end to the patient's next visit, against the flag.

    The end is the discharge date, or the visit date without one. The next
    visit is the earliest visit of *another* encounter strictly after the end.
    It is found per distinct (patient, end date) with a running minimum over
    the patient's distinct dates in reverse order, then joined back on
    (patient, end date). The encounter's own visit only matters when it lies
    after its end (discharge before visit); then the next distinct date is
    used if no other encounter shares that visit date.
    """
    enc = (encounters.where(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
           .select("encounter_id", "patient_id", "visit_date", "readmitted_flag",
                   F.coalesce("discharge_date", "visit_date").alias("end_date")))
    visits = enc.groupBy("patient_id", "visit_date").agg(_count().alias("_visits"))
    by_date = Window.partitionBy("patient_id").orderBy("visit_date")
    visits = visits.withColumn("_following_date", F.lead("visit_date").over(by_date))

    ends = enc.select("patient_id", "end_date").distinct()
    # Stack visit dates and end dates; at equal dates, ends come first in the
    # reverse scan so a visit on the end date itself is not "after" it.
    events = (visits.select("patient_id", F.col("visit_date").alias("_d"), F.lit(1).alias("_is_visit"))
              .unionByName(ends.select("patient_id", F.col("end_date").alias("_d"),
                                       F.lit(0).alias("_is_visit"))))
    rev = (Window.partitionBy("patient_id")
           .orderBy(F.col("_d").desc(), F.col("_is_visit").asc())
           .rowsBetween(Window.unboundedPreceding, -1))
    next_after = (events.withColumn("_next", F.min(F.when(F.col("_is_visit") == 1, F.col("_d"))).over(rev))
                  .where(F.col("_is_visit") == 0)
                  .select("patient_id", F.col("_d").alias("end_date"), "_next"))

    joined = (enc.join(next_after, ["patient_id", "end_date"], "left")
              .join(visits, ["patient_id", "visit_date"], "left"))
    own_visit_only = ((F.col("visit_date") > F.col("end_date")) & (F.col("_next") == F.col("visit_date"))
                      & (F.col("_visits") == 1))
    next_visit = F.when(own_visit_only, F.col("_following_date")).otherwise(F.col("_next"))
    days = F.datediff(next_visit, F.col("end_date"))
    flagged = F.col("readmitted_flag") == READMITTED
    return (joined.select("encounter_id", "patient_id", days.alias("next_visit_days"), "readmitted_flag")
            .withColumn("readmitted_30d", F.coalesce(F.col("next_visit_days") <= window_days, F.lit(False)))
            .select("encounter_id", "patient_id", "next_visit_days", "readmitted_30d",
                    F.when(F.col("readmitted_flag").isNotNull(),
                           F.col("readmitted_30d") == flagged).alias("flag_agrees")))


def appeal_turnaround(denials: DataFrame) -> DataFrame:
    """Days from denial to appeal resolution, per denial reason code and final outcome."""
    resolved = denials.where((F.col("appeal_filed") == FILED) & F.col("denial_date").isNotNull()
                             & F.col("appeal_resolution_date").isNotNull())
    days = F.datediff("appeal_resolution_date", "denial_date")
    return (resolved.groupBy("denial_reason_code", "final_outcome")
            .agg(_count().alias("appeal_count"), F.avg(days.cast("double")).alias("avg_days"),
                 F.min(days).alias("min_days"), F.max(days).alias("max_days")))


def provider_workload(dim_provider: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per provider, including providers without visits.

    Encounters are aggregated per provider before the join (partial
    aggregation absorbs a dominant provider), so the join sees one row per
    provider on each side.
    """
    per_provider = (encounters.where(F.col("provider_id").isNotNull())
                    .groupBy(F.col("provider_id").alias("_pid"))
                    .agg(_count().alias("_enc"),
                         F.count_distinct("patient_id").alias("_patients"),
                         F.avg(F.col("length_of_stay").cast("double")).alias("avg_length_of_stay"),
                         F.count_if(F.col("readmitted_flag") == READMITTED).alias("_readmitted")))
    joined = dim_provider.join(per_provider, dim_provider["provider_id"] == per_provider["_pid"], "left")
    enc = F.coalesce(F.col("_enc"), F.lit(0).cast("bigint"))
    return joined.select(
        "provider_id", "name", "specialty", enc.alias("encounter_count"),
        F.coalesce(F.col("_patients"), F.lit(0).cast("bigint")).alias("patient_count"),
        "avg_length_of_stay",
        rate(F.col("_readmitted"), F.when(enc > 0, enc)).alias("readmission_rate"))


def department_monthly_volume(fact_encounters: DataFrame) -> DataFrame:
    """Encounters per department and visit month, with inpatient and emergency counts."""
    return (fact_encounters.groupBy("department", "visit_year", "visit_month")
            .agg(_count().alias("encounter_count"),
                 F.count_if(F.col("visit_type") == "INPATIENT").alias("inpatient_count"),
                 F.count_if(F.col("visit_type") == "EMERGENCY").alias("emergency_count")))


def top_procedures_by_cost(procedures: DataFrame, k: int = 10) -> DataFrame:
    """The k procedure codes with the largest total cost, ties by code."""
    grouped = (procedures.groupBy("procedure_code")
               .agg(_count().alias("procedure_count"), F.sum("procedure_cost").alias("total_cost"))
               .where(F.col("total_cost").isNotNull()))
    return top_k(grouped, [F.col("total_cost").desc(), F.col("procedure_code").asc()], k)


def top_drugs_by_cost(medications: DataFrame, k: int = 10) -> DataFrame:
    """The k drugs with the largest total medication cost, ties by name."""
    grouped = (medications.groupBy("drug_name")
               .agg(_count().alias("prescription_count"), F.sum("cost").alias("total_cost"))
               .where(F.col("total_cost").isNotNull()))
    return top_k(grouped, [F.col("total_cost").desc(), F.col("drug_name").asc()], k)


def abnormal_lab_rate(lab_tests: DataFrame) -> DataFrame:
    """Share of completed lab results that are abnormal or critical, per test."""
    result = strip_label("test_result")
    done = lab_tests.where((F.col("status") == COMPLETED) & F.col("test_result").isNotNull())
    return (done.groupBy("test_name")
            .agg(_count().alias("result_count"),
                 F.count_if(result.isin("abnormal", "critical")).alias("abnormal_count"),
                 F.count_if(result == "critical").alias("critical_count"))
            .withColumn("abnormal_rate", rate(F.col("abnormal_count"), F.col("result_count"))))


def lab_result_pivot(lab_tests: DataFrame) -> DataFrame:
    """Result categories as columns, one row per encounter with lab rows."""
    result = strip_label("test_result")
    known = ("normal", "abnormal", "critical")
    return (lab_tests.groupBy("encounter_id")
            .agg(*[F.count_if(result == v).alias(f"{v}_count") for v in known],
                 F.count_if(result.isNull() | ~result.isin(*known)).alias("other_count")))


def chronic_condition_prevalence(diagnoses: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per diagnosis code: rows, encounters, patients and the share flagged chronic."""
    chronic = strip_label("chronic_flag") == "yes"
    per_enc = (diagnoses.groupBy("diagnosis_code", "encounter_id")
               .agg(_count().alias("_rows"), F.count_if(chronic).alias("_chronic")))
    per_code = (per_enc.groupBy("diagnosis_code")
                .agg(F.sum("_rows").alias("diagnosis_rows"),
                     F.count_if(F.col("encounter_id").isNotNull()).alias("encounter_count"),
                     F.sum("_chronic").alias("chronic_rows")))
    enc = encounters.where(F.col("encounter_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        F.col("encounter_id").alias("_eid"), "patient_id")
    patients = (per_enc.join(enc, per_enc["encounter_id"] == enc["_eid"])
                .groupBy(F.col("diagnosis_code").alias("_code"))
                .agg(F.count_distinct("patient_id").alias("_patients")))
    joined = per_code.join(patients, per_code["diagnosis_code"].eqNullSafe(patients["_code"]), "left")
    return joined.select(
        "diagnosis_code", "diagnosis_rows", "encounter_count",
        F.coalesce(F.col("_patients"), F.lit(0).cast("bigint")).alias("patient_count"),
        "chronic_rows", rate(F.col("chronic_rows"), F.col("diagnosis_rows")).alias("chronic_share"))


def encounter_cost_rollup(encounters: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                          medications: DataFrame, lab_tests: DataFrame, claims: DataFrame) -> DataFrame:
    """Counts and charges per encounter; children are aggregated before joining."""
    def per_encounter(df: DataFrame, *aggs: Column) -> DataFrame:
        return df.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(*aggs)

    parts = [
        per_encounter(diagnoses, _count().alias("diagnosis_count")),
        per_encounter(procedures, _count().alias("procedure_count"),
                      F.sum("procedure_cost").alias("procedure_cost")),
        per_encounter(medications, _count().alias("medication_count"),
                      F.sum("cost").alias("medication_cost")),
        per_encounter(lab_tests, _count().alias("lab_count")),
        per_encounter(claims, F.sum("billed_amount").alias("billed_amount")),
    ]
    out = encounters.select("encounter_id")
    for part in parts:
        out = out.join(part, "encounter_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "encounter_id",
        F.coalesce("diagnosis_count", zero).alias("diagnosis_count"),
        F.coalesce("procedure_count", zero).alias("procedure_count"), "procedure_cost",
        F.coalesce("medication_count", zero).alias("medication_count"), "medication_cost",
        F.coalesce("lab_count", zero).alias("lab_count"), "billed_amount")


def polypharmacy_patients(medications: DataFrame, encounters: DataFrame, min_drugs: int = 5) -> DataFrame:
    """Patients prescribed five or more (``min_drugs``) distinct drugs, a medication-safety screen."""
    per_enc = (medications.where(F.col("encounter_id").isNotNull())
               .groupBy("encounter_id", "drug_name").agg(_count().alias("_rows")))
    enc = encounters.where(F.col("patient_id").isNotNull()).select(
        F.col("encounter_id").alias("_eid"), "patient_id")
    per_drug = (per_enc.join(enc, per_enc["encounter_id"] == enc["_eid"])
                .groupBy("patient_id", "drug_name").agg(F.sum("_rows").alias("_rows")))
    return (per_drug.groupBy("patient_id")
            .agg(F.count("drug_name").alias("distinct_drugs"), F.sum("_rows").alias("medication_rows"))
            .where(F.col("distinct_drugs") >= min_drugs))


def patient_visit_frequency(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients per number of visits, patients without visits included."""
    visits = (encounters.where(F.col("patient_id").isNotNull())
              .groupBy(F.col("patient_id").alias("_pid")).agg(_count().alias("_visits")))
    people = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    per_patient = people.join(visits, people["patient_id"] == visits["_pid"], "left").select(
        F.coalesce(F.col("_visits"), F.lit(0).cast("bigint")).alias("visit_count"))
    return per_patient.groupBy("visit_count").agg(_count().alias("patient_count"))


def patient_activity_summary(patients: DataFrame, encounters: DataFrame, claims: DataFrame,
                             fact_denials: DataFrame) -> DataFrame:
    """One profile row per patient: visits, first and last visit, claims, billed and paid, denials."""
    visits = (encounters.where(F.col("patient_id").isNotNull())
              .groupBy(F.col("patient_id").alias("_pid"))
              .agg(_count().alias("encounter_count"), F.min("visit_date").alias("first_visit"),
                   F.max("visit_date").alias("last_visit")))
    bills = (claims.where(F.col("patient_id").isNotNull())
             .groupBy(F.col("patient_id").alias("_cid"))
             .agg(_count().alias("claim_count"), F.sum("billed_amount").alias("total_billed"),
                  F.sum("paid_amount").alias("total_paid")))
    dens = (fact_denials.where(F.col("patient_id").isNotNull())
            .groupBy(F.col("patient_id").alias("_did")).agg(_count().alias("denial_count")))
    people = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    out = (people.join(visits, people["patient_id"] == visits["_pid"], "left")
           .join(bills, people["patient_id"] == bills["_cid"], "left")
           .join(dens, people["patient_id"] == dens["_did"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("patient_id", F.coalesce("encounter_count", zero).alias("encounter_count"),
                      "first_visit", "last_visit", F.coalesce("claim_count", zero).alias("claim_count"),
                      "total_billed", "total_paid", F.coalesce("denial_count", zero).alias("denial_count"))


def _claims_with_encounter(claims: DataFrame, encounters: DataFrame, *enc_cols: str) -> DataFrame:
    enc = encounters.where(F.col("encounter_id").isNotNull()).select(
        F.col("encounter_id").alias("_eid"), *enc_cols)
    key = spread_null_key(claims["encounter_id"], "billing_id")
    return claims.join(enc, key == enc["_eid"], "left").drop("_eid")


def provider_denial_rate(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claim denial rate per treating provider, through the claim's encounter."""
    denied = F.col("claim_status") == DENIED
    joined = _claims_with_encounter(claims, encounters, "provider_id")
    return (joined.groupBy("provider_id")
            .agg(_count().alias("claim_count"), F.count_if(denied).alias("denied_count"),
                 F.sum(F.when(denied, F.col("billed_amount"))).alias("denied_billed"))
            .select("provider_id", "claim_count", "denied_count",
                    rate(F.col("denied_count"), F.col("claim_count")).alias("denial_rate"),
                    "denied_billed"))


LATE_BILLING_DAYS = 90


def claim_billing_lag(claims: DataFrame, encounters: DataFrame, late_days: int = LATE_BILLING_DAYS) -> DataFrame:
    """Days from visit to billing per payer, and how many claims are billed more than 90 days late."""
    joined = _claims_with_encounter(claims, encounters, "visit_date")
    lagged = joined.where(F.col("claim_billing_date").isNotNull() & F.col("visit_date").isNotNull())
    lag = F.datediff("claim_billing_date", "visit_date")
    return (lagged.groupBy("insurance_provider")
            .agg(_count().alias("claim_count"), F.avg(lag.cast("double")).alias("avg_lag_days"),
                 F.max(lag).alias("max_lag_days"), F.count_if(lag > late_days).alias("late_claims"))
            .withColumn("late_share", rate(F.col("late_claims"), F.col("claim_count"))))


def visits_moving_average(encounters: DataFrame, days: int = 7) -> DataFrame:
    """Daily visits and the trailing ``days``-day average (empty days count as zero).

    Each day's count is sent to itself and the following ``days - 1`` dates
    and summed there: an aggregation, not a global window.
    """
    daily = (encounters.where(F.col("visit_date").isNotNull())
             .groupBy("visit_date").agg(_count().alias("visit_count")))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"),
                          "visit_date", "visit_count").select(
        F.date_add("visit_date", F.col("_k")).alias("_target"), "visit_count")
    window_sum = spread.groupBy("_target").agg(F.sum("visit_count").alias("_sum"))
    return (daily.join(window_sum, daily["visit_date"] == window_sum["_target"], "left")
            .select("visit_date", "visit_count", (F.col("_sum") / F.lit(float(days))).alias("avg_7d")))



def department_length_of_stay(fact_encounters: DataFrame) -> DataFrame:
    """Stay statistics per department and visit type over encounters reporting a stay.

    The exact median uses the same distributed rank walk as the billed-amount
    percentiles: stays are reduced to (group, stay, multiplicity) first, so
    work per group is bounded by its distinct stay lengths.
    """
    keys = ["department", "visit_type"]
    stays = (fact_encounters.where(F.col("length_of_stay").isNotNull())
             .groupBy(*keys, "length_of_stay").agg(_count().alias("_m")))
    run = Window.partitionBy(*keys).orderBy("length_of_stay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (stays.withColumn("_hi", F.sum("_m").over(run))
              .withColumn("_n", F.sum("_m").over(Window.partitionBy(*keys)))
              .withColumn("_lo", F.col("_hi") - F.col("_m"))
              .withColumn("_pos", F.lit(0.5) * (F.col("_n") - 1)))

    def value_at(rank: Column) -> Column:
        hit = (rank >= F.col("_lo")) & (rank < F.col("_hi"))
        return F.max(F.when(hit, F.col("length_of_stay").cast("double")))
    agg = ranked.groupBy(*keys).agg(
        F.sum("_m").alias("stay_count"),
        (F.sum(F.col("length_of_stay") * F.col("_m")) / F.sum("_m")).cast("double").alias("avg_length_of_stay"),
        value_at(F.floor("_pos")).alias("_a"), value_at(F.ceil("_pos")).alias("_b"),
        F.first("_pos").alias("_p"), F.min("length_of_stay").alias("min_length_of_stay"),
        F.max("length_of_stay").alias("max_length_of_stay"))
    median = F.col("_a") + (F.col("_b") - F.col("_a")) * (F.col("_p") - F.floor("_p"))
    return agg.select(*keys, "stay_count", "avg_length_of_stay", median.alias("median_length_of_stay"),
                      "min_length_of_stay", "max_length_of_stay")



def provider_cost_per_encounter(encounters: DataFrame, procedures: DataFrame, medications: DataFrame,
                                claims: DataFrame) -> DataFrame:
    """Average procedure, medication and billed charges per encounter, per provider and department.

    Built on the per-encounter rollup (children aggregated by encounter
    before joining), then averaged per (provider, department); encounters
    without a charge of a kind count as zero for that kind.
    """
    def per_encounter(df: DataFrame, amount: str, name: str) -> DataFrame:
        return (df.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
                .agg(F.sum(amount).alias(name)))
    enc = encounters.where(F.col("encounter_id").isNotNull()).select("encounter_id", "provider_id", "department")
    for part in (per_encounter(procedures, "procedure_cost", "_proc"),
                 per_encounter(medications, "cost", "_med"),
                 per_encounter(claims, "billed_amount", "_billed")):
        enc = enc.join(part, "encounter_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    return (enc.groupBy("provider_id", "department")
            .agg(_count().alias("encounter_count"),
                 F.avg(F.coalesce("_proc", zero).cast("double")).alias("avg_procedure_cost"),
                 F.avg(F.coalesce("_med", zero).cast("double")).alias("avg_medication_cost"),
                 F.avg(F.coalesce("_billed", zero).cast("double")).alias("avg_billed_amount")))


# Reference SQL (DuckDB dialect) over silver_<table> and gold tables; made
# runnable against raw extracts by ``reference_sql.standalone``.

CARE_EPISODES_SQL = """
WITH v AS (SELECT patient_id, visit_date FROM silver_encounters
           WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL),
d AS (SELECT DISTINCT patient_id, visit_date FROM v),
s AS (SELECT patient_id, visit_date,
             CASE WHEN lag(visit_date) OVER w IS NULL OR visit_date - lag(visit_date) OVER w > 30
                  THEN 1 ELSE 0 END AS new_ep
      FROM d WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date)),
e AS (SELECT patient_id, visit_date,
             CAST(SUM(new_ep) OVER (PARTITION BY patient_id ORDER BY visit_date) AS INTEGER) AS episode_number
      FROM s)
SELECT e.patient_id, e.episode_number, MIN(e.visit_date) AS episode_start, MAX(e.visit_date) AS episode_end,
       COUNT(*) AS encounter_count
FROM v JOIN e ON v.patient_id = e.patient_id AND v.visit_date = e.visit_date
GROUP BY e.patient_id, e.episode_number"""

READMISSIONS_WITHIN_30_DAYS_SQL = """
WITH x AS (SELECT encounter_id, patient_id, visit_date, readmitted_flag,
                  COALESCE(discharge_date, visit_date) AS end_date
           FROM silver_encounters WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL),
n AS (SELECT a.encounter_id, MIN(b.visit_date) AS next_visit
      FROM x a JOIN x b ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
                       AND b.visit_date > a.end_date
      GROUP BY a.encounter_id)
SELECT x.encounter_id, x.patient_id, CAST(n.next_visit - x.end_date AS INTEGER) AS next_visit_days,
       COALESCE(n.next_visit - x.end_date <= 30, false) AS readmitted_30d,
       CASE WHEN x.readmitted_flag IS NULL THEN NULL
            ELSE COALESCE(n.next_visit - x.end_date <= 30, false) = (x.readmitted_flag = 'YES') END AS flag_agrees
FROM x LEFT JOIN n ON x.encounter_id = n.encounter_id"""

APPEAL_TURNAROUND_SQL = """
SELECT denial_reason_code, final_outcome, COUNT(*) AS appeal_count,
       AVG(CAST(appeal_resolution_date - denial_date AS DOUBLE)) AS avg_days,
       CAST(MIN(appeal_resolution_date - denial_date) AS INTEGER) AS min_days,
       CAST(MAX(appeal_resolution_date - denial_date) AS INTEGER) AS max_days
FROM silver_denials
WHERE appeal_filed = 'YES' AND denial_date IS NOT NULL AND appeal_resolution_date IS NOT NULL
GROUP BY denial_reason_code, final_outcome"""

PROVIDER_WORKLOAD_SQL = """
SELECT p.provider_id, p.name, p.specialty, COUNT(e.provider_id) AS encounter_count,
       COUNT(DISTINCT e.patient_id) AS patient_count, AVG(CAST(e.length_of_stay AS DOUBLE)) AS avg_length_of_stay,
       CAST(100.0 * COUNT(*) FILTER (WHERE e.readmitted_flag = 'YES') AS DOUBLE) / NULLIF(COUNT(e.provider_id), 0) AS readmission_rate
FROM dim_provider p LEFT JOIN silver_encounters e ON e.provider_id = p.provider_id
GROUP BY p.provider_id, p.name, p.specialty"""

DEPARTMENT_MONTHLY_VOLUME_SQL = """
SELECT department, visit_year, visit_month, COUNT(*) AS encounter_count,
       CAST(COUNT(*) FILTER (WHERE visit_type = 'INPATIENT') AS BIGINT) AS inpatient_count,
       CAST(COUNT(*) FILTER (WHERE visit_type = 'EMERGENCY') AS BIGINT) AS emergency_count
FROM fact_encounters GROUP BY department, visit_year, visit_month"""

TOP_PROCEDURES_BY_COST_SQL = """
SELECT procedure_code, procedure_count, total_cost,
       CAST(row_number() OVER (ORDER BY total_cost DESC, procedure_code) AS INTEGER) AS rank
FROM (SELECT procedure_code, COUNT(*) AS procedure_count, CAST(SUM(procedure_cost) AS DECIMAL(28,2)) AS total_cost
      FROM silver_procedures GROUP BY procedure_code)
WHERE total_cost IS NOT NULL ORDER BY rank LIMIT 10"""

TOP_DRUGS_BY_COST_SQL = """
SELECT drug_name, prescription_count, total_cost,
       CAST(row_number() OVER (ORDER BY total_cost DESC, drug_name) AS INTEGER) AS rank
FROM (SELECT drug_name, COUNT(*) AS prescription_count, CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost
      FROM silver_medications GROUP BY drug_name)
WHERE total_cost IS NOT NULL ORDER BY rank LIMIT 10"""

_STRIPPED_RESULT = "lower(regexp_replace(test_result, '^\\s+|\\s+$', '', 'g'))"

ABNORMAL_LAB_RATE_SQL = f"""
SELECT test_name, result_count, abnormal_count, critical_count,
       CAST(100.0 * abnormal_count AS DOUBLE) / result_count AS abnormal_rate
FROM (SELECT test_name, COUNT(*) AS result_count,
             CAST(COUNT(*) FILTER (WHERE {_STRIPPED_RESULT} IN ('abnormal', 'critical')) AS BIGINT) AS abnormal_count,
             CAST(COUNT(*) FILTER (WHERE {_STRIPPED_RESULT} = 'critical') AS BIGINT) AS critical_count
      FROM silver_lab_tests WHERE status = 'COMPLETED' AND test_result IS NOT NULL GROUP BY test_name)"""

LAB_RESULT_PIVOT_SQL = f"""
SELECT encounter_id,
       CAST(COUNT(*) FILTER (WHERE {_STRIPPED_RESULT} = 'normal') AS BIGINT) AS normal_count,
       CAST(COUNT(*) FILTER (WHERE {_STRIPPED_RESULT} = 'abnormal') AS BIGINT) AS abnormal_count,
       CAST(COUNT(*) FILTER (WHERE {_STRIPPED_RESULT} = 'critical') AS BIGINT) AS critical_count,
       CAST(COUNT(*) FILTER (WHERE test_result IS NULL OR {_STRIPPED_RESULT} NOT IN ('normal', 'abnormal', 'critical')) AS BIGINT)
         AS other_count
FROM silver_lab_tests GROUP BY encounter_id"""

CHRONIC_CONDITION_PREVALENCE_SQL = """
SELECT d.diagnosis_code, COUNT(*) AS diagnosis_rows, COUNT(DISTINCT d.encounter_id) AS encounter_count,
       COUNT(DISTINCT e.patient_id) AS patient_count,
       CAST(COUNT(*) FILTER (WHERE lower(regexp_replace(d.chronic_flag, '^\\s+|\\s+$', '', 'g')) = 'yes') AS BIGINT) AS chronic_rows,
       CAST(100.0 * COUNT(*) FILTER (WHERE lower(regexp_replace(d.chronic_flag, '^\\s+|\\s+$', '', 'g')) = 'yes') AS DOUBLE)
         / COUNT(*) AS chronic_share
FROM silver_diagnoses d LEFT JOIN silver_encounters e ON d.encounter_id = e.encounter_id
GROUP BY d.diagnosis_code"""

ENCOUNTER_COST_ROLLUP_SQL = """
SELECT e.encounter_id,
       COALESCE(dg.n, 0) AS diagnosis_count, COALESCE(pr.n, 0) AS procedure_count, pr.cost AS procedure_cost,
       COALESCE(md.n, 0) AS medication_count, md.cost AS medication_cost, COALESCE(lb.n, 0) AS lab_count,
       cl.billed AS billed_amount
FROM silver_encounters e
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n FROM silver_diagnoses GROUP BY 1) dg USING (encounter_id)
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n, CAST(SUM(procedure_cost) AS DECIMAL(28,2)) AS cost
           FROM silver_procedures GROUP BY 1) pr USING (encounter_id)
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n, CAST(SUM(cost) AS DECIMAL(28,2)) AS cost
           FROM silver_medications GROUP BY 1) md USING (encounter_id)
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n FROM silver_lab_tests GROUP BY 1) lb USING (encounter_id)
LEFT JOIN (SELECT encounter_id, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS billed
           FROM silver_claims_and_billing GROUP BY 1) cl USING (encounter_id)"""

POLYPHARMACY_PATIENTS_SQL = """
SELECT e.patient_id, COUNT(DISTINCT m.drug_name) AS distinct_drugs, COUNT(*) AS medication_rows
FROM silver_medications m JOIN silver_encounters e ON m.encounter_id = e.encounter_id
WHERE e.patient_id IS NOT NULL GROUP BY e.patient_id HAVING COUNT(DISTINCT m.drug_name) >= 5"""

PATIENT_VISIT_FREQUENCY_SQL = """
SELECT visit_count, COUNT(*) AS patient_count
FROM (SELECT p.patient_id, COUNT(e.patient_id) AS visit_count
      FROM silver_patients p LEFT JOIN silver_encounters e ON e.patient_id = p.patient_id
      WHERE p.patient_id IS NOT NULL GROUP BY p.patient_id)
GROUP BY visit_count"""

PATIENT_ACTIVITY_SUMMARY_SQL = """
SELECT p.patient_id, COALESCE(v.n, 0) AS encounter_count, v.first_visit, v.last_visit,
       COALESCE(c.n, 0) AS claim_count, c.billed AS total_billed, c.paid AS total_paid,
       COALESCE(d.n, 0) AS denial_count
FROM silver_patients p
LEFT JOIN (SELECT patient_id, COUNT(*) AS n, MIN(visit_date) AS first_visit, MAX(visit_date) AS last_visit
           FROM silver_encounters GROUP BY 1) v ON v.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, COUNT(*) AS n, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS billed,
                  CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS paid
           FROM silver_claims_and_billing GROUP BY 1) c ON c.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, COUNT(*) AS n FROM fact_denials GROUP BY 1) d ON d.patient_id = p.patient_id
WHERE p.patient_id IS NOT NULL"""

PROVIDER_DENIAL_RATE_SQL = """
SELECT e.provider_id, COUNT(*) AS claim_count, CAST(COUNT(*) FILTER (WHERE c.claim_status = 'DENIED') AS BIGINT) AS denied_count,
       CAST(100.0 * COUNT(*) FILTER (WHERE c.claim_status = 'DENIED') AS DOUBLE) / COUNT(*) AS denial_rate,
       CAST(SUM(CASE WHEN c.claim_status = 'DENIED' THEN c.billed_amount END) AS DECIMAL(28,2)) AS denied_billed
FROM silver_claims_and_billing c LEFT JOIN silver_encounters e ON c.encounter_id = e.encounter_id
GROUP BY e.provider_id"""

CLAIM_BILLING_LAG_SQL = """
SELECT c.insurance_provider, COUNT(*) AS claim_count, AVG(CAST(c.claim_billing_date - e.visit_date AS DOUBLE)) AS avg_lag_days,
       CAST(MAX(c.claim_billing_date - e.visit_date) AS INTEGER) AS max_lag_days,
       CAST(COUNT(*) FILTER (WHERE c.claim_billing_date - e.visit_date > 90) AS BIGINT) AS late_claims,
       CAST(100.0 * COUNT(*) FILTER (WHERE c.claim_billing_date - e.visit_date > 90) AS DOUBLE) / COUNT(*) AS late_share
FROM silver_claims_and_billing c JOIN silver_encounters e ON c.encounter_id = e.encounter_id
WHERE c.claim_billing_date IS NOT NULL AND e.visit_date IS NOT NULL
GROUP BY c.insurance_provider"""

VISITS_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT visit_date, COUNT(*) AS visit_count FROM silver_encounters
           WHERE visit_date IS NOT NULL GROUP BY visit_date)
SELECT a.visit_date, a.visit_count, CAST(SUM(b.visit_count) AS DOUBLE) / 7 AS avg_7d
FROM d a JOIN d b ON b.visit_date BETWEEN a.visit_date - INTERVAL 6 DAY AND a.visit_date
GROUP BY a.visit_date, a.visit_count"""

DEPARTMENT_LENGTH_OF_STAY_SQL = """
SELECT department, visit_type, COUNT(*) AS stay_count, AVG(CAST(length_of_stay AS DOUBLE)) AS avg_length_of_stay,
       quantile_cont(CAST(length_of_stay AS DOUBLE), 0.5) AS median_length_of_stay,
       MIN(length_of_stay) AS min_length_of_stay, MAX(length_of_stay) AS max_length_of_stay
FROM fact_encounters WHERE length_of_stay IS NOT NULL GROUP BY department, visit_type"""

PROVIDER_COST_PER_ENCOUNTER_SQL = """
SELECT e.provider_id, e.department, COUNT(*) AS encounter_count,
       AVG(CAST(COALESCE(p.c, 0) AS DOUBLE)) AS avg_procedure_cost,
       AVG(CAST(COALESCE(m.c, 0) AS DOUBLE)) AS avg_medication_cost,
       AVG(CAST(COALESCE(b.c, 0) AS DOUBLE)) AS avg_billed_amount
FROM silver_encounters e
LEFT JOIN (SELECT encounter_id, SUM(procedure_cost) AS c FROM silver_procedures GROUP BY 1) p USING (encounter_id)
LEFT JOIN (SELECT encounter_id, SUM(cost) AS c FROM silver_medications GROUP BY 1) m USING (encounter_id)
LEFT JOIN (SELECT encounter_id, SUM(billed_amount) AS c FROM silver_claims_and_billing GROUP BY 1) b USING (encounter_id)
WHERE e.encounter_id IS NOT NULL
GROUP BY e.provider_id, e.department"""
