"""Where claims lose money: their way to payment, services billed twice, and procedures paid below the payer's usual ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.keys import spread_null_key
from claimlake.operators.joins import shuffled
from claimlake.operators.kpis import DENIED, FILED, PAID_OUTCOME
from claimlake.operators.measures import rate

PAID = "PAID"                # cleaned claim_status of a paid claim
LOW_BY_POINTS = 10.0         # percentage points below the payer's ratio from which a procedure counts as paid low


def _count() -> Column:
    return F.count(F.lit(1))


def claim_lifecycle(claims: DataFrame, encounters: DataFrame, denials: DataFrame) -> DataFrame:
    """One row per claim with the dates it passed and the stage it has reached.

    All denials of a claim number are folded into one row before the join, so
    a number that is denied often or shared by several bills never multiplies
    rows. A claim is recovered once any appealed denial was paid; otherwise it
    stays in appeal for as long as one appeal is open.
    """
    appealed = F.col("appeal_filed") == FILED
    by_number = denials.where(F.col("claim_id").isNotNull()).groupBy(F.col("claim_id").alias("_number")).agg(
        F.min("denial_date").alias("first_denial_date"),
        F.max("appeal_resolution_date").alias("last_resolution_date"),
        F.bool_or(appealed).alias("_appealed"),
        F.bool_or(appealed & (F.col("final_outcome") == PAID_OUTCOME)).alias("_won"),
        F.bool_or(appealed & F.col("appeal_resolution_date").isNull()).alias("_open"))
    visits = encounters.where(F.col("encounter_id").isNotNull()).select(F.col("encounter_id").alias("_visit"), "visit_date")
    number, visit = spread_null_key(claims["claim_id"], "billing_id"), spread_null_key(claims["encounter_id"], "billing_id")
    stage = (F.when(F.col("claim_status") == PAID, "paid")
             .when(~F.coalesce(F.col("claim_status") == DENIED, F.lit(False)), "other")
             .when(F.col("_won"), "recovered").when(F.col("_open"), "in_appeal")
             .when(F.col("_appealed"), "unrecovered").otherwise("not_appealed"))
    return (claims.join(by_number, number == by_number["_number"], "left").join(visits, visit == visits["_visit"], "left")
            .select("billing_id", "insurance_provider", "visit_date", "claim_billing_date", "first_denial_date", "last_resolution_date",
                    (F.col("billed_amount") - F.col("paid_amount")).alias("unpaid_amount"), stage.alias("stage")))


def duplicate_service_claims(procedures: DataFrame, encounters: DataFrame, claims: DataFrame, persons: DataFrame) -> DataFrame:
    """Services that more than one claim bills: one procedure code for one person on one day.

    ``persons`` gives the ``person_id`` behind each ``patient_id``. The bridge
    from services to encounters has each pair once, so an encounter with
    repeated procedures brings each of its bills once, and a bill counts in
    full for every service of its encounter. Bills are reduced to services
    through partial sums per encounter and claim, so a service with very many
    bills is not gathered in one place.
    """
    visits = encounters.where(F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull()).select("encounter_id", "patient_id")
    known = visits.join(shuffled(persons.select("patient_id", "person_id")), "patient_id", "left").select(
        "encounter_id", F.coalesce("person_id", "patient_id").alias("person_id"))
    bridge = (procedures.where(F.col("procedure_date").isNotNull() & F.col("encounter_id").isNotNull())
              .select("encounter_id", "procedure_date", "procedure_code").distinct().join(shuffled(known), "encounter_id"))
    # A bill without a number is a claim of its own: its billing id stands for it.
    claim = F.struct(F.col("claim_id").isNull().alias("own"), F.coalesce("claim_id", "billing_id").alias("id"))
    bills = claims.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id", claim.alias("claim")).agg(
        F.sum("billed_amount").alias("billed"))
    service = ["person_id", "procedure_date", "procedure_code"]
    billed = bridge.join(shuffled(bills), "encounter_id").groupBy(*service).agg(
        F.count_distinct("claim").alias("claim_count"), F.count_distinct("encounter_id").alias("encounter_count"),
        F.sum("billed").cast("decimal(28,2)").alias("total_billed"))
    return billed.where("claim_count > 1")


def payer_contract_variance(claims: DataFrame, procedures: DataFrame, low_by: float = LOW_BY_POINTS) -> DataFrame:
    """Paid-to-billed ratio per payer and procedure code, against the payer's ratio over all its claims.

    A bill counts once and whole for each procedure code of its encounter.
    Bills are summed per payer and encounter before they meet the codes, so the
    join carries one row per payer, encounter and code, however many bills or
    repeated procedures an encounter has.
    """
    sums = {"claim_count": F.sum("claim_count"), "total_billed": F.sum("total_billed"), "total_paid": F.sum("total_paid")}
    first = [_count().alias("claim_count"), F.sum("billed_amount").alias("total_billed"), F.sum("paid_amount").alias("total_paid")]
    codes = procedures.where(F.col("encounter_id").isNotNull()).select("encounter_id", "procedure_code").distinct()
    per_code = (claims.where(F.col("encounter_id").isNotNull()).groupBy("insurance_provider", "encounter_id").agg(*first)
                .join(codes, "encounter_id").groupBy("insurance_provider", "procedure_code")
                .agg(*[e.cast("bigint" if n == "claim_count" else "decimal(28,2)").alias(n) for n, e in sums.items()]))
    payers = claims.groupBy(F.col("insurance_provider").alias("_payer")).agg(
        rate(F.sum("paid_amount"), F.sum("billed_amount")).alias("payer_paid_ratio"))
    compared = per_code.join(payers, per_code["insurance_provider"].eqNullSafe(payers["_payer"])).withColumn(
        "paid_ratio", rate(F.col("total_paid"), F.col("total_billed")))
    return compared.select("insurance_provider", "procedure_code", "claim_count", "total_billed", "total_paid", "paid_ratio", "payer_paid_ratio",
                           (F.col("paid_ratio") < F.col("payer_paid_ratio") - low_by).alias("paid_low"))


# Reference SQL (DuckDB dialect) over silver_<table>.

CLAIM_LIFECYCLE_SQL = """
WITH d AS (SELECT claim_id, denial_date, appeal_resolution_date, COALESCE(appeal_filed = 'YES', FALSE) AS appealed, final_outcome
           FROM silver_denials)
SELECT c.billing_id, c.insurance_provider,
       (SELECT MIN(e.visit_date) FROM silver_encounters e WHERE e.encounter_id = c.encounter_id) AS visit_date,
       c.claim_billing_date,
       (SELECT MIN(denial_date) FROM d WHERE d.claim_id = c.claim_id) AS first_denial_date,
       (SELECT MAX(appeal_resolution_date) FROM d WHERE d.claim_id = c.claim_id) AS last_resolution_date,
       c.billed_amount - c.paid_amount AS unpaid_amount,
       CASE WHEN c.claim_status = 'PAID' THEN 'paid'
            WHEN c.claim_status IS DISTINCT FROM 'DENIED' THEN 'other'
            WHEN EXISTS (SELECT 1 FROM d WHERE d.claim_id = c.claim_id AND appealed AND final_outcome = 'PAID') THEN 'recovered'
            WHEN EXISTS (SELECT 1 FROM d WHERE d.claim_id = c.claim_id AND appealed AND appeal_resolution_date IS NULL) THEN 'in_appeal'
            WHEN EXISTS (SELECT 1 FROM d WHERE d.claim_id = c.claim_id AND appealed) THEN 'unrecovered'
            ELSE 'not_appealed' END AS stage
FROM silver_claims_and_billing c
"""

PAYER_CONTRACT_VARIANCE_SQL = f"""
WITH carried AS (
  SELECT DISTINCT c.billing_id, c.insurance_provider, p.procedure_code, c.billed_amount, c.paid_amount
  FROM silver_claims_and_billing c JOIN silver_procedures p ON p.encounter_id = c.encounter_id),
payer AS (
  SELECT insurance_provider, 100.0 * CAST(SUM(paid_amount) AS DOUBLE) / NULLIF(CAST(SUM(billed_amount) AS DOUBLE), 0) AS ratio
  FROM silver_claims_and_billing GROUP BY insurance_provider),
code AS (
  SELECT insurance_provider, procedure_code, COUNT(*) AS claim_count, CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS total_billed,
         CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS total_paid,
         100.0 * CAST(SUM(paid_amount) AS DOUBLE) / NULLIF(CAST(SUM(billed_amount) AS DOUBLE), 0) AS paid_ratio
  FROM carried GROUP BY insurance_provider, procedure_code)
SELECT code.*, payer.ratio AS payer_paid_ratio, code.paid_ratio < payer.ratio - {LOW_BY_POINTS} AS paid_low
FROM code JOIN payer ON code.insurance_provider IS NOT DISTINCT FROM payer.insurance_provider
"""
