"""Entry points: one function per report or job, taking (spark, source_dir).

``source_dir`` is a landing folder holding the nine extracts as
``<table>.parquet``. Reports derive bronze, silver and gold from it lazily
(see ``DerivedLayers``), so each one is a single Spark plan from raw scan to
result. Jobs whose purpose is to store tables (refreshes, silver and gold
builds, quarantine, model, streams) write into a fresh run folder under the
cluster's shared folder and return what they stored, read back.
"""

from __future__ import annotations

import secrets

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators import clinical, deidentify, identity, kpis, measures, quality, readmission_model, revenue, sketches
from claimlake.operators import denial_model as model_ops
from claimlake.plans import dashboard, publish, refresh
from claimlake.plans.layers import DerivedLayers
from claimlake.session import new_run_dir
from claimlake.sources.extracts import extract_header
from claimlake.sources.storage import Warehouse, write_table
from claimlake.specs import TABLES
from claimlake.streaming import jobs as streams


def _layers(spark: SparkSession, source_dir: str, whole: bool = False) -> DerivedLayers:
    """Layers for reports: lineage columns are not needed, so they are not carried."""
    return DerivedLayers(spark, source_dir, lineage=False, whole=whole)


def _layers_with_lineage(spark: SparkSession, source_dir: str) -> DerivedLayers:
    return DerivedLayers(spark, source_dir, lineage=True)


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in a fresh run folder and return the stored table."""
    path = f"{new_run_dir(spark, label)}/{label}"
    write_table(df, path)
    return spark.read.parquet(path)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_run_dir(spark, label))


# --- loads and refreshes -------------------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine extracts unchanged as bronze tables with lineage columns; one outcome row per extract."""
    return refresh.bronze_ingest(spark, source_dir, _warehouse(spark, "bronze_ingest"))


def landing_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each extract's header with its expected columns: present, missing or extra."""
    headers = {name: extract_header(spark, source_dir, name) for name in TABLES}
    return quality.landing_schema_check(headers)


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze, then rebuild the nine silver tables from it; rows written per table."""
    wh = _warehouse(spark, "silver_refresh")
    refresh.ingest_bronze(spark, source_dir, wh)
    return refresh.silver_refresh(spark, wh)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze and silver, then rebuild the three dimensions and three facts; rows per table."""
    wh = _warehouse(spark, "gold_refresh")
    refresh.ingest_bronze(spark, source_dir, wh)
    refresh.refresh_silver(spark, wh)
    return refresh.gold_refresh(spark, wh)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily refresh: bronze, silver, gold and serving views, with stored counts verified."""
    return refresh.full_refresh(spark, source_dir, _warehouse(spark, "full_refresh"))


def publish_serving_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then publish one view per gold table over its stored folder; rows per view."""
    wh = _warehouse(spark, "serving")
    refresh.ingest_bronze(spark, source_dir, wh)
    refresh.refresh_silver(spark, wh)
    refresh.refresh_gold(spark, wh)
    return refresh.publish_serving_views(spark, wh)


def audited_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build gold unseen, audit it, and switch all serving views to it only if every check passes."""
    wh = _warehouse(spark, "audited")
    sources = [*publish.SOURCES.values()]
    refresh.ingest_bronze(spark, source_dir, wh, sources)
    refresh.refresh_silver(spark, wh, sources)
    return publish.audited_publish(spark, wh)


def dashboard_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse, then read every figure of the dashboard from its serving views."""
    refresh.run_full_refresh(spark, source_dir, _warehouse(spark, "dashboard"))
    return _stored(spark, dashboard.dashboard_snapshot(spark), "dashboard_snapshot")


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then report row and column counts of all 24 stored tables."""
    wh = _warehouse(spark, "table_counts")
    refresh.run_full_refresh(spark, source_dir, wh)
    return quality.table_counts(refresh.stored_tables(spark, wh))


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then compare each stored table's count with the count observed while writing it."""
    wh = _warehouse(spark, "reconcile")
    _, checks = refresh.run_full_refresh(spark, source_dir, wh)
    return spark.createDataFrame(checks, refresh.RECONCILE_SCHEMA)


# --- silver and gold tables ------------------------------------------------------

def _silver(name: str):
    def build(spark: SparkSession, source_dir: str) -> DataFrame:
        return _stored(spark, _layers_with_lineage(spark, source_dir).silver(name), f"silver_{name}")
    build.__name__ = f"silver_{name}"
    build.__doc__ = f"Clean and deduplicate the {name} extract; returns the stored silver table."
    return build


silver_patients = _silver("patients")
silver_providers = _silver("providers")
silver_encounters = _silver("encounters")
silver_claims = _silver("claims_and_billing")
silver_denials = _silver("denials")
silver_diagnoses = _silver("diagnoses")
silver_procedures = _silver("procedures")
silver_medications = _silver("medications")
silver_lab_tests = _silver("lab_tests")


def _gold(name: str):
    def build(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = _warehouse(spark, name)
        wh.write(_layers(spark, source_dir).gold(name), "gold", name)
        return wh.read(spark, "gold", name)
    build.__name__ = name
    build.__doc__ = f"Build gold {name} from the extracts; returns the stored table."
    return build


dim_patient = _gold("dim_patient")
dim_provider = _gold("dim_provider")
dim_date = _gold("dim_date")
fact_encounters = _gold("fact_encounters")
fact_claims = _gold("fact_claims")
fact_denials = _gold("fact_denials")


# --- data quality ------------------------------------------------------------------

def _silver_tables(L: DerivedLayers) -> dict[str, DataFrame]:
    return {name: L.silver(name) for name in TABLES}


def _extracts(L: DerivedLayers) -> dict[str, DataFrame]:
    return {name: L.extract(name) for name in TABLES}


def null_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and percentage of every silver date column, warning above 10%."""
    return quality.null_rate_report(_silver_tables(_layers(spark, source_dir)))


def trace_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the claim billing date through extract, bronze, silver and gold to see where values turn NULL."""
    L = _layers_with_lineage(spark, source_dir)
    name = "claims_and_billing"
    return quality.trace_column([("landing", name, L.extract(name)), ("bronze", name, L.bronze(name)),
                                 ("silver", name, L.silver(name)), ("gold", "fact_claims", L.fact_claims)],
                                "claim_billing_date")


def date_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date text per column: missing values versus present but unparseable ones."""
    return quality.date_format_check(_extracts(_layers(spark, source_dir)))


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each extract's ID column is a unique key, with repeated and conflicting values."""
    return quality.key_uniqueness(_extracts(_layers(spark, source_dir)))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between silver tables: child rows, NULL references and references to nothing."""
    L = _layers(spark, source_dir)
    keyed = {(n, s.key): L.silver_keys(n) for n, s in TABLES.items() if s.key}
    return quality.orphan_references(_silver_tables(L), keyed)


def claim_id_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim numbers on several billing rows, and the denied amount they count more than once."""
    L = _layers(spark, source_dir)
    return quality.claim_id_fanout(L.silver("claims_and_billing"), L.silver("denials"))


def invalid_claim_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine delivered claim values silver could not read; returns the stored quarantine table."""
    bad = quality.invalid_claim_values(_layers(spark, source_dir).bronze("claims_and_billing"))
    return _stored(spark, bad, "claims_quarantine")


def conflicting_key_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """IDs delivered with different cleaned contents in the keyed tables."""
    L = _layers(spark, source_dir)
    return quality.conflicting_key_records({n: L.bronze(n) for n, s in TABLES.items() if s.key})


def silver_dedup_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, silver rows and rows removed by deduplication, per extract."""
    L = _layers(spark, source_dir)
    return quality.silver_dedup_summary(_extracts(L), _silver_tables(L))


def preview_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of chosen claims-fact columns for a quick look after a load."""
    return quality.preview_columns(_layers(spark, source_dir).fact_claims,
                                   ["billing_id", "claim_billing_date", "billed_amount", "claim_month_name"])


def encounter_claim_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbilled encounters, bills without an encounter and encounters billed twice or more."""
    L = _layers(spark, source_dir)
    return quality.encounter_claim_reconciliation(L.silver("encounters"), L.silver("claims_and_billing"))


def length_of_stay_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters whose supplied stay disagrees with their dates."""
    return quality.length_of_stay_consistency(_layers(spark, source_dir).silver("encounters"))


def date_dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many fact dates have no row in the observed-visit date dimension."""
    L = _layers(spark, source_dir)
    return quality.date_dimension_coverage([
        ("fact_encounters.visit_date", L.fact_encounters, "visit_date"),
        ("fact_claims.claim_billing_date", L.fact_claims, "claim_billing_date"),
        ("fact_denials.denial_date", L.fact_denials, "denial_date"),
    ], L.dim_date)


def patient_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """One person identifier per patient record, linking records of the same person."""
    return identity.patient_identity_resolution(_layers(spark, source_dir).silver("patients"))


# --- dashboard measures -----------------------------------------------------------

def _on_claims(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_layers(spark, source_dir).fact_claims)
    run.__name__, run.__doc__ = fn.__name__, fn.__doc__
    return run


def _on_denials(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_layers(spark, source_dir).fact_denials)
    run.__name__, run.__doc__ = fn.__name__, fn.__doc__
    return run


def _on_encounters(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_layers(spark, source_dir).fact_encounters)
    run.__name__, run.__doc__ = fn.__name__, fn.__doc__
    return run


def claims_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: total billed, total paid, claims and denials."""
    L = _layers(spark, source_dir)
    return kpis.claims_summary(L.fact_claims, L.fact_denials)


claim_status_share = _on_claims(kpis.claim_status_share)
billed_by_payer = _on_claims(kpis.billed_by_payer)
billed_by_month = _on_claims(kpis.billed_by_month)
billed_by_gender = _on_claims(kpis.billed_by_gender)
billed_by_state = _on_claims(kpis.billed_by_state)
claims_by_ethnicity = _on_claims(kpis.claims_by_ethnicity)
claims_by_age_group = _on_claims(kpis.claims_by_age_group)
claims_by_age_and_gender = _on_claims(kpis.claims_by_age_and_gender)
payer_performance = _on_claims(kpis.payer_performance)
denial_rate_by_payer_month = _on_claims(kpis.denial_rate_by_payer_month)
payer_month_rollup = _on_claims(kpis.payer_month_rollup)
cumulative_billed_by_day = _on_claims(kpis.cumulative_billed_by_day)
top_patients_by_billed = _on_claims(kpis.top_patients_by_billed)
billed_amount_percentiles = _on_claims(kpis.billed_amount_percentiles)
approx_distinct_patients_by_payer = _on_claims(sketches.approx_distinct_patients_by_payer)
approx_billed_quantiles = _on_claims(sketches.approx_billed_quantiles)
sampled_claims_audit = _on_claims(sketches.sampled_claims_audit)

total_denied = _on_denials(kpis.total_denied)
appeal_filed_rate = _on_denials(kpis.appeal_filed_rate)
appeal_success_rate = _on_denials(kpis.appeal_success_rate)
top_denial_reasons = _on_denials(kpis.top_denial_reasons)
final_outcome_share = _on_denials(kpis.final_outcome_share)
denied_by_payer = _on_denials(kpis.denied_by_payer)
denials_by_demographics = _on_denials(kpis.denials_by_demographics)
denial_trend = _on_denials(kpis.denial_trend)

visit_trend = _on_encounters(kpis.visit_trend)
readmission_rate = _on_encounters(kpis.readmission_rate)
average_length_of_stay = _on_encounters(kpis.average_length_of_stay)
department_monthly_volume = _on_encounters(clinical.department_monthly_volume)
department_length_of_stay = _on_encounters(clinical.department_length_of_stay)
denial_recovery = _on_denials(kpis.denial_recovery)
appeal_backlog = _on_denials(kpis.appeal_backlog)
payer_mix_by_month = _on_claims(kpis.payer_mix_by_month)


# --- clinical and operational analytics ------------------------------------------------

def _on_silver(fn, *tables: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        L = _layers(spark, source_dir)
        return fn(*[L.silver(t) for t in tables])
    run.__name__, run.__doc__ = fn.__name__, fn.__doc__
    return run


care_episodes = _on_silver(clinical.care_episodes, "encounters")
readmissions_within_30_days = _on_silver(clinical.readmissions_within_30_days, "encounters")
appeal_turnaround = _on_silver(clinical.appeal_turnaround, "denials")
top_procedures_by_cost = _on_silver(clinical.top_procedures_by_cost, "procedures")
top_drugs_by_cost = _on_silver(clinical.top_drugs_by_cost, "medications")
abnormal_lab_rate = _on_silver(clinical.abnormal_lab_rate, "lab_tests")
lab_result_pivot = _on_silver(clinical.lab_result_pivot, "lab_tests")
chronic_condition_prevalence = _on_silver(clinical.chronic_condition_prevalence, "diagnoses", "encounters")
polypharmacy_patients = _on_silver(clinical.polypharmacy_patients, "medications", "encounters")
patient_visit_frequency = _on_silver(clinical.patient_visit_frequency, "patients", "encounters")
provider_denial_rate = _on_silver(clinical.provider_denial_rate, "claims_and_billing", "encounters")
claim_billing_lag = _on_silver(clinical.claim_billing_lag, "claims_and_billing", "encounters")
visits_moving_average = _on_silver(clinical.visits_moving_average, "encounters")
approx_frequent_procedure_codes = _on_silver(sketches.approx_frequent_procedure_codes, "procedures")
provider_cost_per_encounter = _on_silver(clinical.provider_cost_per_encounter, "encounters", "procedures",
                                         "medications", "claims_and_billing")
encounter_cost_rollup = _on_silver(clinical.encounter_cost_rollup, "encounters", "diagnoses", "procedures",
                                   "medications", "lab_tests", "claims_and_billing")


def provider_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: encounters, patients, average stay and readmission rate."""
    L = _layers(spark, source_dir)
    return clinical.provider_workload(L.dim_provider, L.silver("encounters"))


def patient_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per patient: visits, claims, billed and paid totals, denials."""
    L = _layers(spark, source_dir)
    return clinical.patient_activity_summary(L.silver("patients"), L.silver("encounters"),
                                             L.silver("claims_and_billing"), L.fact_denials)


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the denial model, store it in a fresh run folder, and score every claim."""
    L = _layers(spark, source_dir)
    run = new_run_dir(spark, "denial_model")
    features = _stored(spark, model_ops.claim_features(L.fact_claims, L.silver("encounters")),
                       "denial_features")
    model_ops.train_denial_model(features).write().overwrite().save(f"{run}/model")
    return model_ops.score_claims(model_ops.load_denial_model(f"{run}/model"), features)


def readmission_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the readmission model, store it in a fresh run folder, and score every encounter at its end."""
    L = _layers(spark, source_dir, whole=True)
    features = _stored(spark, readmission_model.readmission_features(
        _stored(spark, L.silver("encounters"), "readmission_encounters"), L.dim_patient, L.silver("diagnoses")), "readmission_features")
    model = readmission_model.train_readmission_model(features)
    if model is not None:
        path = f"{new_run_dir(spark, 'readmission_model')}/model"
        model.write().save(path)
        model = PipelineModel.load(path)
    return readmission_model.score_encounters(model, features)


# --- revenue and research -----------------------------------------------------------

def claim_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's way from visit to outcome; replaces the stored gold table and returns it."""
    L, wh = _layers(spark, source_dir), _warehouse(spark, "claim_lifecycle")
    wh.write(revenue.claim_lifecycle(L.silver("claims_and_billing"), L.silver("encounters"), L.silver("denials")), "gold", "claim_lifecycle")
    return wh.read(spark, "gold", "claim_lifecycle")


def duplicate_service_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services claimed more than once for the same person and day, double registrations included."""
    L = _layers(spark, source_dir)
    return revenue.duplicate_service_claims(L.silver("procedures"), L.silver("encounters"), L.silver("claims_and_billing"),
                                            identity.patient_identity_resolution(L.silver("patients")))


payer_contract_variance = _on_silver(revenue.payer_contract_variance, "claims_and_billing", "procedures")


def deidentified_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write claims, encounters and denials without identifiers; returns the claims copy.

    The secret behind the keys is the session setting
    ``spark.claimlake.export.secret``, a name that Spark redacts in its logs.
    Without it, each export gets a random one and cannot be linked to others.
    """
    L, run = _layers(spark, source_dir, whole=True), new_run_dir(spark, "deidentified")
    pseudonyms = deidentify.Pseudonyms(spark, spark.conf.get("spark.claimlake.export.secret", None) or secrets.token_hex(32))
    for name in deidentify.EXPORTS:
        write_table(deidentify.deidentified(L.gold(name), name, pseudonyms), f"{run}/{name}")
    return spark.read.parquet(f"{run}/fact_claims")


# --- streams ----------------------------------------------------------------------

def claims_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream claim extract files into silver claims, upserting by billing id; returns the table."""
    return streams.claims_stream_ingest(spark, source_dir, new_run_dir(spark, "claims_stream"))


def encounter_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream encounter rows into distinct-encounter counts per visit date."""
    return streams.encounter_stream_daily_counts(spark, source_dir, new_run_dir(spark, "encounter_stream"))


def denial_stream_payer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream denials into running denied-amount totals per payer."""
    claims = _stored(spark, _layers(spark, source_dir).silver("claims_and_billing").select("claim_id", "insurance_provider"),
                     "claim_payers")
    return streams.denial_stream_payer_totals(spark, source_dir, claims, new_run_dir(spark, "denial_stream"))


def lab_critical_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream lab rows and alert once per completed critical result."""
    return streams.lab_critical_alerts_stream(spark, source_dir, new_run_dir(spark, "lab_alerts"))


def slice_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient encounters, readmission rate and average stay by provider specialty and patient age band."""
    layers = _layers(spark, source_dir)
    specialties = layers.dim_provider.select("provider_id", "specialty")
    fact = measures.with_unknown_ages(layers.fact_encounters, layers.dim_patient, "Unknown").join(specialties, "provider_id", "left")
    return measures.slice_measures(fact, {
        "encounter_count": F.count(F.lit(1)),
        "readmission_rate": measures.rate(F.count_if(F.col("readmitted_flag") == "YES"), F.count(F.lit(1))),
        "avg_length_of_stay": F.avg(F.col("length_of_stay").cast("double")),
    }, by=["specialty", "age_group"], where=F.col("visit_type") == "INPATIENT")
