"""Declarative description of the nine extracts and how each is cleaned.

One spec per table replaces hand-written cleaning blocks: the silver job is
the same code for every table, driven by these column lists.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]            # extract header, in order
    key: str | None = None              # dedup key; None means whole-row dedup
    iso_dates: tuple[str, ...] = ()     # yyyy-MM-dd text -> date
    day_first_dates: tuple[str, ...] = ()  # dd-MM-yyyy HH:mm text -> date
    money: tuple[str, ...] = ()         # decimal text -> decimal(18,2), half-up
    integers: tuple[str, ...] = ()      # optional minus and digits -> int
    codes: tuple[str, ...] = ()         # strip outer spaces, upper-case
    trimmed: tuple[str, ...] = ()       # strip outer spaces, keep case

    @property
    def dedup_rule(self) -> str:
        return f"key:{self.key}" if self.key else "row"

    @property
    def date_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.iso_dates or c in self.day_first_dates)


AUDIT_COLUMNS = ("_ingested_at", "_source_file", "_layer")

PATIENTS = TableSpec(
    "patients",
    ("patient_id", "first_name", "last_name", "dob", "age", "gender", "ethnicity",
     "insurance_type", "marital_status", "city", "state", "zip", "registration_date"),
    key="patient_id",
    iso_dates=("dob", "registration_date"),
    integers=("age",),
    codes=("gender", "ethnicity", "insurance_type", "marital_status"),
)

PROVIDERS = TableSpec(
    "providers",
    ("provider_id", "name", "department", "specialty", "npi", "inhouse", "location",
     "years_experience"),
    key="provider_id",
    integers=("years_experience",),
    codes=("specialty", "department", "location", "inhouse"),
)

ENCOUNTERS = TableSpec(
    "encounters",
    ("encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
     "admission_type", "discharge_date", "length_of_stay", "status", "readmitted_flag",
     "diagnosis_code"),
    key="encounter_id",
    iso_dates=("visit_date", "discharge_date"),
    integers=("length_of_stay",),
    codes=("visit_type", "department", "admission_type", "status", "readmitted_flag"),
)

CLAIMS = TableSpec(
    "claims_and_billing",
    ("billing_id", "patient_id", "encounter_id", "claim_id", "insurance_provider",
     "payment_method", "claim_billing_date", "billed_amount", "paid_amount", "claim_status",
     "denial_reason"),
    key="billing_id",
    day_first_dates=("claim_billing_date",),
    money=("billed_amount", "paid_amount"),
    codes=("insurance_provider", "payment_method", "claim_status"),
    trimmed=("denial_reason",),
)

DENIALS = TableSpec(
    "denials",
    ("denial_id", "claim_id", "denial_reason_code", "denial_reason_description",
     "denied_amount", "denial_date", "appeal_filed", "appeal_status",
     "appeal_resolution_date", "final_outcome"),
    key="denial_id",
    iso_dates=("denial_date", "appeal_resolution_date"),
    money=("denied_amount",),
    codes=("denial_reason_code", "appeal_filed", "appeal_status", "final_outcome"),
)

DIAGNOSES = TableSpec(
    "diagnoses",
    ("diagnosis_id", "encounter_id", "diagnosis_code", "diagnosis_description", "chronic_flag"),
    codes=("diagnosis_code",),
    trimmed=("diagnosis_description",),
)

PROCEDURES = TableSpec(
    "procedures",
    ("procedure_id", "encounter_id", "procedure_code", "procedure_description",
     "procedure_date", "procedure_cost"),
    iso_dates=("procedure_date",),
    money=("procedure_cost",),
    codes=("procedure_code",),
    trimmed=("procedure_description",),
)

MEDICATIONS = TableSpec(
    "medications",
    ("medication_id", "encounter_id", "drug_name", "route", "frequency", "prescribed_date",
     "cost"),
    iso_dates=("prescribed_date",),
    money=("cost",),
    codes=("drug_name", "route", "frequency"),
)

LAB_TESTS = TableSpec(
    "lab_tests",
    ("lab_id", "encounter_id", "test_name", "test_code", "specimen_type", "test_result",
     "test_date", "status"),
    iso_dates=("test_date",),
    codes=("test_name", "test_code", "specimen_type", "status"),
)

# Load order of the refresh: dimensions' sources first, then facts, then the
# four clinical detail tables.
TABLES: dict[str, TableSpec] = {
    s.name: s for s in (PATIENTS, PROVIDERS, ENCOUNTERS, CLAIMS, DENIALS, DIAGNOSES,
                        PROCEDURES, MEDICATIONS, LAB_TESTS)
}

GOLD_TABLES = ("dim_patient", "dim_provider", "dim_date", "fact_encounters", "fact_claims",
               "fact_denials")

# Order in which the serving views are published.
SERVING_VIEWS = ("fact_claims", "fact_denials", "fact_encounters", "dim_patient",
                 "dim_provider", "dim_date")

# Gold column order, as the dimensional model defines it.
GOLD_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_patient": ("patient_id", "first_name", "last_name", "dob", "age", "age_group", "gender",
                    "ethnicity", "insurance_type", "marital_status", "city", "state", "zip",
                    "registration_date"),
    "dim_provider": ("provider_id", "name", "department", "specialty", "npi", "inhouse", "location",
                     "years_experience"),
    "dim_date": ("full_date", "day", "month", "month_name", "quarter", "year", "day_of_week", "is_weekend"),
    "fact_encounters": ("encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
                        "admission_type", "discharge_date", "length_of_stay", "status", "readmitted_flag",
                        "diagnosis_code", "age_group", "gender", "ethnicity", "insurance_type", "city",
                        "state", "zip", "visit_year", "visit_month", "visit_month_name", "visit_quarter"),
    "fact_claims": ("billing_id", "patient_id", "encounter_id", "claim_id", "insurance_provider",
                    "payment_method", "claim_billing_date", "billed_amount", "paid_amount", "unpaid_amount",
                    "claim_status", "denial_reason", "age_group", "gender", "ethnicity", "city", "state", "zip",
                    "claim_year", "claim_month", "claim_month_name", "claim_quarter"),
    "fact_denials": ("denial_id", "claim_id", "denial_reason_code", "denial_reason_description",
                     "denied_amount", "denial_date", "appeal_filed", "appeal_status", "appeal_resolution_date",
                     "final_outcome", "patient_id", "insurance_provider", "billed_amount", "paid_amount",
                     "age_group", "gender", "ethnicity", "city", "state", "zip", "denial_year", "denial_month",
                     "denial_month_name", "denial_quarter"),
}

# Stored facts are partitioned by their calendar year and month, so date
# filters prune whole folders.
GOLD_PARTITIONS: dict[str, tuple[str, ...]] = {
    "fact_encounters": ("visit_year", "visit_month"),
    "fact_claims": ("claim_year", "claim_month"),
    "fact_denials": ("denial_year", "denial_month"),
}
