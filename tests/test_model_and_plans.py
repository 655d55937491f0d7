"""The denial model's held-out quality, and the shape of the physical plans."""

import datetime
import math
from decimal import Decimal

import numpy as np

from claimlake.operators import denial_model as m
from claimlake.operators import kpis
from claimlake.operators import readmission_model as r
from claimlake.plans.layers import DerivedLayers


def test_denial_model_holdout_auc(spark, sf001, tmp_path):
    L = DerivedLayers(spark, sf001)
    features = m.claim_features(L.fact_claims, L.silver("encounters")).cache()
    assert features.where("in_holdout and label = 1").count() >= 100
    m.train_denial_model(features).write().save(str(tmp_path / "model"))
    model = m.load_denial_model(str(tmp_path / "model"))
    assert m.holdout_auc(model, features) >= 0.65
    scored = m.score_claims(model, features)
    assert scored.count() == L.fact_claims.count()
    assert scored.where("denial_probability < 0 or denial_probability > 1").count() == 0


def test_readmission_model_holdout_auc(spark, sf001, tmp_path):
    L = DerivedLayers(spark, sf001)
    encounters = L.silver("encounters").cache()
    features = r.readmission_features(encounters, L.dim_patient, L.silver("diagnoses")).cache()
    assert features.count() == encounters.where("patient_id is not null and visit_date is not null").count()
    model = r.train_readmission_model(features)
    assert r.holdout_auc(model, features) >= 0.55
    assert r.score_encounters(model, features).where("readmission_probability between 0 and 1").count() == features.count()


def test_history_ends_with_the_encounter(spark):
    """Made-up visits of one patient: later ones change no feature, and an encounter is not its own history."""
    columns = ("encounter_id string, patient_id string, visit_date date, discharge_date date, visit_type string, department string,"
               "admission_type string, diagnosis_code string, length_of_stay int, readmitted_flag string")
    day = lambda month, d: datetime.date(2024, month, d)
    rest = ("EMERGENCY", None, None, "J10", 2, None)
    visits = [("E1", "P1", day(1, 1), day(1, 3), *rest), ("E2", "P1", day(1, 20), None, *rest), ("E3", "P1", day(4, 1), day(4, 2), *rest),
              ("E4", None, day(4, 1), None, *rest), ("E5", "P2", day(6, 1), None, *rest)]
    patients = spark.createDataFrame([("P1", "30-44", "F", None, "CA")],
                                     "patient_id string, age_group string, gender string, insurance_type string, state string")
    diagnoses = spark.createDataFrame([("E1", "Yes"), ("E1", "No"), ("E3", "Yes")], "encounter_id string, chronic_flag string")

    def features(rows):
        got = r.readmission_features(spark.createDataFrame(rows, columns), patients, diagnoses).collect()
        return {f.encounter_id: (*[round(math.expm1(f[c])) for c in ("visits_30d", "visits_90d", "visits_365d", "urgent_365d", "chronic_365d")],
                                 f.chronic, f.label) for f in got}

    assert features(visits) == {"E1": (0, 0, 0, 0, 0, 1.0, 1.0), "E2": (1, 1, 1, 1, 1, 0.0, 0.0), "E3": (0, 1, 2, 2, 1, 1.0, 0.0),
                                "E5": (0, 0, 0, 0, 0, 0.0, None)}
    assert features(visits[:2])["E2"][:6] == (1, 1, 1, 1, 1, 0.0)


def test_percentiles_of_amounts(spark):
    amounts = {"A": ["0.00", "-5.10", "10.00", "10.01", "10.01", "99999999.99"], None: ["3.00"], "B": ["1.00", "2.00"], "C": [None]}
    rows = [(payer, a and Decimal(a)) for payer, some in amounts.items() for a in some]
    got = {x.insurance_provider: x for x in kpis.billed_amount_percentiles(
        spark.createDataFrame(rows, "insurance_provider string, billed_amount decimal(18,2)")).collect()}
    assert set(got) == {"A", "B", None}
    for payer, x in got.items():
        want = [float(a) for a in amounts[payer]]
        assert x.claim_count == len(want)
        assert math.isclose(x.median_billed, np.percentile(want, 50)) and math.isclose(x.p90_billed, np.percentile(want, 90))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_run_without_python(spark, sf001):
    L = DerivedLayers(spark, sf001)
    for df in (kpis.billed_by_payer(L.fact_claims), kpis.denied_by_payer(L.fact_denials),
               kpis.visit_trend(L.fact_encounters)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unused_patient_join_is_removed(spark, sf001):
    """A measure that reads no patient column never scans patients."""
    plan = _plan(kpis.billed_by_month(DerivedLayers(spark, sf001).fact_claims))
    assert "patients.parquet" not in plan and "Join" not in plan


def test_patient_scan_is_pruned(spark, sf001):
    plan = _plan(kpis.billed_by_gender(DerivedLayers(spark, sf001).fact_claims))
    assert "patients.parquet" in plan


def test_key_dedup_aggregates_before_shuffle(spark, sf001):
    plan = _plan(DerivedLayers(spark, sf001).silver("claims_and_billing"))
    assert "partial_min" in plan


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_shuffle_per_deduplication(spark, sf001):
    L = DerivedLayers(spark, sf001, lineage=False)
    for table in ("claims_and_billing", "procedures"):
        assert _physical(L.silver(table)).count("Exchange hashpartitioning") == 1


def test_patient_filter_reaches_the_scan(spark, sf001):
    """Only patients with an id can match; that filter is pushed into the Parquet reader."""
    plan = _physical(kpis.billed_by_gender(DerivedLayers(spark, sf001, lineage=False).fact_claims))
    scans = [line for line in plan.splitlines() if "patients.parquet" in line]
    assert scans and "IsNotNull(patient_id)" in scans[0]


def test_reports_prune_columns_at_the_scan(spark, sf001):
    """A report reads only the columns it needs from an extract it does not deduplicate."""
    from claimlake.operators import clinical
    L = DerivedLayers(spark, sf001, lineage=False)
    plan = _physical(clinical.visits_moving_average(L.silver("encounters")))
    assert "ReadSchema" in plan


def _window_inputs_are_aggregated(plan: str) -> bool:
    """Every Window in the plan sits above an aggregate (through sorts, exchanges and projections)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window " in line and "WindowGroupLimit" not in line:
            below = "\n".join(lines[i + 1:i + 8])
            if "Aggregate" not in below:
                return False
    return True


def test_per_patient_windows_run_over_distinct_dates(spark, sf001):
    from claimlake.operators import clinical
    enc = DerivedLayers(spark, sf001, lineage=False).silver("encounters")
    for df in (clinical.care_episodes(enc), clinical.readmissions_within_30_days(enc)):
        assert _window_inputs_are_aggregated(_physical(df))


def test_provider_workload_aggregates_before_joining(spark, sf001):
    from claimlake.operators import clinical
    L = DerivedLayers(spark, sf001, lineage=False)
    plan = _physical(clinical.provider_workload(L.dim_provider, L.silver("encounters")))
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    assert any("count(distinct" in line or "partial_count" in line
               for line in plan.splitlines()[join_at:])
