"""Duplicate services, audited publication, the dashboard snapshot and the research export."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from claimlake.operators import deidentify, revenue
from claimlake.plans import publish, refresh, reports
from claimlake.plans.dashboard import PAGES, dashboard_snapshot
from claimlake.plans.layers import DerivedLayers
from claimlake.sources.storage import Warehouse
from claimlake.specs import SERVING_VIEWS


def test_duplicate_services_by_hand(spark):
    """Made-up visits: P1 and P2 are one person; E1 and E2 are visits of that person on one day."""
    procedures = spark.createDataFrame([
        ("E1", "X", "2025-01-02"), ("E1", "X", "2025-01-02"), ("E2", "X", "2025-01-02"), ("E1", "Y", "2025-01-02"), ("E2", "Y", "2025-01-03"),
        ("E3", "X", "2025-01-02"), ("E4", "X", None), ("E5", "Z", "2025-01-02"), ("E6", "W", "2025-01-02")],
        "encounter_id string, procedure_code string, procedure_date string").withColumn("procedure_date", F.to_date("procedure_date"))
    encounters = spark.createDataFrame([("E1", "P1"), ("E2", "P2"), ("E3", "P3"), ("E4", "P1"), ("E5", None), ("E6", "P9")],
                                       "encounter_id string, patient_id string")
    claims = spark.createDataFrame([
        ("B1", "E1", "C1", 10), ("B2", "E1", "C1", 5), ("B3", "E2", "C2", 7), ("B4", "E3", "C3", 1), ("B5", "E3", "C3", 1),
        ("B6", "E5", "C4", 1), ("B7", "E5", "C5", 1), ("B8", "E6", None, None), ("B9", "E6", None, None), ("B10", None, "C1", 99)],
        "billing_id string, encounter_id string, claim_id string, billed_amount int").withColumn("billed_amount", F.col("billed_amount").cast("decimal(18,2)"))
    persons = spark.createDataFrame([("P1", "P1"), ("P2", "P1"), ("P3", "P3")], "patient_id string, person_id string")
    found = revenue.duplicate_service_claims(procedures, encounters, claims, persons)
    assert {(r.person_id, str(r.procedure_date), r.procedure_code, r.claim_count, r.encounter_count, r.total_billed) for r in found.collect()} == {
        ("P1", "2025-01-02", "X", 2, 2, 22), ("P9", "2025-01-02", "W", 2, 1, None)}


@pytest.fixture(scope="module")
def warehouse(spark, sf0001, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("published")))
    refresh.run_full_refresh(spark, sf0001, wh)
    return wh


def test_snapshot_reads_the_views_and_equals_the_reports(spark, sf0001, warehouse):
    refresh.publish_views(spark, warehouse)
    rows = dashboard_snapshot(spark).collect()
    assert {(r.page, r.report) for r in rows} == {(page, build.__name__) for page, built in PAGES.items() for build, _, _ in built}
    value = {(r.report, r.label_1, r.label_2, r.label_3, r.measure): r.value for r in rows}
    assert len(value) == len(rows)
    for r in reports.billed_by_month(spark, sf0001).collect():
        key = [None if k is None else str(k) for k in (r.claim_year, r.claim_month)]
        assert value["billed_by_month", *key, None, "claim_count"] == r.claim_count
    for r in reports.denials_by_demographics(spark, sf0001).collect():
        assert value["denials_by_demographics", r.grouping_set, r.gender, r.ethnicity, "denial_count"] == r.denial_count
    plan = dashboard_snapshot(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "gold/fact_claims" in plan or "Relation" in plan and "Join" not in plan


def test_views_switch_together_and_only_after_a_passed_audit(spark, warehouse):
    first = {r.check_name + r.table_name: r for r in publish.audited_publish(spark, warehouse).collect()}
    assert len(first) == 9 and all(r.passed and r.published for r in first.values())
    shown = {name: spark.table(name).count() for name in SERVING_VIEWS}
    assert shown == {name: warehouse.read(spark, "gold", name).count() for name in SERVING_VIEWS}

    # A load that lost most billing dates fails the audit: nothing that the views show may change.
    damaged = warehouse.read(spark, "silver", "claims_and_billing").withColumn("claim_billing_date", F.lit(None).cast("date"))
    warehouse.write(damaged, "damaged", "claims_and_billing")
    warehouse.write(warehouse.read(spark, "damaged", "claims_and_billing"), "silver", "claims_and_billing")
    second = publish.audited_publish(spark, warehouse).collect()
    assert [(r.check_name, r.table_name, r.observed) for r in second if not r.passed] == [("null_dates", "fact_claims", 100.0)]
    assert not any(r.published for r in second)
    assert {name: spark.table(name).count() for name in SERVING_VIEWS} == shown


def test_keys_are_hmacs_and_hide_the_secret(spark, sf0001):
    """The secret is made up for the test."""
    names = deidentify.Pseudonyms(spark, "not a real secret")
    ids = spark.createDataFrame([("PT1",), (None,), ("",)], "id string")
    keyed = ids.select("id", names.key("patient", F.col("id")).alias("key"))
    want = {i: None if i is None else hmac.new(b"not a real secret", f"patient:{i}".encode(), hashlib.sha256).hexdigest() for i in ("PT1", None, "")}
    assert {r.id: r.key for r in keyed.collect()} == want
    assert "6E6F" not in keyed._jdf.queryExecution().toString().upper() and "not a real" not in keyed._jdf.queryExecution().toString()
    layers = DerivedLayers(spark, sf0001, lineage=False)
    copies = {n: deidentify.deidentified(layers.gold(n), n, names) for n in deidentify.EXPORTS}
    assert copies["fact_claims"].select("billing_key").distinct().count() == layers.fact_claims.count()
    linked = copies["fact_claims"].join(copies["fact_encounters"], ["encounter_key", "patient_key"]).count()
    assert linked == layers.fact_claims.join(layers.fact_encounters, ["encounter_id", "patient_id"]).count() > 0
    with pytest.raises(ValueError):
        deidentify.Pseudonyms(spark, "")
