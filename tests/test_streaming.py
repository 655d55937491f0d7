"""Streams over a landing folder split into several files, arriving in batches."""

import time

import pytest
from pyspark.sql import functions as F

from claimlake.plans.layers import DerivedLayers
from claimlake.sources.extracts import read_extract
from claimlake.specs import AUDIT_COLUMNS
from claimlake.streaming import jobs


def _split_landing(spark, source, table, folder, parts=4):
    df = read_extract(spark, source, table)
    part = F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(parts))
    for p in range(parts):
        df.where(part == p).coalesce(1).write.parquet(str(folder / f"{table}_{p}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landing(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for t in ("claims_and_billing", "encounters", "denials", "lab_tests"):
        _split_landing(spark, odd, t, folder)
    return folder


def test_claims_stream_equals_silver_claims(spark, odd, landing, tmp_path):
    got = jobs.claims_stream_ingest(spark, str(landing), str(tmp_path / "t"), max_files_per_trigger=1)
    want = DerivedLayers(spark, odd).silver("claims_and_billing").drop(*AUDIT_COLUMNS)
    assert _same(got, want)


def test_claims_stream_restart_continues(spark, odd, landing, tmp_path):
    target = str(tmp_path / "t")
    partial = tmp_path / "partial"
    partial.mkdir()
    files = sorted(p for p in landing.iterdir() if p.name.startswith("claims_and_billing_"))
    for f in files[:2]:
        (partial / f.name).symlink_to(f)
    jobs.claims_stream_ingest(spark, str(partial), target)
    for f in files[2:]:
        (partial / f.name).symlink_to(f)
    got = jobs.claims_stream_ingest(spark, str(partial), target)
    want = DerivedLayers(spark, odd).silver("claims_and_billing").drop(*AUDIT_COLUMNS)
    assert _same(got, want)


def test_encounter_daily_counts(spark, odd, landing, tmp_path):
    got = jobs.encounter_stream_daily_counts(spark, str(landing), str(tmp_path / "e"), max_files_per_trigger=1)
    enc = DerivedLayers(spark, odd).bronze("encounters")
    from claimlake.functions.cleaning import parse_iso_date
    want = (enc.select("encounter_id", parse_iso_date("visit_date").alias("visit_date"))
            .where("visit_date is not null and encounter_id is not null")
            .groupBy("visit_date").agg(F.count_distinct("encounter_id").alias("encounter_count")))
    assert _same(got, want)


def test_denial_totals_match_batch_report(spark, odd, landing, tmp_path):
    from claimlake.operators import kpis
    L = DerivedLayers(spark, odd)
    got = jobs.denial_stream_payer_totals(spark, str(landing), L.silver("claims_and_billing"),
                                          str(tmp_path / "d"), max_files_per_trigger=2)
    want = kpis.denied_by_payer(L.fact_denials)
    assert _same(got.select("insurance_provider", "total_denied", "denial_count"), want)


def test_lab_alerts(spark, odd, landing, tmp_path):
    got = jobs.lab_critical_alerts_stream(spark, str(landing), str(tmp_path / "a"), max_files_per_trigger=1)
    labs = DerivedLayers(spark, odd).silver("lab_tests")
    want = (labs.where("status = 'COMPLETED' and lower(trim(test_result)) = 'critical'")
            .select("lab_id", "encounter_id", "test_name", "test_date").distinct())
    assert got.count() == want.count() and _same(got, want)


def test_resent_denial_replaces_its_earlier_version_across_restarts(spark, tmp_path):
    # Made-up denials and claims: D1 is re-sent in a later file with a smaller
    # reason code, so the later version becomes the survivor.
    from claimlake.specs import CLAIMS, DENIALS
    from decimal import Decimal
    cols = ", ".join(f"{c} string" for c in DENIALS.columns)
    first = [("D1", "C1", "DR05", "Late", "100.00", "2025-01-10", "Yes", None, None, None),
             ("D2", "C2", "DR01", "Auth", "40.00", "2025-01-11", "No", None, None, None)]
    second = [("D1", "C1", "DR02", "Late", "70.00", "2025-01-10", "Yes", None, None, None),
              ("D3", "C404", "DR03", "Code", None, "2025-01-12", "No", None, None, None)]
    landing = tmp_path / "landing"
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(str(landing / "denials_1.parquet"))
    claim_cols = ", ".join(f"{c} string" for c in CLAIMS.columns)
    claims = spark.createDataFrame(
        [("B1", "P1", "E1", "C1", "AETNA", "CASH", None, "1", "1", "DENIED", None),
         ("B2", "P2", "E2", "C2", "CIGNA", "CASH", None, "1", "1", "DENIED", None),
         ("B3", "P3", "E3", "C2", "CIGNA", "CASH", None, "1", "1", "DENIED", None)], claim_cols)
    target = str(tmp_path / "t")
    jobs.denial_stream_payer_totals(spark, str(landing), claims, target)
    spark.createDataFrame(second, cols).coalesce(1).write.parquet(str(landing / "denials_2.parquet"))
    got = {r.insurance_provider: (r.total_denied, r.denial_count)
           for r in jobs.denial_stream_payer_totals(spark, str(landing), claims, target).collect()}
    assert got == {"AETNA": (Decimal("70.00"), 1), "CIGNA": (Decimal("80.00"), 2), None: (None, 1)}


def test_compaction_keeps_the_same_table(spark, odd, landing, tmp_path):
    target = str(tmp_path / "t")
    before = jobs.claims_stream_ingest(spark, str(landing), target, max_files_per_trigger=1)
    rows = sorted(map(tuple, before.collect()), key=str)
    upto = jobs.compact_upserts(spark, target, "billing_id")
    assert upto is not None
    after = jobs.ingested_claims(spark, target)
    assert after.columns == before.columns
    assert sorted(map(tuple, after.collect()), key=str) == rows


def test_stream_started_before_any_file_lands(spark, odd, tmp_path):
    landing = tmp_path / "empty"
    landing.mkdir()
    target = str(tmp_path / "t")
    query = jobs.stream_extract(spark, str(landing), "claims_and_billing")
    assert query.isStreaming and query.columns[0] == "billing_id"
    first = read_extract(spark, odd, "claims_and_billing").limit(50)
    first.coalesce(1).write.parquet(str(landing / "claims_and_billing_1.parquet"))
    got = jobs.claims_stream_ingest(spark, str(landing), target)
    assert got.count() == DerivedLayers(spark, odd).silver("claims_and_billing").join(
        first.select("billing_id").distinct(), "billing_id", "left_semi").count()


def _until(query, holds, seconds=240):
    """Wait until ``holds()`` while the query runs."""
    end = time.monotonic() + seconds
    while not holds():
        assert query.isActive, query.exception()
        assert time.monotonic() < end
        time.sleep(0.5)


def test_streams_run_on_as_files_land(spark, tmp_path):
    """Made-up claims and lab results, landing while both streams already run on an empty folder."""
    from claimlake.specs import CLAIMS, LAB_TESTS
    landing, claims, alerts = tmp_path / "landing", str(tmp_path / "claims"), str(tmp_path / "alerts")
    landing.mkdir()

    def land(name, spec, **values):
        row = [values.get(c) for c in spec.columns]
        spark.createDataFrame([row], ", ".join(f"{c} string" for c in spec.columns)).coalesce(1).write.parquet(str(landing / name))

    often = {"processingTime": "1 second"}
    queries = [jobs.start_claims_ingest(spark, str(landing), claims, trigger=often),
               jobs.start_critical_alerts(spark, str(landing), alerts, trigger=often)]
    try:
        assert jobs.ingested_claims(spark, claims).count() == 0 and jobs.critical_alerts(spark, alerts).count() == 0
        land("claims_and_billing_1.parquet", CLAIMS, billing_id="B1", insurance_provider="b")
        land("lab_tests_1.parquet", LAB_TESTS, lab_id="L1", status="completed", test_result="Critical")
        _until(queries[0], lambda: jobs.ingested_claims(spark, claims).count() == 1)
        _until(queries[1], lambda: jobs.critical_alerts(spark, alerts).count() == 1)
        land("claims_and_billing_2.parquet", CLAIMS, billing_id="B1", insurance_provider="a")
        _until(queries[0], lambda: [r.insurance_provider for r in jobs.ingested_claims(spark, claims).collect()] == ["A"])
    finally:
        for query in queries:
            query.stop()
