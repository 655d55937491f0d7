"""End to end: extracts -> bronze -> silver -> gold -> views, in a fresh folder."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from claimlake.operators import quality
from claimlake.operators.dedup import split_by_copies
from claimlake.operators.silver import silver_table, whole_silver_table
from claimlake.plans import refresh, reports
from claimlake.plans.layers import DerivedLayers
from claimlake.sources.extracts import read_extract
from claimlake.sources.storage import Warehouse
from claimlake.specs import AUDIT_COLUMNS, TABLES


@pytest.fixture(scope="module")
def refreshed(spark, sf0001, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("warehouse")))
    written, checks = refresh.run_full_refresh(spark, sf0001, wh)
    return wh, written, checks


def test_full_refresh_writes_24_tables_with_expected_counts(spark, sf0001, refreshed):
    wh, written, checks = refreshed
    assert len(written) == 24 and {c[4] for c in checks} == {"match"}
    L = DerivedLayers(spark, sf0001)
    counts = {(layer, name): n for layer, name, n in written}
    for name in TABLES:
        assert counts[("bronze", name)] == L.extract(name).count()
        assert counts[("silver", name)] == L.silver(name).count()
    assert counts[("gold", "fact_claims")] == counts[("silver", "claims_and_billing")]
    assert counts[("gold", "fact_encounters")] == counts[("silver", "encounters")]
    assert counts[("gold", "dim_patient")] == counts[("silver", "patients")]


def test_bronze_keeps_rows_unchanged_and_stamps_lineage(spark, sf0001, refreshed):
    wh, _, _ = refreshed
    bronze = wh.read(spark, "bronze", "claims_and_billing")
    raw = read_extract(spark, sf0001, "claims_and_billing")
    assert bronze.drop(*AUDIT_COLUMNS).exceptAll(raw).count() == 0
    assert bronze.select("_layer").distinct().collect()[0][0] == "bronze"
    assert bronze.select("_ingested_at").distinct().count() == 1
    assert bronze.where(~F.col("_source_file").endswith("claims_and_billing.parquet")).count() == 0


def test_table_counts_report(spark, refreshed):
    wh, written, _ = refreshed
    report = {(r.layer, r.table_name): (r.row_count, r.column_count)
              for r in quality.table_counts(refresh.stored_tables(spark, wh)).collect()}
    assert len(report) == 24
    assert report[("bronze", "patients")][1] == 16 and report[("gold", "fact_denials")][1] == 24
    assert {k: v[0] for k, v in report.items()} == {(layer, n): c for layer, n, c in written}


def test_views_follow_replaced_tables(spark, refreshed):
    wh, _, _ = refreshed
    before = spark.table("fact_claims").count()
    sample = wh.read(spark, "gold", "fact_claims").limit(3).collect()
    shutil.copytree(wh.path("gold", "fact_claims"), wh.path("gold", "_fact_claims_copy"))
    small = spark.read.parquet(wh.path("gold", "_fact_claims_copy")).limit(3)
    wh.write(small, "gold", "fact_claims")
    assert spark.table("fact_claims").count() == 3 == len(sample) < before


def test_rerun_gives_identical_silver_and_gold(spark, sf0001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    refresh.run_full_refresh(spark, sf0001, wh)
    first = {n: wh.read(spark, "silver", n).drop("_ingested_at").collect() for n in ("patients", "denials")}
    refresh.run_full_refresh(spark, sf0001, wh)
    for n, rows in first.items():
        again = wh.read(spark, "silver", n).drop("_ingested_at")
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_missing_extract_stops_before_silver(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in list(TABLES)[1:]:
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), landing / f"{name}.parquet")
    wh = Warehouse(str(tmp_path / "wh"))
    written, checks = refresh.run_full_refresh(spark, str(landing), wh)
    outcome = {name: n for layer, name, n in written}
    assert all(layer == "bronze" for layer, _, _ in written) and checks == []
    assert outcome["patients"] is None and all(outcome[n] is not None for n in list(TABLES)[1:])
    assert not os.path.exists(wh.path("silver", "encounters"))


def test_header_check_reports_a_missing_extract(spark, sf0001, tmp_path):
    for name in list(TABLES)[1:]:
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    found = {(r.table_name, r.finding) for r in reports.landing_schema_check(spark, str(tmp_path)).collect()}
    assert found == {("patients", "missing"), *((name, "present") for name in list(TABLES)[1:])}


def test_reconcile_reports_mismatch_and_unreadable(spark, refreshed):
    wh, written, _ = refreshed
    n = dict(((layer, name), c) for layer, name, c in written)[("silver", "patients")]
    rows = refresh.reconcile(spark, wh, [("silver", "patients", n), ("silver", "patients", n + 1),
                                         ("silver", "nothing_here", 5)])
    assert [r[4] for r in rows] == ["match", "mismatch", "unreadable"]


def test_gold_builders_follow_the_declared_columns(spark, sf0001):
    from claimlake.specs import GOLD_COLUMNS
    L = DerivedLayers(spark, sf0001)
    for name, cols in GOLD_COLUMNS.items():
        assert tuple(L.gold(name).columns) == cols


def test_stored_facts_are_partitioned_and_read_in_order(spark, refreshed):
    wh, _, _ = refreshed
    from claimlake.specs import GOLD_COLUMNS
    assert os.path.isdir(wh.path("gold", "fact_claims"))
    assert any(p.startswith("claim_year=") for p in os.listdir(wh.path("gold", "fact_claims")))
    stored = wh.read(spark, "gold", "fact_claims")
    assert tuple(stored.columns) == GOLD_COLUMNS["fact_claims"]
    assert dict(stored.dtypes)["claim_year"] == "int" and dict(stored.dtypes)["claim_month"] == "int"
    assert tuple(spark.table("fact_claims").columns) == GOLD_COLUMNS["fact_claims"]
    plan = stored.where("claim_year = 2025 AND claim_month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(claim_year" in plan


def test_csv_landing_gives_the_same_silver(spark, sf0001, tmp_path):
    landing = tmp_path / "csv"
    for name in TABLES:
        (read_extract(spark, sf0001, name).coalesce(1).write
         .option("header", True).option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(str(landing / f"{name}.csv")))
    wh = Warehouse(str(tmp_path / "wh"))
    written, checks = refresh.run_full_refresh(spark, str(landing), wh, fmt="csv")
    assert len(written) == 24 and {c[4] for c in checks} == {"match"}
    L = DerivedLayers(spark, sf0001, lineage=False)
    for name in ("patients", "claims_and_billing", "procedures"):
        stored = wh.read(spark, "silver", name).drop(*AUDIT_COLUMNS)
        want = L.silver(name)
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_write_refuses_to_replace_a_folder_that_is_not_a_table(spark, tmp_path):
    from claimlake.sources.storage import write_table
    keep = tmp_path / "notes"
    keep.mkdir()
    (keep / "readme.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(keep))
    assert (keep / "readme.txt").exists()
    assert write_table(spark.range(3), str(tmp_path / "t")) == 3
    assert write_table(spark.range(5), str(tmp_path / "t")) == 5
    # A write stopped half-way leaves only Spark's temporary output; it can be redone.
    half = tmp_path / "half"
    (half / "_temporary" / "0").mkdir(parents=True)
    assert write_table(spark.range(4), str(half)) == 4


def test_refresh_restarts_after_a_stop_mid_write(spark, sf0001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    refresh.ingest_bronze(spark, sf0001, wh)
    # The stopped run had started writing silver patients and left only temporary output.
    os.makedirs(os.path.join(wh.path("silver", "patients"), "_temporary", "0"))
    written, checks = refresh.run_full_refresh(spark, sf0001, wh)
    assert len(written) == 24 and {c[4] for c in checks} == {"match"}
    L = DerivedLayers(spark, sf0001)
    assert wh.read(spark, "silver", "patients").count() == L.silver("patients").count()


def test_stored_silver_exchanges_only_rows_with_copies(spark):
    """Made-up rows: a repeated key, two rows without a key, and lab tests that are equal only once they are cleaned."""
    claims = spark.createDataFrame(
        [(str(i), f"p{i}", "10.00") for i in range(50)] + [("7", "a", "9.00"), ("7", None, "1.00"), (None, "x", "2.00"), (None, "b", "3.00")],
        "billing_id string, patient_id string, billed_amount string")
    labs = spark.createDataFrame([("1", "e", "cbc ", "5"), ("1", "e", "CBC", "5"), ("1", "e", "CBC", "6"), ("2", None, "x", None), ("2", None, "X", None)],
                                 "lab_id string, encounter_id string, test_name string, test_result string")
    for bronze, name, rows in ((claims, "claims_and_billing", 51), (labs, "lab_tests", 3)):
        stored, plain = whole_silver_table(bronze, TABLES[name]), silver_table(bronze, TABLES[name])
        assert stored.schema.names == plain.schema.names
        assert stored.exceptAll(plain).count() == 0 and stored.count() == plain.count() == rows
    alone, others = split_by_copies(claims, ["billing_id"])
    assert (alone.count(), others.count()) == (49, 5)
    assert "Exchange hashpartitioning(billing_id" not in alone._jdf.queryExecution().executedPlan().toString()


def test_layers_for_whole_tables_give_the_same_facts(spark, sf0001):
    plain, whole = (DerivedLayers(spark, sf0001, lineage=False, whole=w) for w in (False, True))
    assert plain.fact_denials.exceptAll(whole.fact_denials).count() == 0
    assert plain.fact_denials.count() == whole.fact_denials.count()
