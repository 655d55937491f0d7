"""Cases that once broke the stored warehouse: missing dates, empty extracts, odd headers, merges after a refresh."""

from decimal import Decimal

from claimlake.functions.cleaning import parse_int, parse_money
from claimlake.operators import kpis
from claimlake.operators.components import connected_components
from claimlake.plans import reports
from claimlake.plans.layers import DerivedLayers
from claimlake.plans.refresh import refresh_gold, run_full_refresh
from claimlake.sources.extracts import read_extract, read_extract_file
from claimlake.specs import TABLES


def _land(spark, source, folder, change):
    """The extracts of a sample, each passed through ``change``."""
    for name in TABLES:
        change(name, read_extract(spark, source, name)).write.parquet(f"{folder}/{name}.parquet")


def test_numbers_before_a_line_end_are_not_numbers(spark):
    row = spark.createDataFrame([("12.5\n", "7\n", "12.5", "7")], "a string, b string, c string, d string").select(
        parse_money("a"), parse_int("b"), parse_money("c"), parse_int("d")).first()
    assert tuple(row) == (None, None, Decimal("12.50"), 7)


def test_header_names_may_hold_dots_and_backticks(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "`note.1` int, `a``b` int").write.parquet(str(tmp_path / "t"))
    assert read_extract_file(spark, str(tmp_path / "t")).first().asDict() == {"note.1": "1", "a`b": "2"}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(400)] + [(900, 901), (5, 5), (None, 7)], "a int, b int")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 401)} | {901: 900}


def test_component_search_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_recovery_rate_is_zero_where_nothing_came_back(spark):
    rows = [("P", "DR01", "YES", "WRITTEN OFF", Decimal("10.00")), ("Q", "DR01", "YES", "PAID", Decimal("5.00")),
            ("Q", "DR01", "NO", None, Decimal("15.00"))]
    facts = spark.createDataFrame(rows, "insurance_provider string, denial_reason_code string, appeal_filed string, "
                                        "final_outcome string, denied_amount decimal(18,2)")
    found = {r.insurance_provider: (r.recovered_amount, float(r.recovery_rate)) for r in kpis.denial_recovery(facts).collect()}
    assert found["P"] == (0, 0.0) and found["Q"][0] == 5 and found["Q"][1] in (0.25, 25.0)


def test_sliced_measures_add_up(spark, odd):
    rows = reports.slice_measures(spark, odd).toPandas()
    fact = DerivedLayers(spark, odd).fact_encounters.where("visit_type = 'INPATIENT'")
    assert rows["encounter_count"].sum() == fact.count() and "Unknown" in set(rows["age_group"])
    assert not rows.duplicated(["specialty", "age_group"]).any() and rows["readmission_rate"].between(0, 100).all()


def test_encounter_measures_per_attribute(spark):
    visits = spark.createDataFrame([("ICU", "YES", 4), ("ICU", "NO", None), ("ICU", None, 1), ("ICU", "YES", 1), (None, "NO", None)],
                                   "department string, readmitted_flag string, length_of_stay int")
    rates = {tuple(r) for r in kpis.readmission_rate(visits, by=["department"]).collect()}
    assert rates == {("ICU", 4, 2, 50.0), (None, 1, 0, 0.0)}
    assert {tuple(r) for r in kpis.average_length_of_stay(visits, by=["department"]).collect()} == {("ICU", 3, 2.0), (None, 0, None)}
    assert [tuple(r) for r in kpis.readmission_rate(visits).collect()] == [(5, 2, 40.0)]
    assert [tuple(r) for r in kpis.average_length_of_stay(visits.limit(0)).collect()] == [(0, None)]
