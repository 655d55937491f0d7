"""Hand-written rows with hand-computed answers for the cleaning and gold rules.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlake.functions.calendar import age_group
from claimlake.functions.cleaning import (
    parse_day_first_date, parse_int, parse_iso_date, parse_money, standardize_code, strip_label,
)
from claimlake.operators import quality
from claimlake.operators.dedup import drop_repeated_rows, keep_survivor
from claimlake.operators.silver import silver_table
from claimlake.specs import DIAGNOSES, PATIENTS, TABLES


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_day_first_dates(spark):
    got = _one_col(spark, ["06-02-2025 00:00", "01-05-2025 00:00", "23-02-2025 00:00"], parse_day_first_date)
    assert got == [dt.date(2025, 2, 6), dt.date(2025, 5, 1), dt.date(2025, 2, 23)]


def test_bad_day_first_dates_are_null(spark):
    got = _one_col(spark, ["31-02-2025 00:00", "06-02-2025", "n/a", None, "2025-02-06 10:00",
                           "6-2-2025 00:00", "06-02-2025 24:00", ""], parse_day_first_date)
    assert got == [None] * 8


def test_iso_dates_exact_shape_only(spark):
    got = _one_col(spark, ["2024-01-05", "1900-01-01", "2025-02-29", "2024-1-5", " 2024-01-05",
                           "03/14/1975", "19850612", "", "2025-13-01"], parse_iso_date)
    assert got == [dt.date(2024, 1, 5), dt.date(1900, 1, 1)] + [None] * 7


def test_money(spark):
    got = _one_col(spark, ["1.005", " 7.5 ", "$1,200", "NaN", "", "-2.345", "1e3", "\t5", None],
                   parse_money)
    assert got == [Decimal("1.01"), Decimal("7.50"), None, None, None, Decimal("-2.35"), None, None, None]


def test_integers(spark):
    got = _one_col(spark, ["34", " 42", "34.5", "N/A", "unknown", "-1", "", None], parse_int)
    assert got == [34, 42, None, None, None, -1, None, None]


def test_codes_keep_tabs_and_blank_becomes_empty(spark):
    got = _one_col(spark, ["\tmale", "  ", " female ", "xadropraceë"], standardize_code)
    assert got == ["\tMALE", "", "FEMALE", "XADROPRACEË"]


def test_strip_label_is_case_and_whitespace_blind(spark):
    assert _one_col(spark, [" Critical\t", "ABNORMAL", None], strip_label) == ["critical", "abnormal", None]


def test_age_bounds(spark):
    got = _one_col(spark, [-1, 17, 18, 34, 35, 49, 50, 64, 65, None],
                   lambda c: age_group(c.cast("int")))
    assert got == ["Under 18", "Under 18", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+", "65+"]


def _patients(spark, rows):
    cols = ", ".join(f"{c} string" for c in PATIENTS.columns)
    return spark.createDataFrame(rows, cols)


def _patient(pid, gender="Female", age="40", **kw):
    base = dict(patient_id=pid, first_name="Ana", last_name="Diaz", dob="1985-01-01", age=age, gender=gender,
                ethnicity="Hispanic", insurance_type="Medicare", marital_status="Single", city="Kajo",
                state="CA", zip="02134", registration_date="2020-01-01")
    base.update(kw)
    return tuple(base[c] for c in PATIENTS.columns)


def test_conflicting_key_keeps_smallest_version_under_any_partitioning(spark):
    rows = [_patient("P1", "MALE"), _patient("P1", "FEMALE"), _patient("P2")]
    for n in (1, 3, 7):
        df = _patients(spark, rows).repartition(n)
        out = silver_table(df, PATIENTS).where("patient_id = 'P1'").select("gender").collect()
        assert [r.gender for r in out] == ["FEMALE"]


def test_null_keys_collapse_to_one_row(spark):
    out = silver_table(_patients(spark, [_patient(None), _patient(None, "Male")]), PATIENTS)
    assert out.count() == 1


def test_survivor_prefers_values_over_nulls(spark):
    out = silver_table(_patients(spark, [_patient("P1", None), _patient("P1", "male")]), PATIENTS)
    assert out.select("gender").first().gender == "MALE"


def test_untouched_columns_pass_through(spark):
    out = silver_table(_patients(spark, [_patient("P1", state=" ca", zip="02134")]), PATIENTS).first()
    assert (out.state, out.zip) == (" ca", "02134")


def test_whole_row_dedup_after_cleaning(spark):
    cols = ", ".join(f"{c} string" for c in DIAGNOSES.columns)
    df = spark.createDataFrame([("D1", "E1", " dx1", "Flu", "Yes"), ("D1", "E1", "DX1", "Flu", "Yes"),
                                ("D1", "E1", "DX2", "Flu", "Yes")], cols)
    out = silver_table(df, DIAGNOSES)
    assert sorted(r.diagnosis_code for r in out.collect()) == ["DX1", "DX2"]


def test_dedup_is_idempotent(spark, odd):
    from claimlake.plans.layers import DerivedLayers
    L = DerivedLayers(spark, odd)
    for name in ("patients", "diagnoses"):
        once = L.silver(name)
        spec = TABLES[name]
        twice = keep_survivor(once, spec.key) if spec.key else drop_repeated_rows(once)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _claims(spark, rows):
    cols = ", ".join(f"{c} string" for c in TABLES["claims_and_billing"].columns)
    return silver_table(spark.createDataFrame(rows, cols), TABLES["claims_and_billing"])


def _claim(bid, pid="P1", cid="C1", billed="100", paid="40", status="Paid"):
    return (bid, pid, "E1", cid, "Aetna", "Cash", "01-02-2025 10:00", billed, paid, status, None)


def _denials(spark, rows):
    cols = ", ".join(f"{c} string" for c in TABLES["denials"].columns)
    return silver_table(spark.createDataFrame(rows, cols), TABLES["denials"])


def _denial(did, cid="C1", filed="Yes", outcome="Paid"):
    return (did, cid, "DR01", "Missing auth", "50", "2025-02-10", filed, "Approved", "2025-03-01", outcome)


def test_null_threshold(spark):
    df = spark.createDataFrame([(None if i < 2 else "x",) for i in range(10)], "a string")
    one = spark.createDataFrame([(None if i < 1 else "x",) for i in range(10)], "a string")
    empty = spark.createDataFrame([], "a string")
    got = [quality.null_rates(d, "t", ["a"]).first() for d in (one, df, empty)]
    assert [(r.null_pct, r.warning) for r in got] == [(10.0, False), (20.0, True), (None, False)]


def test_date_incident_is_visible(spark):
    """Day-first text parsed as ISO is all NULL, and the NULL-rate check flags it."""
    df = spark.createDataFrame([("06-02-2025 00:00",), ("23-02-2025 00:00",)], "d string")
    wrong = df.select(parse_iso_date("d").alias("d"))
    row = quality.null_rates(wrong, "claims", ["d"]).first()
    assert (row.null_pct, row.warning) == (100.0, True)
