"""Property tests: parsers against a plain-Python statement of the rules, and invariants."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.functions.cleaning import parse_day_first_date, parse_iso_date, parse_money
from claimlake.functions.keys import spread_null_key
from claimlake.operators import kpis
from claimlake.plans.layers import DerivedLayers


def money_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def iso_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def day_first_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}", s):
        return None
    try:
        dt.datetime(int(s[6:10]), int(s[3:5]), int(s[:2]), int(s[11:13]), int(s[14:16]))
        return dt.date(int(s[6:10]), int(s[3:5]), int(s[:2]))
    except ValueError:
        return None


digits = st.text("0123456789", min_size=1, max_size=8)
money_text = st.one_of(
    st.builds(lambda sign, a, b, pad: f"{pad}{sign}{a}{'.' + b if b else ''}{pad}",
              st.sampled_from(["", "-", "+"]), digits, st.one_of(st.just(""), digits), st.sampled_from(["", " ", "  "])),
    st.text(" $,.0123456789eENa-\t", max_size=10), st.none())
iso_text = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text("0123456789-/ ", max_size=11), st.none())
day_first_text = st.one_of(
    st.builds(lambda d, m, y, h, mi: f"{d:02d}-{m:02d}-{y:04d} {h:02d}:{mi:02d}",
              st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100), st.integers(0, 25), st.integers(0, 61)),
    st.text("0123456789-: ", max_size=17), st.none())


def _check(spark, values, expr, rule):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(expr(F.col("s"))).collect()]
    assert got == [rule(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=60))
def test_money_rule(spark, values):
    _check(spark, values, parse_money, money_rule)


@settings(max_examples=5, deadline=None)
@given(st.lists(iso_text, min_size=1, max_size=60))
def test_iso_date_rule(spark, values):
    _check(spark, values, parse_iso_date, iso_rule)


@settings(max_examples=5, deadline=None)
@given(st.lists(day_first_text, min_size=1, max_size=60))
def test_day_first_rule(spark, values):
    _check(spark, values, parse_day_first_date, day_first_rule)


def test_group_totals_add_up_to_the_summary(spark, odd):
    L = DerivedLayers(spark, odd)
    summary = kpis.claims_summary(L.fact_claims, L.fact_denials).first()
    by_payer = kpis.billed_by_payer(L.fact_claims).agg(F.sum("total_billed"), F.sum("claim_count")).first()
    assert (by_payer[0], by_payer[1]) == (summary.total_billed, summary.claim_count)
    denied = kpis.denied_by_payer(L.fact_denials).agg(F.sum("denial_count")).first()[0]
    assert denied == summary.denial_count
    shares = kpis.claims_by_age_group(L.fact_claims).agg(F.sum("share")).first()[0]
    assert abs(shares - 100.0) < 1e-9


def test_null_keys_are_spread_over_partitions(spark):
    """A third of rows without a reference must not all land in one shuffle partition."""
    n = 30_000
    rows = spark.range(n).select(F.col("id").cast("string").alias("row_id"),
                                 F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(
                                     F.concat(F.lit("P"), (F.col("id") % 1000).cast("string"))).alias("ref"))
    spread = rows.repartition(16, spread_null_key(F.col("ref"), "row_id"))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * n / 16
    plain = rows.repartition(16, F.col("ref"))
    assert max(r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()) >= n / 3


def test_row_fingerprints_tell_null_positions_apart(spark):
    from claimlake.operators.quality import key_profile, row_fingerprints
    df = spark.createDataFrame([("K", "a", None), ("K", None, "a"), ("J", "x", "y"), ("J", "x", "y")],
                               "k string, b string, c string")
    fp1, fp2 = row_fingerprints(["b", "c"])
    got = [(r[0], r[1]) for r in df.select(fp1, fp2).collect()]
    assert got[0] != got[1] and got[2] == got[3]
    row = key_profile(df, "k").first()
    assert (row.repeated_keys, row.conflicting_keys, row.is_unique) == (2, 1, False)


def test_slice_measures_equals_hand_written_grouping(spark, odd):
    from claimlake.operators.measures import slice_measures
    fc = DerivedLayers(spark, odd).fact_claims
    got = slice_measures(fc, {"billed": F.sum("billed_amount"), "claims": F.count(F.lit(1))},
                         by=["insurance_provider", "gender"], where=F.col("claim_status") == "DENIED")
    want = (fc.where("claim_status = 'DENIED'").groupBy("insurance_provider", "gender")
            .agg(F.sum("billed_amount").alias("billed"), F.count(F.lit(1)).alias("claims")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    total = slice_measures(fc, {"claims": F.count(F.lit(1))}).first().claims
    assert total == fc.count()
