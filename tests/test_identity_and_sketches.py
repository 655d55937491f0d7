"""Identity resolution against brute-force union-find; sketches against exact answers."""

import math
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from claimlake.operators import identity, sketches
from claimlake.plans.layers import DerivedLayers


def _brute_force_groups(rows):
    """Union-find over all pairs -- fine for test-sized inputs only."""
    def norm(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[3] is None or a[4] is None or a[3] != b[3] or a[4] != b[4]:
                continue
            fa, fb, la, lb = norm(a[1]), norm(b[1]), norm(a[2]), norm(b[2])
            if (fa is not None and fa == fb) or (la is not None and la == lb):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(g), len(g)) for g in groups.values() for pid in g}


def test_identity_resolution_made_up_records(spark):
    # Made-up patients: retyped names (case, padding, decomposed accents,
    # sharp s), a chain linking three records, and non-matches.
    rows = [
        ("P1", "José", "García", "1980-01-01", "02134"),
        ("P2", " JOSÉ ", "Garcia Lopez", "1980-01-01", "02134"),
        ("P3", "Maria", "GARCIA LOPEZ", "1980-01-01", "02134"),
        ("P4", "Strauß", "Weiss", "1975-05-05", "90210"),
        ("P5", "STRAUSS", "Other", "1975-05-05", "90210"),
        ("P6", "Ana", "Diaz", None, "90210"),
        ("P7", "Ana", "Diaz", "1990-02-02", None),
        ("P8", "Ana", "Diaz", "1990-02-02", "11111"),
    ]
    df = spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, dob string, zip string")
    got = {r.patient_id: (r.person_id, r.group_size) for r in identity.patient_identity_resolution(df).collect()}
    assert got == _brute_force_groups(rows)
    assert got["P3"] == ("P1", 3) and got["P5"] == ("P4", 2) and got["P6"] == ("P6", 1)


def test_identity_resolution_on_odd_sample(spark, odd):
    pats = DerivedLayers(spark, odd).silver("patients")
    got = {r.patient_id: (r.person_id, r.group_size)
           for r in identity.patient_identity_resolution(pats).collect()}
    rows = [tuple(r) for r in pats.where("patient_id is not null")
            .select("patient_id", "first_name", "last_name", F.col("dob").cast("string"), "zip").collect()]
    want = _brute_force_groups_blocked(rows)
    assert got == want


def _brute_force_groups_blocked(rows):
    blocks = {}
    for r in rows:
        blocks.setdefault((r[3], r[4]), []).append(r)
    out = {}
    for block in blocks.values():
        out.update(_brute_force_groups(block))
    return out


def test_approx_distinct_within_five_percent(spark, sf001):
    fc = DerivedLayers(spark, sf001).fact_claims
    got = {r.insurance_provider: r.approx_patients for r in sketches.approx_distinct_patients_by_payer(fc).collect()}
    exact = {r.insurance_provider: r.n for r in fc.groupBy("insurance_provider")
             .agg(F.count_distinct("patient_id").alias("n")).collect()}
    for payer, n in exact.items():
        assert abs(got[payer] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    fc = DerivedLayers(spark, sf001).fact_claims
    got = {r.insurance_provider: r for r in sketches.approx_billed_quantiles(fc).collect()}
    values = {}
    for r in fc.where("billed_amount is not null").select("insurance_provider", "billed_amount").collect():
        values.setdefault(r.insurance_provider, []).append(float(r.billed_amount))

    def exact(xs, f):
        f = min(max(f, 0.0), 1.0)
        k = max(math.ceil(f * len(xs)), 1)
        return xs[k - 1]
    for payer, xs in values.items():
        xs.sort()
        for q, v in ((0.5, got[payer].approx_median), (0.9, got[payer].approx_p90), (0.99, got[payer].approx_p99)):
            assert exact(xs, q - 0.01) <= v <= exact(xs, q + 0.01)


def test_frequent_codes(spark, sf001):
    procs = DerivedLayers(spark, sf001).silver("procedures")
    n = procs.count()
    got = {r.procedure_code: r.approx_count for r in sketches.approx_frequent_procedure_codes(procs).collect()}
    exact = {r.procedure_code: r["count"] for r in procs.groupBy("procedure_code").count().collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[code] - c) <= 0.001 * n
    assert all(exact[c] >= 0.009 * n for c in got)


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    fc = DerivedLayers(spark, sf001).fact_claims
    a = sketches.sampled_claims_audit(fc)
    b = sketches.sampled_claims_audit(fc.repartition(5))
    assert sorted(r.billing_id for r in a.collect()) == sorted(r.billing_id for r in b.collect())
    sizes = {r.insurance_provider: r["count"] for r in a.groupBy("insurance_provider").count().collect()}
    for r in fc.groupBy("insurance_provider").count().collect():
        n = r["count"]
        k = sizes.get(r.insurance_provider, 0)
        slack = 4 * math.sqrt(n * 0.0099) + 1
        assert n / 100 - slack <= k <= n / 100 + slack


def test_exact_percentiles_brute_force(spark, odd):
    from claimlake.operators import kpis
    fc = DerivedLayers(spark, odd).fact_claims
    got = {r.insurance_provider: r for r in kpis.billed_amount_percentiles(fc).collect()}
    values = {}
    for r in fc.where("billed_amount is not null").collect():
        values.setdefault(r.insurance_provider, []).append(Decimal(r.billed_amount))

    def pct(xs, p):
        pos = p * (len(xs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return float(xs[lo]) + (float(xs[hi]) - float(xs[lo])) * (pos - lo)
    for payer, xs in values.items():
        xs.sort()
        assert got[payer].claim_count == len(xs)
        assert math.isclose(got[payer].median_billed, pct(xs, 0.5), rel_tol=1e-9)
        assert math.isclose(got[payer].p90_billed, pct(xs, 0.9), rel_tol=1e-9)
