"""Data-quality reports: counts, NULL rates, formats, keys and references.

Each report is a DataFrame. Reports over several tables build one small
aggregate per table and stack them with ``unionByName``; Spark runs the
branches as one job. Wherever a report needs a join, the child side is first
aggregated by its reference value, so a hot or NULL reference collapses to
one row per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleaning import (
    DAY_FIRST_FORMAT, ISO_DATE_FORMAT, parse_day_first_date, parse_iso_date,
)
from claimlake.operators.dedup import keep_survivor
from claimlake.operators.measures import rate
from claimlake.operators.silver import CLEANED_SQL, clean
from claimlake.specs import AUDIT_COLUMNS, CLAIMS, TABLES, TableSpec

NULL_WARNING_PCT = 10.0


def _count() -> Column:
    return F.count(F.lit(1))


def _stack(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Row and column count per (layer, table)."""
    return _stack(
        df.agg(_count().alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for (layer, name), df in tables.items())


def null_rates(df: DataFrame, table: str, columns: Sequence[str],
               threshold: float = NULL_WARNING_PCT) -> DataFrame:
    """NULL count and percentage per column, from one aggregate over the table."""
    agg = df.agg(_count().alias("total_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot(["total_rows"], list(columns), "column_name", "null_count")
    pct = rate(F.col("null_count"), F.col("total_rows"))
    return long.select(
        F.lit(table).alias("table_name"), "column_name", "total_rows", "null_count",
        pct.alias("null_pct"),
        F.coalesce(pct > threshold, F.lit(False)).alias("warning"))


def null_rate_report(silver: Mapping[str, DataFrame], threshold: float = NULL_WARNING_PCT) -> DataFrame:
    """NULL rates of every date column of the silver tables; parse failures count as NULL."""
    return _stack(null_rates(df, name, TABLES[name].date_columns, threshold)
                  for name, df in silver.items() if TABLES[name].date_columns)


def trace_column(layers: Sequence[tuple[str, str, DataFrame]], column: str) -> DataFrame:
    """Type, NULL count and NULL percentage of one column in each layer, in order."""
    rows = []
    for layer, table, df in layers:
        dtype = df.schema[column].dataType.simpleString()
        rows.append(df.agg(_count().alias("row_count"),
                           F.count_if(F.col(column).isNull()).alias("null_count"))
                    .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                            F.lit(dtype).alias("data_type"), "row_count", "null_count",
                            rate(F.col("null_count"), F.col("row_count")).alias("null_pct")))
    return _stack(rows)


def date_format_check(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw date column: missing values versus present but unparseable text."""
    frames = []
    for name, raw in extracts.items():
        spec = TABLES[name]
        if not spec.date_columns:
            continue
        # Parse in the same projection as the raw value so both are counted in one pass.
        checks = raw.select(*spec.date_columns, *[
            e.alias(f"_p_{c}") for c, e in zip(spec.date_columns, _parsers(spec))])
        aggs = [_count().alias("row_count")]
        for c in spec.date_columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
                     F.count_if(F.col(c).isNotNull() & F.col(f"_p_{c}").isNull()).alias(f"{c}__bad")]
        agg = checks.agg(*aggs)
        for c in spec.date_columns:
            fmt = DAY_FIRST_FORMAT if c in spec.day_first_dates else ISO_DATE_FORMAT
            frames.append(agg.select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(fmt).alias("expected_format"), "row_count",
                F.col(f"{c}__missing").alias("missing_count"),
                F.col(f"{c}__bad").alias("unparseable_count"),
                (F.col("row_count") - F.col(f"{c}__missing") - F.col(f"{c}__bad")).alias("valid_count")))
    return _stack(frames)


def _parsers(spec: TableSpec) -> list[Column]:
    return [parse_day_first_date(c) if c in spec.day_first_dates else parse_iso_date(c)
            for c in spec.date_columns]


# Key columns checked for uniqueness: each extract's first column, plus the
# claim number that denials join on.
KEY_CHECKS = tuple((name, spec.columns[0]) for name, spec in TABLES.items()) + (
    ("claims_and_billing", "claim_id"),)


def row_fingerprints(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row, NULL-aware.

    Each column's NULL flag is hashed next to its value, so (a, NULL) and
    (NULL, a) differ; two seeds give a 128-bit fingerprint, making an
    accidental match of two different rows of one key vanishingly unlikely.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second seed"), *parts)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, NULL-key rows, distinct, repeated and conflicting keys of one column.

    One aggregation per key value carries the row count and the smallest and
    largest row fingerprint; a key conflicts when they differ. The buffers
    are fixed-width, so Spark aggregates with hashing rather than sorting.
    """
    fp1, fp2 = row_fingerprints(df.columns)
    per_key = df.groupBy(key).agg(_count().alias("rows"), F.min(fp1).alias("lo1"), F.max(fp1).alias("hi1"),
                                  F.min(fp2).alias("lo2"), F.max(fp2).alias("hi2"))
    has_key = F.col(key).isNotNull()
    differs = (F.col("lo1") != F.col("hi1")) | (F.col("lo2") != F.col("hi2"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~has_key, F.col("rows"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("rows") >= 2)).alias("repeated_keys"),
        F.count_if(has_key & differs).alias("conflicting_keys"),
    ).withColumn("is_unique", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0))


def key_uniqueness(extracts: Mapping[str, DataFrame],
                   checks: Sequence[tuple[str, str]] = KEY_CHECKS) -> DataFrame:
    """Whether each extract key column is unique, with its repeated and conflicting values."""
    return _stack(
        key_profile(extracts[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
            "null_key_rows", "distinct_keys", "repeated_keys", "conflicting_keys", "is_unique")
        for table, key in checks if table in extracts)


def conflicting_key_records(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Keys delivered with several different cleaned rows (lineage ignored)."""
    frames = []
    for name, df in bronze.items():
        spec = TABLES[name]
        if not spec.key:
            continue
        key = spec.key
        business = [c for c in df.columns if c not in AUDIT_COLUMNS]
        cleaned = clean(df.select(*business), spec).where(F.col(key).isNotNull())
        versions = cleaned.groupBy(*business).agg(_count().alias("_copies"))
        per_key = (versions.groupBy(key)
                   .agg(_count().alias("versions"), F.sum("_copies").alias("raw_rows"))
                   .where(F.col("versions") >= 2))
        frames.append(per_key.select(F.lit(name).alias("table_name"),
                                     F.col(key).alias("key_value"), "versions", "raw_rows"))
    return _stack(frames)


def silver_dedup_summary(extracts: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per extract: raw rows, silver rows and how many deduplication removed, by which rule."""
    frames = []
    for name, raw in extracts.items():
        raw_n = raw.agg(_count().alias("raw_rows"))
        silver_n = silver[name].agg(_count().alias("silver_rows"))
        both = raw_n.unionByName(silver_n, allowMissingColumns=True).agg(
            F.max("raw_rows").alias("raw_rows"), F.max("silver_rows").alias("silver_rows"))
        frames.append(both.select(
            F.lit(name).alias("table_name"), F.lit(TABLES[name].dedup_rule).alias("dedup_rule"),
            "raw_rows", "silver_rows", (F.col("raw_rows") - F.col("silver_rows")).alias("removed_rows")))
    return _stack(frames)


# Each reference between silver tables: (relation name, child, column, parent, parent key).
REFERENCES = (
    ("encounters.patient_id", "encounters", "patient_id", "patients", "patient_id"),
    ("claims_and_billing.patient_id", "claims_and_billing", "patient_id", "patients", "patient_id"),
    ("encounters.provider_id", "encounters", "provider_id", "providers", "provider_id"),
    ("claims_and_billing.encounter_id", "claims_and_billing", "encounter_id", "encounters", "encounter_id"),
    ("diagnoses.encounter_id", "diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("procedures.encounter_id", "procedures", "encounter_id", "encounters", "encounter_id"),
    ("medications.encounter_id", "medications", "encounter_id", "encounters", "encounter_id"),
    ("lab_tests.encounter_id", "lab_tests", "encounter_id", "encounters", "encounter_id"),
    ("denials.claim_id", "denials", "claim_id", "claims_and_billing", "claim_id"),
)


def reference_profile(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows, NULL references and references that match no parent key.

    ``parent_keys`` holds the parent's key values in its only column.
    """
    refs = child.groupBy(column).agg(_count().alias("_n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    joined = refs.join(keys, refs[column] == keys["_parent_key"], "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("null_reference_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("_parent_key").isNull(), F.col("_n"))),
                   F.lit(0)).alias("orphan_rows"))


def orphan_references(silver: Mapping[str, DataFrame],
                      parent_keys: Mapping[tuple[str, str], DataFrame] | None = None) -> DataFrame:
    """One row per reference; ``parent_keys`` may supply (table, key) -> key values.

    Children of the same parent are stacked (relation, value, rows) after
    each is aggregated by its reference value, and joined to the parent's
    keys once, so each parent key set is shuffled a single time however many
    tables point at it.
    """
    parent_keys = parent_keys or {}
    by_parent: dict[tuple[str, str], list] = {}
    for rel, child, col, parent, key in REFERENCES:
        by_parent.setdefault((parent, key), []).append((rel, child, col))
    frames = []
    for (parent, key), children in by_parent.items():
        refs = _stack(silver[child].groupBy(F.col(col).alias("_ref")).agg(_count().alias("_n"))
                      .withColumn("relation", F.lit(rel)) for rel, child, col in children)
        source = parent_keys.get((parent, key), silver[parent].select(key))
        keys = (source.select(F.col(source.columns[0]).alias("_parent_key"))
                .where(F.col("_parent_key").isNotNull()).distinct())
        joined = refs.join(keys, refs["_ref"] == keys["_parent_key"], "left")
        frames.append(joined.groupBy("relation").agg(
            F.sum("_n").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).alias("null_reference_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_parent_key").isNull(), F.col("_n"))),
                       F.lit(0)).alias("orphan_rows")))
    # A child table with no rows still gets its row of zeros.
    names = SparkSession.active().createDataFrame([(r[0],) for r in REFERENCES], "relation string")
    found = _stack(frames)
    return names.join(found, "relation", "left").select(
        "relation", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                      for c in ("child_rows", "null_reference_rows", "orphan_rows")])


def claim_id_fanout(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Claim numbers on several billing rows, and the denied amount they multiply."""
    shared = (claims.where(F.col("claim_id").isNotNull())
              .groupBy("claim_id").agg(_count().alias("billing_rows"))
              .where(F.col("billing_rows") >= 2))
    den = (denials.where(F.col("claim_id").isNotNull())
           .groupBy(F.col("claim_id").alias("_claim"))
           .agg(_count().alias("denial_rows"), F.sum("denied_amount").alias("_denied")))
    joined = shared.join(den, shared["claim_id"] == den["_claim"], "left")
    denial_rows = F.coalesce(F.col("denial_rows"), F.lit(0))
    extra = (F.col("billing_rows") - 1).cast("decimal(20,0)") * F.col("_denied")
    return joined.select("claim_id", "billing_rows", denial_rows.alias("denial_rows"),
                         (F.col("billing_rows") * denial_rows).alias("fact_denials_rows"),
                         extra.cast("decimal(38,2)").alias("extra_denied_amount"))


INVALID_CLAIM_COLUMNS = ("claim_billing_date", "billed_amount", "paid_amount")


def invalid_claim_values(bronze_claims: DataFrame) -> DataFrame:
    """Raw text of delivered claim values that silver could not read.

    The raw text rides along through cleaning and the survivor choice, so the
    value reported is exactly the one of the surviving row.
    """
    raw = {f"_raw_{c}": F.col(c) for c in INVALID_CLAIM_COLUMNS}
    with_raw = bronze_claims.withColumns(raw)
    cleaned = clean(with_raw, CLAIMS)
    order = [c for c in cleaned.columns if c != CLAIMS.key and not c.startswith("_raw_")
             and c not in AUDIT_COLUMNS] + [c for c in AUDIT_COLUMNS if c in cleaned.columns]
    survivors = keep_survivor(cleaned, CLAIMS.key, order)
    stacked = survivors.select("billing_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value"),
                 F.col(c).isNull().alias("unread"))
        for c in INVALID_CLAIM_COLUMNS])).alias("v"))
    return (stacked.where(F.col("v.raw_value").isNotNull() & F.col("v.unread"))
            .select("billing_id", "v.column_name", "v.raw_value"))


def encounter_claim_reconciliation(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Unbilled encounters, bills without an encounter, and encounters billed more than once."""
    enc = encounters.where(F.col("encounter_id").isNotNull()).select(
        F.col("encounter_id").alias("_enc"), F.lit(1).cast("bigint").alias("encounter_rows"))
    bills = claims.groupBy("encounter_id").agg(_count().alias("billing_rows"))
    joined = enc.join(bills, enc["_enc"] == bills["encounter_id"], "full")
    encounter_rows = F.coalesce(F.col("encounter_rows"), F.lit(0).cast("bigint"))
    billing_rows = F.coalesce(F.col("billing_rows"), F.lit(0).cast("bigint"))
    finding = (F.when(encounter_rows == 0, "no_encounter")
               .when(billing_rows == 0, "unbilled")
               .when(billing_rows >= 2, "split_billing"))
    return (joined.select(F.coalesce(F.col("_enc"), F.col("encounter_id")).alias("encounter_id"),
                          encounter_rows.alias("encounter_rows"), billing_rows.alias("billing_rows"),
                          finding.alias("finding"))
            .where(F.col("finding").isNotNull()))


def length_of_stay_consistency(encounters: DataFrame) -> DataFrame:
    """Encounters whose supplied stay disagrees with their visit and discharge dates."""
    judged = encounters.where(F.col("visit_date").isNotNull() & F.col("discharge_date").isNotNull()
                              & F.col("length_of_stay").isNotNull())
    days = F.datediff("discharge_date", "visit_date")
    return (judged.select("encounter_id", "visit_date", "discharge_date", "length_of_stay",
                          days.alias("date_days"))
            .where(F.col("length_of_stay") != F.col("date_days"))
            .withColumn("issue", F.when(F.col("date_days") < 0, "discharge_before_visit")
                        .otherwise("stay_mismatch")))


def date_dimension_coverage(dates: Sequence[tuple[str, DataFrame, str]], dim_date: DataFrame) -> DataFrame:
    """For each (label, fact, date column): NULL, covered and uncovered rows."""
    known = dim_date.select(F.col("full_date").alias("_known"))
    frames = []
    for label, fact, column in dates:
        per_date = fact.groupBy(F.col(column).alias("_d")).agg(_count().alias("_n"))
        joined = per_date.join(known, per_date["_d"] == known["_known"], "left")
        frames.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("_d").isNull(), F.col("_n"))), F.lit(0)).alias("null_dates"),
            F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("_n"))), F.lit(0)).alias("covered_rows"),
            F.coalesce(F.sum(F.when(F.col("_d").isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                       F.lit(0)).alias("uncovered_rows"),
        ).select(F.lit(label).alias("date_column"), "fact_rows", "null_dates", "covered_rows",
                 "uncovered_rows"))
    return _stack(frames)


def header_findings(table: str, found: Sequence[str]) -> list[tuple[str, str, str]]:
    """(table, column, 'present' | 'missing' | 'extra') for one delivered header."""
    expected = TABLES[table].columns
    rows = [(table, c, "present" if c in found else "missing") for c in expected]
    return rows + [(table, c, "extra") for c in found if c not in expected]


def landing_schema_check(headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compare delivered headers with the expected column lists (report only).

    Headers are file metadata (column names), not table data.
    """
    from pyspark.sql import SparkSession
    rows = [r for name, found in headers.items() for r in header_findings(name, found)]
    return SparkSession.active().createDataFrame(rows, "table_name string, column_name string, finding string")


def preview_columns(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """A handful of rows of chosen columns, in no particular order."""
    return df.select(*columns).limit(n)


# Reference SQL (DuckDB dialect) over raw extracts (by table name) and
# silver_<table> / gold tables; made runnable by ``reference_sql.standalone``.

def _null_rate_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS total_rows, "
            f"CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(100.0 * COUNT(*) FILTER (WHERE {column} IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_pct, "
            f"COALESCE(CAST(100.0 * COUNT(*) FILTER (WHERE {column} IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) > 10, false) "
            f"AS warning FROM silver_{table}")


NULL_RATE_REPORT_SQL = "\nUNION ALL\n".join(
    _null_rate_sql(name, c) for name, spec in TABLES.items() for c in spec.date_columns)


def _format_check_sql(table: str, column: str, day_first: bool) -> str:
    if day_first:
        shape, fmt, label = ("[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}", "%d-%m-%Y %H:%M",
                             DAY_FIRST_FORMAT)
    else:
        shape, fmt, label = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", ISO_DATE_FORMAT
    bad = f"{column} IS NOT NULL AND NOT (regexp_full_match({column}, '{shape}') AND try_strptime({column}, '{fmt}') IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{label}' AS expected_format, "
            f"COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS missing_count, "
            f"CAST(COUNT(*) FILTER (WHERE {bad}) AS BIGINT) AS unparseable_count, "
            f"CAST(COUNT(*) - COUNT(*) FILTER (WHERE {column} IS NULL) - COUNT(*) FILTER (WHERE {bad}) AS BIGINT) AS valid_count FROM {table}")


DATE_FORMAT_CHECK_SQL = "\nUNION ALL\n".join(
    _format_check_sql(name, c, c in spec.day_first_dates)
    for name, spec in TABLES.items() for c in spec.date_columns)


def _key_uniqueness_sql(table: str, key: str) -> str:
    cols = ", ".join(TABLES[table].columns)
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, CAST(SUM(n) AS BIGINT) AS row_count,
  CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_key_rows,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS BIGINT) AS repeated_keys,
  CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND versions >= 2) AS BIGINT) AS conflicting_keys,
  COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) = 0 AND COUNT(*) FILTER (WHERE k IS NOT NULL AND n >= 2) = 0 AS is_unique
FROM (SELECT k, SUM(c) AS n, COUNT(*) AS versions
      FROM (SELECT {key} AS k, {cols}, COUNT(*) AS c FROM {table} GROUP BY ALL) GROUP BY k)"""


KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(_key_uniqueness_sql(t, k) for t, k in KEY_CHECKS)


def _orphan_sql(rel: str, child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT '{rel}' AS relation, COUNT(*) AS child_rows, "
            f"CAST(COUNT(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_reference_rows, "
            f"CAST(COUNT(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
            f"(SELECT {key} FROM silver_{parent} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_rows "
            f"FROM silver_{child} c")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in REFERENCES)

CLAIM_ID_FANOUT_SQL = """
SELECT b.claim_id, b.billing_rows, COALESCE(d.n, 0) AS denial_rows, b.billing_rows * COALESCE(d.n, 0) AS fact_denials_rows,
       CAST((b.billing_rows - 1) * d.amount AS DECIMAL(38,2)) AS extra_denied_amount
FROM (SELECT claim_id, COUNT(*) AS billing_rows FROM silver_claims_and_billing
      WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) >= 2) b
LEFT JOIN (SELECT claim_id, COUNT(*) AS n, SUM(denied_amount) AS amount FROM silver_denials GROUP BY claim_id) d
  ON b.claim_id = d.claim_id"""

ENCOUNTER_CLAIM_RECONCILIATION_SQL = """
WITH b AS (SELECT encounter_id, COUNT(*) AS n FROM silver_claims_and_billing GROUP BY encounter_id)
SELECT e.encounter_id, 1 AS encounter_rows, COALESCE(b.n, 0) AS billing_rows,
       CASE WHEN b.n IS NULL THEN 'unbilled' ELSE 'split_billing' END AS finding
FROM silver_encounters e LEFT JOIN b ON b.encounter_id = e.encounter_id
WHERE b.n IS NULL OR b.n >= 2
UNION ALL
SELECT b.encounter_id, 0, b.n, 'no_encounter' FROM b
WHERE b.encounter_id IS NULL OR b.encounter_id NOT IN (SELECT encounter_id FROM silver_encounters
                                                       WHERE encounter_id IS NOT NULL)"""

LENGTH_OF_STAY_CONSISTENCY_SQL = """
SELECT encounter_id, visit_date, discharge_date, length_of_stay,
       CAST(discharge_date - visit_date AS INTEGER) AS date_days,
       CASE WHEN discharge_date - visit_date < 0 THEN 'discharge_before_visit' ELSE 'stay_mismatch' END AS issue
FROM silver_encounters
WHERE visit_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay IS NOT NULL
  AND length_of_stay <> discharge_date - visit_date"""


def _coverage_sql(label: str, fact: str, col: str) -> str:
    return (f"SELECT '{label}' AS date_column, COUNT(*) AS fact_rows, CAST(COUNT(*) FILTER (WHERE f.{col} IS NULL) AS BIGINT) AS null_dates, "
            f"CAST(COUNT(*) FILTER (WHERE d.full_date IS NOT NULL) AS BIGINT) AS covered_rows, "
            f"CAST(COUNT(*) FILTER (WHERE f.{col} IS NOT NULL AND d.full_date IS NULL) AS BIGINT) AS uncovered_rows "
            f"FROM {fact} f LEFT JOIN dim_date d ON f.{col} = d.full_date")


DATE_DIMENSION_COVERAGE_SQL = "\nUNION ALL\n".join([
    _coverage_sql("fact_encounters.visit_date", "fact_encounters", "visit_date"),
    _coverage_sql("fact_claims.claim_billing_date", "fact_claims", "claim_billing_date"),
    _coverage_sql("fact_denials.denial_date", "fact_denials", "denial_date"),
])

SILVER_DEDUP_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{spec.dedup_rule}' AS dedup_rule, (SELECT COUNT(*) FROM {name}) AS raw_rows, "
    f"(SELECT COUNT(*) FROM silver_{name}) AS silver_rows, "
    f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM silver_{name}) AS removed_rows"
    for name, spec in TABLES.items())


def _conflict_sql(name: str) -> str:
    spec = TABLES[name]
    return (f"SELECT '{name}' AS table_name, {spec.key} AS key_value, COUNT(*) AS versions, "
            f"CAST(SUM(n) AS BIGINT) AS raw_rows FROM (SELECT {', '.join(spec.columns)}, COUNT(*) AS n "
            f"FROM ({CLEANED_SQL[name]}) WHERE {spec.key} IS NOT NULL GROUP BY ALL) "
            f"GROUP BY {spec.key} HAVING COUNT(*) >= 2")


CONFLICTING_KEY_RECORDS_SQL = "\nUNION ALL\n".join(_conflict_sql(n) for n, s in TABLES.items() if s.key)

_CLAIM_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in CLAIMS.columns if c != CLAIMS.key)

_CLAIMS_WITH_RAW_SQL = CLEANED_SQL["claims_and_billing"].replace(
    " FROM claims_and_billing",
    ", claim_billing_date AS raw_claim_billing_date, billed_amount AS raw_billed_amount, "
    "paid_amount AS raw_paid_amount FROM claims_and_billing")

INVALID_CLAIM_VALUES_SQL = f"""
WITH cleaned AS ({_CLAIMS_WITH_RAW_SQL}),
survivors AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY {_CLAIM_ORDER}) AS rn
                             FROM cleaned) WHERE rn = 1)
SELECT billing_id, 'claim_billing_date' AS column_name, raw_claim_billing_date AS raw_value FROM survivors
WHERE raw_claim_billing_date IS NOT NULL AND claim_billing_date IS NULL
UNION ALL
SELECT billing_id, 'billed_amount', raw_billed_amount FROM survivors
WHERE raw_billed_amount IS NOT NULL AND billed_amount IS NULL
UNION ALL
SELECT billing_id, 'paid_amount', raw_paid_amount FROM survivors
WHERE raw_paid_amount IS NOT NULL AND paid_amount IS NULL"""


def _trace_sql(layer: str, table: str, source: str, dtype: str) -> str:
    return (f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{dtype}' AS data_type, COUNT(*) AS row_count, "
            f"COUNT(*) FILTER (WHERE claim_billing_date IS NULL) AS null_count, "
            f"CAST(100.0 * COUNT(*) FILTER (WHERE claim_billing_date IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) "
            f"AS null_pct FROM {source}")


TRACE_COLUMN_SQL = "\nUNION ALL\n".join([
    _trace_sql("landing", "claims_and_billing", "claims_and_billing", "string"),
    _trace_sql("bronze", "claims_and_billing", "claims_and_billing", "string"),
    _trace_sql("silver", "claims_and_billing", "silver_claims_and_billing", "date"),
    _trace_sql("gold", "fact_claims", "fact_claims", "date"),
])
