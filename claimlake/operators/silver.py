"""Silver: typed, standardised and deduplicated tables.

Cleaning replaces the spec's columns in place and passes every other column
through, so extra extract columns survive. Rows are never filtered; only
deduplication removes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake import specs
from claimlake.functions.cleaning import (
    parse_day_first_date, parse_int, parse_iso_date, parse_money, standardize_code, trim_text,
)
from claimlake.operators.dedup import drop_repeated_rows, keep_survivor, split_by_copies
from claimlake.specs import AUDIT_COLUMNS, TableSpec


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the spec's parsers and standardisation, in one projection."""
    exprs = {}
    for c in spec.iso_dates:
        exprs[c] = parse_iso_date(c)
    for c in spec.day_first_dates:
        exprs[c] = parse_day_first_date(c)
    for c in spec.money:
        exprs[c] = parse_money(c)
    for c in spec.integers:
        exprs[c] = parse_int(c)
    for c in spec.codes:
        exprs[c] = standardize_code(c)
    for c in spec.trimmed:
        exprs[c] = trim_text(c)
    present = {c: e for c, e in exprs.items() if c in df.columns}
    return df.withColumns(present)


def deduplicate(df: DataFrame, spec: TableSpec) -> DataFrame:
    return keep_survivor(df, spec.key) if spec.key else drop_repeated_rows(df)


def silver_table(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean first, deduplicate second."""
    return deduplicate(clean(bronze, spec), spec)


def whole_silver_table(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``silver_table``, for a stored table of which every column is wanted.

    Rows that become equal are equal from the start in all columns that
    cleaning leaves alone, so only rows that share those are exchanged.
    """
    cleaned = {*spec.iso_dates, *spec.day_first_dates, *spec.money, *spec.integers, *spec.codes, *spec.trimmed}
    same = [c for c in ([spec.key] if spec.key else bronze.columns) if c not in cleaned and c not in AUDIT_COLUMNS]
    if not same:
        return silver_table(bronze, spec)
    alone, others = split_by_copies(bronze, same)
    return clean(alone, spec).unionByName(silver_table(others, spec))


def silver_patients(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.PATIENTS)


def silver_providers(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.PROVIDERS)


def silver_encounters(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.ENCOUNTERS)


def silver_claims(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.CLAIMS)


def silver_denials(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.DENIALS)


def silver_diagnoses(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.DIAGNOSES)


def silver_procedures(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.PROCEDURES)


def silver_medications(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.MEDICATIONS)


def silver_lab_tests(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, specs.LAB_TESTS)


# Reference SQL (DuckDB dialect) for the silver tables, over the raw extracts
# registered under their table names. It states the same cleaning and
# survivor rules independently of the DataFrame code above, and is used by
# the tests to check it; lineage columns are left out.

def _cleaned_sql(spec: TableSpec) -> str:
    """Every extract row with the spec's cleaning applied, before deduplication."""
    def expr(c: str) -> str:
        q = f'"{c}"'
        if c in spec.iso_dates:
            return (f"CASE WHEN regexp_full_match({q}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    f"THEN CAST(try_strptime({q}, '%Y-%m-%d') AS DATE) END")
        if c in spec.day_first_dates:
            return (f"CASE WHEN regexp_full_match({q}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
                    f"THEN CAST(try_strptime({q}, '%d-%m-%Y %H:%M') AS DATE) END")
        if c in spec.money:
            return (f"CASE WHEN regexp_full_match(trim({q}), '[+-]?[0-9]+(\\.[0-9]+)?') "
                    f"THEN TRY_CAST(trim({q}) AS DECIMAL(18,2)) END")
        if c in spec.integers:
            return f"CASE WHEN regexp_full_match(trim({q}), '-?[0-9]+') THEN TRY_CAST(trim({q}) AS INTEGER) END"
        if c in spec.codes:
            return f"upper(trim({q}))"
        if c in spec.trimmed:
            return f"trim({q})"
        return q

    return "SELECT " + ", ".join(f"{expr(c)} AS {c}" for c in spec.columns) + f" FROM {spec.name}"


def _silver_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.columns)
    if not spec.key:
        return f"SELECT DISTINCT * FROM ({_cleaned_sql(spec)})"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.columns if c != spec.key)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) "
            f"AS _rn FROM ({_cleaned_sql(spec)})) WHERE _rn = 1")


CLEANED_SQL = {name: _cleaned_sql(spec) for name, spec in specs.TABLES.items()}

SILVER_PATIENTS_SQL = _silver_sql(specs.PATIENTS)
SILVER_PROVIDERS_SQL = _silver_sql(specs.PROVIDERS)
SILVER_ENCOUNTERS_SQL = _silver_sql(specs.ENCOUNTERS)
SILVER_CLAIMS_SQL = _silver_sql(specs.CLAIMS)
SILVER_DENIALS_SQL = _silver_sql(specs.DENIALS)
SILVER_DIAGNOSES_SQL = _silver_sql(specs.DIAGNOSES)
SILVER_PROCEDURES_SQL = _silver_sql(specs.PROCEDURES)
SILVER_MEDICATIONS_SQL = _silver_sql(specs.MEDICATIONS)
SILVER_LAB_TESTS_SQL = _silver_sql(specs.LAB_TESTS)

SILVER_SQL = {
    "patients": SILVER_PATIENTS_SQL, "providers": SILVER_PROVIDERS_SQL,
    "encounters": SILVER_ENCOUNTERS_SQL, "claims_and_billing": SILVER_CLAIMS_SQL,
    "denials": SILVER_DENIALS_SQL, "diagnoses": SILVER_DIAGNOSES_SQL,
    "procedures": SILVER_PROCEDURES_SQL, "medications": SILVER_MEDICATIONS_SQL,
    "lab_tests": SILVER_LAB_TESTS_SQL,
}
