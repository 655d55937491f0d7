"""The daily refresh: landing -> bronze -> silver -> gold -> serving views.

Every stage replaces whole tables and reads only the previous layer, so a
stopped run started again converges to the same tables; no stage ever
overwrites a path its own plan reads. Row counts are observed while writing
and checked afterwards by re-reading each stored table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.operators import gold
from claimlake.operators.bronze import load_time, with_audit_columns
from claimlake.operators.quality import header_findings
from claimlake.operators.silver import whole_silver_table
from claimlake.plans.parallel import run_each as _each
from claimlake.sources.extracts import read_extract
from claimlake.sources.storage import Warehouse, try_count
from claimlake.specs import GOLD_TABLES, SERVING_VIEWS, TABLES

log = logging.getLogger(__name__)

INGEST_SCHEMA = "table_name string, status string, row_count bigint, error string"
COUNT_SCHEMA = "table_name string, row_count bigint"
LAYER_COUNT_SCHEMA = "layer string, table_name string, row_count bigint"
RECONCILE_SCHEMA = ("layer string, table_name string, expected_rows bigint, actual_rows bigint, "
                    "status string")


def ingest_bronze(spark: SparkSession, landing: str, warehouse: Warehouse,
                  tables: Iterable[str] = TABLES, fmt: str = "parquet",
                  loaded_at: dt.datetime | None = None) -> list[tuple]:
    """Land each extract as a bronze table; a failed extract is recorded, the rest continue."""
    loaded_at = loaded_at or load_time()

    def land(name: str) -> tuple:
        try:
            raw = read_extract(spark, landing, name, fmt)
            # The header is checked before anything is written; differences are
            # reported, never rejected, and extra columns pass through.
            odd = [(c, f) for _, c, f in header_findings(name, raw.columns) if f != "present"]
            if odd:
                log.warning("extract %s header differs from the expected columns: %s", name, odd)
            df = with_audit_columns(raw, loaded_at)
            return (name, "loaded", warehouse.write(df, "bronze", name), None)
        except Exception as exc:  # reported per table by design
            return (name, "failed", None, f"{type(exc).__name__}: {exc}")
    return _each(tables, land)


def bronze_ingest(spark: SparkSession, landing: str, warehouse: Warehouse,
                  tables: Iterable[str] = TABLES, fmt: str = "parquet") -> DataFrame:
    return spark.createDataFrame(ingest_bronze(spark, landing, warehouse, tables, fmt), INGEST_SCHEMA)


def refresh_silver(spark: SparkSession, warehouse: Warehouse,
                   tables: Iterable[str] = TABLES) -> list[tuple]:
    """Rebuild silver from stored bronze; a failure stops the run with its error."""
    def rebuild(name: str) -> tuple:
        cleaned = whole_silver_table(warehouse.read(spark, "bronze", name), TABLES[name])
        return (name, warehouse.write(cleaned, "silver", name))
    return _each(tables, rebuild)


def silver_refresh(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.createDataFrame(refresh_silver(spark, warehouse), COUNT_SCHEMA)


def register_silver_views(spark: SparkSession, warehouse: Warehouse) -> None:
    """Expose the nine silver tables to SQL under their extract names."""
    for name in TABLES:
        warehouse.read(spark, "silver", name).createOrReplaceTempView(name)


def build_gold(spark: SparkSession, name: str, by_month: bool = False) -> DataFrame:
    """One gold table from the registered silver views; facts can come gathered by month, as they are stored."""
    t = spark.table
    builders = {
        "dim_patient": lambda: gold.dim_patient(t("patients")),
        "dim_provider": lambda: gold.dim_provider(t("providers")),
        "dim_date": lambda: gold.dim_date(t("encounters")),
        "fact_encounters": lambda: gold.fact_encounters(t("encounters"), t("patients"), by_month),
        "fact_claims": lambda: gold.fact_claims(t("claims_and_billing"), t("patients"), by_month),
        "fact_denials": lambda: gold.fact_denials(t("denials"), t("claims_and_billing"), t("patients"), by_month),
    }
    return builders[name]()


def refresh_gold(spark: SparkSession, warehouse: Warehouse,
                 tables: Sequence[str] = GOLD_TABLES) -> list[tuple]:
    register_silver_views(spark, warehouse)
    return _each(tables, lambda name: (name, warehouse.write(build_gold(spark, name, by_month=True), "gold", name, gathered=True)))


def gold_refresh(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.createDataFrame(refresh_gold(spark, warehouse), COUNT_SCHEMA)


def publish_views(spark: SparkSession, warehouse: Warehouse,
                  views: Sequence[str] = SERVING_VIEWS) -> list[tuple]:
    """Create or replace one view per gold table over its stored path.

    The view holds only the query text, so it re-reads the folder each time
    and always shows the table's current contents.
    """
    for name in views:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {warehouse.select_sql('gold', name)}")
    return _each(views, lambda name: (name, spark.table(name).count()))


def publish_serving_views(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.createDataFrame(publish_views(spark, warehouse), "view_name string, row_count bigint")


def reconcile(spark: SparkSession, warehouse: Warehouse,
              expected: Iterable[tuple[str, str, int | None]]) -> list[tuple]:
    """Re-read each written table and compare with the count recorded at write time."""
    def check(item: tuple) -> tuple:
        layer, name, want = item
        got = try_count(spark, warehouse.path(layer, name), warehouse.fmt)
        status = "unreadable" if got is None else ("match" if got == want else "mismatch")
        return (layer, name, want, got, status)
    return _each(expected, check)


def reconcile_counts(spark: SparkSession, warehouse: Warehouse,
                     expected: Iterable[tuple[str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame(reconcile(spark, warehouse, expected), RECONCILE_SCHEMA)


def run_full_refresh(spark: SparkSession, landing: str, warehouse: Warehouse,
                     fmt: str = "parquet") -> tuple[list[tuple], list[tuple]]:
    """Bronze, silver, gold and views in order; returns (tables written, reconciliation).

    If any extract fails, the run stops before silver, leaving silver and gold
    as they were: the written list then holds only bronze outcomes (row count
    None for a failed extract) and the reconciliation is empty.
    """
    bronze = ingest_bronze(spark, landing, warehouse, TABLES, fmt)
    written = [("bronze", name, n) for name, _, n, _ in bronze]
    failed = {name: error for name, status, _, error in bronze if status == "failed"}
    if failed:
        log.error("refresh stopped before silver; extracts that failed: %s", failed)
        return written, []
    written += [("silver", name, n) for name, n in refresh_silver(spark, warehouse)]
    written += [("gold", name, n) for name, n in refresh_gold(spark, warehouse)]
    publish_views(spark, warehouse)
    return written, reconcile(spark, warehouse, written)


def full_refresh(spark: SparkSession, landing: str, warehouse: Warehouse, fmt: str = "parquet") -> DataFrame:
    """The daily refresh; one row per table written (24 when everything succeeds)."""
    written, checks = run_full_refresh(spark, landing, warehouse, fmt)
    bad = [c for c in checks if c[4] != "match"]
    if bad:
        raise RuntimeError(f"stored counts do not match what was written: {bad}")
    return spark.createDataFrame(written, LAYER_COUNT_SCHEMA)


def stored_tables(spark: SparkSession, warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    out = {}
    for layer in ("bronze", "silver"):
        for name in TABLES:
            out[(layer, name)] = warehouse.read(spark, layer, name)
    for name in GOLD_TABLES:
        out[("gold", name)] = warehouse.read(spark, "gold", name)
    return out


# Reference SQL (DuckDB dialect) for what each load reports, over raw
# extracts (by table name), silver_<table> and gold tables; made runnable by
# ``claimlake.operators.reference_sql.standalone``.

_GOLD_COLUMNS = {"dim_patient": 14, "dim_provider": 8, "dim_date": 8, "fact_encounters": 23,
                 "fact_claims": 22, "fact_denials": 24}


def _counts_sql(rows: list[tuple[str, ...]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT {', '.join(r)}" for r in rows)


BRONZE_INGEST_SQL = _counts_sql([
    (f"'{n}' AS table_name", "'loaded' AS status", f"(SELECT COUNT(*) FROM {n}) AS row_count",
     "CAST(NULL AS VARCHAR) AS error") for n in TABLES])

SILVER_REFRESH_SQL = _counts_sql([
    (f"'{n}' AS table_name", f"(SELECT COUNT(*) FROM silver_{n}) AS row_count") for n in TABLES])

INCREMENTAL_SILVER_MERGE_SQL = SILVER_REFRESH_SQL

GOLD_REFRESH_SQL = _counts_sql([
    (f"'{n}' AS table_name", f"(SELECT COUNT(*) FROM {n}) AS row_count") for n in GOLD_TABLES])

PUBLISH_SERVING_VIEWS_SQL = _counts_sql([
    (f"'{n}' AS view_name", f"(SELECT COUNT(*) FROM {n}) AS row_count") for n in SERVING_VIEWS])

_LAYER_ROWS = ([("bronze", n, n, len(TABLES[n].columns) + 3) for n in TABLES]
               + [("silver", n, f"silver_{n}", len(TABLES[n].columns) + 3) for n in TABLES]
               + [("gold", n, n, _GOLD_COLUMNS[n]) for n in GOLD_TABLES])

FULL_REFRESH_SQL = _counts_sql([
    (f"'{layer}' AS layer", f"'{name}' AS table_name", f"(SELECT COUNT(*) FROM {src}) AS row_count")
    for layer, name, src, _ in _LAYER_ROWS])

TABLE_COUNTS_SQL = _counts_sql([
    (f"'{layer}' AS layer", f"'{name}' AS table_name", f"(SELECT COUNT(*) FROM {src}) AS row_count",
     f"{cols} AS column_count") for layer, name, src, cols in _LAYER_ROWS])

RECONCILE_COUNTS_SQL = _counts_sql([
    (f"'{layer}' AS layer", f"'{name}' AS table_name", f"(SELECT COUNT(*) FROM {src}) AS expected_rows",
     f"(SELECT COUNT(*) FROM {src}) AS actual_rows", "'match' AS status")
    for layer, name, src, _ in _LAYER_ROWS])

LANDING_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, COALESCE(e.column_name, f.column_name) AS column_name,
       CASE WHEN f.column_name IS NULL THEN 'missing' WHEN e.column_name IS NULL THEN 'extra' ELSE 'present' END
         AS finding
FROM (SELECT unnest([{', '.join(f"'{c}'" for c in TABLES[n].columns)}]) AS column_name) e
FULL JOIN (SELECT column_name FROM (DESCRIBE {n})) f ON e.column_name = f.column_name"""
    for n in TABLES)
