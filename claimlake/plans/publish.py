"""Audited publication of gold: report users see a new build only once it has passed every check, and then all of it at once.

Builds lie beside each other, ``published/<table>/build=<number>``. The serving
views show the build that the small table ``published/current`` names last.
Publishing a build adds one row to it, in one file, so all views switch in the
same moment and none ever shows a half-written table. Builds that failed their
audit stay where they are, for inspection; no view reads them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.quality import NULL_WARNING_PCT
from claimlake.plans.layers import Layers, StoredLayers
from claimlake.plans.parallel import run_each
from claimlake.sources.storage import Warehouse, write_table
from claimlake.specs import GOLD_COLUMNS, GOLD_TABLES, SERVING_VIEWS

AUDIT_SCHEMA = "check_name string, table_name string, observed double, expected double, passed boolean, published boolean"
#: The silver table whose rows a gold table has to match in number.
SOURCES = {"dim_patient": "patients", "dim_provider": "providers", "fact_encounters": "encounters",
           "fact_claims": "claims_and_billing", "fact_denials": "denials"}
#: The date of each fact that reports are filtered by.
FACT_DATES = {"fact_encounters": "visit_date", "fact_claims": "claim_billing_date", "fact_denials": "denial_date"}


class _SilverOnly(StoredLayers):
    """Stored silver, with gold built from it."""

    gold = Layers.gold


def _root(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root.rstrip('/')}/published/{name}"


def _audit(spark: SparkSession, layers: Layers, build: int, warehouse: Warehouse) -> list[tuple]:
    """``(check, table, observed, expected, passed)`` for every check of a build."""
    def check(name: str) -> list[tuple]:
        date = FACT_DATES.get(name)
        stored = spark.read.format(warehouse.fmt).load(f"{_root(warehouse, name)}/build={build}")
        rows, missing = stored.agg(F.count(F.lit(1)), F.count_if(F.col(date).isNull()) if date else F.lit(0)).first()
        if name == "dim_date":
            expected = layers.silver("encounters").agg(F.count_distinct("visit_date")).first()[0]
        else:
            expected = layers.silver(SOURCES[name]).count()
        # A claim number may stand on several bills, so denials may gain rows but never lose any.
        found = [("row_count", name, float(rows), float(expected), rows == expected or (name == "fact_denials" and rows > expected))]
        if date:
            share = 100.0 * missing / rows if rows else None
            found.append(("null_dates", name, share, NULL_WARNING_PCT, share is None or share <= NULL_WARNING_PCT))
        return found
    return [row for found in run_each(GOLD_TABLES, check) for row in found]


def audited_publish(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build gold from stored silver, audit it and publish it if all checks pass; one row per check.

    The views are created with the first publication. If they showed tables of
    another kind before, that one time they change one after the other.
    """
    layers, build = _SilverOnly(spark, warehouse), time.time_ns() // 1000
    run_each(GOLD_TABLES, lambda name: write_table(layers.gold(name), f"{_root(warehouse, name)}/build={build}", warehouse.fmt))
    checks = _audit(spark, layers, build, warehouse)
    passed = all(c[4] for c in checks)
    if passed:
        current = _root(warehouse, "current")
        spark.createDataFrame([(build,)], "build bigint").coalesce(1).write.format(warehouse.fmt).mode("append").save(current)
        for name in SERVING_VIEWS:
            query = (f"SELECT {', '.join(GOLD_COLUMNS[name])} FROM {warehouse.fmt}.`{_root(warehouse, name)}` "
                     f"WHERE build = (SELECT max(build) FROM {warehouse.fmt}.`{current}`)")
            if not spark.catalog.tableExists(name) or query not in spark.sql(f"SHOW CREATE TABLE {name}").first()[0]:
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.createDataFrame([(*c, passed) for c in checks], AUDIT_SCHEMA)
