"""Bronze, silver and gold as lazily derived DataFrames.

``DerivedLayers`` builds every layer straight from a landing folder of
extracts, without writing anything: a report over gold is then one Spark
plan from the raw scan to the aggregate, and Catalyst prunes every column
the report does not use. ``StoredLayers`` reads the same layers from a
warehouse that a refresh has written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from claimlake.operators.bronze import load_time, with_audit_columns
from claimlake.operators.silver import silver_table, whole_silver_table
from claimlake.sources.extracts import read_extract
from claimlake.sources.storage import Warehouse
from claimlake.specs import TABLES


class Layers:
    """Common gold construction over whatever provides silver tables."""

    spark: SparkSession

    def silver(self, table: str) -> DataFrame:
        raise NotImplementedError

    def gold(self, name: str) -> DataFrame:
        s = self.silver
        builders = {
            "dim_patient": lambda: gold.dim_patient(s("patients")),
            "dim_provider": lambda: gold.dim_provider(s("providers")),
            "dim_date": lambda: gold.dim_date(s("encounters")),
            "fact_encounters": lambda: gold.fact_encounters(s("encounters"), s("patients")),
            "fact_claims": lambda: gold.fact_claims(s("claims_and_billing"), s("patients")),
            "fact_denials": lambda: gold.fact_denials(s("denials"), s("claims_and_billing"),
                                                      s("patients")),
        }
        return builders[name]()

    @property
    def fact_claims(self) -> DataFrame:
        return self.gold("fact_claims")

    @property
    def fact_denials(self) -> DataFrame:
        return self.gold("fact_denials")

    @property
    def fact_encounters(self) -> DataFrame:
        return self.gold("fact_encounters")

    @property
    def dim_patient(self) -> DataFrame:
        return self.gold("dim_patient")

    @property
    def dim_provider(self) -> DataFrame:
        return self.gold("dim_provider")

    @property
    def dim_date(self) -> DataFrame:
        return self.gold("dim_date")


class DerivedLayers(Layers):
    """Layers computed on the fly from extracts in ``landing``."""

    def __init__(self, spark: SparkSession, landing: str, fmt: str = "parquet",
                 loaded_at: dt.datetime | None = None, lineage: bool = True, whole: bool = False):
        """``lineage=False`` leaves out the bronze lineage columns.

        Reports never read them, and without them the silver deduplication
        shuffles only business columns instead of a file path per row.
        ``whole=True`` suits jobs that write facts out row for row: rows
        without a copy are then not shuffled to be deduplicated.
        """
        self.spark = spark
        self.landing = landing
        self.fmt = fmt
        self.loaded_at = loaded_at or load_time()
        self.lineage = lineage
        self.whole = whole

    def extract(self, table: str) -> DataFrame:
        return read_extract(self.spark, self.landing, table, self.fmt)

    def bronze(self, table: str) -> DataFrame:
        raw = self.extract(table)
        return with_audit_columns(raw, self.loaded_at) if self.lineage else raw

    def silver(self, table: str) -> DataFrame:
        return (whole_silver_table if self.whole else silver_table)(self.bronze(table), TABLES[table])

    def silver_keys(self, table: str) -> DataFrame:
        """The distinct non-NULL keys of a keyed silver table, read from the extract.

        Key deduplication keeps exactly one row per distinct key, so the key
        set needs neither cleaning nor the survivor choice.
        """
        key = TABLES[table].key
        return self.extract(table).select(key).where(F.col(key).isNotNull()).distinct()


class StoredLayers(Layers):
    """Layers read back from a warehouse written by a refresh."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse

    def bronze(self, table: str) -> DataFrame:
        return self.warehouse.read(self.spark, "bronze", table)

    def silver(self, table: str) -> DataFrame:
        return self.warehouse.read(self.spark, "silver", table)

    def gold(self, name: str) -> DataFrame:
        return self.warehouse.read(self.spark, "gold", name)


