"""Raw extracts: one file (or folder of files) per table, every column text.

Extracts arrive as headered CSV or as Parquet with string columns. Either way
they are read with an all-text schema so nothing is inferred: IDs, zip codes
and NPIs keep their leading zeros and bad dates stay visible as text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract_path(landing: str, table: str, fmt: str = "parquet") -> str:
    return f"{landing.rstrip('/')}/{table}.{fmt}"


def read_extract_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one extract with every column as string, columns in file order."""
    if fmt == "csv":
        # Header names bind the columns; no schema inference; outer spaces kept.
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    return df.select([F.col(f"`{c.replace('`', '``')}`").cast("string").alias(c) for c in df.columns])


def read_extract(spark: SparkSession, landing: str, table: str, fmt: str = "parquet") -> DataFrame:
    return read_extract_file(spark, extract_path(landing, table, fmt), fmt)


def extract_header(spark: SparkSession, landing: str, table: str, fmt: str = "parquet") -> list[str]:
    """Column names as delivered, read from the file footer or CSV header only; none if the extract is missing."""
    try:
        return read_extract(spark, landing, table, fmt).columns
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
