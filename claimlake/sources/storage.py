"""Layer storage: ``<root>/<layer>/<table>`` folders replaced whole on write.

The format is a parameter (Parquet by default; any file format or table
format Spark has on its classpath works). Row counts are recorded with an
``Observation`` during the write itself, so verifying a write never reruns
the plan that produced it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlake.specs import GOLD_COLUMNS, GOLD_PARTITIONS

LAYERS = ("bronze", "silver", "gold")
BATCH_FOLDER = "batch-"


@dataclass(frozen=True)
class Warehouse:
    root: str
    fmt: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A stored table, gold tables in their declared column order.

        Partitioned tables come back with partition columns last; the
        declared order is restored for gold.
        """
        reader = spark.read.format(self.fmt)
        if layer == "bronze":  # batches that were landed later lie in folders of their own
            reader = reader.option("recursiveFileLookup", "true")
        df = reader.load(self.path(layer, table))
        if layer == "gold" and table in GOLD_COLUMNS:
            df = df.selectExpr(*_gold_columns(table))
        return df

    def write(self, df: DataFrame, layer: str, table: str, gathered: bool = False) -> int:
        parts = GOLD_PARTITIONS.get(table, ()) if layer == "gold" else ()
        return write_table(df, self.path(layer, table), self.fmt, parts, gathered)

    def batch_path(self, table: str, batch_id: str) -> str:
        """Where a bronze table keeps the rows of one batch; replacing the table replaces its batches too."""
        return f"{self.path('bronze', table)}/{BATCH_FOLDER}{batch_id}"

    def replace_months(self, df: DataFrame, table: str) -> None:
        """Replace only those months of a stored gold fact that ``df`` has rows of."""
        months = GOLD_PARTITIONS[table]
        df.hint("rebalance", *months).write.format(self.fmt).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*months).save(self.path("gold", table))

    def select_sql(self, layer: str, table: str) -> str:
        """SQL reading a stored table in its declared column order."""
        path = self.path(layer, table).replace("`", "``")
        cols = ", ".join(_gold_columns(table)) if layer == "gold" and table in GOLD_COLUMNS else "*"
        return f"SELECT {cols} FROM {self.fmt}.`{path}`"


def _gold_columns(table: str) -> list[str]:
    """The declared columns; calendar parts that name folders are whole numbers even where every date is missing."""
    parts = GOLD_PARTITIONS.get(table, ())
    return [f"CAST({c} AS INT) AS {c}" if c in parts else c for c in GOLD_COLUMNS[table]]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                gathered: bool = False) -> int:
    """Replace the table at ``path`` whole and return the rows written.

    Only a folder holding nothing but table output (data files, partition
    folders, commit markers and temporary files of an interrupted write) is
    ever replaced, so a stopped write can be redone; any other existing
    folder is left alone and the write fails.

    With ``partition_by``, rows are rebalanced on those columns first:
    adaptive execution then splits a heavy value over several tasks and
    merges light ones, so each folder gets a few evenly sized files. Rows that
    are ``gathered`` have been through that already. A table
    without rows is written as one empty file, so that it can still be read.
    """
    spark = df.sparkSession
    foreign = [n for n in child_names(spark, path) if not _is_table_entry(n)]
    if foreign:
        raise FileExistsError(f"{path} holds files that are not table data ({foreign[:3]}); refusing to replace it")
    obs = Observation("rows_written")
    out = (df.hint("rebalance", *partition_by) if partition_by and not gathered else df).observe(obs, F.count(F.lit(1)).alias("rows"))
    # "static" replaces the whole table whatever the session prefers; "dynamic" would leave old folders standing.
    writer = out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
    rows = int(obs.get["rows"])
    if partition_by and not rows:
        spark.createDataFrame([], df.schema).coalesce(1).write.format(fmt).mode("overwrite").save(path)
    return rows


def _is_table_entry(name: str) -> bool:
    return name.startswith(("part-", "_", ".", BATCH_FOLDER)) or ("=" in name and not name.startswith("="))


def try_count(spark: SparkSession, path: str, fmt: str = "parquet") -> int | None:
    """Rows of a stored table, or None when it cannot be read."""
    try:
        return spark.read.format(fmt).option("recursiveFileLookup", "true").load(path).count()
    except Exception:  # an unreadable table is a finding, not a failure
        return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever filesystem its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
