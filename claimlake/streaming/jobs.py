"""Continuous ingestion jobs over landing folders.

Each job reads an extract's files with Structured Streaming, cleans rows with
the silver rules and keeps its progress in a checkpoint folder, so a
restarted job resumes after the last committed micro-batch: files are
neither skipped nor read twice.

A job has two halves. ``start_...`` returns the running query at once, also
while nothing has landed; a second function reads what the query has written
so far, from any session and at any time. The functions named like the
reports do both for the files that have landed, then stop.

Keyed upserts append, per micro-batch, one row for each key of the batch to a
change folder named by the batch id; a replayed batch rewrites its own folder,
so the sink is idempotent. Reading the table takes the survivor per key (the
same minimum the batch silver job takes) over the newest compacted snapshot
and the complete change folders after it. No stream state is kept for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from claimlake.functions.cleaning import strip_label
from claimlake.operators.dedup import survivor_order
from claimlake.operators.silver import clean
from claimlake.specs import CLAIMS, DENIALS, ENCOUNTERS, LAB_TESTS, TABLES, TableSpec
from claimlake.sources.extracts import read_extract_file
from claimlake.sources.storage import child_names, path_exists

COMPLETED = "COMPLETED"
ALERT_COLUMNS = ["lab_id", "encounter_id", "test_name", "test_date"]


def extract_glob(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Files of one extract in a landing folder: ``<table>*.<fmt>`` (files or folders)."""
    return f"{source_dir.rstrip('/')}/{table}*.{fmt}"


def stream_extract(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of an extract's rows, every column text, as files arrive."""
    path = extract_glob(source_dir, table, fmt)
    try:
        schema = read_extract_file(spark, path, fmt).schema
    except AnalysisException:
        # Nothing has landed yet: the declared columns, all text, describe what will.
        schema = StructType([StructField(c, StringType()) for c in TABLES[table].columns])
    reader = spark.readStream.schema(schema).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = (reader.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    return reader.format(fmt).load(path)


def _ranked(columns: Sequence[str]) -> Column:
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)
                      for c in columns])


STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The state of a deduplication grows with every key ever seen (late rows must
    still count), so it has to live on local disk with only a cache in
    memory, and checkpoint as a changelog rather than full snapshots.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


#: Process what has landed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start the query; a trigger such as ``{"processingTime": "1 minute"}`` keeps it running until it is stopped."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _append_changes(changes_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")
    return write


def _batches(spark: SparkSession, folder: str, after: int = -1, before: int | None = None) -> DataFrame | None:
    """The completely written batches of a change folder, or None if there are none."""
    found = [int(n.split("=", 1)[1]) for n in child_names(spark, folder) if n.startswith("batch=")]
    complete = [f"{folder}/batch={b}" for b in sorted(found) if b > after and (before is None or b < before)
                and path_exists(spark, f"{folder}/batch={b}/_SUCCESS")]
    return spark.read.parquet(*complete) if complete else None


def _survivors(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min(_ranked(survivor_order(rows, key))).alias("_survivor"))


def upsert_by_key(rows: DataFrame, key: str, table_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a keyed upsert of a cleaned stream into ``table_dir``."""
    append = _append_changes(f"{table_dir}/changes")
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: append(_survivors(batch, key), batch_id))
    return _start(writer, f"{table_dir}/_checkpoint", trigger)


def _latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The last batch folded into a complete snapshot (optionally one taken before ``before``)."""
    done = []
    for name in child_names(spark, f"{table_dir}/snapshots"):
        if name.startswith("upto=") and path_exists(spark, f"{table_dir}/snapshots/{name}/_SUCCESS"):
            upto = int(name.split("=", 1)[1])
            if before is None or upto < before:
                done.append(upto)
    return max(done) if done else None


def upsert_state(spark: SparkSession, table_dir: str, key: str, before: int | None = None) -> DataFrame | None:
    """(key, survivor) as of all complete batches (or those before batch ``before``); None if there are none.

    Reads the latest snapshot plus the change batches after it, so the cost
    is bounded by the table plus the changes since the last compaction.
    """
    snap = _latest_snapshot(spark, table_dir, before)
    parts = _batches(spark, f"{table_dir}/changes", -1 if snap is None else snap, before)
    if snap is not None:
        folded = spark.read.parquet(f"{table_dir}/snapshots/upto={snap}")
        parts = folded if parts is None else parts.unionByName(folded)
    return None if parts is None else parts.groupBy(key).agg(F.min("_survivor").alias("_survivor"))


def compact_upserts(spark: SparkSession, table_dir: str, key: str) -> int | None:
    """Fold every committed change batch into a snapshot; returns the last batch folded.

    Older batches and snapshots are kept (nothing is deleted); reads simply
    start from the newest complete snapshot.
    """
    folder = f"{table_dir}/changes"
    batches = [int(n.split("=", 1)[1]) for n in child_names(spark, folder)
               if n.startswith("batch=") and path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not batches:
        return None
    upto = max(batches)
    state = upsert_state(spark, table_dir, key, before=upto + 1)
    state.write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={upto}")
    return upto


def read_upserted(spark: SparkSession, table_dir: str, spec: TableSpec) -> DataFrame:
    """The current rows of an upserted table; no rows, with the declared columns, before the first batch."""
    latest = upsert_state(spark, table_dir, spec.key)
    if latest is None:
        return clean(_nothing(spark, spec), spec)
    names = latest.schema["_survivor"].dataType.names
    first = [c for c in spec.columns if c == spec.key or c in names]
    return latest.select(*[F.col(c) if c == spec.key else F.col(f"_survivor.{c}.v").alias(c)
                           for c in [*first, *[n for n in names if n not in first]]])


def _nothing(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in spec.columns]))


def start_claims_ingest(spark: SparkSession, source_dir: str, table_dir: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Clean claim rows as they land and upsert them by billing_id; ``ingested_claims`` reads the table."""
    rows = clean(stream_extract(spark, source_dir, CLAIMS.name, fmt, max_files_per_trigger), CLAIMS)
    return upsert_by_key(rows, CLAIMS.key, table_dir, trigger)


def ingested_claims(spark: SparkSession, table_dir: str) -> DataFrame:
    """The silver claims as of the last complete micro-batch."""
    return read_upserted(spark, table_dir, CLAIMS)


def claims_stream_ingest(spark: SparkSession, source_dir: str, table_dir: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the claims that have landed since the last run; returns the table."""
    start_claims_ingest(spark, source_dir, table_dir, fmt, max_files_per_trigger).awaitTermination()
    return ingested_claims(spark, table_dir)


def start_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct encounters per visit date as they land; no window ever closes. ``daily_counts`` reads the result."""
    use_disk_state_store(spark)
    rows = clean(stream_extract(spark, source_dir, ENCOUNTERS.name, fmt, max_files_per_trigger)
                 .select("encounter_id", "visit_date"), ENCOUNTERS)
    counts = (rows.where(F.col("visit_date").isNotNull() & F.col("encounter_id").isNotNull())
              .dropDuplicates(["visit_date", "encounter_id"])
              .groupBy("visit_date").agg(F.count(F.lit(1)).alias("encounter_count")))
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_changes(f"{table_dir}/changes"))
    return _start(writer, f"{table_dir}/_checkpoint", trigger)


def daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encounters per visit date so far. Counts only grow, so the largest written value of a date is the current one."""
    changes = _batches(spark, f"{table_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], "visit_date date, encounter_count bigint")
    return changes.groupBy("visit_date").agg(F.max("encounter_count").alias("encounter_count"))


def encounter_stream_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, fmt: str = "parquet",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the encounters that have landed since the last run; returns all counts."""
    start_daily_counts(spark, source_dir, table_dir, fmt, max_files_per_trigger).awaitTermination()
    return daily_counts(spark, table_dir)


def start_payer_totals(spark: SparkSession, source_dir: str, claims: DataFrame, table_dir: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep denied-amount totals per payer current as denials land; ``payer_totals`` reads them.

    ``claims`` tells the payer of each claim_id. It is read for every
    micro-batch, so pass a stored table. Denials are upserted by denial_id.
    Each denial of a micro-batch adds its current contribution and withdraws
    the one it had before, so a re-sent denial is never counted twice. The
    contributions are joined to the claims (fan-out as in the denials fact)
    and written as per-payer deltas under the batch id; the totals are the sum
    of all deltas. Both writes are idempotent per batch id, so a replayed
    batch after a restart changes nothing.
    """
    rows = clean(stream_extract(spark, source_dir, DENIALS.name, fmt, max_files_per_trigger), DENIALS)
    key = DENIALS.key
    payers = claims.where(F.col("claim_id").isNotNull()).select(
        F.col("claim_id").alias("_claim"), "insurance_provider")
    append, append_deltas = _append_changes(f"{table_dir}/changes"), _append_changes(f"{table_dir}/payer_deltas")

    def contribution(denials: DataFrame, sign: int) -> DataFrame:
        joined = denials.join(payers, denials["claim_id"] == payers["_claim"], "left")
        amount = F.col("denied_amount")
        return joined.select("insurance_provider", (amount * sign).alias("_amount"),
                             F.lit(sign).cast("bigint").alias("_rows"),
                             (amount.isNotNull().cast("bigint") * sign).alias("_amounts"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        append(_survivors(batch, key), batch_id)
        touched = _batches(spark, f"{table_dir}/changes", batch_id - 1, batch_id + 1).select(F.col(key).alias("_touched"))

        def state(before: int) -> DataFrame | None:
            found = upsert_state(spark, table_dir, key, before)
            return None if found is None else found.join(touched, F.col(key).eqNullSafe(F.col("_touched")), "left_semi").select(
                *[F.col(f"_survivor.{c}.v").alias(c) for c in ("claim_id", "denied_amount")])

        parts, earlier = contribution(state(batch_id + 1), 1), state(batch_id)
        if earlier is not None:
            parts = parts.unionByName(contribution(earlier, -1))
        append_deltas(parts.groupBy("insurance_provider").agg(
            *[F.sum(c).alias(c) for c in ("_amount", "_rows", "_amounts")]), batch_id)

    return _start(rows.writeStream.foreachBatch(apply), f"{table_dir}/_checkpoint", trigger)


def payer_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Denied amount and denials per payer as of the last complete micro-batch."""
    deltas = _batches(spark, f"{table_dir}/payer_deltas")
    if deltas is None:
        return spark.createDataFrame([], "insurance_provider string, total_denied decimal(28,2), denial_count bigint")
    totals = deltas.groupBy("insurance_provider").agg(
        F.sum("_amount").alias("_amount"), F.sum("_rows").alias("denial_count"), F.sum("_amounts").alias("_amounts"))
    return totals.where(F.col("denial_count") > 0).select(
        "insurance_provider",
        F.when(F.col("_amounts") > 0, F.col("_amount")).cast("decimal(28,2)").alias("total_denied"),
        "denial_count")


def denial_stream_payer_totals(spark: SparkSession, source_dir: str, claims: DataFrame, table_dir: str, fmt: str = "parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the denials that have landed since the last run; returns the totals per payer."""
    start_payer_totals(spark, source_dir, claims, table_dir, fmt, max_files_per_trigger).awaitTermination()
    return payer_totals(spark, table_dir)


def start_critical_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Alert once per distinct completed critical result, as it lands; ``critical_alerts`` reads the alerts."""
    use_disk_state_store(spark)
    rows = clean(stream_extract(spark, source_dir, LAB_TESTS.name, fmt, max_files_per_trigger), LAB_TESTS)
    alerts = (rows.where((F.col("status") == COMPLETED) & (strip_label("test_result") == "critical"))
              .select(*ALERT_COLUMNS).dropDuplicates(ALERT_COLUMNS))
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", f"{alerts_dir}/data")
    return _start(writer, f"{alerts_dir}/_checkpoint", trigger)


def critical_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts raised so far."""
    schema = clean(_nothing(spark, LAB_TESTS), LAB_TESTS).select(*ALERT_COLUMNS).schema
    if not child_names(spark, f"{alerts_dir}/data/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{alerts_dir}/data")


def lab_critical_alerts_stream(spark: SparkSession, source_dir: str, alerts_dir: str, fmt: str = "parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise alerts for the results that have landed since the last run; returns all alerts."""
    start_critical_alerts(spark, source_dir, alerts_dir, fmt, max_files_per_trigger).awaitTermination()
    return critical_alerts(spark, alerts_dir)


# Reference SQL (DuckDB dialect): what each stream holds once every row has
# arrived, over silver_<table> and gold tables (``reference_sql.standalone``).

CLAIMS_STREAM_INGEST_SQL = "SELECT * FROM silver_claims_and_billing"

ENCOUNTER_STREAM_DAILY_COUNTS_SQL = """
SELECT visit_date, COUNT(DISTINCT encounter_id) AS encounter_count
FROM (SELECT encounter_id,
             CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) END AS visit_date
      FROM encounters)
WHERE visit_date IS NOT NULL AND encounter_id IS NOT NULL GROUP BY visit_date"""

DENIAL_STREAM_PAYER_TOTALS_SQL = """
SELECT insurance_provider, CAST(SUM(denied_amount) AS DECIMAL(28,2)) AS total_denied, COUNT(*) AS denial_count
FROM fact_denials GROUP BY insurance_provider"""

LAB_CRITICAL_ALERTS_STREAM_SQL = """
SELECT DISTINCT lab_id, encounter_id, test_name, test_date FROM silver_lab_tests
WHERE status = 'COMPLETED' AND lower(regexp_replace(test_result, '^\\s+|\\s+$', '', 'g')) = 'critical'"""
