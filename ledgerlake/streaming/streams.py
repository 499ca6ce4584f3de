"""Structured Streaming versions of the raw-zone, ledger and landing jobs.

Raw rows and ledger entries are read as file streams (Parquet), so new files
in the raw zone or ledger flow through as they are appended. Every query
checkpoints to the shared folder, so a restart neither skips nor repeats
input. The run ledger decides which raw rows are committed, and a row may
arrive before its landing attempt commits; so streams keep what they need per
``(load_id, file_name)`` and readers apply the ledger when they read, which
makes the result independent of batch boundaries and arrival order.

Sinks are exactly-once by construction:

* append-only rows go to the Parquet file sink (its commit log drops the
  output of a batch that is rerun after a crash);
* running aggregates use stateful streaming aggregation in ``update`` mode,
  and each batch's changed groups are appended to a changelog tagged with the
  batch id. A reader keeps the latest version of each group, so a rerun batch,
  which rewrites the same values, changes nothing;
* "latest row" tables append each batch's winners; ``max`` is idempotent, so
  the reader's ``max`` per key is the upserted table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import flatten
from ..operators.ledger import committed
from ..operators.validate import with_required_check
from ..plans.history import CURRENT_COLUMNS, current_companies, greatest_per_key
from ..plans.operations import STEP
from ..session import new_run_dir
from ..sources.tables import run_ledger, table_path
from ..specs import COMPANY, COMPANY_DATA, FEEDS, RAW_TABLE


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table (``<name>.parquet``, a file or a folder of files) read as a file stream."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single file: a glob on its name streams it, with its folder as the base path.
    folder, base = os.path.split(path)
    return reader.option("basePath", folder).parquet(os.path.join(folder, base[:-1] + f"[{base[-1]}]"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the greatest batch id (identical rewrites of a rerun batch collapse)."""
    value_cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


# ---------------------------------------------------------------------------
# company rows -> company table


def stream_company_rows(raw: DataFrame, out_path: str, checkpoint: str):
    """Start a stream flattening valid company rows (with ``file_name``) into a Parquet folder."""
    valid = with_required_check(raw, COMPANY.required).where(F.col("valid"))
    rows = flatten(valid, COMPANY_DATA, keep=("ref_date", "load_id", "load_timestamp", "file_name"))
    return (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_company_data(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Company table built from ``company_raw`` read as a stream; committed rows only."""
    work = work_dir or new_run_dir(spark, "stream-company-data")
    out = os.path.join(work, "company_rows")
    _run(stream_company_rows(table_stream(spark, tables_dir, RAW_TABLE["data_blocks"], max_files), out, os.path.join(work, "_checkpoint")))
    rows = spark.read.parquet(out)
    return committed(rows, run_ledger(spark, tables_dir)).drop("file_name").select(
        "ref_date", "load_id", "load_timestamp", *[c.alias for c in COMPANY_DATA.columns]
    )


# ---------------------------------------------------------------------------
# running reject counts


def stream_counts_by_file(spark: SparkSession, tables_dir: str, changes: str, checkpoint: str, max_files: int | None = None):
    """Start a stateful count of documents and rejects per feed, date, load and file."""
    parts = []
    for feed in FEEDS:
        raw = table_stream(spark, tables_dir, RAW_TABLE[feed.name], max_files)
        checked = with_required_check(raw, feed.required)
        parts.append(checked.select(F.lit(feed.name).alias("feed"), "ref_date", "load_id", "file_name", "valid"))
    rows = parts[0].unionByName(parts[1])
    counts = rows.groupBy("feed", "ref_date", "load_id", "file_name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(~F.col("valid")).alias("rejected")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_changes(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reject_counts_from_changes(spark: SparkSession, changes: str, ledger: DataFrame) -> DataFrame:
    latest = _latest_per_key(spark.read.parquet(changes), ["feed", "ref_date", "load_id", "file_name"])
    return (
        committed(latest, ledger)
        .groupBy("feed", "ref_date")
        .agg(F.sum("documents").cast("bigint").alias("documents"), F.sum("rejected").cast("bigint").alias("rejected"))
    )


def stream_reject_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Documents and rejects per feed and reference date, kept up to date from streamed raw rows."""
    work = work_dir or new_run_dir(spark, "stream-reject-counts")
    changes = os.path.join(work, "changes")
    _run(stream_counts_by_file(spark, tables_dir, changes, os.path.join(work, "_checkpoint"), max_files))
    return reject_counts_from_changes(spark, changes, run_ledger(spark, tables_dir))


# ---------------------------------------------------------------------------
# current company per duns


def stream_current_candidates(raw: DataFrame, changes: str, checkpoint: str):
    """Start a stream appending, per batch, the greatest valid row per (duns, load, file)."""
    valid = with_required_check(raw, COMPANY.required).where(F.col("valid"))
    rows = flatten(valid, COMPANY_DATA, keep=("ref_date", "load_id", "load_timestamp", "file_name")).where(
        F.col("duns").isNotNull()
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keys = ["duns", "load_id", "file_name"]
        payload = [c for c in CURRENT_COLUMNS if c not in keys]
        winners = greatest_per_key(batch, keys, ["ref_date", "load_timestamp", "file_name"], payload)
        winners.select(*CURRENT_COLUMNS).write.mode("append").parquet(changes)

    return rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_company_current(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The current-company table maintained from streamed company rows (latest snapshot per duns)."""
    work = work_dir or new_run_dir(spark, "stream-company-current")
    changes = os.path.join(work, "candidates")
    raw = table_stream(spark, tables_dir, RAW_TABLE["data_blocks"], max_files)
    _run(stream_current_candidates(raw, changes, os.path.join(work, "_checkpoint")))
    candidates = committed(spark.read.parquet(changes), run_ledger(spark, tables_dir))
    return current_companies(candidates)


# ---------------------------------------------------------------------------
# step status from the ledger stream


def stream_step_changes(ledger: DataFrame, changes: str, checkpoint: str):
    """Start a stateful per-step aggregate of the ledger: last entry, entry count, any success."""
    order = F.struct("load_timestamp", "entry_id")
    status = ledger.groupBy(*STEP).agg(
        F.max_by(F.struct("status", "detail", "load_timestamp"), order).alias("_last"),
        F.count(F.lit(1)).alias("entries"),
        F.max((F.col("status") == "SUCCESS").cast("int")).alias("_ok"),
    )
    shaped = status.select(
        *STEP,
        F.col("_last.status").alias("status"),
        F.col("_last.detail").alias("detail"),
        F.col("_last.load_timestamp").alias("last_at"),
        "entries",
        (F.col("_ok") == 1).alias("ever_succeeded"),
    )
    return (
        shaped.writeStream.outputMode("update")
        .foreachBatch(_append_changes(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_step_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current status per ledger step, maintained from the ledger read as a stream."""
    work = work_dir or new_run_dir(spark, "stream-step-status")
    changes = os.path.join(work, "changes")
    _run(stream_step_changes(table_stream(spark, tables_dir, "run_ledger", max_files), changes, os.path.join(work, "_checkpoint")))
    latest = _latest_per_key(spark.read.parquet(changes), list(STEP))
    return latest.select(*STEP, "status", "detail", "last_at", "entries", "ever_succeeded")

