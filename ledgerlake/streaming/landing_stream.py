"""Landing as a restartable stream that consumes each landing file once and archives it.

The stream reads either a stored landing listing (one row per folder entry) or a real
folder (:func:`land_arrivals`), in the order in which the files were written, with a checkpoint so a restart reads only entries not yet consumed.
Each micro-batch goes through the same landing code as the batch job:

* a file is pending unless the ledger already holds a landing of its sender,
  feed and date (from any earlier run or batch);
* among the batch's pending files only the smallest name per key lands;
* if an earlier batch of this stream landed a key under a larger name, the
  smaller file lands too, and every landing but the smallest gets a ``SUPERSEDED``
  entry, which removes it from the committed rows and has its load promoted again.
  That follows from the ledger alone, so a batch that stopped anywhere is
  completed by its rerun.

So after the stream has consumed everything, exactly the smallest pending
file per key is committed, as if the whole listing had been landed at once,
whatever the batch boundaries and restarts. Landed files are moved to the
processed folder when the listing names real files; skipped and failed files
stay.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ledger import is_entry, land_successes
from ..plans.jobs import LANDED_COLUMNS, _load_id_of, _ts, land_chosen, land_step_key, new_lake, record_skips
from ..plans.landing import PENDING_KEYS
from ..sinks.archive import move_files
from ..sinks.lake import Lake, new_id, union_all, utc_now
from ..sources import landing as lf
from ..specs import FEEDS
from .streams import _run, table_stream

log = logging.getLogger(__name__)

STREAM_TAG = "S"


def _stream_winners(ledger: DataFrame) -> DataFrame:
    """Committed landings made by the stream: key, file name and load."""
    committed = land_successes(ledger)
    return (
        ledger.where(is_entry("land", "SUCCESS") & F.col("attempt_id").startswith(STREAM_TAG))
        .join(committed, ["load_id", "file_name"], "left_semi")
        .select(*PENDING_KEYS, "file_name", "load_id")
        .distinct()
    )


def supersede_larger_names(lake: Lake, attempt: str) -> None:
    """Append ``SUPERSEDED`` for every committed landing of the stream that a smaller name for its key replaces."""
    landed = _stream_winners(lake.ledger())
    smallest = landed.groupBy(*PENDING_KEYS).agg(F.min(F.struct("file_name", "load_id")).alias("_first"))
    beaten = landed.join(smallest, list(PENDING_KEYS)).where(F.struct("file_name", "load_id") > F.col("_first"))
    lake.append_ledger(
        beaten.select(
            land_step_key().alias("step_key"),
            F.lit("land").alias("activity"),
            *PENDING_KEYS,
            "load_id",
            "file_name",
            F.lit("SUPERSEDED").alias("status"),
            F.concat(F.lit("replaced by "), F.col("_first.file_name")).alias("detail"),
            _ts(utc_now()).alias("load_timestamp"),
            F.lit(attempt).alias("attempt_id"),
        )
    )


def land_batch(lake: Lake, batch: DataFrame, files_root: str | None = None, processed_dir: str = "processed") -> None:
    """Land one micro-batch of listing rows (see the module docstring for the rules)."""
    run_ts = utc_now()
    ledger = lake.ledger()
    named = lf.parse_names(batch.where(lf.listed(batch)))
    well = named.where(F.col("skip_reason").isNull()).drop("skip_reason")

    stream_won = _stream_winners(ledger).groupBy(*PENDING_KEYS).agg(F.min("file_name").alias("_won"))
    others_done = (
        ledger.where(is_entry("land", "SUCCESS") & ~F.coalesce(F.col("attempt_id").startswith(STREAM_TAG), F.lit(False)))
        .select(*PENDING_KEYS)
        .distinct()
    )
    pending = well.join(others_done, list(PENDING_KEYS), "left_anti")
    first = pending.groupBy(*PENDING_KEYS).agg(F.min(F.struct("file_name", "path")).alias("_f")).select(
        F.col("_f.path").alias("path"), F.col("_f.file_name").alias("file_name"), *PENDING_KEYS
    )
    contest = first.join(stream_won, list(PENDING_KEYS), "left")
    load_ids = {f.name: new_id("L") for f in FEEDS}
    chosen = lake.fix(
        contest.where(F.col("_won").isNull() | (F.col("file_name") < F.col("_won"))).withColumn(
            "load_id", _load_id_of(load_ids)
        ),
        "stream-chosen",
    )
    record_skips(lake, named, well, chosen, run_ts)
    attempt = new_id(STREAM_TAG)
    large = batch.where(F.col("content").isNull()).select("path") if files_root else None
    land_chosen(lake, chosen.drop("_won"), batch, run_ts, attempt_id=attempt, large=large, files_root=files_root)
    supersede_larger_names(lake, attempt)
    if files_root is not None:
        # Every file of the batch the stream has landed, not only this attempt's choice: a rerun of a
        # batch that crashed after its ledger entries but before the move still archives its files.
        landed = (
            lake.ledger()
            .where(is_entry("land", "SUCCESS") & F.col("attempt_id").startswith(STREAM_TAG))
            .select("file_name")
            .distinct()
        )
        done = named.select("path", "file_name").join(landed, "file_name", "left_semi")
        for moved in move_files(lake.spark, done, files_root, processed_dir):
            for path, error in moved:
                if error:
                    log.warning("landed file %s stays: %s", path, error)


def run_landing_stream(
    lake: Lake,
    listing_stream: DataFrame,
    checkpoint: str,
    files_root: str | None = None,
    processed_dir: str = "processed",
) -> None:
    """Consume everything available in ``listing_stream`` (oldest files first), then stop."""
    query = (
        listing_stream.writeStream.foreachBatch(lambda batch, _id: land_batch(lake, batch, files_root, processed_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def land_arrivals(
    lake: Lake,
    files_root: str,
    checkpoint: str,
    processed_dir: str = "processed",
    max_files: int | None = None,
    whole_bytes: int = lf.WHOLE_FILE_BYTES,
) -> None:
    """Land the files that arrived in ``files_root/landing`` since the last call, and move what landed.

    ``checkpoint`` keeps which files were consumed, so that each call reads new ones only. Empty files, which Spark's
    streams leave out, and those of more than ``whole_bytes`` follow at the end, from a listing of the folder.
    """
    folder = f"{files_root}/{lf.LANDING_PREFIX}"
    run_landing_stream(lake, lf.stream_from_folder(lake.spark, folder, max_files, whole_bytes), checkpoint, files_root, processed_dir)
    rest = lf.listing_from_folder(lake.spark, folder, whole_bytes).where((F.col("size_bytes") == 0) | (F.col("size_bytes") > whole_bytes))
    if not rest.isEmpty():
        land_batch(lake, rest, files_root, processed_dir)


def stream_landed_documents(lake: Lake) -> DataFrame:
    """Documents committed by this lake's landings (seed rows excluded)."""
    parts = []
    for feed in FEEDS:
        own = lake.own_raw(feed.name)
        rows = own.join(land_successes(lake.ledger()), ["load_id", "file_name"], "left_semi")
        parts.append(
            rows.select(
                F.lit(feed.name).alias("feed"),
                "company_name",
                "file_name",
                "ref_date",
                "position",
                F.col(f"raw_data.{feed.key_path}").alias("duns"),
                "malformed",
            )
        )
    return union_all(parts).select(*LANDED_COLUMNS)


def stream_land_and_archive(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    files_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Land the stored landing listing as a stream into a fresh lake; the landed documents.

    ``files_root`` names the folder whose ``landing/`` entries the listing
    describes; landed files are moved to ``processed/`` under it.
    """
    lake = new_lake(spark, tables_dir, root)
    listing = table_stream(spark, tables_dir, "landing_files", max_files)
    run_landing_stream(lake, listing, os.path.join(lake.root, "_landing_checkpoint"), files_root)
    return stream_landed_documents(lake)
