"""The ingestion jobs: land, promote, build the mart, replay, and the nightly run.

Each job works on whole sets: one landing write per feed, one write per
warehouse table, a handful of ledger appends per run. The number of Spark
jobs depends on feeds and tables, never on the number of files or dates.
Sets a job acts on (the files chosen, the loads pending) are written once to
the run's scratch folder and read back, so later steps see exactly the same
set even though the ledger changes underneath them.

The functions taking ``(spark, tables_dir)`` run a job against a fresh lake
under the session's shared folder (``spark.checkpoint.dir``), seeded with the
stored tables in ``tables_dir``, and return what the job did.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import flatten
from ..operators.ledger import committed, crashed, is_entry, outdated_promotions, promote_successes, without_files
from ..operators.validate import split_valid, with_required_check
from ..session import new_run_dir
from ..sinks.archive import move_files
from ..sinks.lake import Lake, new_id, union_all, utc_now
from ..sources import landing as lf
from ..sources.bulk import array_documents
from ..sources.tables import landing_files
from ..specs import COMPANY, COMPANY_DATA, FAMILY, FEEDS, FEEDS_BY_NAME, FeedSpec
from .landing import PENDING_KEYS, choose_pending
from .warehouse import COMPANY_VALID_SQL, FAMILY_VALID_SQL, promotion_counts, quarantine_rows, stocks_by_company_from

log = logging.getLogger(__name__)

#: The nightly run takes a snapshot of the ledger when more files than this came since the last one.
LEDGER_FILES = 1000

#: The loads of a promotion share data files if there are more of them than this.
BULK_LOADS = 200

LANDED_COLUMNS = ("feed", "company_name", "file_name", "ref_date", "position", "duns", "malformed")


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def _yyyymmdd(c):
    return F.date_format(c, "yyyyMMdd")


# ---------------------------------------------------------------------------
# Landing


def land_step_key():
    return F.concat(_yyyymmdd(F.col("ref_date")), F.lit(":ODSIngest_"), F.col("company_name"), F.lit("_"), F.col("feed"))


LAND_ENTRY = ("step_key", "activity", "feed", "company_name", "ref_date", "load_id", "file_name")


def land(
    lake: Lake,
    listing: DataFrame,
    run_ts: dt.datetime | None = None,
    files_root: str | None = None,
    shards: int | None = None,
    names: DataFrame | None = None,
    large: DataFrame | None = None,
) -> DataFrame:
    """Land every pending, well-named file of ``listing`` into the raw zone.

    Files without ``content`` (``large`` if their ``path`` is known) are too large to be read whole; they are read in parts below ``files_root``.
    ``names`` is the listing without contents, if it is stored apart and quicker to read.
    ``shards`` is the most data files that a load may get from one write.

    Per sender, feed and date only the smallest pending file name loads; keys
    that already landed are skipped, so a rerun loads nothing twice. Per file
    the ledger gets ``STARTED``, then ``SUCCESS`` once its feed's rows are
    written (or ``FAILED`` with the error, leaving the file for the next run).
    Skipped files are recorded with a reason. Returns the landed documents.
    """
    run_ts = run_ts or utc_now()
    load_ids = {f.name: new_id("L") for f in FEEDS}
    names = listing if names is None else names
    named = lf.parse_names(names.where(lf.listed(names)))
    well = named.where(F.col("skip_reason").isNull()).drop("skip_reason")
    chosen = lake.fix(choose_pending(well, lake.ledger()).withColumn("load_id", _load_id_of(load_ids)), "chosen")
    record_skips(lake, named, well, chosen, run_ts)
    if large is None and files_root:
        large = listing.where(F.col("content").isNull()).select("path")
    land_chosen(lake, chosen, listing, run_ts, large=large, files_root=files_root, shards=shards)
    return landed_documents(lake, list(load_ids.values()))


def _load_id_of(load_ids: dict[str, str]):
    return F.create_map(*[x for k, v in load_ids.items() for x in (F.lit(k), F.lit(v))])[F.col("feed")]


def record_skips(lake: Lake, named: DataFrame, well: DataFrame, chosen: DataFrame, run_ts: dt.datetime) -> None:
    """Append the listed files this run does not land, with the reason.

    ``superseded_by`` is the name that wins for a superseded file's sender, feed and date.
    """
    keys = list(PENDING_KEYS)
    done = lake.ledger().where(is_entry("land", "SUCCESS")).select(*keys, F.lit(True).alias("_done")).distinct()
    first = well.groupBy(*keys).agg(F.min("file_name").alias("_first"))
    passed = well.join(chosen.select("path"), "path", "left_anti").join(done, keys, "left").join(first, keys)
    skipped = named.where(F.col("skip_reason").isNotNull()).select(
        "path", "file_name", *keys, "skip_reason", F.lit(None).cast("string").alias("superseded_by")
    ).unionByName(
        passed.select(
            "path",
            "file_name",
            *keys,
            F.when(F.col("_done"), "already_landed").otherwise("superseded").alias("skip_reason"),
            F.when(F.col("_done").isNull(), F.col("_first")).alias("superseded_by"),
        )
    )
    run = {"load_id": F.lit(new_id("S")), "run_at": _ts(run_ts)}
    skipped.withColumns(run).write.mode("append").parquet(lake.skips_path)


def raw_rows(feed: FeedSpec, files: DataFrame, run_ts: dt.datetime, place: str = "position") -> DataFrame:
    """Raw zone rows of the documents in ``files`` (``content`` and lineage), numbered in file order or by ``place``."""
    return lf.explode_documents(files).select(
        "company_name",
        "file_name",
        lf.parse_feed_documents(feed.name).alias("raw_data"),
        _ts(run_ts).alias("load_timestamp"),
        F.col(place).alias("position"),
        "malformed",
        F.when(F.col("malformed"), F.col("content")).otherwise(F.to_json("doc")).alias("document"),
        "ref_date",
        "load_id",
    )


def land_large_file(lake: Lake, file: Row, files_root: str, run_ts: dt.datetime, shards: int | None = None) -> None:
    """Write the documents of one chosen ``file`` that holds a JSON array too large for one task.

    Raises ValueError if any of them is invalid; without a ``SUCCESS`` entry none of the file's rows count.
    """
    feed = FEEDS_BY_NAME[file.feed]
    documents = array_documents(lake.spark, f"{files_root}/{file.path}")
    lineage = [F.lit(file[c]).alias(c) for c in ("company_name", "file_name", "feed", "ref_date", "load_id")]
    # Each document is landed like a file of its own, as the only element of an array unless there is none.
    alone = F.when(F.trim(F.translate("document", "\t\r\n", "   ")) != "", F.concat(F.lit("["), "document", F.lit("]")))
    parts = documents.select(*lineage, F.col("position").cast("int").alias("place"), alone.alias("content"))
    rows = raw_rows(feed, parts, run_ts, place="place")
    append_by_load(rows, lake.raw_path(feed.name), shards=shards)
    own = (F.col("load_id") == file.load_id) & (F.col("ref_date") == file.ref_date) & (F.col("file_name") == file.file_name)
    invalid = lake.own_raw(feed.name).where(own & F.col("malformed")).agg(F.min("position").alias("first")).first()
    if invalid.first is not None:
        raise ValueError(f"document {invalid.first} is not valid JSON")


def land_chosen(
    lake: Lake,
    chosen: DataFrame,
    listing: DataFrame,
    run_ts: dt.datetime,
    attempt_id: str | None = None,
    large: DataFrame | None = None,
    files_root: str | None = None,
    shards: int | None = None,
) -> None:
    """Write the documents of ``chosen`` files (with their ``load_id``) and record STARTED/SUCCESS/FAILED.

    One raw write per feed. If it fails because of some of its files, only those get
    ``FAILED`` entries and stay for the next run. Files in ``large`` (``path``) are read in parts below
    ``files_root``, one after another. If nothing can be written at all, every
    file of the feed is ``FAILED``, the other feed still lands, and the error is raised.
    """
    entry = [
        land_step_key().alias("step_key"),
        F.lit("land").alias("activity"),
        "feed",
        "company_name",
        "ref_date",
        "load_id",
        "file_name",
        F.lit(attempt_id).cast("string").alias("attempt_id"),
    ]
    lake.append_ledger(chosen.select(*entry, F.lit("STARTED").alias("status"), _ts(run_ts).alias("load_timestamp")))
    # File bodies move once, into parts of a size that suits a task, however the listing is stored.
    whole = chosen if large is None else chosen.join(large, "path", "left_anti")
    files = listing.select("path", "content").join(whole, "path").hint("rebalance")

    def write(feed: FeedSpec, part: DataFrame) -> None:
        rows = raw_rows(feed, part, run_ts)
        append_by_load(rows, lake.raw_path(feed.name), shards=shards)

    def write_feed(feed: FeedSpec) -> tuple[list[tuple[str, str]], Exception | None]:
        own = files.where(F.col("feed") == feed.name)
        try:
            write(feed, own)
            return [], None
        except Exception:
            log.exception("landing feed %s failed; looking for the files at fault", feed.name)
        try:
            write(feed, own.limit(0))
        except Exception as exc:
            return [], exc
        return failing_files(own, lambda part: write(feed, part)), None

    # The feeds write to different folders, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        outcome = dict(zip([f.name for f in FEEDS], pool.map(write_feed, FEEDS)))
    at_fault = [x for found, _ in outcome.values() for x in found]
    for file in chosen.join(large, "path", "left_semi").toLocalIterator() if large is not None else ():
        try:
            land_large_file(lake, file, files_root, run_ts, shards)
        except Exception as exc:
            log.exception("landing %s failed", file.path)
            at_fault.append((file.path, str(exc)))
    at_fault = lake.spark.createDataFrame(at_fault, "path string, detail string")
    detail = F.col("detail")
    for name, (_, exc) in outcome.items():
        if exc is not None:
            detail = F.when(F.col("feed") == name, F.lit(str(exc))).otherwise(detail)
    done = chosen.join(at_fault, "path", "left").withColumn("detail", detail)
    status = F.when(F.col("detail").isNull(), "SUCCESS").otherwise("FAILED")
    lake.append_ledger(done.select(*entry, status.alias("status"), "detail", _ts(utc_now()).alias("load_timestamp")))
    for _, exc in outcome.values():
        if exc is not None:
            raise exc


def land_folder(lake: Lake, files_root: str, processed_dir: str = "processed", whole_bytes: int = lf.WHOLE_FILE_BYTES) -> DataFrame:
    """Land the files in ``files_root/landing`` and move what landed to ``files_root/processed_dir``.

    A file moves only after its ``SUCCESS`` entry; one that landed in an earlier run but
    did not move then moves now. Files of more than ``whole_bytes`` are read by many tasks. Skipped and failed files stay. Each move is recorded in the ledger
    as an ``archive`` step, ``FAILED`` with the reason where the file could not be moved.

    Returns one row per file found: its ``path``, its ``final_path``, how many ``documents`` it
    gave, and the top-level ``fields`` of those.
    """
    listing = lf.listing_from_folder(lake.spark, f"{files_root}/{lf.LANDING_PREFIX}", whole_bytes)
    # Reading a folder takes many tasks, so all that needs no contents reads this instead.
    names = lake.fix(listing.drop("content"), "folder")
    found = names.select("path")
    land(lake, listing, files_root=files_root, names=names, large=names.where(F.col("size_bytes") > whole_bytes).select("path"))

    file = ["load_id", "file_name"]
    ledger = lake.own_ledger()
    path = F.concat(F.lit(lf.LANDING_PREFIX), "file_name").alias("path")
    landed = ledger.where(is_entry("land", "SUCCESS")).join(ledger.where(is_entry("archive", "SUCCESS")), file, "left_anti")
    landed = lake.fix(landed.select(path, *file, "feed", "company_name", "ref_date").distinct().join(found, "path", "left_semi"), "landed")
    for moved in move_files(lake.spark, landed, files_root, processed_dir):
        outcome = lake.spark.createDataFrame(moved, "path string, detail string").join(landed, "path")
        status = F.when(F.col("detail").isNull(), "SUCCESS").otherwise("FAILED").alias("status")
        step = [F.lit("archive").alias("activity"), land_step_key().alias("step_key"), _ts(utc_now()).alias("load_timestamp")]
        lake.append_ledger(outcome.select(*file, "feed", "company_name", "ref_date", "detail", status, *step))

    archived = lake.own_ledger().where(is_entry("archive", "SUCCESS")).select(*file).distinct().withColumn("moved", F.lit(True))
    keys = F.when(~F.col("malformed"), F.json_object_keys("document")).alias("keys")
    raw = union_all([lake.own_raw(f.name).select(*file, keys) for f in FEEDS]).join(landed.select(*file), file, "left_semi")
    fields = F.array_sort(F.array_distinct(F.flatten(F.collect_set("keys")))).alias("fields")
    documents = raw.groupBy(*file).agg(F.count(F.lit(1)).alias("documents"), fields)
    report = found.join(landed.join(archived, file, "left").join(documents, file, "left"), "path", "left")
    return report.select(
        "path",
        F.when(F.col("moved"), F.concat(F.lit(f"{processed_dir}/"), "file_name")).otherwise(F.col("path")).alias("final_path"),
        F.coalesce("documents", F.lit(0).cast("long")).alias("documents"),
        F.coalesce("fields", F.array().cast("array<string>")).alias("fields"),
    )


def failing_files(files: DataFrame, write: Callable[[DataFrame], None], depth: int = 0) -> list[tuple[str, str]]:
    """Writes what can be written of ``files``, halving a part that fails until single files are left.

    Returns ``(path, error)`` of those. A few bad files among many take a few writes each.
    """
    found = []
    for half in (0, 1):
        part = files.where(F.pmod(F.xxhash64("path", F.lit(depth)), F.lit(2)) == half)
        some = [r.path for r in part.select("path").limit(2).collect()]
        if some:
            try:
                write(part)
            except Exception as exc:
                found += [(some[0], str(exc))] if len(some) == 1 else failing_files(part, write, depth + 1)
    return found


def append_by_load(rows: DataFrame, path: str, *more: str, shards: int | None = None) -> None:
    """Appends ``rows`` to the table at ``path``, partitioned by reference date, load and ``more``.

    Each load gets few files, large ones being split, or at most ``shards`` files if that is given.
    """
    parts = [c for c in ("feed", "ref_date", "load_id", "attempt") if c in ("ref_date", "load_id", *more)]
    if shards is None:
        rows.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(path)
    else:
        shard = F.pmod(F.xxhash64(*rows.columns), F.lit(shards))
        rows.repartition(*parts, shard).write.option("maxRecordsPerFile", 0).mode("append").partitionBy(*parts).parquet(path)


def append_together(rows: DataFrame, path: str, attempt: str) -> None:
    """Appends ``rows`` of one ``attempt`` to the table at ``path`` in as many files as their size needs, however many loads there are.

    A load's rows lie together, so that readers of few loads pass over the rest.
    """
    load = ["ref_date", "load_id"]
    rows.drop("attempt").hint("rebalance", *load).sortWithinPartitions(*load).write.parquet(f"{path}/attempt={attempt}")


def landed_documents(lake: Lake, load_ids: list[str]) -> DataFrame:
    """The documents written under ``load_ids``, read back from the raw zone."""
    parts = []
    for feed in FEEDS:
        raw = lake.raw(feed.name).where(F.col("load_id").isin(load_ids))
        parts.append(
            raw.select(
                F.lit(feed.name).alias("feed"),
                "company_name",
                "file_name",
                "ref_date",
                "position",
                F.col(f"raw_data.{feed.key_path}").alias("duns"),
                "malformed",
            )
        )
    return union_all(parts)


# ---------------------------------------------------------------------------
# Compaction


def compact(lake: Lake, feed: FeedSpec, shards: int = 2) -> DataFrame:
    """Merge each load's small raw files into at most ``shards``, and leave out what never committed.

    Works on what landed since the last compaction, so each row is written anew once; loads that
    an earlier compaction left with more than ``shards`` files stay as they are. Must not run while a
    landing does. A stop before the last ledger entry changes nothing; readers then still
    follow the old files. Old files are no longer read, but stay: delete them as your retention rules say.

    Returns, per load that the raw zone held before, its rows before and after and its data files.
    """
    load = ["ref_date", "load_id"]
    done = lake.compactions(feed.name)
    before = lake.fix(lake.raw(feed.name, load).groupBy(*load).agg(F.count(F.lit(1)).alias("rows_before")), "raw-loads")
    fresh = lake.uncompacted(feed.name, done)
    if fresh is not None:
        name = new_id("C")
        rows = committed(fresh, lake.ledger())
        # A load's rows go to as many tasks as it may have files. Equal rows stay equal wherever they go.
        shard = F.pmod(F.xxhash64("file_name", "raw_data"), F.lit(shards))
        path = lake.compacted_path(feed.name, name)
        rows.repartition(*load, shard).write.option("maxRecordsPerFile", 0).partitionBy(*load).parquet(path)
        entry = {
            "activity": "compact",
            "status": "SUCCESS",
            "feed": feed.name,
            "attempt_id": name,
            "detail": rows.schema["raw_data"].dataType.json(),
        }
        columns = [F.lit(v).alias(k) for k, v in entry.items()]
        lake.append_ledger(lake.spark.range(1).select(*columns, _ts(utc_now()).alias("load_timestamp")))
    after = lake.raw(feed.name, load).groupBy(*load).agg(F.count(F.lit(1)).alias("rows_after"))
    found = before.join(after, load, "left").join(lake.raw_files(feed.name), load, "left")
    return found.select(F.lit(feed.name).alias("feed"), *load, "rows_before", *[F.coalesce(c, F.lit(0)).alias(a) for c, a in (("rows_after", "rows_after"), ("files", "files_after"))])


def compact_raw_zone(spark: SparkSession, tables_dir: str, shards: int = 2, root: str | None = None) -> DataFrame:
    """Compact the raw zone of both feeds; per load its rows before and after, and its data files."""
    lake = new_lake(spark, tables_dir, root)
    return union_all([compact(lake, feed, shards) for feed in FEEDS])


# ---------------------------------------------------------------------------
# Promotion


def promote_step_key(feed: FeedSpec):
    d = _yyyymmdd(F.col("ref_date"))
    return F.concat(d, F.lit(f":DWIngest_{feed.label}_"), d)


def committed_raw(lake: Lake, feed: FeedSpec, columns=None) -> DataFrame:
    return committed(lake.raw(feed.name, columns), lake.ledger())


def raw_file_names(lake: Lake, feed: FeedSpec) -> DataFrame:
    """``ref_date, load_id, file_name`` of every file in the raw zone, stored so that later joins take files, not rows."""
    return lake.fix(lake.raw(feed.name, ["ref_date", "load_id", "file_name"]).distinct(), "raw-files")


def committed_loads(lake: Lake, feed: FeedSpec) -> DataFrame:
    """``(ref_date, load_id)`` of every load of ``feed`` with committed raw rows."""
    files = raw_file_names(lake, feed)
    return committed(files, lake.ledger()).select("ref_date", "load_id").distinct()


def raw_of_loads(lake: Lake, feed: FeedSpec, loads: DataFrame) -> DataFrame:
    """The committed raw rows of ``loads``, a stored set.

    Committed files grow with the raw zone, and a join with them would sort and move every document. Files
    of these loads whose landing never committed are few. Leaving those out gives the same rows, and documents stay in place.
    """
    load, file = ["ref_date", "load_id"], ["load_id", "file_name"]
    files = raw_file_names(lake, feed).join(loads, load, "left_semi").select(*file).distinct()
    uncommitted = lake.fix(crashed(files, lake.ledger()), "uncommitted")
    return without_files(lake.raw(feed.name), uncommitted).join(loads, load, "left_semi")


def pending_loads(lake: Lake, feed: FeedSpec) -> DataFrame:
    """``(ref_date, load_id)`` of ``feed`` that is committed but not promoted, or lost a file since its promotion."""
    loads = committed_loads(lake, feed)
    done = promote_successes(lake.ledger()).where(F.col("feed") == feed.name).drop("feed")
    again = outdated_promotions(lake.ledger()).where(F.col("feed") == feed.name).drop("feed")
    return loads.join(done, ["ref_date", "load_id"], "left_anti").unionByName(again)


def promote(
    lake: Lake,
    feed: FeedSpec,
    loads: DataFrame | None = None,
    required: tuple[str, ...] | None = None,
    detail: str | None = None,
    build_mart: bool = False,
    shards: int | None = None,
) -> DataFrame:
    """Validate, quarantine and flatten the given (default: pending) loads of ``feed``.

    ``shards`` is the most data files that a load may get in each table. Without it, more than
    ``BULK_LOADS`` loads share files.

    Writes the quarantine rows and every table of the feed under one new
    attempt, then records ``promote`` ``SUCCESS`` per load (with ``detail``).
    If a write fails, a ``FAILED`` entry is recorded and the error raised; no
    load of the attempt is marked successful. Returns per-load counts.
    """
    spark = lake.spark
    required = feed.required if required is None else tuple(required)
    attempt = new_id("P")
    started = utc_now()
    chosen = lake.fix(pending_loads(lake, feed) if loads is None else loads.select("ref_date", "load_id").distinct(), "loads")

    rows = raw_of_loads(lake, feed, chosen)
    entry = [
        promote_step_key(feed).alias("step_key"),
        F.lit("promote").alias("activity"),
        F.lit(feed.name).alias("feed"),
        "ref_date",
        "load_id",
        F.lit(feed.label).alias("file_name"),
        F.lit(attempt).alias("attempt_id"),
    ]
    lake.append_ledger(chosen.select(*entry, F.lit("STARTED").alias("status"), _ts(started).alias("load_timestamp")))
    bulk = shards is None and chosen.count() > BULK_LOADS

    def append(out: DataFrame, path: str, *more: str) -> None:
        if bulk:
            append_together(out, lake.bulk_path(path), attempt)
        else:
            append_by_load(out, path, *more, "attempt", shards=shards)

    try:
        spec = FeedSpec(feed.name, feed.label, required, feed.key_path, feed.schema, feed.tables)
        quarantine = quarantine_rows(rows, spec).withColumns(
            {"quarantined_at": _ts(started), "attempt": F.lit(attempt)}
        )
        checked = with_required_check(rows, required)
        valid = checked.where(F.col("valid")).drop("valid", "missing_fields")
        writes = [lambda: append(quarantine, lake.quarantine_path, "feed")]
        for table in feed.tables:
            out = flatten(valid, table).withColumn("attempt", F.lit(attempt))
            writes.append(lambda out=out, table=table: append(out, lake.table_path(table.name)))
        if build_mart:
            mart = stocks_by_company_from(valid).withColumn("attempt", F.lit(attempt))
            writes.append(lambda: append(mart, lake.mart_path()))
        counts_rows = promotion_counts(rows, spec)
        fixed = {}
        writes.append(lambda: fixed.setdefault("counts", lake.fix(counts_rows, "counts")))
        run_concurrently(writes)
        counts = fixed["counts"]
    except Exception as exc:
        lake.append_ledger(
            chosen.select(
                *entry,
                F.lit("FAILED").alias("status"),
                F.lit(str(exc)).alias("detail"),
                _ts(utc_now()).alias("load_timestamp"),
            )
        )
        raise
    lake.append_ledger(
        chosen.select(
            *entry,
            F.lit("SUCCESS").alias("status"),
            F.lit(detail).cast("string").alias("detail"),
            _ts(utc_now()).alias("load_timestamp"),
        )
    )
    return counts


def nightly(lake: Lake, listing: DataFrame) -> DataFrame:
    """Land pending files, promote the company feed (with the mart), then the family feed.

    Every step skips what the ledger shows as done, so rerunning after a stop
    at any point finishes exactly the unfinished work. Begins with a snapshot of the ledger if
    that grew to many files. Returns the ledger entries this lake recorded.
    """
    if lake.ledger_files() > LEDGER_FILES:
        lake.snapshot_ledger()
    land(lake, listing)
    promote(lake, COMPANY, build_mart=True)
    promote(lake, FAMILY)
    return lake.ledger_history()


# ---------------------------------------------------------------------------
# Jobs over stored tables, each against a fresh lake seeded with them.


def run_concurrently(actions) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure.

    The writes of one promotion each scan only the document fields they need and go to
    different folders, so they can share the cluster instead of queueing. Nothing is
    committed until all of them succeed.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e


def new_lake(spark: SparkSession, tables_dir: str, root: str | None = None) -> Lake:
    return Lake(spark, root or new_run_dir(spark, "lake"), seed_tables=tables_dir)


def land_raw_documents(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the pending landing files into the raw zone; the landed documents."""
    lake = new_lake(spark, tables_dir, root)
    return land(lake, landing_files(spark, tables_dir)).select(*LANDED_COLUMNS)


def promote_changed_types(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the pending files and promote their company documents together, whatever types their fields came with.

    The company rows of the valid ones, with the file each came from.
    """
    lake = new_lake(spark, tables_dir, root)
    land(lake, landing_files(spark, tables_dir))
    landed = committed(lake.own_raw(COMPANY.name), lake.own_ledger())
    promote(lake, COMPANY, loads=landed)
    return flatten(split_valid(landed, COMPANY.required)[0], COMPANY_DATA, keep=("file_name",))


def landing_skip_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the pending files, then report the listed files that the run skipped, and why."""
    lake = new_lake(spark, tables_dir, root)
    land(lake, landing_files(spark, tables_dir))
    return spark.read.parquet(lake.skips_path).select(
        "load_id", "path", "file_name", "company_name", "feed", "ref_date", "skip_reason", "superseded_by"
    )


def promote_company_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Promote pending company loads; per load counts of documents, rejects and child rows."""
    counts = promote(new_lake(spark, tables_dir, root), COMPANY, build_mart=True)
    return counts.select("ref_date", "load_id", "documents", "valid", "quarantined", "industry_rows", "listing_rows")


def promote_family_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Promote pending corporate-group loads; per load counts of documents, rejects and members."""
    counts = promote(new_lake(spark, tables_dir, root), FAMILY)
    return counts.select("ref_date", "load_id", "documents", "valid", "quarantined", "member_rows")


def nightly_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The whole job in order; returns the ledger entries it recorded."""
    lake = new_lake(spark, tables_dir, root)
    return nightly(lake, landing_files(spark, tables_dir))


def resume_interrupted_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rerun the job over a lake whose last run stopped part-way (the stored tables hold such a state:
    crashed landing attempts, failed promotions, loads never promoted). Only unfinished steps run;
    returns the ledger entries of the steps it completed."""
    lake = new_lake(spark, tables_dir, root)
    return nightly(lake, landing_files(spark, tables_dir))


def replay_promotion(
    spark: SparkSession,
    tables_dir: str,
    dates: list[dt.date] | None = None,
    required: tuple[str, ...] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Re-promote the committed company loads of ``dates`` (default: every date) under ``required``.

    The new attempt replaces what earlier promotions wrote for those loads,
    even where the new result is empty; ledger entries carry detail 'replay'.
    """
    lake = new_lake(spark, tables_dir, root)
    loads = committed_loads(lake, COMPANY)
    if dates is not None:
        loads = loads.where(F.col("ref_date").isin(list(dates)))
    counts = promote(lake, COMPANY, loads=loads, required=required, detail="replay", build_mart=True)
    return counts.select("ref_date", "load_id", "documents", "valid", "quarantined")


def write_warehouse_partitions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Promote pending company loads and read ``company_data`` back from its warehouse folder.

    The read keeps only each load's latest committed attempt, so retried
    writes never show twice.
    """
    lake = new_lake(spark, tables_dir, root)
    promote(lake, COMPANY)
    return lake.table("company_data").drop("attempt")


def merged_raw_scan(spark: SparkSession, tables_dir: str, feed: str = "data_blocks", root: str | None = None) -> DataFrame:
    """The pending committed raw loads of one feed as one table.

    Document schemas of the seed table and of loads landed since are united by
    field name (nested fields included); a field absent from a load is null.
    """
    lake = new_lake(spark, tables_dir, root)
    spec = FEEDS_BY_NAME[feed]
    return raw_of_loads(lake, spec, lake.fix(pending_loads(lake, spec), "pending"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_PROMOTE_CTE = """landed AS (SELECT DISTINCT load_id, file_name FROM run_ledger WHERE activity = 'land' AND status = 'SUCCESS'),
r AS (SELECT t.* FROM {raw} t WHERE EXISTS (SELECT 1 FROM landed l WHERE l.load_id = t.load_id AND l.file_name = t.file_name)),
p AS (SELECT DISTINCT ref_date, load_id FROM r WHERE NOT EXISTS (SELECT 1 FROM run_ledger g WHERE g.activity = 'promote'
      AND g.status = 'SUCCESS' AND g.feed = '{feed}' AND g.ref_date = r.ref_date AND g.load_id = r.load_id)),
c AS (SELECT r.*, {valid} AS ok FROM r JOIN p USING (ref_date, load_id))"""

PROMOTE_COMPANY_FEED_SQL = "WITH " + _PROMOTE_CTE.format(raw="company_raw", feed="data_blocks", valid=COMPANY_VALID_SQL) + """
SELECT ref_date, load_id, count(*) AS documents, count(*) FILTER (WHERE ok) AS valid,
 count(*) FILTER (WHERE NOT ok) AS quarantined,
 CAST(coalesce(sum(CASE WHEN ok THEN coalesce(len(raw_data.industryCodes), 0) ELSE 0 END), 0) AS BIGINT) AS industry_rows,
 CAST(coalesce(sum(CASE WHEN ok THEN coalesce(len(raw_data.stockExchanges), 0) ELSE 0 END), 0) AS BIGINT) AS listing_rows
FROM c GROUP BY ALL"""

PROMOTE_FAMILY_FEED_SQL = "WITH " + _PROMOTE_CTE.format(raw="family_raw", feed="family_tree", valid=FAMILY_VALID_SQL) + """
SELECT ref_date, load_id, count(*) AS documents, count(*) FILTER (WHERE ok) AS valid,
 count(*) FILTER (WHERE NOT ok) AS quarantined,
 CAST(coalesce(sum(CASE WHEN ok THEN coalesce(len(raw_data.familyTreeMembers), 0) ELSE 0 END), 0) AS BIGINT) AS member_rows
FROM c GROUP BY ALL"""

REPLAY_PROMOTION_SQL = """WITH landed AS (SELECT DISTINCT load_id, file_name FROM run_ledger
  WHERE activity = 'land' AND status = 'SUCCESS'),
r AS (SELECT t.*, """ + COMPANY_VALID_SQL + """ AS ok FROM company_raw t
      WHERE EXISTS (SELECT 1 FROM landed l WHERE l.load_id = t.load_id AND l.file_name = t.file_name))
SELECT ref_date, load_id, count(*) AS documents, count(*) FILTER (WHERE ok) AS valid,
 count(*) FILTER (WHERE NOT ok) AS quarantined FROM r GROUP BY ALL"""

COMPACTION_SQL = """WITH landed AS (SELECT DISTINCT load_id, file_name FROM run_ledger
  WHERE activity = 'land' AND status = 'SUCCESS'),
r AS (SELECT 'data_blocks' AS feed, ref_date, load_id, file_name FROM company_raw
      UNION ALL SELECT 'family_tree', ref_date, load_id, file_name FROM family_raw)
SELECT feed, ref_date, load_id, count(*) AS rows_before, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM landed l
  WHERE l.load_id = r.load_id AND l.file_name = r.file_name)) AS rows_after FROM r GROUP BY ALL"""
