"""Storage layout of one deployment: raw zone, run ledger, warehouse, quarantine and mart.

Everything is append-only Parquet under one root folder::

    raw/<feed>/ref_date=<d>/load_id=<L...>/        landed documents with lineage
    raw_compacted/<feed>/<C...>/                   the same, compacted, per compaction
    raw_after/<feed>/<C...>/                       what landed after that compaction
    ledger/                                        run ledger entries
    ledger_snapshots/<N...>/                       the ledger's state at a snapshot
    ledger_after/<N...>/                           entries appended after that snapshot
    warehouse/<table>/ref_date=/load_id=/attempt=/ flattened tables
    quarantine/feed=/ref_date=/load_id=/attempt=/  rejected documents as JSON
    mart/stocks_by_company/ref_date=/load_id=/attempt=/
    mart/<name>/version=/                          marts that are replaced as a whole
    bulk/<warehouse, quarantine or mart folder>/attempt=/   the same tables, from promotions of very many loads
    landing_skips/                                 files the landing job skipped, with reasons

Commit protocol: data is written first, the ledger ``SUCCESS`` entry last.
A landing attempt's raw rows count only once the ledger holds ``land``
``SUCCESS`` for its ``(load_id, file_name)``. Each promotion writes its output
under a fresh ``attempt`` partition and records that attempt id in its
``promote`` ``SUCCESS`` entry; readers take, per ``(feed, ref_date, load_id)``,
the latest committed attempt. A repair does the same for single tables of a load. A retry or replay therefore replaces a load's
rows (even with an empty result) and a crash mid-write is invisible, without
ever deleting or rewriting a file. Promotions of very many loads would leave as many tiny files in every table; their loads
share files instead, in which each load's rows lie together. Readers follow both kinds of folders. A compaction writes what landed since the last one anew and
takes effect with its ``compact`` ``SUCCESS`` entry: from then on readers follow the new folder, and landings
go to a fresh one. Writes are plain Spark jobs, so a lost
executor only reruns its tasks.

A lake may be seeded with existing tables (``company_raw``, ``family_raw`` and
``run_ledger`` in a folder): they are read in place, never copied or changed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import condensed, is_entry
from ..operators.schema import merge_types, union_documents
from ..sources.tables import raw_table, read_table, table_path
from ..specs import FEEDS_BY_NAME, RAW_TABLE

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("step_key", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("attempt_id", T.StringType()),
    ]
)
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()
#: Ledger rows with what a snapshot knows of the entries they stand for; null for single entries.
STATE_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, *T.StructType().add("entries", "long").add("distinct_entries", "long").add("begun", "timestamp")])


def raw_schema(feed: str) -> T.StructType:
    """Schema of a written raw zone: lineage, the mapped and the whole document, and the partition columns."""
    return T.StructType(
        [
            T.StructField("company_name", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("raw_data", FEEDS_BY_NAME[feed].schema),
            T.StructField("load_timestamp", T.TimestampType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("malformed", T.BooleanType()),
            T.StructField("document", T.StringType()),
            T.StructField("ref_date", T.DateType()),
            T.StructField("load_id", T.StringType()),
        ]
    )


def table_schema(spec) -> T.StructType:
    """Schema of a written warehouse table: lineage, mapped columns, attempt."""
    return T.StructType(
        [
            T.StructField("ref_date", T.DateType()),
            T.StructField("load_id", T.StringType()),
            T.StructField("load_timestamp", T.TimestampType()),
            *[T.StructField(c.alias, c.dtype) for c in spec.columns],
            T.StructField("attempt", T.StringType()),
        ]
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("duns", T.StringType()),
        T.StructField("quarantine_reason", T.StringType()),
        T.StructField("missing_fields", T.ArrayType(T.StringType())),
        T.StructField("company_name", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("quarantined_at", T.TimestampType()),
        T.StructField("attempt", T.StringType()),
    ]
)
MART_SCHEMA = T.StructType(
    [
        T.StructField("duns", T.StringType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("primary_name", T.StringType()),
        T.StructField("primary_address_country", T.StringType()),
        T.StructField("n_listings", T.LongType()),
        T.StructField("n_exchanges", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def new_id(prefix: str) -> str:
    """A new load or attempt id: prefix, UTC time to the microsecond, random tail (sorts by time)."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{prefix}{now}{uuid.uuid4().hex[:6]}"


def utc_now() -> dt.datetime:
    """Current time as an aware UTC datetime (Spark literals keep the instant)."""
    return dt.datetime.now(dt.timezone.utc)


class Lake:
    """Paths, readers and append-only writers for one deployment."""

    def __init__(self, spark: SparkSession, root: str, seed_tables: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_tables = seed_tables

    # -- paths -------------------------------------------------------------
    def compactions(self, feed: str) -> list[tuple[str, T.StructType]]:
        """Folder name and document schema of each finished compaction, oldest first."""
        if not _exists(self.spark, os.path.join(self.root, "raw_compacted", feed)):
            return []
        done = self.own_ledger().where(is_entry("compact", "SUCCESS") & (F.col("feed") == feed))
        rows = done.select("attempt_id", "detail").distinct().orderBy("attempt_id").collect()
        return [(r.attempt_id, T.StructType.fromJson(json.loads(r.detail))) for r in rows]

    def compacted_path(self, feed: str, name: str) -> str:
        return os.path.join(self.root, "raw_compacted", feed, name)

    def raw_path(self, feed: str, done: list[tuple[str, T.StructType]] | None = None) -> str:
        """Where the documents of ``feed`` land, after the compactions in ``done`` (default: all)."""
        done = self.compactions(feed) if done is None else done
        return os.path.join(self.root, "raw_after", feed, done[-1][0]) if done else os.path.join(self.root, "raw", feed)

    def snapshots(self) -> list[str]:
        """Names of the finished ledger snapshots, oldest first."""
        return _folders(self.spark, os.path.join(self.root, "ledger_after"))

    @property
    def ledger_path(self) -> str:
        """Where ledger entries are appended."""
        done = self.snapshots()
        return os.path.join(self.root, "ledger_after", done[-1]) if done else os.path.join(self.root, "ledger")

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, "warehouse", table)

    @property
    def quarantine_path(self) -> str:
        return os.path.join(self.root, "quarantine")

    def mart_path(self, name: str = "stocks_by_company") -> str:
        return os.path.join(self.root, "mart", name)

    def bulk_path(self, path: str) -> str:
        """Where the table at ``path`` keeps the attempts whose loads share files."""
        return os.path.join(self.root, "bulk", path.removeprefix(f"{self.root}/"))

    @property
    def skips_path(self) -> str:
        return os.path.join(self.root, "landing_skips")

    def scratch(self, name: str) -> str:
        """A folder for this run's fixed intermediate sets (written once, read back)."""
        return os.path.join(self.root, "_runs", f"{name}-{uuid.uuid4().hex[:12]}")

    # -- readers -----------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path`` with ``schema``; an empty local relation when nothing was written yet."""
        if _exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return _empty(self.spark, schema)

    def _seed(self, name: str) -> DataFrame | None:
        """A seed table, or None if there is none."""
        if self.seed_tables is None or not _exists(self.spark, table_path(self.seed_tables, name)):
            return None
        for feed, table in RAW_TABLE.items():
            if table == name:
                return raw_table(self.spark, self.seed_tables, feed)
        return read_table(self.spark, self.seed_tables, name)

    def ledger(self) -> DataFrame:
        """What the ledger says: the seed ledger, the last snapshot, and every entry appended since.

        Attempts in the snapshot have their last entries only, see ``operators.ledger.condensed``.
        """
        return _united(self.spark, self._seed("run_ledger"), self.own_ledger(), STATE_SCHEMA)

    def own_ledger(self) -> DataFrame:
        """The same without the seed ledger."""
        done = self.snapshots()
        # A snapshot's own folder for entries is empty until the first is appended.
        tail = self._read(self.ledger_path, STATE_SCHEMA)
        if not done:
            return tail
        return self.spark.read.schema(STATE_SCHEMA).parquet(os.path.join(self.root, "ledger_snapshots", done[-1])).unionByName(tail)

    def ledger_history(self) -> DataFrame:
        """Every entry ever appended to this lake, as it was written."""
        tails = [os.path.join(self.root, "ledger_after", name) for name in self.snapshots()]
        return union_all([self._read(path, LEDGER_SCHEMA) for path in (os.path.join(self.root, "ledger"), *tails)])

    def ledger_files(self) -> int:
        """How many files of ledger entries came since the last snapshot."""
        return len(self._read(self.ledger_path, LEDGER_SCHEMA).inputFiles())

    def snapshot_ledger(self) -> None:
        """Write the ledger's state anew, so that readers start from there and not from the first entry.

        Must not run while a job does. It takes effect when the folder for later entries appears; a stop
        before that changes nothing. No entry is lost: ``ledger_history`` has them all.
        """
        name = new_id("N")
        condensed(self.own_ledger()).select(*STATE_SCHEMA.fieldNames()).write.parquet(os.path.join(self.root, "ledger_snapshots", name))
        _make_folder(self.spark, os.path.join(self.root, "ledger_after", name))

    def uncompacted(self, feed: str, done: list[tuple[str, T.StructType]]) -> DataFrame | None:
        """Raw rows that came after the compactions in ``done``, seed rows included; None if there are none."""
        seed = None if done else self._seed(RAW_TABLE[feed])
        path = self.raw_path(feed, done)
        own = self.spark.read.schema(raw_schema(feed)).parquet(path) if _exists(self.spark, path) else None
        return None if seed is None and own is None else _united(self.spark, seed, own, raw_schema(feed))

    def _own_raw(self, feed: str) -> DataFrame | None:
        """Raw rows in this lake's folders, with ``stored_in``, the file of each; None when nothing landed yet."""
        done = self.compactions(feed)
        schema = raw_schema(feed)
        document = reduce(merge_types, [d for _, d in done], schema["raw_data"].dataType)
        schema = T.StructType([T.StructField(f.name, document) if f.name == "raw_data" else f for f in schema.fields])
        paths = [self.compacted_path(feed, name) for name, _ in done] + [self.raw_path(feed, done)]
        paths = [p for p in paths if _exists(self.spark, p)]
        if not paths:
            return None
        columns = [*schema.fieldNames(), F.col("_metadata.file_path").alias("stored_in")]
        return union_all([self.spark.read.schema(schema).parquet(p).select(*columns) for p in paths])

    def raw(self, feed: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
        """Seed raw rows plus every raw row landed into this lake (crashed attempts included).

        ``columns`` selects before the union, so a scan of lineage columns never
        touches the document column of either side. A compaction takes the seed rows over.
        """
        schema = raw_schema(feed)
        if columns is not None:
            schema = T.StructType([f for f in schema.fields if f.name in columns])
        seed = None if self.compactions(feed) else self._seed(RAW_TABLE[feed])
        return _united(self.spark, seed, self._own_raw(feed), schema)

    def own_raw(self, feed: str) -> DataFrame:
        """Raw rows stored in this lake, without those of seed tables that were never compacted."""
        return _united(self.spark, None, self._own_raw(feed), raw_schema(feed))

    def raw_files(self, feed: str) -> DataFrame:
        """``ref_date, load_id, files``: how many data files each load has in this lake."""
        own = self._own_raw(feed)
        if own is None:
            return _empty(self.spark, T.StructType().add("ref_date", "date").add("load_id", "string").add("files", "long"))
        return own.groupBy("ref_date", "load_id").agg(F.count_distinct("stored_in").alias("files"))

    def committed_attempts(self, feed: str, table: str | None = None) -> DataFrame:
        """Latest committed promotion attempt per ``(ref_date, load_id)`` of ``feed``; repairs of ``table`` count as well."""
        kind = is_entry("promote", "SUCCESS")
        if table is not None:
            kind |= is_entry("repair", "SUCCESS") & (F.col("file_name") == table)
        ok = self.ledger().where(kind & (F.col("feed") == feed) & F.col("attempt_id").isNotNull())
        latest = ok.groupBy("ref_date", "load_id").agg(
            F.max_by("attempt_id", F.struct("load_timestamp", "entry_id")).alias("attempt")
        )
        return latest

    def read_versioned(self, path: str, attempts: DataFrame, schema: T.StructType) -> DataFrame:
        """Rows of an attempt-partitioned table that belong to ``attempts`` (``ref_date, load_id, attempt``)."""
        paths = [p for p in (path, self.bulk_path(path)) if _exists(self.spark, p)]
        if not paths:
            return _empty(self.spark, schema)
        rows = union_all([self.spark.read.schema(schema).option("basePath", p).parquet(p) for p in paths])
        return rows.join(attempts, ["ref_date", "load_id", "attempt"], "left_semi")

    def table(self, table: str, attempts: DataFrame | None = None) -> DataFrame:
        """A warehouse table as written by ``attempts`` (default: each load's latest committed one)."""
        for feed in FEEDS_BY_NAME.values():
            for spec in feed.tables:
                if spec.name == table:
                    attempts = self.committed_attempts(feed.name, table) if attempts is None else attempts
                    return self.read_versioned(self.table_path(table), attempts, table_schema(spec))
        raise KeyError(table)

    def quarantine(self, feed: str) -> DataFrame:
        """Quarantined documents of ``feed`` as committed."""
        attempts = self.committed_attempts(feed, "quarantine")
        return self.read_versioned(self.quarantine_path, attempts, QUARANTINE_SCHEMA).where(F.col("feed") == feed)

    def mart(self, name: str = "stocks_by_company") -> DataFrame:
        return self.read_versioned(self.mart_path(name), self.committed_attempts("data_blocks"), MART_SCHEMA)

    # -- writers -----------------------------------------------------------
    def next_entry_id(self) -> int:
        top = self.ledger().agg(F.max("entry_id")).first()[0]
        return 0 if top is None else int(top)

    def append_ledger(self, entries: DataFrame) -> None:
        """Append entries (any subset of the ledger columns) with fresh increasing entry ids."""
        base = self.next_entry_id() + 1
        cols = {c: F.lit(None).cast(LEDGER_SCHEMA[c].dataType) for c in LEDGER_COLUMNS if c not in entries.columns}
        shaped = entries.withColumns(cols).withColumn("entry_id", F.lit(base) + F.monotonically_increasing_id())
        shaped.select(*[F.col(c).cast(LEDGER_SCHEMA[c].dataType) for c in LEDGER_COLUMNS]).write.mode("append").parquet(
            self.ledger_path
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the mart table ``name`` by ``rows`` as a new version, and read it back."""
        version = new_id("M")
        rows.write.parquet(os.path.join(self.mart_path(name), f"version={version}"))
        entry = self.spark.range(1).select(
            F.lit("build").alias("activity"),
            F.lit(name).alias("file_name"),
            F.lit("SUCCESS").alias("status"),
            F.lit(version).alias("attempt_id"),
            F.lit(utc_now()).cast("timestamp").alias("load_timestamp"),
        )
        self.append_ledger(entry)
        return self.published(name)

    def last_published(self, name: str) -> DataFrame | None:
        """The last published version of the mart table ``name``; None if it was never built."""
        built = self.own_ledger().where(is_entry("build", "SUCCESS") & (F.col("file_name") == name))
        version = built.agg(F.max("attempt_id")).first()[0]
        return None if version is None else self.spark.read.parquet(os.path.join(self.mart_path(name), f"version={version}"))

    def published(self, name: str) -> DataFrame:
        """The last published version of the mart table ``name``."""
        found = self.last_published(name)
        if found is None:
            raise LookupError(f"mart table {name!r} was never built")
        return found

    def fix(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once to this run's scratch folder and read it back: a fixed set with no lineage."""
        path = self.scratch(name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame backed by a local relation (Catalyst knows it is empty)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


def _united(spark: SparkSession, seed: DataFrame | None, own: DataFrame | None, schema: T.StructType) -> DataFrame:
    """Seed rows plus own rows with the columns of ``schema``. When one side is missing the other is returned alone
    (missing columns as typed nulls), so plans stay a plain scan that Catalyst can size and prune."""
    names = schema.fieldNames()
    if seed is not None:
        seed = seed.select(*[F.col(c) if c in seed.columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in names])
    if own is not None:
        own = own.select(*names)
    found = [df for df in (own, seed) if df is not None]
    if not found:
        return _empty(spark, schema)
    if "raw_data" in names:
        # Documents of the seed table may carry other fields or types than this lake writes.
        return union_documents(found, base=schema["raw_data"].dataType)
    return found[0] if len(found) == 1 else seed.unionByName(own)


def _file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
