"""Ledger-driven selection: committed rows, pending work and step status.

The run ledger is an append-only table of step entries. Readers never trust a
raw row on its own: a landing attempt is *committed* only when the ledger holds
a ``land``/``SUCCESS`` entry for its ``(load_id, file_name)``, so rows of a
crashed attempt stay invisible. All "already done?" checks are set operations
(semi and anti joins) over whole tables, never lookups per key.

The ledger grows with the number of files and steps, not with documents, so it
is small next to the raw zone. Joins against it are left to Catalyst: a side
under ``spark.sql.autoBroadcastJoinThreshold`` (a checked size) is broadcast,
anything larger is shuffled, and adaptive execution can switch at runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP_KEYS = ("activity", "feed", "ref_date", "load_id", "file_name")


def is_entry(activity: str, status: str) -> Column:
    return (F.col("activity") == activity) & (F.col("status") == status)


def land_successes(ledger: DataFrame) -> DataFrame:
    """Distinct ``(load_id, file_name)`` of committed landing attempts.

    A landing later replaced by a smaller-named file for the same key (an
    entry with status ``SUPERSEDED``, written only by the landing stream) no
    longer counts.
    """
    ok = ledger.where(is_entry("land", "SUCCESS")).select("load_id", "file_name")
    revoked = ledger.where(is_entry("land", "SUPERSEDED")).select("load_id", "file_name")
    return ok.join(revoked, ["load_id", "file_name"], "left_anti").distinct()


_COMMITTED = """SELECT * FROM {rows} r WHERE {neg} EXISTS
  (SELECT 1 FROM {ok} o WHERE o.load_id = r.load_id AND o.file_name = r.file_name)"""


def committed(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows whose landing attempt committed; raw columns only.

    Written as an ``EXISTS`` subquery rather than a semi join: Catalyst
    prunes nested document fields and pushes filters into the raw scan
    before it turns the subquery into a (broadcast or shuffled) semi join, so
    a query reading three leaves of the document reads only those leaves.
    """
    return raw.sparkSession.sql(_COMMITTED.format(rows="{rows}", ok="{ok}", neg=""), rows=raw, ok=land_successes(ledger))


def crashed(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows of landing attempts that never committed."""
    return raw.sparkSession.sql(_COMMITTED.format(rows="{rows}", ok="{ok}", neg="NOT"), rows=raw, ok=land_successes(ledger))


def without_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Raw rows of files that are not in ``files`` (``load_id, file_name``); rows without either name don't count."""
    named = raw.where(F.col("load_id").isNotNull() & F.col("file_name").isNotNull())
    return raw.sparkSession.sql(_COMMITTED.format(rows="{rows}", ok="{ok}", neg="NOT"), rows=named, ok=files)


def promote_successes(ledger: DataFrame) -> DataFrame:
    """Distinct ``(feed, ref_date, load_id)`` already promoted to the warehouse."""
    return ledger.where(is_entry("promote", "SUCCESS")).select("feed", "ref_date", "load_id").distinct()


def outdated_promotions(ledger: DataFrame) -> DataFrame:
    """``feed, ref_date, load_id`` of loads last promoted before one of their landed files was replaced.

    An attempt counts from its first entry, since a file replaced while it ran may still be in its result.
    """
    load = ["feed", "ref_date", "load_id"]
    attempts = ledger.where(F.col("activity") == "promote").groupBy(*load, "attempt_id")
    first = F.coalesce("begun", "load_timestamp") if "begun" in ledger.columns else F.col("load_timestamp")
    begun = attempts.agg(F.min(first).alias("begun"), F.bool_or(F.col("status") == "SUCCESS").alias("ok"))
    latest = begun.where("ok").groupBy(*load).agg(F.max("begun").alias("begun"))
    replaced = ledger.where(is_entry("land", "SUPERSEDED")).groupBy(*load).agg(F.max("load_timestamp").alias("replaced"))
    return latest.join(replaced, load).where("replaced >= begun").select(*load)


def with_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumn("feed", F.lit(feed))


def latest_entry(ledger: DataFrame, keys: tuple[str, ...] = STEP_KEYS) -> DataFrame:
    """One row per step: the latest entry by ``load_timestamp``, ties by greater ``entry_id``.

    Uses ``max_by`` over a struct, an aggregate with map-side partial
    aggregation, so a step with many entries never gathers them in one task.
    """
    order = F.struct("load_timestamp", "entry_id")
    last = F.max_by(F.struct("status", "detail", "load_timestamp"), order)
    # Rows of a snapshot stand for several entries, see condensed().
    single = F.col("entries").isNull() if "entries" in ledger.columns else F.lit(True)
    known = lambda c: F.coalesce(F.sum(c), F.lit(0)) if "entries" in ledger.columns else F.lit(0)
    return ledger.groupBy(*keys).agg(
        last.alias("_last"),
        (F.count_if(single) + known("entries")).alias("entries"),
        (F.count_distinct(F.when(single, F.col("entry_id"))) + known("distinct_entries")).alias("distinct_entries"),
        F.max((F.col("status") == "SUCCESS").cast("int")).cast("boolean").alias("ever_succeeded"),
    )


def condensed(ledger: DataFrame) -> DataFrame:
    """``ledger`` with one row per attempt at a step and final status; ``STARTED`` stays only where nothing followed.

    A row is the last entry of its kind. ``entries`` and ``distinct_entries`` say how many entries the attempt
    had, on one of its rows, and ``begun`` when the first was written, so that everything derived from a
    ledger can be derived from this. Condensing again, together with later entries, gives the same as condensing all.
    """
    attempt = ["step_key", "activity", "feed", "company_name", "ref_date", "load_id", "file_name", "attempt_id"]
    single = F.col("entries").isNull()
    last = F.max(F.struct("load_timestamp", "entry_id", "status", "detail")).alias("last")
    counts = [
        (F.count_if(single) + F.coalesce(F.sum("entries"), F.lit(0))).alias("entries"),
        (F.count_distinct(F.when(single, F.col("entry_id"))) + F.coalesce(F.sum("distinct_entries"), F.lit(0))).alias("distinct_entries"),
        F.min(F.coalesce("begun", "load_timestamp")).alias("begun"),
    ]
    kinds = ledger.groupBy(*attempt, "status").agg(last, *counts)
    sums = [F.sum("entries").alias("entries"), F.sum("distinct_entries").alias("distinct_entries"), F.min("begun").alias("begun")]
    attempts = kinds.groupBy(*attempt).agg(F.array_sort(F.collect_list("last")).alias("kinds"), *sums)
    final = F.filter("kinds", lambda k: (k["status"] != "STARTED") | (F.size("kinds") == 1))
    rows = attempts.select(*attempt, "entries", "distinct_entries", "begun", F.posexplode(final).alias("at", "last"))
    count = lambda c: F.when(F.col("at") == 0, F.col(c)).otherwise(0).alias(c)
    return rows.select(*attempt, "last.*", count("entries"), count("distinct_entries"), "begun")
