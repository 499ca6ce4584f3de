"""Find and mend warehouse tables that do not hold what their loads should give.

A table of a load is damaged when its files hold more or fewer rows than the raw zone
gives: files got lost, a retry wrote twice, or a promotion stopped half-way. A repair
writes just these tables anew under an attempt of its own, and a ledger entry per table makes readers
follow it. Old files are no longer read, but stay: delete them as your retention rules say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import flatten
from ..operators.ledger import is_entry, promote_successes
from ..operators.validate import split_valid
from ..sinks.lake import Lake, new_id, union_all, utc_now
from ..sources.tables import warehouse_files
from ..specs import FEEDS, FeedSpec
from .jobs import append_by_load, committed_raw, new_lake, run_concurrently
from .warehouse import COMMITTED_CTE, COMPANY_VALID_SQL, FAMILY_VALID_SQL, child_count_name, promotion_counts, quarantine_rows

LOAD = ["feed", "ref_date", "load_id"]
TABLE = [*LOAD, "table_name"]
QUARANTINE = "quarantine"


def stored_rows(lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """``feed, ref_date, load_id, table_name, rows_before``: how many rows each table of a load holds.

    ``files`` lists data files written before this lake, with their ``row_count``; what the lake promoted or
    repaired since replaces them. Its own files are counted from their footers.
    """
    own = []
    for feed in FEEDS:
        tables = {t.name: lake.table(t.name) for t in feed.tables} | {QUARANTINE: lake.quarantine(feed.name)}
        for name, rows in tables.items():
            counted = rows.groupBy("ref_date", "load_id").agg(F.count(F.lit(1)).alias("rows"))
            own.append(counted.withColumns({"feed": F.lit(feed.name), "table_name": F.lit(name)}).select(*TABLE, "rows"))
    if files is not None:
        ledger = lake.own_ledger()
        promoted = promote_successes(ledger)
        repaired = ledger.where(is_entry("repair", "SUCCESS")).select(*LOAD, F.col("file_name").alias("table_name")).distinct()
        own.append(files.join(promoted, LOAD, "left_anti").join(repaired, TABLE, "left_anti").select(*TABLE, F.col("row_count").alias("rows")))
    return union_all(own).groupBy(*TABLE).agg(F.sum("rows").alias("rows_before"))


def due_rows(lake: Lake, feed: FeedSpec) -> DataFrame:
    """``feed, ref_date, load_id, table_name, due``: how many rows the raw zone gives each table of a promoted load."""
    promoted = promote_successes(lake.ledger()).where(F.col("feed") == feed.name)
    counts = promotion_counts(committed_raw(lake, feed).join(promoted, ["ref_date", "load_id"], "left_semi"), feed)
    columns = {t.name: "valid" if t.explode is None else child_count_name(t) for t in feed.tables} | {QUARANTINE: "quarantined"}
    each = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(c).alias("due")) for t, c in columns.items()])
    return counts.select(F.lit(feed.name).alias("feed"), "ref_date", "load_id", F.inline(each))


def find_damage(lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """The tables of loads that hold a wrong number of rows, with the ``issue`` and the right number, ``rows_after``.

    ``unfinished``: the load was never promoted. ``no_source``: it was, but its raw rows are gone, so
    nothing can be said. Otherwise rows are ``missing`` or there is a ``surplus``.
    """
    due = lake.fix(union_all([due_rows(lake, feed) for feed in FEEDS]), "due-rows")
    promoted = promote_successes(lake.ledger()).withColumn("promoted", F.lit(True))
    sources = due.select(*LOAD).distinct().withColumn("source", F.lit(True))
    found = stored_rows(lake, files).join(due, TABLE, "full").fillna(0, ["rows_before", "due"]).where("rows_before != due")
    issue = (
        F.when(F.col("promoted").isNull(), "unfinished")
        .when(F.col("source").isNull(), "no_source")
        .when(F.col("rows_before") < F.col("due"), "missing")
        .otherwise("surplus")
    )
    after = F.when(issue == "no_source", F.col("rows_before")).otherwise(F.col("due"))
    return found.join(promoted, LOAD, "left").join(sources, LOAD, "left").select(*TABLE, issue.alias("issue"), "rows_before", after.alias("rows_after"))


def repair(lake: Lake, files: DataFrame | None = None, shards: int = 2) -> DataFrame:
    """Write every damaged table of a promoted load anew, in at most ``shards`` files, and return what was found.

    Loads never promoted lose what their unfinished promotions left and stay pending; loads without raw
    rows stay as they are. Must not run while a promotion does. A stop before the last
    ledger entries changes nothing.
    """
    attempt, started = new_id("R"), utc_now()
    damage = lake.fix(find_damage(lake, files), "damage")
    to_write = damage.where("issue in ('missing', 'surplus') and rows_after > 0")
    affected = {(r.feed, r.table_name) for r in to_write.select("feed", "table_name").distinct().collect()}
    marks = {"attempt": F.lit(attempt)}
    writes = []
    for feed in FEEDS:
        for name in sorted(t for f, t in affected if f == feed.name):
            loads = to_write.where((F.col("feed") == feed.name) & (F.col("table_name") == name))
            rows = committed_raw(lake, feed).join(loads, ["ref_date", "load_id"], "left_semi")
            if name == QUARANTINE:
                out = quarantine_rows(rows, feed).withColumns(marks | {"quarantined_at": F.lit(started).cast("timestamp")})
                writes.append(lambda out=out: append_by_load(out, lake.quarantine_path, "feed", "attempt", shards=shards))
            else:
                out = flatten(split_valid(rows, feed.required)[0], feed.table(name)).withColumns(marks)
                writes.append(lambda out=out, name=name: append_by_load(out, lake.table_path(name), "attempt", shards=shards))
    run_concurrently(writes)
    day = F.date_format("ref_date", "yyyyMMdd")
    entry = {
        "step_key": F.concat(day, F.lit(":DWRepair_"), "table_name"),
        "activity": F.lit("repair"),
        "file_name": F.col("table_name"),
        "status": F.lit("SUCCESS"),
        "detail": F.col("issue"),
        "attempt_id": F.lit(attempt),
        "load_timestamp": F.lit(utc_now()).cast("timestamp"),
    }
    lake.append_ledger(damage.where("issue != 'no_source'").select(*LOAD, *[c.alias(name) for name, c in entry.items()]))
    return damage


def repair_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Repair the warehouse whose data files are listed in ``warehouse_files``; the damaged tables per load."""
    return repair(new_lake(spark, tables_dir, root), warehouse_files(spark, tables_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

WAREHOUSE_DAMAGE_SQL = f"""WITH {COMMITTED_CTE},
promoted AS (SELECT DISTINCT feed, ref_date, load_id FROM run_ledger WHERE activity = 'promote' AND status = 'SUCCESS'),
docs AS (SELECT 'data_blocks' AS feed, ref_date, load_id, {COMPANY_VALID_SQL} AS ok,
  len(raw_data.industryCodes) AS codes, len(raw_data.stockExchanges) AS listings, 0 AS members FROM cr
 UNION ALL SELECT 'family_tree', ref_date, load_id, {FAMILY_VALID_SQL}, 0, 0, len(raw_data.familyTreeMembers) FROM fr),
loads AS (SELECT feed, ref_date, load_id, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS bad,
  coalesce(sum(codes) FILTER (WHERE ok), 0) AS codes, coalesce(sum(listings) FILTER (WHERE ok), 0) AS listings,
  coalesce(sum(members) FILTER (WHERE ok), 0) AS members FROM docs JOIN promoted USING (feed, ref_date, load_id) GROUP BY ALL),
due AS (SELECT feed, ref_date, load_id, 'quarantine' AS table_name, bad AS due FROM loads
 UNION ALL SELECT feed, ref_date, load_id, CASE feed WHEN 'data_blocks' THEN 'company_data' ELSE 'family_tree' END, valid FROM loads
 UNION ALL SELECT feed, ref_date, load_id, 'industry_codes', codes FROM loads WHERE feed = 'data_blocks'
 UNION ALL SELECT feed, ref_date, load_id, 'stock_exchanges', listings FROM loads WHERE feed = 'data_blocks'
 UNION ALL SELECT feed, ref_date, load_id, 'family_tree_members', members FROM loads WHERE feed = 'family_tree'),
held AS (SELECT feed, ref_date, load_id, table_name, sum(row_count) AS held FROM warehouse_files GROUP BY ALL),
found AS (SELECT feed, ref_date, load_id, table_name, coalesce(held, 0) AS held, coalesce(due, 0) AS due
 FROM held FULL JOIN due USING (feed, ref_date, load_id, table_name) WHERE coalesce(held, 0) <> coalesce(due, 0)),
judged AS (SELECT f.*, CASE WHEN p.load_id IS NULL THEN 'unfinished' WHEN l.load_id IS NULL THEN 'no_source'
  WHEN held < due THEN 'missing' ELSE 'surplus' END AS issue
 FROM found f LEFT JOIN promoted p USING (feed, ref_date, load_id) LEFT JOIN loads l USING (feed, ref_date, load_id))
SELECT feed, ref_date, load_id, table_name, issue, CAST(held AS BIGINT) AS rows_before,
 CAST(CASE issue WHEN 'no_source' THEN held ELSE due END AS BIGINT) AS rows_after FROM judged"""
