"""Operational reports over the raw zone and the run ledger.

Which loads are committed, pending or crashed, what each step's current
status is, how much arrives per day, which files came late and how reject
rates behave. All are set operations and grouped aggregates over whole tables;
the ledger is never consulted one key at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import array_element_type, resolve, resolve_or_null
from ..functions.values import utc_date
from ..operators.ledger import crashed, is_entry, latest_entry, promote_successes, with_feed
from ..operators.validate import with_required_check
from ..specs import COMPANY, FAMILY, FEEDS
from ..sources.tables import raw_table, run_ledger, warehouse_files
from .landing import LANDING_MANIFEST_SQL, landing_manifest
from .warehouse import CHECKED_CTE, COMMITTED_CTE, VALID_CTE, checked_rows, committed_rows, promotion_counts


def committed_all(spark: SparkSession, tables_dir: str, columns=("company_name", "file_name", "load_id", "ref_date", "load_timestamp")) -> DataFrame:
    """Committed rows of both feeds with a ``feed`` column and lineage columns only."""
    parts = [with_feed(committed_rows(spark, tables_dir, f), f.name).select("feed", *columns) for f in FEEDS]
    return parts[0].unionByName(parts[1])


def raw_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed loads per feed and reference date, with document and file counts."""
    return (
        committed_all(spark, tables_dir)
        .groupBy("feed", "ref_date", "load_id")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("file_name").alias("files"))
    )


def committed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return committed_all(spark, tables_dir, ("ref_date", "load_id")).distinct()


def pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed loads without a promotion SUCCESS for their feed, date and load."""
    return committed_loads(spark, tables_dir).join(
        promote_successes(run_ledger(spark, tables_dir)), ["feed", "ref_date", "load_id"], "left_anti"
    )


def promote_late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpromoted committed loads whose feed and date were already promoted under another load."""
    promoted = promote_successes(run_ledger(spark, tables_dir))
    counts = committed_all(spark, tables_dir, ("ref_date", "load_id")).groupBy("feed", "ref_date", "load_id").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return counts.join(promoted, ["feed", "ref_date", "load_id"], "left_anti").join(
        promoted.select("feed", "ref_date").distinct(), ["feed", "ref_date"], "left_semi"
    )


def crashed_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of landing attempts that never committed, per feed, load and file."""
    ledger = run_ledger(spark, tables_dir)
    parts = []
    for f in FEEDS:
        rows = crashed(raw_table(spark, tables_dir, f.name).select("load_id", "file_name", "ref_date"), ledger)
        parts.append(with_feed(rows, f.name))
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("feed", "load_id", "file_name")
        .agg(F.min("ref_date").alias("ref_date"), F.count(F.lit(1)).alias("rows"))
    )


STEP = ("activity", "feed", "ref_date", "load_id", "file_name")


def step_status_from(ledger: DataFrame) -> DataFrame:
    """Current status per step: the last entry wins (by time, then entry number)."""
    last = latest_entry(ledger, STEP)
    return last.select(
        *STEP,
        F.col("_last.status").alias("status"),
        F.col("_last.detail").alias("detail"),
        F.col("_last.load_timestamp").alias("last_at"),
        "entries",
        "ever_succeeded",
    )


def step_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every recorded step from the append-only ledger."""
    return step_status_from(run_ledger(spark, tables_dir))


def open_failed_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps that never succeeded, with their last status, for retry or cleanup."""
    last = latest_entry(run_ledger(spark, tables_dir), STEP)
    return last.where(~F.col("ever_succeeded")).select(
        *STEP,
        F.col("_last.status").alias("last_status"),
        F.col("_last.detail").alias("last_detail"),
        F.col("_last.load_timestamp").alias("last_at"),
        F.col("distinct_entries").alias("attempts"),
    )


def duplicate_success_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps recorded as successful under two or more distinct entries."""
    ok = run_ledger(spark, tables_dir).where(F.col("status") == "SUCCESS")
    return (
        ok.groupBy(*STEP)
        .agg(
            F.count_distinct("entry_id").alias("successes"),
            F.min("load_timestamp").alias("first_at"),
            F.max("load_timestamp").alias("last_at"),
        )
        .where(F.col("successes") >= 2)
    )


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed landing attempt: files, documents, reference dates and write times."""
    return (
        committed_all(spark, tables_dir)
        .groupBy("feed", "load_id")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("documents"),
            F.min("ref_date").alias("min_ref_date"),
            F.max("ref_date").alias("max_ref_date"),
            F.min("load_timestamp").alias("first_at"),
            F.max("load_timestamp").alias("last_at"),
        )
    )


def ingest_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing volume per feed (UTC load date): files, documents, loads, dates."""
    return (
        committed_all(spark, tables_dir)
        .withColumn("load_date", utc_date(F.col("load_timestamp")))
        .groupBy("feed", "load_date")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("load_id").alias("loads"),
            F.count_distinct("ref_date").alias("ref_dates"),
        )
    )


def late_arrivals(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Files landed more than ``max_days`` days after their reference date."""
    per_file = (
        committed_all(spark, tables_dir)
        .groupBy("feed", "file_name")
        .agg(F.min("ref_date").alias("ref_date"), F.min("load_timestamp").alias("loaded_at"))
    )
    return per_file.withColumn("days_late", F.datediff(utc_date(F.col("loaded_at")), F.col("ref_date"))).where(
        F.col("days_late") > max_days
    )


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def quarantine_rate_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rate per feed and sender."""
    return (
        checked_rows(spark, tables_dir)
        .groupBy("feed", "company_name")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(~F.col("valid")).alias("rejected"))
        .withColumn("reject_rate", _rate(F.col("rejected"), F.col("documents")))
    )


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents missing each required path, per feed and reference date."""
    return (
        checked_rows(spark, tables_dir)
        .select("feed", "ref_date", F.explode("missing_fields").alias("missing_field"))
        .groupBy("feed", "ref_date", "missing_field")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def quarantine_rate_anomaly(spark: SparkSession, tables_dir: str, deviations: float = 3.0) -> DataFrame:
    """Reference dates whose reject rate exceeds the feed's mean by ``deviations`` standard deviations."""
    daily = (
        checked_rows(spark, tables_dir)
        .groupBy("feed", "ref_date")
        .agg(_rate(F.count_if(~F.col("valid")), F.count(F.lit(1))).alias("reject_rate"))
    )
    # A constant rate has no anomaly, though rounding may put its mean a little lower.
    stats = daily.groupBy("feed").agg(
        F.avg("reject_rate").alias("_mean"), F.stddev_pop("reject_rate").alias("_sd"), (F.min("reject_rate") < F.max("reject_rate")).alias("_varies")
    )
    return daily.join(stats, "feed").select(
        "feed",
        "ref_date",
        "reject_rate",
        F.coalesce(F.col("_varies") & (F.col("reject_rate") > F.col("_mean") + F.lit(deviations) * F.col("_sd")), F.lit(False)).alias(
            "is_anomaly"
        ),
    )


def _fill_counts(rows: DataFrame, table) -> tuple[Column, list[tuple[str, Column]]]:
    """Row total and per-column filled counts of ``table`` over ``rows``, without exploding.

    For a table with an array, a document contributes ``size(array)`` rows; an
    element column is filled in the elements where its path is non-null, a
    parent column in all of the document's rows when the parent value is.
    """
    root_type = rows.schema["raw_data"].dataType
    doc = F.col("raw_data")
    if table.explode is None:
        total = F.count(F.lit(1))
        filled = [
            (c.alias, F.count(resolve_or_null(doc, root_type, c.path, c.dtype))) for c in table.columns
        ]
        return total, filled
    elem_type = array_element_type(root_type, table.explode)
    arr = resolve(doc, root_type, table.explode) if elem_type is not None else None
    if arr is None:
        zero = F.lit(0).cast("bigint")
        return F.sum(zero), [(c.alias, F.sum(zero)) for c in table.columns]
    size = F.when(arr.isNull(), 0).otherwise(F.size(arr))
    filled = []
    for c in table.columns:
        if c.on_element:
            per_doc = F.size(F.filter(F.coalesce(arr, F.array()), _element_filled(elem_type, c)))
        else:
            per_doc = F.when(resolve_or_null(doc, root_type, c.path, c.dtype).isNotNull(), size).otherwise(0)
        filled.append((c.alias, F.sum(per_doc)))
    return F.sum(size), filled


def _element_filled(elem_type, column):
    """Predicate over one array element: the column's element path is non-null."""
    if column.element_path == "":
        return lambda e: e.isNotNull()
    return lambda e: resolve_or_null(e, elem_type, column.element_path, column.dtype).isNotNull()


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each mapped warehouse column is filled, over all committed documents.

    One aggregation per feed covers all of its tables; array tables are
    counted with higher-order functions over each document's array instead of
    exploding it.
    """
    parts = []
    for feed in (COMPANY, FAMILY):
        rows = committed_rows(spark, tables_dir, feed)
        aggs, layout = [], []
        for t_index, table in enumerate(feed.tables):
            total, filled = _fill_counts(rows, table)
            aggs.append(total.cast("bigint").alias(f"_t{t_index}"))
            for c_index, (name, count) in enumerate(filled):
                aggs.append(count.cast("bigint").alias(f"_f{t_index}_{c_index}"))
                layout.append((table.name, name, f"_t{t_index}", f"_f{t_index}_{c_index}"))
        counts = rows.agg(*aggs)
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(t).alias("table_name"),
                                F.lit(n).alias("column_name"),
                                F.coalesce(F.col(tc), F.lit(0)).alias("total_rows"),
                                F.coalesce(F.col(fc), F.lit(0)).alias("filled_rows"),
                            )
                            for t, n, tc, fc in layout
                        ]
                    )
                ).alias("_c")
            ).select("_c.*")
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "fill_rate", F.when(F.col("total_rows") > 0, _rate(F.col("filled_rows"), F.col("total_rows")))
    )


#: Tables whose stored rows each check of a promotion adds up, per feed.
PROMOTION_CHECKS = {
    "data_blocks": {
        "documents": ("company_data", "quarantine"),
        "industry_codes": ("industry_codes",),
        "stock_exchanges": ("stock_exchanges",),
    },
    "family_tree": {"documents": ("family_tree", "quarantine"), "family_tree_members": ("family_tree_members",)},
}


def promotion_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the files of each promoted load hold the rows its raw documents call for.

    Finds lost files, rows written twice by a retry and promotions that stopped half-way.
    """
    promoted = promote_successes(run_ledger(spark, tables_dir)).select("feed", "ref_date", "load_id").distinct()
    stored = warehouse_files(spark, tables_dir).groupBy("feed", "ref_date", "load_id", "table_name").agg(F.sum("row_count").alias("rows"))
    parts = []
    for feed in FEEDS:
        counts = promotion_counts(committed_rows(spark, tables_dir, feed), feed)
        own = {"documents": "documents", "industry_codes": "industry_rows", "stock_exchanges": "listing_rows", "family_tree_members": "member_rows"}
        checks = PROMOTION_CHECKS[feed.name]
        loads = promoted.where(F.col("feed") == feed.name).join(counts, ["ref_date", "load_id"], "left")
        rows = stored.where(F.col("feed") == feed.name).groupBy("ref_date", "load_id").agg(
            *[F.sum(F.when(F.col("table_name").isin(*tables), F.col("rows"))).alias(f"_{name}") for name, tables in checks.items()]
        )
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
        each = F.array(*[F.struct(F.lit(n).alias("check_name"), zero(F.col(own[n])).alias("expected"), zero(F.col(f"_{n}")).alias("actual")) for n in checks])
        parts.append(loads.join(rows, ["ref_date", "load_id"], "left").select("feed", "ref_date", "load_id", F.inline(each)))
    return parts[0].unionByName(parts[1]).withColumn("balanced", F.col("expected") == F.col("actual"))


def trace_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every delivered file stands: still waiting, its landing attempts, and how far its documents got.

    One row per file name known to the landing folder, the raw zone or the ledger. Documents are
    counted per file and load before anything is joined, so a huge file costs one row.
    """
    attempt = ["file_name", "load_id"]
    ledger = run_ledger(spark, tables_dir)
    promoted = promote_successes(ledger).withColumn("_promoted", F.lit(True))
    landings = ledger.where(F.col("activity") == "land").groupBy(*attempt).agg(
        F.bool_or(is_entry("land", "SUCCESS")).alias("committed"), F.max(F.struct("load_timestamp", "entry_id", "status")).alias("last")
    )
    found = landings
    for feed in FEEDS:
        checked = with_required_check(raw_table(spark, tables_dir, feed.name), feed.required)
        counts = checked.groupBy(*attempt, "ref_date").agg(F.count(F.lit(1)).alias("documents"), F.count_if("valid").alias("valid"))
        counts = with_feed(counts, feed.name).join(promoted, ["feed", "ref_date", "load_id"], "left")
        counts = counts.select(*attempt, "documents", "valid", F.when(F.col("_promoted"), F.col("valid")).alias("promoted"))
        found = found.unionByName(counts, allowMissingColumns=True)
    numbers = ["documents", "valid", "promoted"]
    attempts = found.groupBy(*attempt).agg(
        F.coalesce(F.bool_or("committed"), F.lit(False)).alias("committed"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in numbers]
    )
    waiting = landing_manifest(spark, tables_dir).select("file_name", F.lit(True).alias("waiting"))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("committed"), c)), F.lit(0))
    files = attempts.unionByName(waiting, allowMissingColumns=True).groupBy("file_name").agg(
        F.coalesce(F.bool_or("waiting"), F.lit(False)).alias("waiting"),
        F.count("load_id").alias("attempts"),
        F.count_if("committed").alias("committed"),
        total(F.col("documents")).alias("documents"),
        total(F.col("documents") - F.col("valid")).alias("rejected"),
        total(F.col("promoted")).alias("promoted"),
        F.max("last").alias("last"),
    )
    return files.withColumns({"last_status": F.col("last.status"), "last_at": F.col("last.load_timestamp")}).drop("last")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_ALL_CTE = COMMITTED_CTE + """,
ca AS (SELECT 'data_blocks' AS feed, company_name, file_name, load_id, ref_date, load_timestamp FROM cr
       UNION ALL SELECT 'family_tree', company_name, file_name, load_id, ref_date, load_timestamp FROM fr)
"""
_PROMOTED = "(SELECT DISTINCT feed, ref_date, load_id FROM run_ledger WHERE activity = 'promote' AND status = 'SUCCESS')"

RAW_PARTITIONS_SQL = f"""WITH {_ALL_CTE}
SELECT feed, ref_date, load_id, count(*) AS documents, count(DISTINCT file_name) AS files FROM ca GROUP BY ALL"""

PENDING_PARTITIONS_SQL = f"""WITH {_ALL_CTE}
SELECT DISTINCT feed, ref_date, load_id FROM ca
WHERE NOT EXISTS (SELECT 1 FROM {_PROMOTED} p
                  WHERE p.feed = ca.feed AND p.ref_date = ca.ref_date AND p.load_id = ca.load_id)"""

PROMOTE_LATE_LOADS_SQL = f"""WITH {_ALL_CTE}, p AS {_PROMOTED}
SELECT feed, ref_date, load_id, count(*) AS documents FROM ca
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.feed = ca.feed AND p.ref_date = ca.ref_date AND p.load_id = ca.load_id)
  AND EXISTS (SELECT 1 FROM p WHERE p.feed = ca.feed AND p.ref_date = ca.ref_date AND p.load_id <> ca.load_id)
GROUP BY ALL"""

CRASHED_ATTEMPTS_SQL = """WITH
landed AS (SELECT DISTINCT load_id, file_name FROM run_ledger WHERE activity = 'land' AND status = 'SUCCESS'),
r AS (SELECT 'data_blocks' AS feed, load_id, file_name, ref_date FROM company_raw
      UNION ALL SELECT 'family_tree', load_id, file_name, ref_date FROM family_raw)
SELECT feed, load_id, file_name, min(ref_date) AS ref_date, count(*) AS rows FROM r
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.load_id = r.load_id AND l.file_name = r.file_name)
GROUP BY ALL"""

_LAST_CTE = """last AS (
 SELECT activity, feed, ref_date, load_id, file_name,
   arg_max({'s': status, 'd': detail}, (load_timestamp, entry_id)).s AS status,
   arg_max({'s': status, 'd': detail}, (load_timestamp, entry_id)).d AS detail,
   max(load_timestamp) AS last_at, count(*) AS entries, count(DISTINCT entry_id) AS attempts,
   bool_or(status = 'SUCCESS') AS ever_succeeded
 FROM run_ledger GROUP BY ALL)"""

STEP_STATUS_SQL = f"""WITH {_LAST_CTE}
SELECT activity, feed, ref_date, load_id, file_name, status, detail, last_at, entries, ever_succeeded FROM last"""

OPEN_FAILED_STEPS_SQL = f"""WITH {_LAST_CTE}
SELECT activity, feed, ref_date, load_id, file_name, status AS last_status, detail AS last_detail, last_at, attempts
FROM last WHERE NOT ever_succeeded"""

DUPLICATE_SUCCESS_ENTRIES_SQL = """SELECT activity, feed, ref_date, load_id, file_name, count(DISTINCT entry_id) AS successes,
 min(load_timestamp) AS first_at, max(load_timestamp) AS last_at
FROM run_ledger WHERE status = 'SUCCESS' GROUP BY ALL HAVING count(DISTINCT entry_id) >= 2"""

LOAD_SUMMARY_SQL = f"""WITH {_ALL_CTE}
SELECT feed, load_id, count(DISTINCT file_name) AS files, count(*) AS documents, min(ref_date) AS min_ref_date,
 max(ref_date) AS max_ref_date, min(load_timestamp) AS first_at, max(load_timestamp) AS last_at FROM ca GROUP BY ALL"""

INGEST_VOLUME_DAILY_SQL = f"""WITH {_ALL_CTE}
SELECT feed, CAST(timezone('UTC', load_timestamp) AS DATE) AS load_date, count(DISTINCT file_name) AS files,
 count(*) AS documents, count(DISTINCT load_id) AS loads, count(DISTINCT ref_date) AS ref_dates FROM ca GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH {_ALL_CTE}
SELECT * FROM (
 SELECT feed, file_name, min(ref_date) AS ref_date, min(load_timestamp) AS loaded_at,
  CAST(date_diff('day', min(ref_date), CAST(timezone('UTC', min(load_timestamp)) AS DATE)) AS INTEGER) AS days_late
 FROM ca GROUP BY ALL) WHERE days_late > 7"""

QUARANTINE_RATE_BY_SENDER_SQL = f"""WITH {CHECKED_CTE}
SELECT feed, company_name, count(*) AS documents, count(*) FILTER (WHERE len(missing_fields) > 0) AS rejected,
 (count(*) FILTER (WHERE len(missing_fields) > 0))::DOUBLE / count(*) AS reject_rate FROM chk GROUP BY ALL"""

QUARANTINE_REASON_SUMMARY_SQL = f"""WITH {CHECKED_CTE}
SELECT feed, ref_date, missing_field, count(*) AS documents
FROM (SELECT feed, ref_date, unnest(missing_fields) AS missing_field FROM chk) GROUP BY ALL"""

QUARANTINE_RATE_ANOMALY_SQL = f"""WITH {CHECKED_CTE},
d AS (SELECT feed, ref_date, (count(*) FILTER (WHERE len(missing_fields) > 0))::DOUBLE / count(*) AS reject_rate
      FROM chk GROUP BY ALL),
s AS (SELECT feed, avg(reject_rate) AS m, stddev_pop(reject_rate) AS sd, min(reject_rate) AS lo, max(reject_rate) AS hi FROM d GROUP BY ALL)
SELECT feed, ref_date, reject_rate, coalesce(lo < hi AND reject_rate > m + 3 * sd, false) AS is_anomaly FROM d JOIN s USING (feed)"""

PROMOTION_RECONCILIATION_SQL = f"""WITH {VALID_CTE},
p AS (SELECT DISTINCT feed, ref_date, load_id FROM run_ledger WHERE activity = 'promote' AND status = 'SUCCESS'),
want AS (
 SELECT 'data_blocks' AS feed, ref_date, load_id, 'documents' AS check_name, count(*) AS n FROM cr GROUP BY ALL
 UNION ALL SELECT 'family_tree', ref_date, load_id, 'documents', count(*) FROM fr GROUP BY ALL
 UNION ALL SELECT 'data_blocks', ref_date, load_id, 'industry_codes', sum(len(raw_data.industryCodes)) FROM cv GROUP BY ALL
 UNION ALL SELECT 'data_blocks', ref_date, load_id, 'stock_exchanges', sum(len(raw_data.stockExchanges)) FROM cv GROUP BY ALL
 UNION ALL SELECT 'family_tree', ref_date, load_id, 'family_tree_members', sum(len(raw_data.familyTreeMembers)) FROM fv GROUP BY ALL),
have AS (SELECT feed, ref_date, load_id, sum(row_count) AS n,
  CASE WHEN table_name IN ('company_data', 'family_tree', 'quarantine') THEN 'documents' ELSE table_name END AS check_name
 FROM warehouse_files GROUP BY ALL),
c(feed, check_name) AS (VALUES ('data_blocks', 'documents'), ('data_blocks', 'industry_codes'), ('data_blocks', 'stock_exchanges'),
 ('family_tree', 'documents'), ('family_tree', 'family_tree_members'))
SELECT feed, ref_date, load_id, check_name, CAST(coalesce(want.n, 0) AS BIGINT) AS expected,
 CAST(coalesce(have.n, 0) AS BIGINT) AS actual, coalesce(want.n, 0) = coalesce(have.n, 0) AS balanced
FROM p JOIN c USING (feed) LEFT JOIN want USING (feed, ref_date, load_id, check_name)
LEFT JOIN have USING (feed, ref_date, load_id, check_name)"""

TRACE_FILES_SQL = f"""WITH {CHECKED_CTE},
every AS (SELECT file_name, load_id FROM company_raw UNION SELECT file_name, load_id FROM family_raw
 UNION SELECT file_name, load_id FROM run_ledger WHERE activity = 'land'),
waiting AS ({LANDING_MANIFEST_SQL}),
names AS (SELECT file_name FROM every UNION SELECT file_name FROM waiting),
tries AS (SELECT file_name, count(*) AS attempts, count(*) FILTER (WHERE (load_id, file_name) IN (SELECT (load_id, file_name) FROM landed)) AS committed
 FROM every GROUP BY ALL),
promotions AS (SELECT DISTINCT feed, ref_date, load_id, true AS done FROM run_ledger WHERE activity = 'promote' AND status = 'SUCCESS'),
docs AS (SELECT file_name, count(*) AS documents, count(*) FILTER (WHERE len(missing_fields) > 0) AS rejected,
  count(*) FILTER (WHERE len(missing_fields) = 0 AND done) AS promoted
 FROM chk LEFT JOIN promotions USING (feed, ref_date, load_id) GROUP BY ALL),
last AS (SELECT file_name, status, load_timestamp FROM run_ledger WHERE activity = 'land'
 QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY load_timestamp DESC, entry_id DESC) = 1)
SELECT file_name, file_name IN (SELECT file_name FROM waiting) AS waiting, coalesce(attempts, 0) AS attempts, coalesce(committed, 0) AS committed,
 coalesce(documents, 0) AS documents, coalesce(rejected, 0) AS rejected, coalesce(promoted, 0) AS promoted,
 status AS last_status, load_timestamp AS last_at
FROM names LEFT JOIN tries USING (file_name) LEFT JOIN docs USING (file_name) LEFT JOIN last USING (file_name)"""
