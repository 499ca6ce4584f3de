"""Landing-folder reports: what is waiting, how it is named, what it holds.

These read the landing listing and the run ledger only; nothing is written.
The landing job (:mod:`ledgerlake.plans.jobs`) builds on the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsondocs import document_field_kinds, is_json_number, json_type
from ..operators.ledger import is_entry
from ..specs import FEEDS, TableSpec
from ..sources import landing as lf
from ..sources.tables import landing_files, run_ledger

PENDING_KEYS = ("company_name", "feed", "ref_date")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files waiting at the top of the landing folder that the landing job considers."""
    return lf.manifest(landing_files(spark, tables_dir))


def landing_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender, feed and reference date parsed from each listed file name, or why it cannot be used."""
    listing = landing_files(spark, tables_dir)
    return lf.parse_names(listing.where(lf.listed(listing))).select(
        "path", "file_name", "company_name", "feed", "ref_date", "skip_reason"
    )


def choose_pending(well_formed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Well-formed files whose sender, feed and date never landed; the smallest name per key.

    An anti join against the ledger's landing successes, then one ``min`` per
    key over ``(file_name, path)``: both are shuffles keyed by sender, feed and
    date, with partial aggregation.
    """
    done = ledger.where(is_entry("land", "SUCCESS")).select(*PENDING_KEYS).distinct()
    pending = well_formed.join(done, list(PENDING_KEYS), "left_anti")
    first = pending.groupBy(*PENDING_KEYS).agg(F.min(F.struct("file_name", "path")).alias("_f"))
    return first.select(F.col("_f.path").alias("path"), F.col("_f.file_name").alias("file_name"), *PENDING_KEYS)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed files the next landing run loads."""
    chosen = choose_pending(lf.well_formed(landing_files(spark, tables_dir)), run_ledger(spark, tables_dir))
    return chosen.select("path", "file_name", "company_name", "feed", "ref_date")


def landing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing backlog per sender and feed.

    Over listed well-formed files: ``pending_files`` the files the next run
    lands, ``resent_files`` those skipped because their key already landed or
    a smaller name wins, ``pending_bytes`` the size of the pending files, and
    the oldest and newest reference dates still pending. One aggregation over
    the listing joined with the pending choice.
    """
    listing = landing_files(spark, tables_dir)
    well = lf.well_formed(listing)
    chosen = choose_pending(well, run_ledger(spark, tables_dir)).select("path", F.lit(True).alias("_chosen"))
    marked = well.join(chosen, "path", "left")
    pending = F.coalesce(F.col("_chosen"), F.lit(False))
    return marked.groupBy("company_name", "feed").agg(
        F.count_if(pending).alias("pending_files"),
        F.count_if(~pending).alias("resent_files"),
        F.coalesce(F.sum(F.when(pending, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("pending_bytes"),
        F.min(F.when(pending, F.col("ref_date"))).alias("oldest_pending_date"),
        F.max(F.when(pending, F.col("ref_date"))).alias("newest_pending_date"),
    )


def parse_landing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of every listed well-formed file, whatever the ledger says."""
    docs = lf.explode_documents(
        lf.spread(lf.well_formed(landing_files(spark, tables_dir)).select("path", "file_name", "feed", "content"))
    )
    return docs.select(
        "file_name",
        "feed",
        "position",
        "duns",
        "malformed",
        F.when(~F.col("malformed"), lf.document_fields(F.col("doc"))).alias("fields"),
    )


EXPECTED_COMPANY_KEYS = (
    "duns",
    "primaryName",
    "registeredName",
    "defaultCurrency",
    "incorporatedDate",
    "fiscalYearEnd",
    "legalEntityIdentifier",
    "primaryIndustryCode",
    "businessEntityType",
    "primaryAddress",
    "industryCodes",
    "stockExchanges",
)
NUMERIC_COMPANY_PATHS = ("businessEntityType.dnbCode",)
NUMERIC_COMPANY_ELEMENT_PATHS = (("industryCodes", "typeDnBCode"), ("industryCodes", "priority"))


def _wrong_type(value) -> F.Column:
    t = json_type(value)
    return t.isNotNull() & (t != "VOID") & ~is_json_number(value)


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company landing documents whose fields depart from the expected document schema.

    Unexpected top-level keys, and numeric fields sent as another JSON type,
    are found per document in the JVM (VARIANT type inspection), then counted
    per file, field and issue.
    """
    files = lf.well_formed(landing_files(spark, tables_dir)).where(F.col("feed") == "data_blocks")
    docs = lf.explode_documents(lf.spread(files.select("path", "file_name", "feed", "content"))).where(~F.col("malformed"))
    issues = [
        F.transform(
            F.filter(lf.document_fields(F.col("doc")), lambda k: ~k.isin(*EXPECTED_COMPANY_KEYS)),
            lambda k: F.struct(k.alias("field"), F.lit("unexpected_field").alias("issue")),
        )
    ]
    for path in NUMERIC_COMPANY_PATHS:
        issues.append(
            F.when(
                _wrong_type(F.try_variant_get("doc", f"$.{path}", "variant")),
                F.array(F.struct(F.lit(path).alias("field"), F.lit("wrong_type").alias("issue"))),
            ).otherwise(F.array())
        )
    for array_path, leaf in NUMERIC_COMPANY_ELEMENT_PATHS:
        elements = F.coalesce(F.try_variant_get("doc", f"$.{array_path}", "array<variant>"), F.array())
        bad = F.exists(elements, lambda e: _wrong_type(F.try_variant_get(e, f"$.{leaf}", "variant")))
        issues.append(
            F.when(
                bad, F.array(F.struct(F.lit(f"{array_path}.{leaf}").alias("field"), F.lit("wrong_type").alias("issue")))
            ).otherwise(F.array())
        )
    found = docs.select("file_name", "position", F.explode(F.array_distinct(F.concat(*issues))).alias("_i"))
    return found.groupBy("file_name", F.col("_i.field").alias("field"), F.col("_i.issue").alias("issue")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def copied_paths(table: TableSpec) -> list[str]:
    """Document paths that the columns of ``table`` are copied from."""
    return [".".join(filter(None, (table.explode, c.element_path))) if c.on_element else c.path for c in table.columns]


def document_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The united schema of all delivered documents per feed, with the fields no warehouse column is copied from.

    One row per feed and field path at any depth: the JSON kinds found there and
    how many documents have it. Malformed documents are left out.
    """
    files = lf.well_formed(landing_files(spark, tables_dir)).select("path", "file_name", "feed", "content")
    docs = lf.explode_documents(lf.spread(files)).where(~F.col("malformed"))
    fields = docs.select("feed", F.explode(document_field_kinds(F.to_json("doc"))).alias("f"))
    mapped = F.lit(False)
    for feed in FEEDS:
        mapped |= (F.col("feed") == feed.name) & F.col("path").isin(sorted({p for t in feed.tables for p in copied_paths(t)}))
    # At most 64 different sets of the six kinds.
    kinds = F.array_sort(F.array_distinct(F.flatten(F.collect_set("f.kinds"))))
    found = fields.groupBy("feed", F.col("f.path").alias("path")).agg(kinds.alias("kinds"), F.count(F.lit(1)).alias("documents"))
    return found.withColumn("mapped", mapped)


def landing_duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose content is byte-for-byte identical to another file's.

    Files are first grouped by a SHA-256 of their content, which moves only
    hashes through the shuffle; only files whose hash repeats are then grouped
    on the full text, so the result is exact without shuffling every file body.
    """
    files = landing_files(spark, tables_dir).where(F.col("content") != "").select("path", "size_bytes", "content")
    hashed = files.withColumn("_h", F.sha2(F.col("content"), 256))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy("content").agg(
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.count(F.lit(1)).alias("files"),
        F.max("size_bytes").alias("size_bytes"),
    )
    return groups.where(F.col("files") >= 2).select(
        F.element_at("paths", 1).alias("first_path"), "paths", "files", "size_bytes"
    )


def resent_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose name already landed successfully, with the last success time."""
    ok = (
        run_ledger(spark, tables_dir)
        .where(is_entry("land", "SUCCESS"))
        .groupBy("file_name")
        .agg(F.max("load_timestamp").alias("last_success_at"), F.count(F.lit(1)).alias("successes"))
    )
    return landing_files(spark, tables_dir).select("path", "file_name").join(ok, "file_name").select(
        "path", "file_name", "last_success_at", "successes"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_LISTED = "path = 'landing/' || file_name AND suffix(file_name, '.json')"
_RE = r"^(.+)_(data_blocks|family_tree)_([0-9]{8})(_.*)?\.json$"
_NAMES_CTE = f"""n AS (
 SELECT path, file_name, regexp_matches(file_name, '{_RE}') AS fits,
   regexp_extract(file_name, '{_RE}', 1) AS c, regexp_extract(file_name, '{_RE}', 2) AS f,
   try_strptime(regexp_extract(file_name, '{_RE}', 3), '%Y%m%d')::DATE AS d
 FROM landing_files WHERE {_LISTED})"""

LANDING_MANIFEST_SQL = f"SELECT path, file_name, size_bytes, modified_at FROM landing_files WHERE {_LISTED}"

LANDING_FILE_NAMES_SQL = f"""WITH {_NAMES_CTE}
SELECT path, file_name, CASE WHEN fits THEN c END AS company_name, CASE WHEN fits THEN f END AS feed,
 CASE WHEN fits THEN d END AS ref_date,
 CASE WHEN NOT fits THEN 'bad_name' WHEN d IS NULL THEN 'bad_date' END AS skip_reason FROM n"""

PENDING_FILES_SQL = f"""WITH {_NAMES_CTE},
w AS (SELECT path, file_name, c AS company_name, f AS feed, d AS ref_date FROM n WHERE fits AND d IS NOT NULL),
p AS (SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.activity = 'land' AND l.status = 'SUCCESS'
        AND l.company_name = w.company_name AND l.feed = w.feed AND l.ref_date = w.ref_date))
SELECT path, file_name, company_name, feed, ref_date FROM p
WHERE file_name = (SELECT min(file_name) FROM p q WHERE q.company_name = p.company_name AND q.feed = p.feed
                   AND q.ref_date = p.ref_date)"""

LANDING_BACKLOG_SQL = f"""WITH {_NAMES_CTE},
w AS (SELECT n.path, c AS company_name, f AS feed, d AS ref_date, l.size_bytes FROM n JOIN landing_files l USING (path)
      WHERE fits AND d IS NOT NULL),
p AS ({PENDING_FILES_SQL})
SELECT w.company_name, w.feed,
 count(*) FILTER (WHERE p.path IS NOT NULL) AS pending_files, count(*) FILTER (WHERE p.path IS NULL) AS resent_files,
 CAST(coalesce(sum(w.size_bytes) FILTER (WHERE p.path IS NOT NULL), 0) AS BIGINT) AS pending_bytes,
 min(w.ref_date) FILTER (WHERE p.path IS NOT NULL) AS oldest_pending_date,
 max(w.ref_date) FILTER (WHERE p.path IS NOT NULL) AS newest_pending_date
FROM w LEFT JOIN p ON p.path = w.path GROUP BY ALL"""

LANDING_DUPLICATE_CONTENT_SQL = """SELECT min(path) AS first_path, list_sort(list(path)) AS paths, count(*) AS files,
 max(size_bytes) AS size_bytes FROM landing_files WHERE content <> '' GROUP BY content HAVING count(*) >= 2"""

RESENT_LOADED_FILES_SQL = """SELECT f.path, f.file_name, max(l.load_timestamp) AS last_success_at, count(*) AS successes
FROM landing_files f JOIN run_ledger l ON l.file_name = f.file_name AND l.activity = 'land' AND l.status = 'SUCCESS'
GROUP BY f.path, f.file_name"""

LANDING_SKIP_REPORT_SQL = f"""WITH n AS ({LANDING_FILE_NAMES_SQL}),
done AS (SELECT DISTINCT company_name, feed, ref_date, true AS landed FROM run_ledger WHERE activity = 'land' AND status = 'SUCCESS'),
w AS (SELECT *, min(file_name) OVER (PARTITION BY company_name, feed, ref_date) AS smallest FROM n WHERE skip_reason IS NULL)
SELECT path, file_name, company_name, feed, ref_date, skip_reason, NULL AS superseded_by FROM n WHERE skip_reason IS NOT NULL
UNION ALL
SELECT path, file_name, company_name, feed, ref_date, CASE WHEN landed THEN 'already_landed' ELSE 'superseded' END,
 CASE WHEN landed THEN NULL ELSE smallest END
FROM w LEFT JOIN done USING (company_name, feed, ref_date) WHERE landed OR file_name > smallest"""
