"""Data quality and identity checks on company documents.

Non-standard identifiers, unparseable documents, verbatim duplicate rows,
repeated snapshots, names shared by several identifiers, and near-identical
names. Grouping keys are exact text unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import resolve
from ..functions.text import name_key, skeleton
from ..functions.values import is_standard_duns, repaired_duns
from ..operators.nearest import nearest_dates
from ..operators.validate import with_required_check
from ..specs import COMPANY
from ..sources.tables import raw_table
from .warehouse import CHECKED_CTE, COMMITTED_CTE, VALID_CTE, company_data, committed_rows, valid_rows


def nonstandard_duns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers that are not nine plain digits, with a repaired form where one exists."""
    rows = committed_rows(spark, tables_dir, COMPANY).select(F.col("raw_data.duns").alias("duns"))
    return (
        rows.where(F.col("duns").isNotNull() & ~is_standard_duns(F.col("duns")))
        .groupBy("duns")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("repaired", repaired_duns(F.col("duns")))
    )


def malformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed company rows holding unparseable JSON instead of a document."""
    rows = committed_rows(spark, tables_dir, COMPANY)
    corrupt = resolve(F.col("raw_data"), rows.schema["raw_data"].dataType, "_corrupt_record")
    if corrupt is None:
        corrupt = F.lit(None).cast("string")
    return rows.select("file_name", "load_id", "ref_date", corrupt.alias("corrupt_text")).where(
        F.col("corrupt_text").isNotNull()
    )


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company raw rows stored more than once verbatim (committed or not).

    Whole documents never cross the network, however many rows repeat: rows are grouped by the
    columns shown and the SHA-256 of all columns as JSON, with nulls written out, so that they equal
    nulls and nothing else.
    """
    raw = raw_table(spark, tables_dir, COMPANY.name)
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns), exact), 256)).alias("_digest")
    shown = ["file_name", "load_id", "load_timestamp", "duns"]
    rows = raw.select(*shown[:3], F.col("raw_data.duns").alias("duns"), digest)
    return rows.groupBy(*shown, "_digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).drop("_digest")


def repeated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies delivered more than once for the same reference date."""
    valid = valid_rows(spark, tables_dir, COMPANY).select(
        F.col("raw_data.duns").alias("duns"), "ref_date", "load_id", "file_name"
    )
    return (
        valid.groupBy("duns", "ref_date")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("load_id").alias("loads"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("documents") > 1)
    )


def _shared_key(pairs: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more distinct identifiers, with the sorted identifier list.

    Pairs are deduplicated first, so the list per key holds each identifier once.
    """
    return (
        pairs.distinct()
        .groupBy(key)
        .agg(F.array_sort(F.collect_list("duns")).alias("duns_list"))
        .withColumn("companies", F.size("duns_list").cast("bigint"))
        .where(F.col("companies") >= 2)
    )


def quarantine_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected company documents per file and company, with the date of the next valid delivery.

    ``resolved_on`` is null while a company's rejection is still open, and always
    without an identifier. Documents of earlier dates resolve nothing.
    """
    checked = with_required_check(committed_rows(spark, tables_dir, COMPANY), COMPANY.required)
    # At most one distinct list per combination of required fields.
    missing = F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing_fields"))))
    rejected = (
        checked.where(~F.col("valid"))
        .groupBy("company_name", "file_name", "ref_date", F.col("raw_data.duns").alias("duns"))
        .agg(F.count(F.lit(1)).alias("documents"), missing.alias("missing_fields"))
    )
    valid = checked.where("valid").select(F.col("raw_data.duns").alias("duns"), "ref_date")
    resolved = nearest_dates(rejected, valid, "duns", earlier=False).withColumnRenamed("found", "resolved_on")
    return rejected.join(resolved, ["duns", "ref_date"], "left").select(
        "company_name", "file_name", "ref_date", "duns", "documents", "missing_fields", "resolved_on"
    )


def same_name_different_duns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized names (NFKC, case folded, spacing collapsed) shared by several identifiers."""
    names = (
        company_data(spark, tables_dir)
        .where(F.col("duns").isNotNull() & F.col("primary_name").isNotNull())
        .select("duns", "primary_name")
        .distinct()
        .select("duns", name_key(F.col("primary_name")).alias("name_key"))
        .where(F.col("name_key") != "")
    )
    return _shared_key(names, "name_key").select("name_key", "companies", "duns_list")


def fuzzy_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-identical but unequal names under different identifiers.

    Names are blocked on a loose key (letters and digits only, accents removed,
    case folded), so "Müller-Bau GmbH" and "MULLER BAU GMBH." meet. One row per
    key held by two or more identifiers under two or more distinct spellings:
    the key, the sorted identifiers and the sorted spellings. Grouping instead
    of pairing keeps the output linear in the number of names.
    """
    names = (
        company_data(spark, tables_dir)
        .where(F.col("duns").isNotNull() & F.col("primary_name").isNotNull())
        .select("duns", "primary_name")
        .distinct()
        .withColumn("match_key", skeleton(F.col("primary_name")))
        .where(F.col("match_key").isNotNull())
    )
    spellings = (
        names.select("match_key", "primary_name")
        .distinct()
        .groupBy("match_key")
        .agg(F.array_sort(F.collect_list("primary_name")).alias("names"))
    )
    ids = _shared_key(names.select("match_key", "duns"), "match_key")
    return (
        ids.join(spellings, "match_key")
        .where(F.size("names") >= 2)
        .select("match_key", "companies", "duns_list", "names")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

NONSTANDARD_DUNS_SQL = f"""WITH {COMMITTED_CTE}
SELECT duns, count(*) AS rows,
 CASE WHEN regexp_full_match(replace(replace(duns, '-', ''), ' ', ''), '[0-9]{{1,9}}')
      THEN lpad(replace(replace(duns, '-', ''), ' ', ''), 9, '0') END AS repaired
FROM (SELECT raw_data.duns AS duns FROM cr) WHERE duns IS NOT NULL AND NOT regexp_full_match(duns, '[0-9]{{9}}')
GROUP BY ALL"""

MALFORMED_DOCUMENTS_SQL = f"""WITH {COMMITTED_CTE}
SELECT file_name, load_id, ref_date, raw_data._corrupt_record AS corrupt_text FROM cr
WHERE raw_data._corrupt_record IS NOT NULL"""

DUPLICATE_RAW_ROWS_SQL = """SELECT file_name, load_id, load_timestamp, raw_data.duns AS duns, count(*) AS copies
FROM company_raw GROUP BY company_name, file_name, ref_date, load_id, raw_data, load_timestamp HAVING count(*) >= 2"""

REPEATED_SNAPSHOTS_SQL = f"""WITH {VALID_CTE}
SELECT raw_data.duns AS duns, ref_date, count(*) AS documents, count(DISTINCT load_id) AS loads,
 count(DISTINCT file_name) AS files FROM cv GROUP BY ALL HAVING count(*) > 1"""

QUARANTINE_FOLLOW_UP_SQL = f"""WITH {CHECKED_CTE},
v AS (SELECT DISTINCT duns, ref_date FROM chk WHERE feed = 'data_blocks' AND len(missing_fields) = 0),
r AS (SELECT company_name, file_name, ref_date, duns, count(*) AS documents,
 list_sort(list_distinct(flatten(list(missing_fields)))) AS missing_fields
 FROM chk WHERE feed = 'data_blocks' AND len(missing_fields) > 0 GROUP BY ALL)
SELECT *, (SELECT min(v.ref_date) FROM v WHERE v.duns = r.duns AND v.ref_date >= r.ref_date) FROM r"""
