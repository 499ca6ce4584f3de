"""Company state over time: the current row per company, validity intervals, and changes.

Winners are chosen with ``max`` over a struct whose field order is the
ordering rule (Spark orders struct fields left to right, nulls first). That is
an aggregate with map-side partial aggregation, so a company delivered on
every date in every file never gathers its rows in one task. Windows run only
after the reduction to one row per company and date, where a partition holds
at most one row per delivered date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.flatten import flatten
from ..operators.validate import split_valid
from ..specs import COMPANY, COMPANY_DATA
from .jobs import new_lake
from .kept import KeptMart, refresh
from .warehouse import COMMITTED_CTE, VALID_CTE, committed_rows

CURRENT_COLUMNS = (
    "duns",
    "ref_date",
    "load_id",
    "file_name",
    "load_timestamp",
    "primary_name",
    "registered_name",
    "primary_address_country",
    "primary_address_street",
    "postal_code",
    "sic_id",
)
HISTORY_TRACKED = ("primary_name", "primary_address_country", "primary_address_street")
CHANGE_TRACKED = (
    "primary_name",
    "registered_name",
    "primary_address_country",
    "primary_address_street",
    "postal_code",
    "sic_id",
    "legal_entity_identifier",
)


def snapshots_of(raw: DataFrame) -> DataFrame:
    """``company_data`` rows of the valid documents in ``raw`` with their ``file_name``, non-null duns only."""
    valid, _ = split_valid(raw, COMPANY.required)
    rows = flatten(valid, COMPANY_DATA, keep=("ref_date", "load_id", "load_timestamp", "file_name"))
    return rows.where(F.col("duns").isNotNull())


def company_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``company_data`` rows of all committed documents with their ``file_name``, non-null duns only."""
    return snapshots_of(committed_rows(spark, tables_dir, COMPANY))


def greatest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` then ``payload`` (nulls first)."""
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def current_companies(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot per duns: by ref_date, load_timestamp, file_name, then the columns."""
    payload = [c for c in CURRENT_COLUMNS if c != "duns"]
    return greatest_per_key(snapshots, ["duns"], ["ref_date", "load_timestamp", "file_name"], payload).select(
        *CURRENT_COLUMNS
    )


CURRENT = KeptMart("company_current", "duns", (COMPANY,), lambda raw: [snapshots_of(raw).select(*CURRENT_COLUMNS)], current_companies)


def company_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the table of current companies up to date: one row per company, its latest valid snapshot."""
    lake = new_lake(spark, tables_dir, root)
    refresh(lake, CURRENT)
    return lake.published(CURRENT.name)


def stale_companies(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Companies whose latest valid snapshot lies more than ``days`` before the newest reference date."""
    newest = committed_rows(spark, tables_dir, COMPANY).agg(F.max("ref_date")).first()[0]
    behind = F.date_diff(F.lit(newest).cast("date"), "ref_date")
    current = current_companies(company_snapshots(spark, tables_dir).select(*CURRENT_COLUMNS)).where(behind > days)
    return current.select("duns", "primary_name", F.col("ref_date").alias("last_ref_date"), behind.alias("days_behind"))


def _daily_values(snaps: DataFrame, tracked: tuple[str, ...]) -> DataFrame:
    """The value of each company on each delivered date (latest load, then file, then values)."""
    return greatest_per_key(snaps, ["duns", "ref_date"], ["load_timestamp", "file_name"], list(tracked))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def company_versions(snaps: DataFrame) -> DataFrame:
    """Validity intervals of each company's name, country and street over reference dates."""
    daily = _daily_values(snaps, HISTORY_TRACKED)
    w = Window.partitionBy("duns").orderBy("ref_date")
    changed = F.lit(False)
    for c in HISTORY_TRACKED:
        changed = changed | _differs(F.col(c), F.lag(c).over(w))
    starts = daily.withColumn("_new", F.lag("ref_date").over(w).isNull() | changed).where("_new")
    return starts.select(
        "duns",
        F.col("ref_date").alias("valid_from"),
        F.lead("ref_date").over(w).alias("valid_to"),
        *HISTORY_TRACKED,
    ).withColumn("is_current", F.col("valid_to").isNull())


HISTORY = KeptMart("company_history", "duns", (COMPANY,), lambda raw: [snapshots_of(raw)], company_versions)


def company_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the history table up to date: each company's name, country and street with the dates they held."""
    lake = new_lake(spark, tables_dir, root)
    refresh(lake, HISTORY)
    return lake.published(HISTORY.name)


def company_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes between each company's consecutive delivered dates."""
    daily = _daily_values(company_snapshots(spark, tables_dir), CHANGE_TRACKED)
    w = Window.partitionBy("duns").orderBy("ref_date")
    withprev = daily.select(
        "duns",
        "ref_date",
        F.lag("ref_date").over(w).alias("previous_date"),
        *[F.col(c).cast("string").alias(f"n_{c}") for c in CHANGE_TRACKED],
        *[F.lag(c).over(w).cast("string").alias(f"o_{c}") for c in CHANGE_TRACKED],
    ).where(F.col("previous_date").isNotNull())
    diffs = F.array(
        *[
            F.when(
                _differs(F.col(f"o_{c}"), F.col(f"n_{c}")),
                F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value")),
            )
            for c in CHANGE_TRACKED
        ]
    )
    return (
        withprev.select("duns", "ref_date", "previous_date", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("_d"))
        .select("duns", "ref_date", "_d.column_name", "previous_date", "_d.old_value", "_d.new_value")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_SNAP = f"""WITH {VALID_CTE},
s AS (SELECT raw_data.duns AS duns, ref_date, load_id, file_name, load_timestamp,
        raw_data.primaryName AS primary_name, raw_data.registeredName AS registered_name,
        raw_data.primaryAddress.addressCountry."name" AS primary_address_country,
        raw_data.primaryAddress.streetAddress.line1 AS primary_address_street,
        raw_data.primaryAddress.postalCode AS postal_code, raw_data.primaryIndustryCode.usSicV4 AS sic_id,
        raw_data.legalEntityIdentifier AS legal_entity_identifier
      FROM cv WHERE raw_data.duns IS NOT NULL)
"""

COMPANY_CURRENT_SQL = f"""{_SNAP}
SELECT duns, ref_date, load_id, file_name, load_timestamp, primary_name, registered_name, primary_address_country,
 primary_address_street, postal_code, sic_id
FROM (SELECT *, row_number() OVER (PARTITION BY duns ORDER BY ref_date DESC, load_timestamp DESC, file_name DESC,
   ref_date DESC, load_id DESC NULLS LAST, file_name DESC, load_timestamp DESC, primary_name DESC NULLS LAST,
   registered_name DESC NULLS LAST, primary_address_country DESC NULLS LAST, primary_address_street DESC NULLS LAST,
   postal_code DESC NULLS LAST, sic_id DESC NULLS LAST) AS rn FROM s) WHERE rn = 1"""

STALE_COMPANIES_SQL = f"""SELECT duns, primary_name, ref_date AS last_ref_date, CAST(newest - ref_date AS INTEGER) AS days_behind
FROM ({COMPANY_CURRENT_SQL}), (WITH {COMMITTED_CTE} SELECT max(ref_date) AS newest FROM cr) WHERE newest - ref_date > 90"""

_DAILY = """d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duns, ref_date ORDER BY load_timestamp DESC,
   file_name DESC, {cols}) AS rn FROM s) WHERE rn = 1)"""

COMPANY_HISTORY_SQL = f"""{_SNAP},
{_DAILY.format(cols="primary_name DESC NULLS LAST, primary_address_country DESC NULLS LAST, primary_address_street DESC NULLS LAST")},
f AS (SELECT *, lag(ref_date) OVER w AS pd,
        (lag(primary_name) OVER w) IS DISTINCT FROM primary_name
        OR (lag(primary_address_country) OVER w) IS DISTINCT FROM primary_address_country
        OR (lag(primary_address_street) OVER w) IS DISTINCT FROM primary_address_street AS ch
      FROM d WINDOW w AS (PARTITION BY duns ORDER BY ref_date)),
v AS (SELECT * FROM f WHERE pd IS NULL OR ch)
SELECT duns, ref_date AS valid_from, lead(ref_date) OVER (PARTITION BY duns ORDER BY ref_date) AS valid_to,
 primary_name, primary_address_country, primary_address_street,
 lead(ref_date) OVER (PARTITION BY duns ORDER BY ref_date) IS NULL AS is_current FROM v"""

_CHANGE_COLS = CHANGE_TRACKED
COMPANY_CHANGES_SQL = f"""{_SNAP},
{_DAILY.format(cols=", ".join(f"{c} DESC NULLS LAST" for c in _CHANGE_COLS))},
p AS (SELECT duns, ref_date, lag(ref_date) OVER w AS previous_date,
        {", ".join(f"CAST({c} AS VARCHAR) AS n_{c}, CAST(lag({c}) OVER w AS VARCHAR) AS o_{c}" for c in _CHANGE_COLS)}
      FROM d WINDOW w AS (PARTITION BY duns ORDER BY ref_date))
{" UNION ALL ".join(f"SELECT duns, ref_date, '{c}' AS column_name, previous_date, o_{c} AS old_value, n_{c} AS new_value FROM p WHERE previous_date IS NOT NULL AND o_{c} IS DISTINCT FROM n_{c}" for c in _CHANGE_COLS)}"""
