"""Warehouse tables: validation, flattening, rejects and the stocks mart.

Every function takes a Spark session and the folder holding the stored tables
(``company_raw``, ``family_raw``, ``run_ledger``) and returns a lazy DataFrame.
Only committed raw rows are read. The ``*_SQL`` constants state the same
results in plain SQL over those tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import LINEAGE, element_count, flatten
from ..operators.ledger import committed, with_feed
from ..operators.validate import quarantine_reason, split_valid, with_required_check
from ..specs import (
    COMPANY,
    COMPANY_DATA,
    FAMILY,
    FAMILY_TREE,
    FAMILY_TREE_MEMBERS,
    FEEDS,
    INDUSTRY_CODES,
    STOCK_EXCHANGES,
    FeedSpec,
    TableSpec,
)
from ..sources.tables import raw_table, run_ledger


def committed_rows(spark: SparkSession, tables_dir: str, feed: FeedSpec) -> DataFrame:
    """Raw rows of ``feed`` whose landing attempt has a ledger SUCCESS."""
    return committed(raw_table(spark, tables_dir, feed.name), run_ledger(spark, tables_dir))


def valid_rows(spark: SparkSession, tables_dir: str, feed: FeedSpec, required=None) -> DataFrame:
    ok, _ = split_valid(committed_rows(spark, tables_dir, feed), feed.required if required is None else required)
    return ok


def table_rows(spark: SparkSession, tables_dir: str, feed: FeedSpec, table: TableSpec, keep=LINEAGE) -> DataFrame:
    """Rows of a warehouse table built from the valid committed documents of ``feed``."""
    return flatten(valid_rows(spark, tables_dir, feed), table, keep=keep)


def company_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid company document with its fifteen mapped columns."""
    return table_rows(spark, tables_dir, COMPANY, COMPANY_DATA)


def industry_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per industry code of a valid company document."""
    return table_rows(spark, tables_dir, COMPANY, INDUSTRY_CODES)


def stock_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stock listing of a valid company document."""
    return table_rows(spark, tables_dir, COMPANY, STOCK_EXCHANGES)


def family_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header row per valid corporate-group document."""
    return table_rows(spark, tables_dir, FAMILY, FAMILY_TREE)


def family_tree_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member of a valid corporate-group document."""
    return table_rows(spark, tables_dir, FAMILY, FAMILY_TREE_MEMBERS)


def flatten_by_spec(
    spark: SparkSession, tables_dir: str, feed: FeedSpec = COMPANY, table: TableSpec = INDUSTRY_CODES
) -> DataFrame:
    """Flatten valid documents of any feed by any column mapping (a ``TableSpec``)."""
    return table_rows(spark, tables_dir, feed, table)


def stocks_by_company_from(valid: DataFrame) -> DataFrame:
    """The stocks mart from valid company documents.

    One row per ``(duns, ref_date, load_id)``: the greatest name and country,
    and distinct tickers and exchanges over the snapshot's listings. A single
    aggregation over ``explode_outer`` keeps unlisted companies (counts 0)
    without a join. Distinct values are kept as sets, merged map-side: a set
    holds one snapshot's distinct tickers (or exchanges), a handful even for
    a company delivered thousands of times, and avoids the row expansion of
    several exact ``count(DISTINCT)`` in one aggregate.
    """
    listed = valid.select(
        F.col("raw_data.duns").alias("duns"),
        "ref_date",
        "load_id",
        F.col("raw_data.primaryName").alias("primary_name"),
        F.col("raw_data.primaryAddress.addressCountry.name").alias("primary_address_country"),
        F.explode_outer("raw_data.stockExchanges").alias("_l"),
    )
    return listed.groupBy("duns", "ref_date", "load_id").agg(
        F.max("primary_name").alias("primary_name"),
        F.max("primary_address_country").alias("primary_address_country"),
        F.size(F.collect_set(F.col("_l.tickerName"))).cast("bigint").alias("n_listings"),
        F.size(F.collect_set(F.col("_l.exchangeName.description"))).cast("bigint").alias("n_exchanges"),
    )


def stocks_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company snapshot, how many stock listings on how many exchanges."""
    return stocks_by_company_from(valid_rows(spark, tables_dir, COMPANY))


def _required_check(spark, tables_dir, feed: FeedSpec, key_alias: str) -> DataFrame:
    rows = with_required_check(committed_rows(spark, tables_dir, feed), feed.required)
    return rows.select(
        "file_name",
        "load_id",
        "ref_date",
        F.col(f"raw_data.{feed.key_path}").alias(key_alias),
        "valid",
        "missing_fields",
    )


def company_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each committed company document, whether valid, and which required paths it lacks."""
    return _required_check(spark, tables_dir, COMPANY, "duns")


def family_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each committed corporate-group document, whether valid, and which required paths it lacks."""
    return _required_check(spark, tables_dir, FAMILY, "global_duns")


def checked_rows(spark: SparkSession, tables_dir: str, feeds=FEEDS) -> DataFrame:
    """Committed rows of all feeds with ``feed``, ``duns``, ``valid`` and ``missing_fields``."""
    parts = []
    for feed in feeds:
        rows = with_required_check(committed_rows(spark, tables_dir, feed), feed.required)
        parts.append(
            with_feed(rows, feed.name).select(
                "feed",
                "company_name",
                "file_name",
                "load_id",
                "ref_date",
                "load_timestamp",
                F.col(f"raw_data.{feed.key_path}").alias("duns"),
                "valid",
                "missing_fields",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Invalid documents of one feed, tagged with reason and missing paths, document kept as JSON."""
    checked = with_required_check(rows, feed.required)
    return checked.where(~F.col("valid")).select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "load_id",
        "ref_date",
        F.col(f"raw_data.{feed.key_path}").alias("duns"),
        quarantine_reason(feed.label).alias("quarantine_reason"),
        "missing_fields",
        "company_name",
        (F.coalesce("document", F.to_json("raw_data")) if "document" in rows.columns else F.to_json("raw_data")).alias("document"),
        "load_timestamp",
    )


QUARANTINE_COLUMNS = ("feed", "file_name", "load_id", "ref_date", "duns", "quarantine_reason", "missing_fields")


def quarantine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid committed document of either feed, with reason and missing paths."""
    parts = [quarantine_rows(committed_rows(spark, tables_dir, f), f).select(*QUARANTINE_COLUMNS) for f in FEEDS]
    return parts[0].unionByName(parts[1])


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and rejects per feed and committed load."""
    return (
        checked_rows(spark, tables_dir)
        .groupBy("feed", "ref_date", "load_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(~F.col("valid")).alias("rejected"),
        )
    )


def promotion_counts(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per ``(ref_date, load_id)``: documents, valid, quarantined and child-row totals."""
    checked = with_required_check(rows, feed.required)
    aggs = [
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("quarantined"),
    ]
    for t in feed.tables:
        if t.explode is not None:
            size = element_count(checked, t.explode)
            aggs.append(F.sum(F.when(F.col("valid"), size).otherwise(0)).cast("bigint").alias(child_count_name(t)))
    return checked.groupBy("ref_date", "load_id").agg(*aggs)


def child_count_name(t: TableSpec) -> str:
    """Column of :func:`promotion_counts` that holds the rows of ``t``, a table with an array."""
    return {"industry_codes": "industry_rows", "stock_exchanges": "listing_rows", "family_tree_members": "member_rows"}.get(
        t.name, f"{t.name}_rows"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

COMMITTED_CTE = """
landed AS (SELECT DISTINCT load_id, file_name FROM run_ledger WHERE activity = 'land' AND status = 'SUCCESS'),
cr AS (SELECT r.* FROM company_raw r WHERE EXISTS
       (SELECT 1 FROM landed l WHERE l.load_id = r.load_id AND l.file_name = r.file_name)),
fr AS (SELECT r.* FROM family_raw r WHERE EXISTS
       (SELECT 1 FROM landed l WHERE l.load_id = r.load_id AND l.file_name = r.file_name))
"""
COMPANY_VALID_SQL = """(raw_data.duns IS NOT NULL AND raw_data.primaryName IS NOT NULL
 AND raw_data.registeredName IS NOT NULL AND raw_data.primaryAddress.addressCountry."name" IS NOT NULL
 AND raw_data.primaryAddress.addressRegion."name" IS NOT NULL
 AND raw_data.primaryAddress.streetAddress.line1 IS NOT NULL)"""
FAMILY_VALID_SQL = "(raw_data.transactionDetail.transactionID IS NOT NULL AND raw_data.globalUltimateDuns IS NOT NULL)"

VALID_CTE = COMMITTED_CTE + f""",
cv AS (SELECT * FROM cr WHERE {COMPANY_VALID_SQL}),
fv AS (SELECT * FROM fr WHERE {FAMILY_VALID_SQL})
"""

COMPANY_DATA_SQL = f"""WITH {VALID_CTE}
SELECT ref_date, load_id, load_timestamp, raw_data.duns AS duns, raw_data.primaryName AS primary_name,
 raw_data.registeredName AS registered_name, raw_data.primaryIndustryCode.usSicV4 AS sic_id,
 raw_data.primaryIndustryCode.usSicV4Description AS sic_description, raw_data.defaultCurrency AS default_currency,
 raw_data.primaryAddress.addressCountry."name" AS primary_address_country,
 raw_data.primaryAddress.continentalRegion."name" AS primary_address_region,
 raw_data.primaryAddress.streetAddress.line1 AS primary_address_street,
 raw_data.primaryAddress.postalCode AS postal_code, raw_data.businessEntityType.description AS business_entity_type,
 raw_data.businessEntityType.dnbCode AS business_dnb_code, raw_data.incorporatedDate AS incorporated_date,
 raw_data.fiscalYearEnd AS fiscal_year_end, raw_data.legalEntityIdentifier AS legal_entity_identifier
FROM cv"""

INDUSTRY_CODES_SQL = f"""WITH {VALID_CTE}
SELECT ref_date, load_id, load_timestamp, e.code AS code, duns, e.description AS description,
 e.typeDescription AS type_description, e.typeDnBCode AS type_dnb_code, e.priority AS priority
FROM (SELECT ref_date, load_id, load_timestamp, raw_data.duns AS duns, unnest(raw_data.industryCodes) AS e FROM cv)"""

STOCK_EXCHANGES_SQL = f"""WITH {VALID_CTE}
SELECT ref_date, load_id, load_timestamp, duns, e.tickerName AS stock_name,
 e.exchangeCountry.isoAlpha2Code AS country, e.exchangeName.description AS exchange_name
FROM (SELECT ref_date, load_id, load_timestamp, raw_data.duns AS duns, unnest(raw_data.stockExchanges) AS e FROM cv)"""

FAMILY_TREE_SQL = f"""WITH {VALID_CTE}
SELECT ref_date, load_id, load_timestamp, raw_data.globalUltimateDuns AS global_duns,
 raw_data.transactionDetail.inLanguage AS in_language, raw_data.transactionDetail.transactionID AS transaction_id,
 raw_data.transactionDetail.transactionTimestamp AS transaction_timestamp
FROM fv"""

FAMILY_TREE_MEMBERS_SQL = f"""WITH {VALID_CTE}
SELECT ref_date, load_id, load_timestamp, m.duns AS duns, global_duns, m.primaryName AS primary_name,
 m.startDate AS start_date, m.primaryAddress.addressCountry."name" AS address_country,
 m.primaryAddress.addressLocality AS address_locality, m.primaryAddress.postalCode AS postal_code,
 m.primaryAddress.streetAddress.line1 AS street1, m.primaryAddress.streetAddress.line2 AS street2,
 m.primaryIndustryCode.usSicV4 AS sic_id, m.primaryIndustryCode.usSicV4Description AS sic_description,
 m.corporateLinkage.hierarchyLevel AS hierarchy_level
FROM (SELECT ref_date, load_id, load_timestamp, raw_data.globalUltimateDuns AS global_duns,
      unnest(raw_data.familyTreeMembers) AS m FROM fv)"""

STOCKS_BY_COMPANY_SQL = f"""WITH {VALID_CTE},
l AS (SELECT raw_data.duns AS duns, ref_date, load_id, unnest(raw_data.stockExchanges) AS e FROM cv)
SELECT p.duns, p.ref_date, p.load_id, p.primary_name, p.primary_address_country,
 coalesce(s.n_listings, 0) AS n_listings, coalesce(s.n_exchanges, 0) AS n_exchanges
FROM (SELECT raw_data.duns AS duns, ref_date, load_id, max(raw_data.primaryName) AS primary_name,
      max(raw_data.primaryAddress.addressCountry."name") AS primary_address_country
      FROM cv GROUP BY ALL) p
LEFT JOIN (SELECT duns, ref_date, load_id, count(DISTINCT e.tickerName) AS n_listings,
           count(DISTINCT e.exchangeName.description) AS n_exchanges FROM l GROUP BY ALL) s
USING (duns, ref_date, load_id)"""

_COMPANY_MISSING = """list_filter([
 CASE WHEN raw_data.duns IS NULL THEN 'duns' END,
 CASE WHEN raw_data.primaryName IS NULL THEN 'primaryName' END,
 CASE WHEN raw_data.registeredName IS NULL THEN 'registeredName' END,
 CASE WHEN raw_data.primaryAddress.addressCountry."name" IS NULL THEN 'primaryAddress.addressCountry.name' END,
 CASE WHEN raw_data.primaryAddress.addressRegion."name" IS NULL THEN 'primaryAddress.addressRegion.name' END,
 CASE WHEN raw_data.primaryAddress.streetAddress.line1 IS NULL THEN 'primaryAddress.streetAddress.line1' END
], lambda x: x IS NOT NULL)"""
_FAMILY_MISSING = """list_filter([
 CASE WHEN raw_data.transactionDetail.transactionID IS NULL THEN 'transactionDetail.transactionID' END,
 CASE WHEN raw_data.globalUltimateDuns IS NULL THEN 'globalUltimateDuns' END
], lambda x: x IS NOT NULL)"""

COMPANY_REQUIRED_CHECK_SQL = f"""WITH {COMMITTED_CTE}
SELECT file_name, load_id, ref_date, raw_data.duns AS duns, len({_COMPANY_MISSING}) = 0 AS valid,
 {_COMPANY_MISSING} AS missing_fields FROM cr"""

FAMILY_REQUIRED_CHECK_SQL = f"""WITH {COMMITTED_CTE}
SELECT file_name, load_id, ref_date, raw_data.globalUltimateDuns AS global_duns, len({_FAMILY_MISSING}) = 0 AS valid,
 {_FAMILY_MISSING} AS missing_fields FROM fr"""

CHECKED_CTE = COMMITTED_CTE + f""",
chk AS (
 SELECT 'data_blocks' AS feed, company_name, file_name, load_id, ref_date, load_timestamp, raw_data.duns AS duns,
        {_COMPANY_MISSING} AS missing_fields FROM cr
 UNION ALL
 SELECT 'family_tree', company_name, file_name, load_id, ref_date, load_timestamp, raw_data.globalUltimateDuns,
        {_FAMILY_MISSING} FROM fr)
"""

QUARANTINE_DOCUMENTS_SQL = f"""WITH {CHECKED_CTE}
SELECT feed, file_name, load_id, ref_date, duns,
 'Missing fields in ' || CASE feed WHEN 'data_blocks' THEN 'DataBlocks' ELSE 'FamilyTree' END
   || ' for date ' || strftime(ref_date, '%Y%m%d') AS quarantine_reason, missing_fields
FROM chk WHERE len(missing_fields) > 0"""

REJECT_COUNTS_SQL = f"""WITH {CHECKED_CTE}
SELECT feed, ref_date, load_id, count(*) AS documents, count(*) FILTER (WHERE len(missing_fields) > 0) AS rejected
FROM chk GROUP BY ALL"""
