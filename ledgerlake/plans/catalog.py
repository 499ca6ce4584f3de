"""Reports over the company child tables: industry codes and stock listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .warehouse import VALID_CTE, industry_codes, stock_exchanges


def industry_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies and rows per industry code and classification system (nulls form groups)."""
    return (
        industry_codes(spark, tables_dir)
        .groupBy("type_description", "code")
        .agg(F.count_distinct("duns").alias("companies"), F.count(F.lit(1)).alias("rows"))
    )


def exchange_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed companies, tickers and rows per exchange and country."""
    return (
        stock_exchanges(spark, tables_dir)
        .groupBy("exchange_name", "country")
        .agg(
            F.count_distinct("duns").alias("companies"),
            F.count_distinct("stock_name").alias("tickers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def ticker_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers claimed by two or more companies on the same exchange and date."""
    listings = (
        stock_exchanges(spark, tables_dir)
        .where(F.col("duns").isNotNull() & F.col("stock_name").isNotNull() & F.col("exchange_name").isNotNull())
        .select("exchange_name", "stock_name", "ref_date", "duns")
        .distinct()
    )
    return (
        listings.groupBy("exchange_name", "stock_name", "ref_date")
        .agg(F.array_sort(F.collect_list("duns")).alias("duns_list"))
        .withColumn("companies", F.size("duns_list").cast("bigint"))
        .where(F.col("companies") >= 2)
        .select("exchange_name", "stock_name", "ref_date", "companies", "duns_list")
    )


def top_industry_codes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used industry codes with their row counts.

    Counting per code is one partially aggregated shuffle whose output is one
    row per distinct code; the top-k is a bounded ``TakeOrderedAndProject``.
    Counts are exact, which meets any approximation tolerance.
    """
    counts = (
        industry_codes(spark, tables_dir)
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("code").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(_rank_window()).cast("int"),
    )
    return ranked.select("rank", "code", "rows")


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("rows").desc(), F.col("code").asc())


def industry_code_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each industry code, its most frequent counterpart in every other classification system.

    ``companies`` of the ``base`` companies with the code and any of the other system have
    ``to_code``. Companies meet on their distinct codes, so repeated snapshots cost nothing.
    """
    rows = industry_codes(spark, tables_dir).where("duns is not null and type_description is not null and code is not null")
    codes = rows.select("duns", F.col("type_description").alias("from_system"), F.col("code").alias("from_code")).distinct()
    others = codes.withColumnsRenamed({"from_system": "to_system", "from_code": "to_code"})
    pair = ["from_system", "from_code", "to_system"]
    differ = F.col("from_system") != F.col("to_system")
    base = codes.join(others.select("duns", "to_system").distinct(), "duns").where(differ).groupBy(*pair).agg(F.count(F.lit(1)).alias("base"))
    counted = codes.join(others, "duns").where(differ).groupBy(*pair, "to_code").agg(F.count(F.lit(1)).alias("companies"))
    best = counted.groupBy(*pair).agg(F.min(F.struct((-F.col("companies")).alias("least"), "to_code", "companies")).alias("best"))
    found = best.join(base, pair).select(*pair, "best.to_code", "best.companies", "base")
    return found.withColumn("share", F.col("companies") / F.col("base"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_IC = f"""WITH {VALID_CTE},
ic AS (SELECT ref_date, raw_data.duns AS duns, e.code AS code, e.typeDescription AS type_description
       FROM (SELECT ref_date, raw_data, unnest(raw_data.industryCodes) AS e FROM cv)),
se AS (SELECT ref_date, duns, e.tickerName AS stock_name, e.exchangeCountry.isoAlpha2Code AS country,
              e.exchangeName.description AS exchange_name
       FROM (SELECT ref_date, raw_data.duns AS duns, unnest(raw_data.stockExchanges) AS e FROM cv))
"""

INDUSTRY_CODE_DISTRIBUTION_SQL = f"""{_IC}
SELECT type_description, code, count(DISTINCT duns) AS companies, count(*) AS rows FROM ic GROUP BY ALL"""

EXCHANGE_LISTING_SUMMARY_SQL = f"""{_IC}
SELECT exchange_name, country, count(DISTINCT duns) AS companies, count(DISTINCT stock_name) AS tickers,
 count(*) AS rows FROM se GROUP BY ALL"""

TICKER_CONFLICTS_SQL = f"""{_IC}
SELECT exchange_name, stock_name, ref_date, count(DISTINCT duns) AS companies,
 list_sort(list(DISTINCT duns)) AS duns_list
FROM se WHERE duns IS NOT NULL AND stock_name IS NOT NULL AND exchange_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT duns) >= 2"""

INDUSTRY_CODE_CROSSWALK_SQL = f"""{_IC},
h AS (SELECT DISTINCT duns, type_description AS s, code AS c FROM ic
      WHERE duns IS NOT NULL AND type_description IS NOT NULL AND code IS NOT NULL),
b AS (SELECT f.s, f.c, t.s AS ts, count(DISTINCT f.duns) AS base FROM h f JOIN h t ON f.duns = t.duns AND f.s <> t.s GROUP BY ALL),
p AS (SELECT f.s, f.c, t.s AS ts, t.c AS tc, count(*) AS n FROM h f JOIN h t ON f.duns = t.duns AND f.s <> t.s GROUP BY ALL)
SELECT s AS from_system, c AS from_code, ts AS to_system, tc AS to_code, n AS companies, base, n::DOUBLE / base AS share
FROM p JOIN b USING (s, c, ts) QUALIFY row_number() OVER (PARTITION BY s, c, ts ORDER BY n DESC, tc) = 1"""
