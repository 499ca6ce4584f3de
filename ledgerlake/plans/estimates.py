"""Approximate statistics: distinct companies per day and group-size quantiles.

Sketches keep these one pass with bounded state per group: HyperLogLog++
(``approx_count_distinct``) for distinct counts and the Greenwald-Khanna style
summary behind ``percentile_approx`` for quantiles. Where an exact answer is
required for small groups, only those groups are recounted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import element_count, flatten
from ..operators.validate import split_valid
from ..specs import COMPANY, COMPANY_DATA, FAMILY
from .catalog import top_industry_codes
from .jobs import new_lake
from .kept import KeptMart, refresh
from .warehouse import VALID_CTE, company_data, valid_rows

EXACT_BELOW = 1000


def approx_distinct_companies_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies and exact rows per reference date.

    The estimate's relative standard deviation is ``rsd`` (1% keeps it well
    inside a 5% tolerance). Dates whose estimate is under ``EXACT_BELOW`` are
    recounted exactly by a two-level aggregation over just those dates, so
    small counts are exact; large dates never pay for an exact distinct.
    """
    rows = company_data(spark, tables_dir).where(F.col("duns").isNotNull()).select("ref_date", "duns")
    est = rows.groupBy("ref_date").agg(
        F.approx_count_distinct("duns", rsd).alias("estimate"), F.count(F.lit(1)).alias("rows")
    )
    small = est.where(F.col("estimate") < EXACT_BELOW).select("ref_date")
    exact = (
        rows.join(small, "ref_date", "left_semi")
        .distinct()
        .groupBy("ref_date")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, "ref_date", "left").select(
        "ref_date", F.coalesce("exact", "estimate").cast("bigint").alias("companies"), "rows"
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_group_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of members per valid group document.

    ``percentile_approx`` with ``accuracy`` A has rank error at most n/A.
    """
    docs = valid_rows(spark, tables_dir, FAMILY)
    sizes = docs.select(element_count(docs, "familyTreeMembers").alias("size"))
    q = sizes.agg(F.percentile_approx("size", list(QUANTILES), accuracy).alias("_q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("_q").alias("members"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.members").cast("bigint").alias("members"))


def approx_top_industry_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used industry codes with their counts."""
    return top_industry_codes(spark, tables_dir, 10)


#: Size of a stored sketch, as a power of two: estimates have a standard error of 0.8%, small counts are exact.
SKETCH_BITS = 14


def _coverage_facts(raw: DataFrame) -> list[DataFrame]:
    """The companies in ``raw`` with their sender, month and ``load``."""
    valid, _ = split_valid(raw, COMPANY.required)
    rows = flatten(valid, COMPANY_DATA, keep=("ref_date", "load_id", "company_name")).where("duns IS NOT NULL")
    load = F.concat_ws(":", "ref_date", "load_id").alias("load")
    return [rows.select(load, "company_name", F.trunc("ref_date", "month").alias("month"), "duns")]


def load_summaries(companies: DataFrame) -> DataFrame:
    """Per load, sender and month: how many rows, and a sketch of the distinct companies that can be united with others."""
    sketch = F.hll_sketch_agg("duns", F.lit(SKETCH_BITS)).alias("companies")
    return companies.groupBy("load", "company_name", "month").agg(sketch, F.count(F.lit(1)).alias("rows"))


COVERAGE = KeptMart("load_summaries", "load", (COMPANY,), _coverage_facts, load_summaries)


def sender_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct companies and exact rows per sender and month, per sender, per month and overall.

    A null sender or month stands for all of them. Only loads that are new or changed are summarized; every total comes
    from the stored summaries, so a company counts once in each, whatever loads it came in.
    """
    lake = new_lake(spark, tables_dir, root)
    refresh(lake, COVERAGE)
    companies = F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies")
    return lake.published(COVERAGE.name).cube("company_name", "month").agg(companies, F.sum("rows").alias("rows"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests, with exact counts.

SENDER_COVERAGE_SQL = f"""WITH {VALID_CTE}
SELECT company_name, month, count(DISTINCT duns) AS companies, count(*) AS rows
FROM (SELECT company_name, CAST(date_trunc('month', ref_date) AS DATE) AS month, raw_data.duns AS duns FROM cv) WHERE duns IS NOT NULL
GROUP BY GROUPING SETS ((company_name, month), (company_name), (month), ()) HAVING count(*) > 0"""
