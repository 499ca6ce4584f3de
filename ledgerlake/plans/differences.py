"""What a replay of company loads changes, and what resent files would have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsondocs import with_documents
from ..operators.flatten import flatten
from ..operators.ledger import is_entry
from ..session import new_run_dir
from ..sinks.lake import Lake, union_all
from ..sources import landing as lf
from ..sources.tables import landing_files, run_ledger
from ..specs import COMPANY, COMPANY_DATA
from .jobs import committed_loads, new_lake, promote
from .landing import PENDING_KEYS
from .warehouse import COMPANY_DATA_SQL, COMPANY_VALID_SQL, INDUSTRY_CODES_SQL, STOCK_EXCHANGES_SQL, committed_rows

#: The required paths of company documents, with the region that is published instead of the one that is not.
PUBLISHED_REGION = tuple("primaryAddress.continentalRegion.name" if p == "primaryAddress.addressRegion.name" else p for p in COMPANY.required)
#: Parts that the rows of one load are divided into before they are compared.
PARTS = 256


def row_differences(lake: Lake, before: DataFrame, after: DataFrame, by: list[str], parts: int = PARTS, together: list[str] | None = None) -> DataFrame:
    """Per value of ``by``, the rows of ``before`` and ``after`` and how many were ``added`` and ``removed``.

    Both have the same columns. Repeated rows count, nulls are equal, and values of ``by`` without a
    difference are left out. Rows fall into parts by the hash of their columns in ``together`` (default: all), best
    those of what comes and goes as one. Sums of two hashes per part show which parts
    differ; only the rows of those are compared as a whole, so rows of equal parts never move.
    """
    columns = before.columns
    # Spark's hashes pass over nulls, so where they are counts as well.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    part = F.pmod(F.xxhash64(*(together or values)), F.lit(parts)).alias("_part")
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]
    side = lambda rows, n: rows.select(*columns, F.lit(n).alias("_after"), part, *hashes)
    both = side(before, 0).unionByName(side(after.select(*columns), 1))
    is_after = F.col("_after") == 1
    # Sums of 32 bits each fit into 64 bits.
    halves = [half for h in ("_hash1", "_hash2") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum(half * (2 * F.col("_after") - 1)).alias(f"_sum{i}") for i, half in enumerate(halves)]
    digests = both.groupBy(*by, "_part").agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        *sums,
    )
    digests = lake.fix(digests, "digests")
    # 64 parts to a row, one bit for each that differs: small enough to go to the rows, not the rows to it.
    differing = digests.where("rows_before != rows_after or " + " or ".join(f"_sum{i} != 0" for i in range(len(sums))))
    word = F.expr("_part div 64").alias("_word")
    differing = lake.fix(differing.groupBy(*by, word).agg(F.expr("bit_or(shiftleft(1L, int(_part % 64)))").alias("_bits")), "differing")
    moved = both.withColumn("_word", word).join(differing, [*by, "_word"]).where("getbit(_bits, int(_part % 64)) = 1")
    counted = moved.groupBy(*columns).agg((2 * F.sum("_after") - F.count(F.lit(1))).alias("_more"))
    added, removed = F.greatest("_more", F.lit(0)), F.greatest(-F.col("_more"), F.lit(0))
    changed = counted.where("_more != 0").groupBy(*by).agg(F.sum(added).alias("added"), F.sum(removed).alias("removed"))
    return digests.groupBy(*by).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")).join(changed, by)


def replay_changes(lake: Lake, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added and removed per load and company table between two sets of attempts (``ref_date, load_id, attempt``)."""
    load = ["ref_date", "load_id"]
    found = []
    for table in COMPANY.tables:
        old, new = [lake.table(table.name, attempts).drop("attempt") for attempts in (before, after)]
        found.append(row_differences(lake, old, new, load, together=["load_timestamp", "duns"]).withColumn("table_name", F.lit(table.name)))
    return union_all(found).select(*load, "table_name", "rows_before", "rows_after", "added", "removed")


def replay_differences(
    spark: SparkSession, tables_dir: str, required: tuple[str, ...] = PUBLISHED_REGION, before: tuple[str, ...] = COMPANY.required, root: str | None = None
) -> DataFrame:
    """Promote all committed company loads under ``before``, replay them under ``required``, and report what that changed."""
    lake = new_lake(spark, tables_dir, root)
    loads = lake.fix(committed_loads(lake, COMPANY), "replayed")
    attempts = []
    for paths in (before, required):
        promote(lake, COMPANY, loads=loads, required=paths, detail="replay")
        attempts.append(lake.fix(lake.committed_attempts(COMPANY.name), "attempts"))
    return replay_changes(lake, *attempts)


def _facts(values: dict[str, Column]) -> Column:
    """One row per column: its name and its value as text."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("column"), value.cast("string").alias("value")) for name, value in values.items()]))


def resend_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that differ between resent files, which landing skips, and what was loaded for their sender and date.

    ``added``: only the resend has the company. ``removed``: only the loaded documents do. ``changed``: the distinct
    values of ``changed_columns`` differ. Documents without an identifier don't count, malformed files neither.
    """
    key = ["company_name", "ref_date"]
    ledger = run_ledger(spark, tables_dir)
    landed = ledger.where(is_entry("land", "SUCCESS")).select(*PENDING_KEYS).distinct()
    folder = new_run_dir(spark, "resends")
    listing = landing_files(spark, tables_dir)
    names = lf.well_formed(listing.drop("content")).where(F.col("feed") == COMPANY.name).join(landed, list(PENDING_KEYS), "left_semi")
    names.select("path", *key, "size_bytes").write.parquet(f"{folder}/files")
    names = spark.read.parquet(f"{folder}/files")
    size = names.agg(F.sum("size_bytes")).first()[0] or 0
    # Names go to the contents, which then move once.
    files = lf.in_parts(listing.select("path", "content").join(F.broadcast(names.drop("size_bytes")), "path"), size)
    # Each file also gives an empty document, so that one without any company is still compared.
    item = lambda doc: F.struct(doc.alias("doc"))
    items = F.concat(F.transform("_docs", item), F.array(item(F.lit(None).cast("variant"))))
    # Malformed files are left out only here: a filter before it would parse all files once more, where they are read.
    docs = with_documents(files).select("path", *key, F.explode_outer(items).alias("item")).where("item is not null").select("path", *key, "item.doc")
    sent = {c.alias: F.try_variant_get("doc", f"$.{c.path}", "string") for c in COMPANY_DATA.columns}
    docs.select("path", *key, sent["duns"].alias("duns"), _facts(sent)).write.parquet(f"{folder}/facts")
    resent = spark.read.parquet(f"{folder}/facts")

    resends = resent.select("path", *key).distinct()
    rows = flatten(committed_rows(spark, tables_dir, COMPANY), COMPANY_DATA, keep=tuple(key)).where("duns is not null")
    rows = rows.join(resends, key, "left_semi")
    loaded = rows.join(resends, key).select("path", "duns", _facts({c.alias: F.col(c.alias) for c in COMPANY_DATA.columns}))

    fact = ["path", "duns", "column", "value"]
    both = resent.where("duns is not null").select(*fact, F.lit(True).alias("sent")).unionByName(loaded.select(*fact, F.lit(False).alias("sent")))
    # Both groupings find each company's rows in one place, in tasks of a bounded size.
    sides = lf.in_parts(both, size, "path", "duns").groupBy(*fact).agg(F.bool_or("sent").alias("in_resend"), F.bool_or(~F.col("sent")).alias("in_loaded"))
    companies = sides.groupBy("path", "duns").agg(
        F.bool_or("in_resend").alias("in_resend"),
        F.bool_or("in_loaded").alias("in_loaded"),
        F.array_sort(F.collect_set(F.when(F.col("in_resend") != F.col("in_loaded"), F.col("column")))).alias("columns"),
    )
    change = F.when(~F.col("in_loaded"), "added").when(~F.col("in_resend"), "removed").otherwise("changed")
    changed = F.when(change == "changed", F.col("columns")).otherwise(F.array().cast("array<string>"))
    return companies.where(F.size("columns") > 0).select("path", "duns", change.alias("change"), changed.alias("changed_columns"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_NEW_VALID_SQL = COMPANY_VALID_SQL.replace("addressRegion", "continentalRegion")


def _table_changes_sql(name: str, rows: str) -> str:
    return f"""SELECT ref_date, load_id, '{name}' AS table_name, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after,
 CAST(sum(greatest(a - b, 0)) AS BIGINT) AS added, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS removed
FROM (SELECT ref_date, load_id, r, sum(b) AS b, sum(a) AS a FROM (
  SELECT ref_date, load_id, to_json(t) AS r, 1 AS b, 0 AS a FROM ({rows}) t
  UNION ALL SELECT ref_date, load_id, to_json(t), 0, 1 FROM ({rows.replace(COMPANY_VALID_SQL, _NEW_VALID_SQL)}) t)
 GROUP BY ALL) GROUP BY ref_date, load_id HAVING sum(abs(a - b)) > 0"""


REPLAY_DIFFERENCES_SQL = " UNION ALL ".join(
    _table_changes_sql(*t) for t in (("company_data", COMPANY_DATA_SQL), ("industry_codes", INDUSTRY_CODES_SQL), ("stock_exchanges", STOCK_EXCHANGES_SQL))
)
