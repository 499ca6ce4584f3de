"""Marts that join the feeds: the company master and the listings of corporate groups.

Each mart is computed over whole tables and published under a new version, so a
rerun replaces what an earlier one wrote and a crash leaves the last version readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import repaired_duns
from ..operators.flatten import flatten
from ..operators.ledger import promote_successes
from ..operators.nearest import nearest_dates
from ..operators.validate import split_valid
from ..specs import COMPANY, COMPANY_DATA, FAMILY, FAMILY_TREE_MEMBERS
from .jobs import new_lake
from .kept import KeptMart, counting_files, differences, refresh
from .warehouse import VALID_CTE, family_tree_members, valid_rows

MASTER_ATTRIBUTES = (
    "primary_name",
    "registered_name",
    "primary_address_country",
    "primary_address_street",
    "postal_code",
    "sic_id",
    "legal_entity_identifier",
)


def company_master_rows(companies: DataFrame, members: DataFrame) -> DataFrame:
    """One row per company: spellings of its identifier merged, each attribute at its last known value.

    ``companies`` and ``members`` are rows of the company and the group member table with their ``company_id``.
    Both go through one aggregation, so nothing is joined and a company delivered
    very often is reduced before the shuffle.
    """
    when = ("ref_date", "load_timestamp")
    rows = companies.select("company_id", "duns", *when, *MASTER_ATTRIBUTES, F.lit(None).cast("string").alias("global_duns"))
    nothing = [F.lit(None).cast("string").alias(c) for c in MASTER_ATTRIBUTES]
    groups = members.select("company_id", F.lit(None).cast("string").alias("duns"), *when, *nothing, "global_duns")

    def last_known(name: str) -> Column:
        filled = F.col(name).rlike(r"(?U)\S")
        return F.max(F.when(filled, F.struct(*when, F.col(name).alias("value"))))["value"].alias(name)

    own_date = F.when(F.col("duns").isNotNull(), F.col("ref_date"))
    merged = rows.unionByName(groups).where("company_id IS NOT NULL").groupBy("company_id").agg(
        *[last_known(c) for c in (*MASTER_ATTRIBUTES, "global_duns")],
        F.array_sort(F.collect_set("duns")).alias("duns_list"),
        F.min(own_date).alias("first_ref_date"),
        F.max(own_date).alias("last_ref_date"),
    )
    return merged.where("first_ref_date IS NOT NULL")


def _master_facts(company_raw: DataFrame, family_raw: DataFrame) -> list[DataFrame]:
    """Rows of the company and the group member table with the ``company_id`` that all spellings of a duns share."""
    tables = ((company_raw, COMPANY, COMPANY_DATA), (family_raw, FAMILY, FAMILY_TREE_MEMBERS))
    rows = [flatten(split_valid(raw, feed.required)[0], table) for raw, feed, table in tables]
    return [t.withColumn("company_id", F.coalesce(repaired_duns(F.col("duns")), "duns")) for t in rows]


MASTER = KeptMart("company_master", "company_id", (COMPANY, FAMILY), _master_facts, company_master_rows)


def company_master(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the company master table up to date; its rows."""
    lake = new_lake(spark, tables_dir, root)
    refresh(lake, MASTER)
    return lake.published(MASTER.name)


def refresh_company_master(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the company master from the promoted loads, bring it up to date with the others, and report what changed.

    A lake that has a master already starts from that one.
    """
    lake = new_lake(spark, tables_dir, root)
    if lake.last_published(MASTER.name) is None:
        promoted = promote_successes(lake.ledger())
        refresh(lake, MASTER, counting_files(lake, MASTER).join(promoted, ["feed", "ref_date", "load_id"], "left_semi"))
    before = lake.published(MASTER.name)
    keys = refresh(lake, MASTER)
    found = differences(keys, before, lake.published(MASTER.name), MASTER.key)
    return found.select("company_id", "change", "changed_columns", "primary_name", "global_duns", "last_ref_date")


def group_listings_rows(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Per group snapshot: members, those with a profile, their countries, and those listed with their listings.

    ``members`` are rows of the group member table, ``companies`` valid company
    documents. Everything counted becomes a tagged value, and distinct values are
    counted per snapshot, so no group is gathered in one place.
    """
    snapshot = ["global_duns", "ref_date"]
    seen = members.groupBy(*snapshot, "duns").agg(F.max("load_timestamp").alias("at"))
    latest = seen.groupBy(*snapshot).agg(F.max("at").alias("at"))
    current = seen.where("duns IS NOT NULL").join(latest, [*snapshot, "at"]).select(*snapshot, "duns")

    country = F.lower(F.upper(F.regexp_replace("raw_data.primaryAddress.addressCountry.name", r"(?U)^\s+|\s+$", "")))
    value = lambda kind, a, b=None: F.struct(F.lit(kind).alias("kind"), a.alias("a"), (F.lit(None).cast("string") if b is None else b).alias("b"))
    listings = F.filter(F.coalesce("raw_data.stockExchanges", F.array()), lambda x: x["tickerName"].isNotNull())
    facts = companies.select(
        F.col("raw_data.duns").alias("duns"),
        "ref_date",
        F.explode(
            F.concat(
                F.array(value("profiled", F.col("raw_data.duns")), value("country", country)),
                F.when(F.size(listings) > 0, F.array(value("listed", F.col("raw_data.duns")))).otherwise(F.array()),
                F.transform(listings, lambda x: value("listing", x["tickerName"], x["exchangeName"]["description"])),
            )
        ).alias("fact"),
    ).where("fact.kind <> 'country' OR fact.a <> ''").distinct()

    profile_on = nearest_dates(current, companies.select(F.col("raw_data.duns").alias("duns"), "ref_date"), "duns", earlier=True)
    profiled = current.join(profile_on.where("found IS NOT NULL"), ["duns", "ref_date"])
    of_profiles = profiled.join(facts.withColumnRenamed("ref_date", "found"), ["duns", "found"]).select(*snapshot, "fact")
    counted = (
        of_profiles.unionByName(current.select(*snapshot, value("member", F.col("duns")).alias("fact")))
        .unionByName(latest.select(*snapshot, value("snapshot", F.lit(None).cast("string")).alias("fact")))
        .distinct()
    )
    count = lambda kind: F.count_if(F.col("fact.kind") == kind)
    return counted.groupBy(*snapshot).agg(
        count("member").alias("members"),
        count("profiled").alias("profiled"),
        count("country").alias("countries"),
        count("listed").alias("listed"),
        count("listing").alias("listings"),
    )


def group_listings_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the mart of corporate-group listings; its rows."""
    rows = group_listings_rows(family_tree_members(spark, tables_dir), valid_rows(spark, tables_dir, COMPANY))
    return new_lake(spark, tables_dir, root).publish("group_listings", rows)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_BLANK = r"[\s\v\x1c-\x1f\x85\p{Z}]"
_MEMBERS_CTE = """fm AS (SELECT ref_date, load_timestamp, raw_data.globalUltimateDuns AS global_duns, m.duns AS duns
 FROM (SELECT ref_date, load_timestamp, raw_data, unnest(raw_data.familyTreeMembers) AS m FROM fv))"""
_COMPANY_ID = """CASE WHEN regexp_full_match(regexp_replace(duns, '[- ]', '', 'g'), '[0-9]{1,9}')
 THEN lpad(regexp_replace(duns, '[- ]', '', 'g'), 9, '0') ELSE duns END"""
_PATHS = (
    "primaryName",
    "registeredName",
    'primaryAddress.addressCountry."name"',
    "primaryAddress.streetAddress.line1",
    "primaryAddress.postalCode",
    "primaryIndustryCode.usSicV4",
    "legalEntityIdentifier",
)


def _last_known_sql(value: str) -> str:
    return (
        f"(arg_max({value}, (ref_date, load_timestamp, encode({value}))) "
        f"FILTER (WHERE regexp_replace({value}, '{_BLANK}', '', 'g') <> ''))"
    )


_MASTER_SQL = f"""WITH {VALID_CTE}, {_MEMBERS_CTE},
c AS (SELECT *, {_COMPANY_ID} AS company_id FROM (SELECT raw_data.duns AS duns, * FROM cv)),
g AS (SELECT company_id, {_last_known_sql("global_duns")} AS global_duns
 FROM (SELECT *, {_COMPANY_ID} AS company_id FROM fm) GROUP BY company_id)
SELECT company_id, {", ".join(_last_known_sql(f"raw_data.{p}") for p in _PATHS)}, any_value(g.global_duns),
 list_sort(list(DISTINCT duns)), min(ref_date), max(ref_date)
FROM c LEFT JOIN g USING (company_id) GROUP BY company_id"""
COMPANY_MASTER_SQL = _MASTER_SQL

_PROMOTED_SQL = """{rows} r WHERE EXISTS (SELECT 1 FROM run_ledger p WHERE p.activity = 'promote' AND p.status = 'SUCCESS'
 AND p.feed = '{feed}' AND p.ref_date = r.ref_date AND p.load_id = r.load_id)"""
_OLD_MASTER_SQL = _MASTER_SQL.replace("FROM cv)", f"FROM {_PROMOTED_SQL.format(rows='cv', feed='data_blocks')})").replace(
    "FROM fv)", f"FROM {_PROMOTED_SQL.format(rows='fv', feed='family_tree')})"
)
_MASTER_COLUMNS = ("company_id", *MASTER_ATTRIBUTES, "global_duns", "duns_list", "first_ref_date", "last_ref_date")
_CHANGED_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(_MASTER_COLUMNS[1:]))
REFRESH_COMPANY_MASTER_SQL = f"""WITH n({", ".join(_MASTER_COLUMNS)}) AS ({_MASTER_SQL}),
o({", ".join(_MASTER_COLUMNS)}) AS ({_OLD_MASTER_SQL}),
d AS (SELECT n.*, o.company_id IS NULL AS added, list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed FROM n LEFT JOIN o USING (company_id))
SELECT company_id, CASE WHEN added THEN 'added' ELSE 'updated' END, changed, primary_name, global_duns, last_ref_date
FROM d WHERE added OR len(changed) > 0"""

GROUP_LISTINGS_SQL = f"""WITH {VALID_CTE}, {_MEMBERS_CTE},
s AS (SELECT global_duns, ref_date, max(load_timestamp) AS at FROM fm GROUP BY ALL),
m AS (SELECT DISTINCT s.global_duns, s.ref_date, fm.duns FROM s JOIN fm
 ON fm.global_duns = s.global_duns AND fm.ref_date = s.ref_date AND fm.load_timestamp = s.at WHERE fm.duns IS NOT NULL),
d AS (SELECT DISTINCT raw_data.duns AS duns, ref_date FROM cv),
p AS (SELECT m.*, (SELECT max(d.ref_date) FROM d WHERE d.duns = m.duns AND d.ref_date <= m.ref_date) AS found FROM m),
k AS (SELECT p.global_duns, p.ref_date, count(DISTINCT lower(upper(trim(raw_data.primaryAddress.addressCountry."name"))))
 FILTER (WHERE trim(raw_data.primaryAddress.addressCountry."name") <> '') AS countries
 FROM p JOIN cv ON cv.raw_data.duns = p.duns AND cv.ref_date = p.found GROUP BY ALL),
l AS (SELECT global_duns, ref_date, count(DISTINCT duns) AS listed, count(DISTINCT (e.exchangeName.description, e.tickerName)) AS listings
 FROM (SELECT p.global_duns, p.ref_date, p.duns, unnest(raw_data.stockExchanges) AS e
  FROM p JOIN cv ON cv.raw_data.duns = p.duns AND cv.ref_date = p.found) WHERE e.tickerName IS NOT NULL GROUP BY ALL),
n AS (SELECT global_duns, ref_date, count(*) AS members, count(found) AS profiled FROM p GROUP BY ALL)
SELECT s.global_duns, s.ref_date, coalesce(members, 0), coalesce(profiled, 0), coalesce(countries, 0), coalesce(listed, 0), coalesce(listings, 0)
FROM s LEFT JOIN n USING (global_duns, ref_date) LEFT JOIN k USING (global_duns, ref_date) LEFT JOIN l USING (global_duns, ref_date)"""
