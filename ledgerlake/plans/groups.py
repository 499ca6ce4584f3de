"""Corporate-group analytics: sizes, snapshots, membership changes and cross-feed checks.

Group documents list members with a hierarchy level but no parent. One group
(a conglomerate) can hold a large share of all member rows, so per-group work
is expressed as aggregates with map-side partial aggregation, or as joins on
keys that include the member, never as a window or collection over one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import folded
from ..operators.components import connected_components
from ..operators.skew import join_per_key
from ..specs import FAMILY
from ..session import new_run_dir
from .warehouse import VALID_CTE, company_data, family_tree, family_tree_members, valid_rows


def group_size_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows and distinct members per group, date and hierarchy level."""
    return (
        family_tree_members(spark, tables_dir)
        .groupBy("global_duns", "ref_date", "hierarchy_level")
        .agg(F.count(F.lit(1)).alias("members"), F.count_distinct("duns").alias("distinct_members"))
    )


def latest_snapshots(members: DataFrame, per_date: bool) -> tuple[DataFrame, DataFrame]:
    """Group snapshots and their member sets, each taken from the snapshot's latest load.

    With ``per_date`` a snapshot is ``(global_duns, ref_date)``; otherwise it is
    the group's greatest ``ref_date``. The latest load is the greatest
    ``load_timestamp`` among the snapshot's rows. Returns the snapshots
    (``global_duns, ref_date, load_timestamp``), which include snapshots whose
    latest rows name no member, and the distinct non-null member duns
    (``global_duns, ref_date, duns``).
    """
    rows = members.where(F.col("global_duns").isNotNull())
    keys = ["global_duns", "ref_date"] if per_date else ["global_duns"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("ref_date", "load_timestamp")).alias("_s"))
    snapshots = latest.select(
        "global_duns", F.col("_s.ref_date").alias("ref_date"), F.col("_s.load_timestamp").alias("load_timestamp")
    )
    member_sets = (
        rows.join(snapshots, ["global_duns", "ref_date", "load_timestamp"], "left_semi")
        .where(F.col("duns").isNotNull())
        .select("global_duns", "ref_date", "duns")
        .distinct()
    )
    return snapshots, member_sets


def largest_groups(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest groups by distinct members in their latest snapshot."""
    snapshots, member_sets = latest_snapshots(family_tree_members(spark, tables_dir), per_date=False)
    counts = member_sets.groupBy("global_duns").agg(F.count(F.lit(1)).alias("members"))
    sizes = snapshots.join(counts, "global_duns", "left").select(
        "global_duns", "ref_date", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )
    top = sizes.orderBy(F.col("members").desc(), F.col("global_duns").asc()).limit(k)
    w = Window.orderBy(F.col("members").desc(), F.col("global_duns").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "global_duns", "ref_date", "members")


def group_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members joining or leaving each group between consecutive snapshot dates.

    Snapshot dates per group are few (one per delivery), so the previous date
    comes from a window over the per-group date list; member sets are compared
    with anti joins keyed by ``(global_duns, date, member)``, which spread even
    the largest group across tasks.
    """
    snapshots, snap = latest_snapshots(family_tree_members(spark, tables_dir), per_date=True)
    w = Window.partitionBy("global_duns").orderBy("ref_date")
    steps = snapshots.select(
        "global_duns", F.lag("ref_date").over(w).alias("previous_date"), F.col("ref_date")
    ).where(F.col("previous_date").isNotNull())

    now = snap.join(steps, ["global_duns", "ref_date"])
    before = snap.withColumnRenamed("ref_date", "previous_date").join(steps, ["global_duns", "previous_date"])
    keys = ["global_duns", "ref_date", "previous_date", "duns"]
    added = now.select(*keys).join(before.select(*keys), keys, "left_anti").withColumn("change", F.lit("added"))
    removed = before.select(*keys).join(now.select(*keys), keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(
        "global_duns", "ref_date", F.col("duns").alias("member_duns"), "change", "previous_date"
    )


def member_group_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies listed in two or more groups on the same reference date."""
    pairs = (
        family_tree_members(spark, tables_dir)
        .where(F.col("duns").isNotNull() & F.col("global_duns").isNotNull())
        .select("duns", "ref_date", "global_duns")
        .distinct()
    )
    return (
        pairs.groupBy("duns", "ref_date")
        .agg(F.array_sort(F.collect_list("global_duns")).alias("global_duns_list"))
        .withColumn("groups", F.size("global_duns_list").cast("bigint"))
        .where(F.col("groups") >= 2)
        .select("duns", "ref_date", "groups", "global_duns_list")
    )


def orphan_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group members whose duns never had a valid company profile.

    Members are aggregated per duns before the anti join, so a member listed
    in thousands of documents is one row by the time it is joined.
    """
    members = (
        family_tree_members(spark, tables_dir)
        .where(F.col("duns").isNotNull())
        .groupBy("duns")
        .agg(F.count_distinct("global_duns").alias("groups"), F.min("ref_date").alias("first_seen"))
    )
    profiles = company_data(spark, tables_dir).where(F.col("duns").isNotNull()).select("duns").distinct()
    return members.join(profiles, "duns", "left_anti")


def companies_without_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with a valid profile found in no group, as member or as ultimate.

    Profiles are aggregated per duns before the anti join (one company may
    hold a large share of all profile rows).
    """
    members = family_tree_members(spark, tables_dir)
    in_groups = (
        members.select(F.col("duns").alias("id"))
        .unionByName(members.select(F.col("global_duns").alias("id")))
        .unionByName(family_tree(spark, tables_dir).select(F.col("global_duns").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    profiles = (
        company_data(spark, tables_dir)
        .where(F.col("duns").isNotNull())
        .groupBy("duns")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.max("ref_date").alias("last_ref_date"))
    )
    return profiles.join(in_groups, profiles["duns"] == in_groups["id"], "left_anti")


def ultimate_not_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid group documents whose ultimate is not a level-1 member of the group."""
    docs = valid_rows(spark, tables_dir, FAMILY)
    gud = F.col("raw_data.globalUltimateDuns")
    listed = F.exists(
        F.coalesce(F.col("raw_data.familyTreeMembers"), F.array()),
        lambda m: m.isNotNull() & (m["duns"] == gud) & (m["corporateLinkage"]["hierarchyLevel"] == 1),
    )
    size = F.when(F.col("raw_data.familyTreeMembers").isNull(), 0).otherwise(F.size("raw_data.familyTreeMembers"))
    return docs.where(~F.coalesce(listed, F.lit(False))).select(
        "file_name", "load_id", "ref_date", gud.alias("global_duns"), size.cast("bigint").alias("members")
    )


def hierarchy_level_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid group documents whose hierarchy levels skip a level; names the smallest missing one."""
    docs = valid_rows(spark, tables_dir, FAMILY)
    members = F.coalesce(F.col("raw_data.familyTreeMembers"), F.array())
    levels = F.array_distinct(
        F.filter(
            F.transform(F.filter(members, lambda m: m.isNotNull()), lambda m: m["corporateLinkage"]["hierarchyLevel"]),
            lambda x: x.isNotNull(),
        )
    )
    gaps = F.filter(levels, lambda x: (x > 1) & ~F.array_contains(levels, x - 1))
    return (
        docs.select(
            "file_name",
            "load_id",
            "ref_date",
            F.col("raw_data.globalUltimateDuns").alias("global_duns"),
            (F.array_min(gaps) - 1).cast("bigint").alias("missing_level"),
        )
        .where(F.col("missing_level").isNotNull())
    )


def cross_feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose profile name and group-member name disagree on the same date.

    Names match after trimming white space and case folding. Distinct names
    of both sides are keyed once, then two aggregations decide: per folded
    key, which sides carry it; per company and date, whether both sides are
    present and any key is shared. Name sets per company and date hold its
    few distinct spellings.
    """
    def names(df: DataFrame, side: str) -> DataFrame:
        return (
            df.where(F.col("duns").isNotNull() & F.col("primary_name").isNotNull())
            .select("duns", "ref_date", "primary_name")
            .distinct()
            .withColumn("side", F.lit(side))
        )

    both = names(company_data(spark, tables_dir), "c").unionByName(names(family_tree_members(spark, tables_dir), "m"))
    # Only companies named on both sides on a date can conflict; fold just their names.
    shared = (
        both.select("duns", "ref_date", "side")
        .distinct()
        .groupBy("duns", "ref_date")
        .agg(F.count(F.lit(1)).alias("_sides"))
        .where(F.col("_sides") == 2)
        .drop("_sides")
    )
    keyed = both.join(shared, ["duns", "ref_date"], "left_semi").withColumn("_k", folded(F.col("primary_name")))
    per_key = keyed.groupBy("duns", "ref_date", "_k").agg(
        F.max((F.col("side") == "c").cast("int")).alias("_c"),
        F.max((F.col("side") == "m").cast("int")).alias("_m"),
        F.collect_set(F.when(F.col("side") == "c", F.col("primary_name"))).alias("_cn"),
        F.collect_set(F.when(F.col("side") == "m", F.col("primary_name"))).alias("_mn"),
    )
    per_pair = per_key.groupBy("duns", "ref_date").agg(
        F.max("_c").alias("_c"),
        F.max("_m").alias("_m"),
        F.max(F.col("_c") * F.col("_m")).alias("_shared"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cn")))).alias("company_names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_mn")))).alias("member_names"),
    )
    return per_pair.where((F.col("_c") == 1) & (F.col("_m") == 1) & (F.col("_shared") == 0)).select(
        "duns", "ref_date", "company_names", "member_names"
    )


def group_components(spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Connected clusters of companies linked through group membership, across all groups and dates.

    Nodes are duns texts; each valid group document links its ultimate to
    every non-null member. Component labels are the smallest duns in the
    cluster, found by iterative min-label propagation (see
    :func:`ledgerlake.operators.components.connected_components`).
    """
    docs = valid_rows(spark, tables_dir, FAMILY)
    edges = (
        docs.select(
            F.col("raw_data.globalUltimateDuns").alias("src"),
            F.explode("raw_data.familyTreeMembers").alias("_m"),
        )
        .select("src", F.col("_m.duns").alias("dst"))
        .where(F.col("dst").isNotNull())
    )
    nodes = docs.select(F.col("raw_data.globalUltimateDuns").alias("id"))
    labels = connected_components(
        spark, nodes, edges, checkpoint_dir or new_run_dir(spark, "components")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_per_key(labels, sizes, "component", "size").select(F.col("id").alias("duns"), "component", "size")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.

_M = f"""WITH {VALID_CTE},
m AS (SELECT ref_date, load_timestamp, global_duns, e.duns AS duns, e.primaryName AS primary_name,
             e.corporateLinkage.hierarchyLevel AS hierarchy_level
      FROM (SELECT ref_date, load_timestamp, raw_data.globalUltimateDuns AS global_duns,
                   unnest(raw_data.familyTreeMembers) AS e FROM fv)),
c AS (SELECT raw_data.duns AS duns, ref_date, raw_data.primaryName AS primary_name FROM cv)
"""

GROUP_SIZE_BY_LEVEL_SQL = f"""{_M}
SELECT global_duns, ref_date, hierarchy_level, count(*) AS members, count(DISTINCT duns) AS distinct_members
FROM m GROUP BY ALL"""

LARGEST_GROUPS_SQL = f"""{_M},
last AS (SELECT global_duns, max(ref_date) AS ref_date FROM m WHERE global_duns IS NOT NULL GROUP BY ALL),
lt AS (SELECT m.global_duns, m.ref_date, max(load_timestamp) AS ts FROM m JOIN last USING (global_duns, ref_date) GROUP BY ALL),
sz AS (SELECT lt.global_duns, lt.ref_date, count(DISTINCT m.duns) AS members
       FROM lt JOIN m ON m.global_duns = lt.global_duns AND m.ref_date = lt.ref_date AND m.load_timestamp = lt.ts
       GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY members DESC, global_duns) AS INTEGER) AS rank, global_duns, ref_date, members
FROM sz ORDER BY members DESC, global_duns LIMIT 20"""

GROUP_MEMBERSHIP_CHANGES_SQL = f"""{_M},
lt AS (SELECT global_duns, ref_date, max(load_timestamp) AS ts FROM m WHERE global_duns IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT m.global_duns, m.ref_date, m.duns FROM m JOIN lt
      ON m.global_duns = lt.global_duns AND m.ref_date = lt.ref_date AND m.load_timestamp = lt.ts
      WHERE m.duns IS NOT NULL),
d AS (SELECT global_duns, ref_date, lag(ref_date) OVER (PARTITION BY global_duns ORDER BY ref_date) AS previous_date FROM lt),
st AS (SELECT * FROM d WHERE previous_date IS NOT NULL)
SELECT st.global_duns, st.ref_date, s.duns AS member_duns, 'added' AS change, st.previous_date
FROM st JOIN s ON s.global_duns = st.global_duns AND s.ref_date = st.ref_date
WHERE NOT EXISTS (SELECT 1 FROM s p WHERE p.global_duns = st.global_duns AND p.ref_date = st.previous_date AND p.duns = s.duns)
UNION ALL
SELECT st.global_duns, st.ref_date, s.duns, 'removed', st.previous_date
FROM st JOIN s ON s.global_duns = st.global_duns AND s.ref_date = st.previous_date
WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.global_duns = st.global_duns AND n.ref_date = st.ref_date AND n.duns = s.duns)"""

MEMBER_GROUP_CONFLICTS_SQL = f"""{_M}
SELECT duns, ref_date, count(DISTINCT global_duns) AS groups, list_sort(list(DISTINCT global_duns)) AS global_duns_list
FROM m WHERE duns IS NOT NULL AND global_duns IS NOT NULL GROUP BY ALL HAVING count(DISTINCT global_duns) >= 2"""

ORPHAN_MEMBERS_SQL = f"""{_M}
SELECT duns, count(DISTINCT global_duns) AS groups, min(ref_date) AS first_seen FROM m
WHERE duns IS NOT NULL AND duns NOT IN (SELECT duns FROM c WHERE duns IS NOT NULL) GROUP BY ALL"""

COMPANIES_WITHOUT_GROUP_SQL = f"""{_M},
ids AS (SELECT duns AS id FROM m UNION SELECT global_duns FROM m UNION SELECT raw_data.globalUltimateDuns FROM fv)
SELECT duns, count(*) AS snapshots, max(ref_date) AS last_ref_date FROM c
WHERE duns IS NOT NULL AND duns NOT IN (SELECT id FROM ids WHERE id IS NOT NULL) GROUP BY ALL"""

ULTIMATE_NOT_MEMBER_SQL = f"""WITH {VALID_CTE}
SELECT file_name, load_id, ref_date, raw_data.globalUltimateDuns AS global_duns,
 coalesce(len(raw_data.familyTreeMembers), 0) AS members FROM fv
WHERE NOT coalesce(list_bool_or(list_transform(raw_data.familyTreeMembers,
  lambda x: x IS NOT NULL AND x.duns IS NOT DISTINCT FROM raw_data.globalUltimateDuns
            AND coalesce(x.corporateLinkage.hierarchyLevel = 1, false))), false)"""

HIERARCHY_LEVEL_GAPS_SQL = f"""WITH {VALID_CTE},
lv AS (SELECT file_name, load_id, ref_date, raw_data.globalUltimateDuns AS global_duns,
        list_distinct(list_filter(list_transform(list_filter(raw_data.familyTreeMembers, lambda x: x IS NOT NULL),
          lambda x: x.corporateLinkage.hierarchyLevel), lambda y: y IS NOT NULL)) AS levels FROM fv)
SELECT file_name, load_id, ref_date, global_duns,
 list_min(list_filter(levels, lambda l: l > 1 AND NOT list_contains(levels, l - 1))) - 1 AS missing_level
FROM lv WHERE list_min(list_filter(levels, lambda l: l > 1 AND NOT list_contains(levels, l - 1))) IS NOT NULL"""
