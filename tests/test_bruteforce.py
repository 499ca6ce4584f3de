"""Queries without exact SQL, checked against brute-force Python over the same rows."""

import os
from collections import defaultdict

import pytest

from ledgerlake.functions.text import folded_value, name_key_value
from ledgerlake.plans import estimates, groups, quality
from ledgerlake.plans.warehouse import COMPANY_DATA_SQL, FAMILY_TREE_MEMBERS_SQL, FAMILY_TREE_SQL, INDUSTRY_CODES_SQL

from .oracle import duck


def _rows(tables, sql):
    con = duck(tables)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_same_name_different_duns(spark, tables):
    by_key = defaultdict(set)
    for r in _rows(tables, COMPANY_DATA_SQL):
        if r["duns"] is not None and r["primary_name"] is not None:
            k = name_key_value(r["primary_name"])
            if k:
                by_key[k].add(r["duns"])
    want = {k: sorted(v) for k, v in by_key.items() if len(v) >= 2}
    got = {r.name_key: list(r.duns_list) for r in quality.same_name_different_duns(spark, tables).collect()}
    assert got == want
    for r in quality.same_name_different_duns(spark, tables).collect():
        assert r.companies == len(r.duns_list)


def test_fuzzy_name_matches_groups_only_distinct_spellings(spark, tables):
    rows = quality.fuzzy_name_matches(spark, tables).collect()
    for r in rows:
        assert r.companies >= 2 and len(r.names) >= 2
        assert list(r.duns_list) == sorted(set(r.duns_list))


def test_name_key_rules():
    # made-up names for the test: composed vs decomposed accent, case, spacing, full-width letters
    assert name_key_value("  Café   Bar ") == name_key_value("CAFÉ bar")
    assert name_key_value("ＡＢＣ") == "abc"
    assert name_key_value("Straße") == "strasse"
    assert folded_value("  MAIN\t") == "main"


def test_group_components_match_union_find(spark, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in _rows(tables, FAMILY_TREE_SQL):
        find(r["global_duns"])
    for r in _rows(tables, FAMILY_TREE_MEMBERS_SQL):
        if r["duns"] is not None:
            union(r["global_duns"], r["duns"])
    members = defaultdict(set)
    for x in list(parent):
        members[find(x)].add(x)
    want = {}
    for nodes in members.values():
        smallest = min(nodes)
        for n in nodes:
            want[n] = (smallest, len(nodes))
    got = {r.duns: (r.component, r.size) for r in groups.group_components(spark, tables).collect()}
    assert got == want


def test_cross_feed_conflicts(spark, tables):
    company, member = defaultdict(set), defaultdict(set)
    for r in _rows(tables, COMPANY_DATA_SQL):
        if r["duns"] is not None and r["primary_name"] is not None:
            company[(r["duns"], r["ref_date"])].add(r["primary_name"])
    for r in _rows(tables, FAMILY_TREE_MEMBERS_SQL):
        if r["duns"] is not None and r["primary_name"] is not None:
            member[(r["duns"], r["ref_date"])].add(r["primary_name"])
    want = {}
    for k in company.keys() & member.keys():
        a = {folded_value(x) for x in company[k]}
        b = {folded_value(x) for x in member[k]}
        if not a & b:
            want[k] = (sorted(company[k]), sorted(member[k]))
    got = {
        (r.duns, r.ref_date): (list(r.company_names), list(r.member_names))
        for r in groups.cross_feed_conflicts(spark, tables).collect()
    }
    assert got == want


def test_approx_distinct_companies_daily(spark, tables):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in _rows(tables, COMPANY_DATA_SQL):
        if r["duns"] is not None:
            exact[r["ref_date"]].add(r["duns"])
            rows[r["ref_date"]] += 1
    got = {r.ref_date: (r.companies, r.rows) for r in estimates.approx_distinct_companies_daily(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for d, (companies, n) in got.items():
        true = len(exact[d])
        assert n == rows[d]
        if true < 100:
            assert companies == true
        else:
            assert abs(companies - true) <= 0.05 * true


def test_approx_group_size_quantiles(spark, tables):
    sizes = sorted(
        len(r["m"]) if r["m"] is not None else 0
        for r in _rows(
            tables,
            FAMILY_TREE_SQL.replace(
                "SELECT ref_date, load_id, load_timestamp, raw_data.globalUltimateDuns AS global_duns,",
                "SELECT raw_data.familyTreeMembers AS m, ",
            ),
        )
    )
    n = len(sizes)
    got = {r.q: r.members for r in estimates.approx_group_size_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo = sum(1 for s in sizes if s < v)
        hi = sum(1 for s in sizes if s <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_industry_codes(spark, tables):
    counts = defaultdict(int)
    for r in _rows(tables, INDUSTRY_CODES_SQL):
        if r["code"] is not None:
            counts[r["code"]] += 1
    n = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = estimates.approx_top_industry_codes(spark, tables).collect()
    assert [r.rank for r in got] == list(range(1, min(10, len(ranked)) + 1))
    for r in got:
        assert abs(r.rows - counts[r.code]) <= 0.001 * n
    if len(ranked) >= 10:
        tenth = ranked[9][1]
        must = {c for c, k in ranked if k > tenth + 0.002 * n}
        assert must <= {r.code for r in got}
