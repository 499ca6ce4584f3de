import os

import pytest

from ledgerlake.plans import catalog, groups, history, marts, quality

from .oracle import assert_same

CASES = [
    (quality.nonstandard_duns, quality.NONSTANDARD_DUNS_SQL),
    (quality.malformed_documents, quality.MALFORMED_DOCUMENTS_SQL),
    (quality.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    (quality.repeated_snapshots, quality.REPEATED_SNAPSHOTS_SQL),
    (catalog.industry_code_distribution, catalog.INDUSTRY_CODE_DISTRIBUTION_SQL),
    (catalog.exchange_listing_summary, catalog.EXCHANGE_LISTING_SUMMARY_SQL),
    (catalog.ticker_conflicts, catalog.TICKER_CONFLICTS_SQL),
    (groups.group_size_by_level, groups.GROUP_SIZE_BY_LEVEL_SQL),
    (groups.largest_groups, groups.LARGEST_GROUPS_SQL),
    (groups.group_membership_changes, groups.GROUP_MEMBERSHIP_CHANGES_SQL),
    (groups.member_group_conflicts, groups.MEMBER_GROUP_CONFLICTS_SQL),
    (groups.orphan_members, groups.ORPHAN_MEMBERS_SQL),
    (groups.companies_without_group, groups.COMPANIES_WITHOUT_GROUP_SQL),
    (groups.ultimate_not_member, groups.ULTIMATE_NOT_MEMBER_SQL),
    (groups.hierarchy_level_gaps, groups.HIERARCHY_LEVEL_GAPS_SQL),
    (history.company_current, history.COMPANY_CURRENT_SQL),
    (history.company_history, history.COMPANY_HISTORY_SQL),
    (history.company_changes, history.COMPANY_CHANGES_SQL),
    (marts.company_master, marts.COMPANY_MASTER_SQL),
    (marts.group_listings_mart, marts.GROUP_LISTINGS_SQL),
    (quality.quarantine_follow_up, quality.QUARANTINE_FOLLOW_UP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), tables, sql)
