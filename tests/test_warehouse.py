import os

import pytest

from ledgerlake.plans import warehouse as w

from .oracle import assert_same

CASES = [
    (w.company_data, w.COMPANY_DATA_SQL),
    (w.industry_codes, w.INDUSTRY_CODES_SQL),
    (w.stock_exchanges, w.STOCK_EXCHANGES_SQL),
    (w.family_tree, w.FAMILY_TREE_SQL),
    (w.family_tree_members, w.FAMILY_TREE_MEMBERS_SQL),
    (w.stocks_by_company, w.STOCKS_BY_COMPANY_SQL),
    (w.company_required_check, w.COMPANY_REQUIRED_CHECK_SQL),
    (w.family_required_check, w.FAMILY_REQUIRED_CHECK_SQL),
    (w.quarantine_documents, w.QUARANTINE_DOCUMENTS_SQL),
    (w.reject_counts, w.REJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), tables, sql)
