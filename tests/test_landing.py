import json
import os
import re

import pytest
from ledgerlake.plans import landing

from .oracle import assert_same, duck

CASES = [
    (landing.landing_manifest, landing.LANDING_MANIFEST_SQL),
    (landing.landing_file_names, landing.LANDING_FILE_NAMES_SQL),
    (landing.pending_files, landing.PENDING_FILES_SQL),
    (landing.landing_duplicate_content, landing.LANDING_DUPLICATE_CONTENT_SQL),
    (landing.resent_loaded_files, landing.RESENT_LOADED_FILES_SQL),
    (landing.landing_backlog, landing.LANDING_BACKLOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), tables, sql)


def _well_formed(tables):
    con = duck(tables)
    names = con.execute(landing.LANDING_FILE_NAMES_SQL).fetchall()
    ok = {r[1]: r[3] for r in names if r[5] is None}
    content = dict(con.execute("SELECT file_name, content FROM landing_files WHERE path = 'landing/' || file_name").fetchall())
    return {f: (feed, content[f]) for f, feed in ok.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)
