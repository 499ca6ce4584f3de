"""Distinct companies from stored summaries. All documents are made up."""

import json

import pytest

from ledgerlake.plans import estimates, jobs
from ledgerlake.plans.kept import refresh
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake

from .oracle import rows_of_spark, rows_of_sql
from .test_whole_documents import FULL, listing


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_are_near_and_small_counts_exact(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    want = {r[:2]: r[2:] for r in rows_of_sql(tables, estimates.SENDER_COVERAGE_SQL)}
    got = rows_of_spark(estimates.sender_coverage(spark, tables))
    assert len(got) == len(want) and want[None, None][0] > 1000
    for sender, month, companies, rows in got:
        exact, n = want[sender, month]
        assert rows == n and abs(companies - exact) <= (0.05 * exact if exact >= 100 else 0)


def test_later_loads_extend_the_summaries(spark, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    summarized = []
    merge = estimates.load_summaries
    mart = estimates.KeptMart("load_summaries", "load", estimates.COVERAGE.feeds, estimates.COVERAGE.facts, lambda rows: summarized.append(rows.count()) or merge(rows))
    for day in (1, 2, 3):
        documents = [FULL | {"duns": str(i)} for i in range(day * 10)]
        jobs.land(lake, listing(spark, {f"a_data_blocks_2026010{day}.json": json.dumps(documents)}))
        refresh(lake, mart)
    assert summarized == [10, 20, 30]
    assert {(r.companies, r.rows) for r in estimates.sender_coverage(spark, lake.root, lake.root).collect()} == {(30, 60)}
