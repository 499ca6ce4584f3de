import os

import pytest
from ledgerlake.plans import jobs, warehouse
from ledgerlake.session import new_run_dir

from .oracle import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "query,sql",
    [
        (jobs.promote_company_feed, jobs.PROMOTE_COMPANY_FEED_SQL),
        (jobs.promote_family_feed, jobs.PROMOTE_FAMILY_FEED_SQL),
        (jobs.replay_promotion, jobs.REPLAY_PROMOTION_SQL),
    ],
    ids=["company", "family", "replay"],
)
def test_promotion_counts(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


def test_promotion_writes_tables_and_retry_replaces(spark, tables):
    root = new_run_dir(spark, "test-promote")
    lake = jobs.Lake(spark, root, seed_tables=tables)
    jobs.promote(lake, jobs.COMPANY, build_mart=True)
    first = rows_of_spark(lake.table("company_data").drop("attempt"))
    # The promoted rows equal company_data restricted to the pending loads.
    pending = jobs.pending_loads(jobs.Lake(spark, new_run_dir(spark, "p"), seed_tables=tables), jobs.COMPANY)
    want = rows_of_spark(warehouse.company_data(spark, tables).join(pending, ["ref_date", "load_id"], "left_semi"))
    assert first == want
    # Replaying the same loads writes a new attempt; readers still see each row once.
    loads = lake.own_ledger().where("activity = 'promote' AND status = 'SUCCESS'").select("ref_date", "load_id")
    jobs.promote(lake, jobs.COMPANY, loads=loads, detail="replay")
    assert rows_of_spark(lake.table("company_data").drop("attempt")) == first
    # Replaying under a rule no document meets empties the tables of those loads.
    counts = jobs.promote(lake, jobs.COMPANY, loads=loads, required=("noSuchField",), detail="replay")
    assert lake.table("company_data").count() == 0
    documents = counts.agg(jobs.F.sum("documents")).first()[0]
    assert counts.agg(jobs.F.sum("valid")).first()[0] == 0
    assert lake.quarantine("data_blocks").count() == documents
    # Nothing is pending any more.
    assert jobs.pending_loads(lake, jobs.COMPANY).count() == 0


def test_nightly_then_rerun_changes_nothing(spark, tables):
    root = new_run_dir(spark, "test-nightly")
    lake = jobs.Lake(spark, root, seed_tables=tables)
    listing = jobs.landing_files(spark, tables)
    jobs.nightly(lake, listing)
    tables_after = {t: rows_of_spark(lake.table(t).drop("attempt")) for t in ("company_data", "family_tree_members")}
    mart = rows_of_spark(lake.mart().drop("attempt"))
    jobs.nightly(lake, listing)
    for t, rows in tables_after.items():
        assert rows_of_spark(lake.table(t).drop("attempt")) == rows
    assert rows_of_spark(lake.mart().drop("attempt")) == mart
    assert jobs.pending_loads(lake, jobs.COMPANY).count() == 0
    assert jobs.pending_loads(lake, jobs.FAMILY).count() == 0


def test_interrupted_run_resumes_to_the_same_result(spark, tables):
    listing = jobs.landing_files(spark, tables)
    whole = jobs.Lake(spark, new_run_dir(spark, "test-whole"), seed_tables=tables)
    jobs.nightly(whole, listing)
    # Stop after landing and the company feed, then rerun the whole job.
    parts = jobs.Lake(spark, new_run_dir(spark, "test-parts"), seed_tables=tables)
    jobs.land(parts, listing)
    jobs.promote(parts, jobs.COMPANY, build_mart=True)
    jobs.nightly(parts, listing)

    def content(lake, t):
        # load ids differ between the two lakes; compare everything else
        return rows_of_spark(lake.table(t).drop("attempt", "load_id", "load_timestamp"))

    for t in ("company_data", "industry_codes", "stock_exchanges", "family_tree", "family_tree_members"):
        assert content(parts, t) == content(whole, t)


def test_replay_chosen_dates_only(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duck(tables)
    dates = [r[0] for r in con.execute("SELECT DISTINCT ref_date FROM company_raw ORDER BY 1 LIMIT 3").fetchall()]
    got = jobs.replay_promotion(spark, tables, dates=dates)
    assert {r.ref_date for r in got.collect()} <= set(dates)
    sql = f"SELECT * FROM ({jobs.REPLAY_PROMOTION_SQL}) WHERE ref_date IN ({', '.join(repr(d.isoformat()) for d in dates)})"
    assert_same(got, tables, sql)
