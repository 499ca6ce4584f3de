"""Marts that are kept up to date equal marts built anew. All documents are made up."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import history, jobs, marts
from ledgerlake.plans.kept import refresh
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake, utc_now

from .oracle import assert_same, rows_of_spark
from .test_whole_documents import FULL, listing

MARTS = [marts.MASTER, history.CURRENT, history.HISTORY]


def company(duns, name, **more):
    return FULL | {"duns": duns, "primaryName": name} | more


def land(spark, lake, name, documents):
    jobs.land(lake, listing(spark, {name: json.dumps(documents)}))


def built_anew(lake, mart):
    rows = [jobs.committed_raw(lake, feed) for feed in mart.feeds]
    return rows_of_spark(mart.merge(*mart.facts(*rows)))


@pytest.mark.parametrize("mart", MARTS, ids=lambda m: m.name)
def test_late_and_replaced_files(spark, mart):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    land(spark, lake, "a_data_blocks_20260110.json", [company("1", "One"), company("2", "Two"), company("3", "Three")])
    refresh(lake, mart)
    land(spark, lake, "a_data_blocks_20260120.json", [company("1", "One"), company("4", "Four")])
    assert {r[0] for r in refresh(lake, mart).collect()} == {k if mart.key == "duns" else k.zfill(9) for k in "14"}
    assert rows_of_spark(lake.published(mart.name)) == built_anew(lake, mart)

    # A late file lies between two dates on which nothing seemed to change.
    land(spark, lake, "b_data_blocks_20260115.json", [company("1", "Uno"), company("000000002", "Two again")])
    family = {"globalUltimateDuns": "9", "transactionDetail": {"transactionID": "t", "transactionTimestamp": "x"}, "familyTreeMembers": [{"duns": "3"}]}
    land(spark, lake, "a_family_tree_20260115.json", [family])
    refresh(lake, mart)
    assert rows_of_spark(lake.published(mart.name)) == built_anew(lake, mart)

    # The first file no longer counts: company 3 was in no other.
    first = lake.ledger().where("ref_date = DATE'2026-01-10' AND status = 'SUCCESS'").drop("entry_id", "status", "load_timestamp")
    lake.append_ledger(first.withColumns({"status": F.lit("SUPERSEDED"), "load_timestamp": F.lit(utc_now())}))
    refresh(lake, mart)
    after = rows_of_spark(lake.published(mart.name))
    assert after == built_anew(lake, mart) and not any(key[0] in ("3", "000000003") for key in after)

    versions = lake.own_ledger().where("activity = 'build'").count()
    assert refresh(lake, mart).count() == 0
    assert lake.own_ledger().where("activity = 'build'").count() == versions


def test_a_stop_before_the_last_step_is_made_good(spark, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    land(spark, lake, "a_data_blocks_20260110.json", [company("1", "One")])
    refresh(lake, marts.MASTER)
    land(spark, lake, "a_data_blocks_20260111.json", [company("1", "New"), company("2", "Two")])
    publish = lake.publish

    def stop(name, rows):
        if name.endswith("_files"):
            raise KeyboardInterrupt
        return publish(name, rows)

    with monkeypatch.context() as m:
        m.setattr(lake, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh(lake, marts.MASTER)
    refresh(lake, marts.MASTER)
    assert rows_of_spark(lake.published("company_master")) == built_anew(lake, marts.MASTER)


def test_refresh_reports_what_changed(spark, sf_small):
    root = new_run_dir(spark, "lake")
    changes = marts.refresh_company_master(spark, sf_small, root)
    assert assert_same(changes, sf_small, marts.REFRESH_COMPANY_MASTER_SQL) > 0
    assert assert_same(Lake(spark, root).published("company_master"), sf_small, marts.COMPANY_MASTER_SQL) > 0
    assert marts.refresh_company_master(spark, sf_small, root).count() == 0
