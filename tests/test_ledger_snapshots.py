"""A ledger snapshot and the entries after it say the same as all entries. All documents are made up."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import committed, land_successes, outdated_promotions, promote_successes
from ledgerlake.plans import jobs
from ledgerlake.plans.operations import step_status_from
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.sources.tables import run_ledger
from ledgerlake.specs import COMPANY

from .oracle import rows_of_spark
from .test_whole_documents import FULL, listing

DERIVED = [step_status_from, land_successes, promote_successes, outdated_promotions]


def derived(ledger):
    return [rows_of_spark(f(ledger)) for f in DERIVED]


def test_state_and_later_entries_equal_all_entries(spark, sf_small, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    entries = run_ledger(spark, sf_small).withColumn("attempt_id", F.lit(None).cast("string"))
    third = "pmod(xxhash64(entry_id), 3) = {}".format
    for part in range(3):
        entries.where(third(part)).write.mode("append").parquet(lake.ledger_path)
        want = derived(lake.ledger_history())
        assert derived(lake.ledger()) == want
        with monkeypatch.context() as m:
            m.setattr("ledgerlake.sinks.lake._make_folder", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                lake.snapshot_ledger()
        assert derived(lake.ledger()) == want
        lake.snapshot_ledger()
        assert derived(lake.ledger()) == want and lake.ledger_files() == 0
    assert lake.ledger().count() < 0.7 * entries.count() == 0.7 * lake.ledger_history().count()
    assert derived(lake.ledger_history()) == derived(entries)


def test_jobs_go_on_after_a_snapshot(spark, monkeypatch):
    monkeypatch.setattr(jobs, "LEDGER_FILES", 0)
    lake = Lake(spark, new_run_dir(spark, "lake"))
    files = {"a_data_blocks_20260101.json": json.dumps([FULL, FULL])}
    jobs.nightly(lake, listing(spark, files))
    top = lake.next_entry_id()
    rows = rows_of_spark(committed(lake.raw(COMPANY.name), lake.ledger()))
    for day in (1, 2):
        files[f"a_data_blocks_2026010{day}.json"] = json.dumps([FULL, FULL])
        recorded = jobs.nightly(lake, listing(spark, files))
    assert len(lake.snapshots()) == 2 and rows < rows_of_spark(committed(lake.raw(COMPANY.name), lake.ledger()))
    assert recorded.where(f"entry_id > {top}").select("ref_date").distinct().count() == 1
    assert lake.table("company_data").count() == lake.mart().count() * 2 == 4
