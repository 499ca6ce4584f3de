"""Compacting the raw zone. All documents are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.specs import COMPANY, FEEDS

from .oracle import rows_of_spark, rows_of_sql
from .test_whole_documents import FULL, listing


def committed_rows(lake):
    return {feed.name: rows_of_spark(jobs.committed_raw(lake, feed)) for feed in FEEDS}


def test_readers_see_the_same_rows(spark, sf_small):
    lake = Lake(spark, new_run_dir(spark, "lake"), seed_tables=sf_small)
    before = committed_rows(lake)
    report = jobs.compact_raw_zone(spark, sf_small, root=lake.root)
    assert rows_of_spark(report.drop("files_after")) == rows_of_sql(sf_small, jobs.COMPACTION_SQL)
    assert all((r.files_after == 0) if r.rows_after == 0 else (1 <= r.files_after <= 2) for r in report.collect())
    assert committed_rows(lake) == before
    again = jobs.compact_raw_zone(spark, sf_small, root=lake.root)
    assert again.where("rows_before != rows_after OR files_after > 2").count() == 0
    assert committed_rows(lake) == before


def land(spark, lake, day, documents):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        jobs.land(lake, listing(spark, {f"a_data_blocks_202601{day:02}.json": json.dumps(documents)}))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_landing_goes_on_after_a_compaction(spark):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    land(spark, lake, 1, [FULL, FULL, {"duns": "2"}])
    assert lake.raw_files("data_blocks").first().files == 3
    for day in (2, 3):
        before = committed_rows(lake)
        (row, *_) = jobs.compact(lake, COMPANY, 1).orderBy("ref_date").collect()
        assert (row.rows_before, row.rows_after, row.files_after) == (3, 3, 1)
        assert committed_rows(lake) == before
        land(spark, lake, day, [FULL, {"duns": str(day)}])
    assert sorted(r.files for r in lake.raw_files("data_blocks").collect()) == [1, 1, 2]
    assert jobs.committed_raw(lake, COMPANY).count() == 7
    assert jobs.promote(lake, COMPANY).agg(F.sum("documents")).first()[0] == 7


@pytest.mark.parametrize("step", ["fix", "compacted_path", "append_ledger"])
def test_a_stop_at_any_step_changes_nothing(spark, monkeypatch, step):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    land(spark, lake, 1, [FULL, FULL, {"duns": "2"}])
    before = committed_rows(lake)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(lake, step, stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.compact(lake, COMPANY)
    assert committed_rows(lake) == before
    jobs.compact(lake, COMPANY)
    assert committed_rows(lake) == before
