"""Promotions of many loads, selections of loads and comparisons, by what they write and move. All documents are made up."""

import datetime as dt
import os

import pytest

from ledgerlake.plans import differences, jobs, quality
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.sources import landing
from ledgerlake.specs import COMPANY

from .oracle import assert_same, rows_of_spark


def _data_files(path: str) -> int:
    return sum(f.endswith(".parquet") for _, _, files in os.walk(path.removeprefix("file:")) for f in files)


@pytest.fixture
def shared_files(monkeypatch):
    monkeypatch.setattr(jobs, "BULK_LOADS", 1)


def test_many_loads_share_files(spark, sf_mid, shared_files):
    root = new_run_dir(spark, "lake")
    counts = jobs.replay_promotion(spark, sf_mid, root=root)
    assert assert_same(counts, sf_mid, jobs.REPLAY_PROMOTION_SQL) > 50
    lake = Lake(spark, root, seed_tables=sf_mid)
    for path in (lake.table_path("company_data"), lake.quarantine_path, lake.mart_path()):
        assert _data_files(path) == 0 and 1 <= _data_files(lake.bulk_path(path)) <= 16


def test_single_loads_replace_what_shares_files_and_back(spark, sf_mid, monkeypatch):
    """Tables read the same wherever each load's latest attempt lies, also where that left no rows."""
    lake = Lake(spark, new_run_dir(spark, "lake"), seed_tables=sf_mid)
    loads = lake.fix(jobs.committed_loads(lake, COMPANY), "loads")
    some = lake.fix(loads.orderBy("ref_date", "load_id").limit(3), "some")
    monkeypatch.setattr(jobs, "BULK_LOADS", 5)
    jobs.promote(lake, COMPANY, loads=loads)
    right = rows_of_spark(lake.table("company_data").drop("attempt"))
    jobs.promote(lake, COMPANY, loads=some, required=("nowhere",))
    emptied = lake.table("company_data").join(some, ["ref_date", "load_id"], "left_semi")
    assert emptied.count() == 0 and 0 < lake.table("company_data").count() < right.total()
    jobs.promote(lake, COMPANY, loads=some)
    assert rows_of_spark(lake.table("company_data").drop("attempt")) == right
    jobs.promote(lake, COMPANY, loads=loads)
    assert rows_of_spark(lake.table("company_data").drop("attempt")) == right


def test_replay_differences_of_many_loads(spark, sf_mid, shared_files):
    assert assert_same(differences.replay_differences(spark, sf_mid), sf_mid, differences.REPLAY_DIFFERENCES_SQL) > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_known_small(spark):
    """Tables of any size that Spark can't know to be small beforehand, as those of large lakes."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_documents_stay_in_place_while_loads_are_chosen(spark, sf_mid, nothing_known_small):
    plan = _plan(jobs.merged_raw_scan(spark, sf_mid))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_rows_are_found_without_moving_documents(spark, tmp_path, nothing_known_small):
    """Rows that differ in a null or a microsecond only are no copies."""
    at = dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    row = ("a", "f", dt.date(2026, 1, 1), "L1", ("1", None, [("x", None)]), at)
    other = [(*row[:4], ("1", "", [("x", None)]), at), (*row[:4], ("1", None, [(None, "x")]), at), (*row[:5], at.replace(microsecond=2))]
    schema = """company_name string, file_name string, ref_date date, load_id string,
      raw_data struct<duns string, primaryName string, industryCodes array<struct<code string, description string>>>, load_timestamp timestamp"""
    spark.createDataFrame([row, row, row, *other], schema).write.parquet(str(tmp_path / "company_raw.parquet"))
    found = quality.duplicate_raw_rows(spark, str(tmp_path))
    plan = _plan(found)
    assert [(r.duns, r.copies) for r in found.collect()] == [("1", 3)]
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(600):
        (tmp_path / "landing" / f"{i}.json").write_text("{}")
    files = landing.listing_from_folder(spark, str(tmp_path / "landing"))
    assert files.rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism
    assert files.where("content = '{}'").count() == 600


def test_larger_resends_take_more_tasks_not_larger_ones(spark, sf_mid, tmp_path, monkeypatch):
    want = rows_of_spark(differences.resend_differences(spark, sf_mid))
    monkeypatch.setattr(landing, "PARSED_BYTES", 1 << 13)
    monkeypatch.setattr(differences, "new_run_dir", lambda _spark, name: str(tmp_path / name))
    assert rows_of_spark(differences.resend_differences(spark, sf_mid)) == want
    assert _data_files(str(tmp_path / "resends" / "facts")) > spark.sparkContext.defaultParallelism
