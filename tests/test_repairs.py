import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import catalog, differences, jobs, operations, repairs
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.sources.tables import warehouse_files
from ledgerlake.specs import COMPANY

from .oracle import assert_same, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "query,sql",
    [(operations.trace_files, operations.TRACE_FILES_SQL), (catalog.industry_code_crosswalk, catalog.INDUSTRY_CODE_CROSSWALK_SQL)],
    ids=["trace_files", "industry_code_crosswalk"],
)
def test_reports_match_sql(spark, tables, query, sql):
    assert assert_same(query(spark, tables), tables, sql) > 0


def test_repair_writes_damaged_tables_only(spark, tables):
    root = new_run_dir(spark, "test-repair")
    lake = Lake(spark, root, seed_tables=tables)
    waiting = rows_of_spark(jobs.pending_loads(lake, COMPANY))
    damage = repairs.repair_warehouse(spark, tables, root=root)
    assert assert_same(damage, tables, repairs.WAREHOUSE_DAMAGE_SQL) > 0
    assert rows_of_spark(jobs.pending_loads(lake, COMPANY)) == waiting

    # Only what was damaged is written, in two files at most.
    mended = {(r.ref_date, r.load_id): r.rows_after for r in damage.where("table_name = 'company_data' and issue in ('missing', 'surplus') and rows_after > 0").collect()}
    written = spark.read.parquet(lake.table_path("company_data")).withColumn("file", F.input_file_name())
    written = written.groupBy("ref_date", "load_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("files")).collect()
    assert {(r.ref_date, r.load_id): r.n for r in written} == mended
    assert all(r.files <= 2 for r in written)

    # What cannot be mended is found again, nothing else.
    again = repairs.repair(lake, warehouse_files(spark, tables))
    assert rows_of_spark(again) == rows_of_spark(damage.where("issue = 'no_source'"))


def test_repair_after_lost_file_of_own_promotion(spark, tables):
    """A promotion whose output is partly gone is mended, and a later promotion replaces the repair."""
    lake = Lake(spark, new_run_dir(spark, "test-repair"), seed_tables=tables)
    loads = jobs.committed_raw(lake, COMPANY, ["ref_date", "load_id", "file_name"])
    jobs.promote(lake, COMPANY, loads=loads)
    right = rows_of_spark(lake.table("industry_codes").drop("attempt"))
    assert repairs.find_damage(lake).where("feed = 'data_blocks'").count() == 0
    # An entry that names an attempt without files stands for an attempt whose files are lost.
    empty = lake.committed_attempts(COMPANY.name).select("ref_date", "load_id").withColumns(
        {"activity": F.lit("repair"), "status": F.lit("SUCCESS"), "feed": F.lit(COMPANY.name), "file_name": F.lit("industry_codes")}
        | {"attempt_id": F.lit("R0"), "load_timestamp": F.lit(jobs.utc_now()).cast("timestamp")}
    )
    lake.append_ledger(empty)
    assert lake.table("industry_codes").count() == 0
    found = repairs.repair(lake).where("feed = 'data_blocks'")
    assert {(r.table_name, r.issue) for r in found.collect()} == {("industry_codes", "missing")}
    assert rows_of_spark(lake.table("industry_codes").drop("attempt")) == right
    jobs.promote(lake, COMPANY, loads=loads, required=("noSuchField",))
    assert lake.table("industry_codes").count() == 0


def test_replay_differences(spark, tables):
    root = new_run_dir(spark, "test-replay")
    found = differences.replay_differences(spark, tables, root=root)
    assert assert_same(found, tables, differences.REPLAY_DIFFERENCES_SQL) > 0

    lake = Lake(spark, root, seed_tables=tables)
    first = lake.fix(lake.committed_attempts(COMPANY.name), "first")
    loads = first.select("ref_date", "load_id")
    jobs.promote(lake, COMPANY, loads=loads, required=differences.PUBLISHED_REGION)
    second = lake.fix(lake.committed_attempts(COMPANY.name), "second")
    assert differences.replay_changes(lake, first, second).count() == 0

    # A list that no document meets empties every load; the other way round it fills them.
    jobs.promote(lake, COMPANY, loads=loads, required=("noSuchField",))
    third = lake.fix(lake.committed_attempts(COMPANY.name), "third")
    emptied = differences.replay_changes(lake, second, third)
    assert emptied.where("rows_after != 0 or added != 0 or removed != rows_before").count() == 0
    swapped = differences.replay_changes(lake, third, second).select(
        "ref_date", "load_id", "table_name", F.col("rows_after").alias("rows_before"), F.col("rows_before").alias("rows_after"), F.col("removed").alias("added"), F.col("added").alias("removed")
    )
    assert rows_of_spark(swapped) == rows_of_spark(emptied)


def test_row_differences_count_repeats_and_tell_nulls_apart(spark):
    lake = Lake(spark, new_run_dir(spark, "test-rows"))
    schema = "load string, a string, b string"
    before = spark.createDataFrame([("x", None, "1"), ("x", "2", "2"), ("x", "2", "2"), ("y", "1", None)], schema)
    after = spark.createDataFrame([("x", "1", None), ("x", "2", "2"), ("x", "2", "2"), ("x", "2", "2"), ("y", "1", None), ("z", None, None)], schema)
    found = differences.row_differences(lake, before, after, ["load"])
    assert {tuple(r) for r in found.collect()} == {("x", 3, 4, 2, 1), ("z", 0, 1, 1, 0)}


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _value(doc, path):
    for name in path.split("."):
        doc = doc.get(name) if isinstance(doc, dict) else None
    return _text(doc)
