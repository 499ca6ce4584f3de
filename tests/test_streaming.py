import os
import shutil
import tempfile

import pytest

from ledgerlake.plans import history, operations, warehouse
from ledgerlake.session import new_run_dir
from ledgerlake.streaming import streams

from .oracle import rows_of_spark


@pytest.fixture(scope="module")
def split_tables(spark, data_root):
    """The sf0.01 tables with raw tables and ledger split into several files, newest first,
    so streams see several batches, and rows arrive out of date order."""
    src = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="ledgerlake-split-")
    for name in ("company_raw", "family_raw", "run_ledger"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        order = "load_timestamp"
        df.repartitionByRange(5, df[order].desc()).write.parquet(os.path.join(out, f"{name}.parquet"))
    shutil.copy(os.path.join(src, "landing_files.parquet"), os.path.join(out, "landing_files.parquet"))
    return src, out


def test_stream_company_data(spark, split_tables):
    src, split = split_tables
    got = streams.stream_company_data(spark, split, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(warehouse.company_data(spark, src))


def test_stream_reject_counts(spark, split_tables):
    src, split = split_tables
    got = streams.stream_reject_counts(spark, split, max_files=2)
    want = warehouse.reject_counts(spark, src).groupBy("feed", "ref_date").agg(
        streams.F.sum("documents").alias("documents"), streams.F.sum("rejected").alias("rejected")
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_company_current_survives_restart(spark, split_tables):
    src, split = split_tables
    work = new_run_dir(spark, "test-stream-current")
    # Two runs over the same checkpoint: the second finds nothing new and changes nothing.
    first = rows_of_spark(streams.stream_company_current(spark, split, work_dir=work, max_files=1))
    second = rows_of_spark(streams.stream_company_current(spark, split, work_dir=work, max_files=1))
    want = rows_of_spark(history.company_current(spark, src))
    assert first == want
    assert second == want


def test_stream_step_status(spark, split_tables):
    src, split = split_tables
    got = streams.stream_step_status(spark, split, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(operations.step_status(spark, src))


def test_stream_reject_counts_restart_does_not_double_count(spark, split_tables):
    src, split = split_tables
    work = new_run_dir(spark, "test-stream-counts-restart")
    first = rows_of_spark(streams.stream_reject_counts(spark, split, work_dir=work, max_files=3))
    second = rows_of_spark(streams.stream_reject_counts(spark, split, work_dir=work, max_files=3))
    assert first == second
