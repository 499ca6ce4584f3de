"""One large array file read by many tasks. All documents are made up."""

import json

import pytest

from ledgerlake.plans import jobs
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.specs import COMPANY

DOCUMENTS = [
    {"duns": "1", "primaryName": 'quotes " and \\ and \\" } { ] [ , "}, {"', "a": [{"b": [1, [2, {"c": "}"}]]}]},
    {"duns": "2", "primaryName": "é\n\t漢字 }}}}}}", "n": -1.5e3},
    {},
    [],
    [1, [2, 3], {"x": ","}],
    "text, with } and [",
    "\\",
    7,
    None,
    {"duns": "1", "primaryName": "again"},
    {"duns": "long", "text": "x{,}" * 200},
]


@pytest.fixture
def small_ranges(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(spark, name, text):
    root = new_run_dir(spark, "bulk")
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/landing/{name}")
    out = fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(fs)
    out.write(text.encode())
    out.close()
    return root


@pytest.mark.parametrize("small_ranges", ["100b"], indirect=True)
def test_large_files_land_like_small_ones(spark, small_ranges):
    name = "a_data_blocks_20260101.json"
    root = write(spark, name, json.dumps(DOCUMENTS))
    stored = []
    for whole_bytes in (1 << 20, 0):
        lake = Lake(spark, new_run_dir(spark, "lake"))
        listing = jobs.lf.listing_from_folder(spark, f"{root}/landing", whole_bytes)
        assert (listing.first().content is None) == (whole_bytes == 0)
        jobs.land(lake, listing, files_root=root)
        rows = jobs.committed_raw(lake, COMPANY).drop("load_id", "load_timestamp").orderBy("position").collect()
        assert len(rows) == len(DOCUMENTS)
        stored.append(rows)
    assert stored[0] == stored[1]


@pytest.mark.parametrize("text", ['[{"duns":"1"},{"duns":}]', '[{"duns":"1"},]', '[{"duns":"1"}', '[{"duns":"1"}] {}'])
def test_an_invalid_large_file_fails_and_stays(spark, text):
    name = "a_data_blocks_20260101.json"
    root = write(spark, name, text)
    lake = Lake(spark, new_run_dir(spark, "lake"))
    (row,) = jobs.land_folder(lake, root, whole_bytes=0).collect()
    assert (row.path, row.final_path, row.documents) == (f"landing/{name}", f"landing/{name}", 0)
    assert jobs.committed_raw(lake, COMPANY).count() == 0
    failed = lake.ledger().where("status = 'FAILED'").first()
    assert failed.file_name == name and failed.detail
