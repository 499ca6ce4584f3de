"""A bound on the data files of a load. All documents are made up."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.specs import COMPANY

from .test_whole_documents import FULL, listing


@pytest.mark.parametrize("shards", [1, 3])
def test_a_load_gets_at_most_so_many_files(spark, shards):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    documents = [FULL | {"duns": str(i), "industryCodes": [{"code": str(i)}]} for i in range(200)] + [{"duns": str(i)} for i in range(50)]
    files = {f"{sender}_data_blocks_20260101.json": json.dumps(documents) for sender in "abcd"}
    jobs.land(lake, listing(spark, files), shards=shards)
    jobs.promote(lake, COMPANY, build_mart=True, shards=shards)
    paths = [lake.raw_path("data_blocks"), lake.quarantine_path, lake.mart_path(), *[lake.table_path(t) for t in ("company_data", "industry_codes")]]
    for path in paths:
        stored = spark.read.parquet(path).groupBy("load_id").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("rows"))
        (load,) = stored.collect()
        assert 1 <= load.files <= shards and load.rows in (200, 800, 1000)
