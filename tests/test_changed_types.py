"""Fields that change their type between files. All documents are made up."""

import json

import pytest

from ledgerlake.plans import jobs, warehouse
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.sources.tables import raw_table
from ledgerlake.specs import COMPANY

from .test_whole_documents import FULL, listing


@pytest.mark.parametrize(
    "sent, code",
    [(7, 7), ("7", 7), ("007", 7), (-7, -7), (7.0, 7), ("-7", None), (" 7", None), ("7\n", None), ("٧", None), ("7.0", None), (7.5, None), (True, None), ("", None), ([7], None), (None, None)],
)
def test_number_fields_take_numbers_and_digits(spark, sent, code):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    documents = [FULL | {"postalCode": 1, "businessEntityType": {"dnbCode": sent, "description": 12}}]
    jobs.land(lake, listing(spark, {"a_data_blocks_20260101.json": json.dumps(documents)}))
    (row,) = lake.raw(COMPANY.name).select("raw_data.businessEntityType.*").collect()
    assert (row.dnbCode, row.description) == (code, "12")


def test_a_part_of_another_shape_loses_only_itself(spark):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    documents = [FULL | {"duns": 5, "businessEntityType": "text", "industryCodes": {"code": "1"}}]
    jobs.land(lake, listing(spark, {"a_data_blocks_20260101.json": json.dumps(documents)}))
    (row,) = lake.raw(COMPANY.name).select("raw_data.*").collect()
    assert (row.duns, row.primaryName, row.businessEntityType, row.industryCodes) == ("5", "A", None, None)


def test_stored_files_that_disagree_are_promoted(spark):
    tables = new_run_dir(spark, "tables")
    address = "named_struct('addressCountry', named_struct('name', 'X'), 'addressRegion', named_struct('name', 'Y'), 'streetAddress', named_struct('line1', 'Z'))"
    for load, duns, code in (("L1", "'1'", "'12'"), ("L2", "2", "13L"), ("L3", "'3'", "14L"), ("L4", "'4'", "'x'")):
        document = f"named_struct('duns', {duns}, 'primaryName', 'A', 'registeredName', 'B', 'primaryAddress', {address}, 'businessEntityType', named_struct('dnbCode', {code}), 'only{load}', 1)"
        row = spark.sql(f"SELECT 'a' company_name, 'f' file_name, DATE'2026-01-01' ref_date, '{load}' load_id, {document} raw_data, TIMESTAMP'2026-01-02' load_timestamp")
        row.write.mode("append").parquet(f"{tables}/company_raw.parquet")
    entry = "'land' activity, 'SUCCESS' status, 'data_blocks' feed, 'a' company_name, 'f' file_name, DATE'2026-01-01' ref_date, load_id, id entry_id, '' step_key, '' detail, TIMESTAMP'2026-01-02' load_timestamp"
    spark.sql(f"SELECT {entry} FROM VALUES (1L, 'L1'), (2L, 'L2'), (3L, 'L3'), (4L, 'L4') t(id, load_id)").write.parquet(f"{tables}/run_ledger.parquet")

    want = [("1", 12), ("2", 13), ("3", 14), ("4", None)]
    assert {"onlyL1", "onlyL4"} <= set(raw_table(spark, tables, COMPANY.name).schema["raw_data"].dataType.names)
    assert sorted((r.duns, r.business_dnb_code) for r in warehouse.company_data(spark, tables).collect()) == want
    lake = jobs.new_lake(spark, tables)
    assert sorted(r.valid for r in jobs.promote(lake, COMPANY).collect()) == [1] * 4
    assert sorted((r.duns, r.business_dnb_code) for r in lake.table("company_data").collect()) == want
