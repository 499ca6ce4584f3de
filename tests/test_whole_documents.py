"""Landing keeps whole documents, refuses invalid JSON and isolates files that fail. All file texts are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.values import is_standard_duns, repaired_duns
from ledgerlake.plans import jobs
from ledgerlake.plans.landing import LANDING_SKIP_REPORT_SQL
from ledgerlake.session import new_run_dir
from ledgerlake.sinks.lake import Lake
from ledgerlake.sources import landing as lf
from ledgerlake.specs import COMPANY, FAMILY

from .oracle import assert_same

NOW = dt.datetime(2026, 1, 1)
FULL = {
    "duns": "1", "primaryName": "A", "registeredName": "A", "tradeStyleNames": [{"name": "Ay"}],
    "primaryAddress": {"addressCountry": {"name": "X"}, "addressRegion": {"name": "Y"}, "streetAddress": {"line1": "Z"}},
}


def listing(spark, files):
    rows = [(f"landing/{name}", name, NOW, len(text), text) for name, text in files.items()]
    return spark.createDataFrame(rows, "path string, file_name string, modified_at timestamp, size_bytes long, content string")


@pytest.mark.parametrize(
    "text, duns",
    [
        ('{"duns":"1"}', ["1"]),
        ('{"duns":"1"}]', None),
        ('{"duns":"1"}] trailing junk', None),
        ("", None),
        (" \n", None),
        ('[{"duns":"1"},{"duns":"2"}]', ["1", "2"]),
        ('{"duns":"1"}{"duns":"2"}', ["1", "2"]),
        ('{"duns":"1"}\n\n{"duns":"2"}\n', ["1", "2"]),
        ('{"duns":"1"}\n{"duns"', None),
        ('{"duns":"1"},"x"', None),
    ],
)
def test_documents_of_a_file(spark, text, duns):
    files = spark.createDataFrame([(text, COMPANY.name)], "content string, feed string")
    rows = sorted(lf.explode_documents(files).select("position", "duns", "malformed").collect())
    assert [tuple(r) for r in rows] == ([(0, None, True)] if duns is None else [(i, d, False) for i, d in enumerate(duns)])


def test_whole_documents_survive_landing_and_replay(spark):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    files = {
        "a_data_blocks_20260101.json": json.dumps([FULL, {"duns": "2", "id": 7}]),
        "b_family_tree_20260101.json": '{"globalUltimateDuns": ',
        "c_data_blocks_20260101.json": '{"duns":"\\ud800"}{"duns":"3"}',
    }
    jobs.land(lake, listing(spark, files))
    stored = {(r.file_name[0], r.position): r.document for r in lake.raw(COMPANY.name).collect() + lake.raw(FAMILY.name).collect()}
    assert json.loads(stored["a", 0]) == FULL and json.loads(stored["a", 1]) == {"duns": "2", "id": 7}
    assert stored["b", 0] == files["b_family_tree_20260101.json"]
    counts = jobs.promote(lake, COMPANY, required=("duns", "tradeStyleNames")).collect()
    assert sum(r.valid for r in counts) == 1
    kept = lake.quarantine(COMPANY.name).where("duns = '2'").first()
    assert json.loads(kept.document) == {"duns": "2", "id": 7}


def test_one_bad_file_fails_alone(spark, monkeypatch):
    explode = lf.explode_documents
    bad = F.col("file_name").startswith("bad")
    monkeypatch.setattr(lf, "explode_documents", lambda files: explode(files.withColumn("content", F.when(bad, F.raise_error(F.lit("no " * 2000))).otherwise(F.col("content")))))
    names = [f"{n}_data_blocks_20260101.json" for n in ("good", "bad", "fine", "well")]
    lake = Lake(spark, new_run_dir(spark, "lake"))
    entries = jobs.nightly(lake, listing(spark, {n: json.dumps(FULL) for n in names})).collect()
    landed = {r.file_name: (r.status, r.detail) for r in entries if r.activity == "land" and r.status != "STARTED"}
    assert {n for n, (status, _) in landed.items() if status == "SUCCESS"} == {names[0], names[2], names[3]}
    assert landed[names[1]][0] == "FAILED" and "no " * 2000 in landed[names[1]][1]
    assert lake.table("company_data").count() == 3
    monkeypatch.undo()
    jobs.nightly(lake, listing(spark, {n: json.dumps(FULL) for n in names}))
    assert lake.table("company_data").count() == 4


def test_skip_report(spark, sf_small):
    report = jobs.landing_skip_report(spark, sf_small)
    assert report.select("load_id").distinct().count() == 1
    assert_same(report.drop("load_id"), sf_small, LANDING_SKIP_REPORT_SQL)


def test_line_breaks_are_no_part_of_an_identifier(spark):
    rows = spark.createDataFrame([("123456789",), ("123456789\n",), ("123\n",), ("12-3",)], "d string")
    got = rows.select(is_standard_duns(F.col("d")), repaired_duns(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(True, "123456789"), (False, None), (False, None), (False, "000000123")]
