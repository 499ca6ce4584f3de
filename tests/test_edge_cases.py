"""Hand-built rows for the corner cases of validation, flattening and name parsing (all made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.flatten import element_count, flatten
from ledgerlake.operators.validate import split_valid, with_required_check
from ledgerlake.sources import landing as lf
from ledgerlake.specs import COMPANY, COMPANY_DATA, FEEDS, INDUSTRY_CODES, ColumnSpec, TableSpec

TS = dt.datetime(2026, 1, 1, 12, 0)
D = dt.date(2026, 1, 1)


def _raw(spark, docs, doc_schema):
    schema = T.StructType(
        [
            T.StructField("ref_date", T.DateType()),
            T.StructField("load_id", T.StringType()),
            T.StructField("load_timestamp", T.TimestampType()),
            T.StructField("raw_data", doc_schema),
        ]
    )
    return spark.createDataFrame([(D, "L1", TS, d) for d in docs], schema)


CODES = T.StructType(
    [
        T.StructField("duns", T.StringType()),
        T.StructField("industryCodes", T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))),
        T.StructField("industryCodesX", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def test_null_empty_and_null_element_arrays(spark):
    df = _raw(spark, [("1", None, "x", None), ("2", [], "y", []), ("3", [None], "z", [None]), ("4", [("A",), ("B",)], None, ["t"])], CODES)
    table = TableSpec("codes", (ColumnSpec("duns", "duns"), ColumnSpec("[].code", "code")), explode="industryCodes")
    rows = sorted((r.duns, r.code) for r in flatten(df, table).collect())
    assert rows == [("3", None), ("4", "A"), ("4", "B")]
    sizes = sorted(r.n for r in df.select(element_count(df, "industryCodes").alias("n")).collect())
    assert sizes == [0, 0, 1, 2]


def test_prefix_named_field_is_a_parent_column_and_scalar_arrays_explode(spark):
    df = _raw(spark, [("4", [("A",)], "extra", ["t1", "t2"])], CODES)
    with_prefix = TableSpec(
        "codes", (ColumnSpec("industryCodesX", "x"), ColumnSpec("[].code", "code")), explode="industryCodes"
    )
    assert [(r.x, r.code) for r in flatten(df, with_prefix).collect()] == [("extra", "A")]
    scalars = TableSpec("tags", (ColumnSpec("duns", "duns"), ColumnSpec("[]", "tag")), explode="tags")
    assert sorted(r.tag for r in flatten(df, scalars).collect()) == ["t1", "t2"]


def test_absent_paths_give_typed_nulls_and_absent_arrays_no_rows(spark):
    doc = T.StructType([T.StructField("duns", T.StringType())])
    df = _raw(spark, [("1",)], doc)
    out = flatten(df, COMPANY_DATA)
    assert out.schema["business_dnb_code"].dataType == T.LongType()
    row = out.collect()[0]
    assert row.duns == "1" and row.primary_name is None and row.legal_entity_identifier is None
    codes = flatten(df, INDUSTRY_CODES)
    assert codes.count() == 0
    assert codes.columns == ["ref_date", "load_id", "load_timestamp", *[c.alias for c in INDUSTRY_CODES.columns]]


def test_required_rules(spark):
    doc = T.StructType(
        [
            T.StructField("duns", T.StringType()),
            T.StructField("addr", T.StructType([T.StructField("name", T.StringType())])),
        ]
    )
    df = _raw(spark, [("", ("n",)), (None, ("n",)), ("1", None), ("2", (None,))], doc)
    checked = {r.raw_data.duns: list(r.missing_fields) for r in with_required_check(df, ["duns", "addr.name"]).collect()}
    # An empty string is present; a null parent makes the leaf missing.
    assert checked == {"": [], None: ["duns"], "1": ["addr.name"], "2": ["addr.name"]}
    # A path absent from the schema fails every row, naming the path.
    absent = with_required_check(df, ["duns", "nowhere.deep"]).collect()
    assert all("nowhere.deep" in r.missing_fields and not r.valid for r in absent)
    # No rules: every row is valid.
    ok, bad = split_valid(df, [])
    assert ok.count() == 4 and bad.count() == 0


def test_required_paths_match_names_case_insensitively(spark):
    doc = T.StructType([T.StructField("DUNS", T.StringType())])
    df = _raw(spark, [("1",), (None,)], doc)
    assert sorted(r.valid for r in with_required_check(df, ["duns"]).collect()) == [False, True]


NAMES = [
    ("acme_inc_data_blocks_20260101.json", "acme_inc", "data_blocks", D, None),
    ("acme_data_blocks_20260101_v2.json", "acme", "data_blocks", D, None),
    ("bigacme_family_tree_20260101.json", "bigacme", "family_tree", D, None),
    ("my co+x_data_blocks_20260101.json", "my co+x", "data_blocks", D, None),
    ("acme_data_blocks_20261399.json", "acme", "data_blocks", None, "bad_date"),
    ("acme_data_blocks_20260230.json", "acme", "data_blocks", None, "bad_date"),
    ("short_name.json", None, None, None, "bad_name"),
    ("acme_other_feed_20260101.json", None, None, None, "bad_name"),
    ("acme_data_blocks_2026010.json", None, None, None, "bad_name"),
]


def test_file_name_parsing(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "file_name string")
    got = {r.file_name: (r.company_name, r.feed, r.ref_date, r.skip_reason) for r in lf.parse_names(df).collect()}
    assert got == {n: tuple(rest) for n, *rest in NAMES}


def test_listing_rules(spark):
    rows = [
        ("landing/a_data_blocks_20260101.json", "a_data_blocks_20260101.json"),
        ("landing/old/a_data_blocks_20260101.json", "a_data_blocks_20260101.json"),
        ("landing/a_data_blocks_20260101.JSON", "a_data_blocks_20260101.JSON"),
        ("landing/a_data_blocks_20260101.txt", "a_data_blocks_20260101.txt"),
    ]
    df = spark.createDataFrame(rows, "path string, file_name string")
    assert [r.path for r in df.where(lf.listed(df)).collect()] == ["landing/a_data_blocks_20260101.json"]


def test_document_parsing_keeps_numbers_sent_as_text(spark):
    files = spark.createDataFrame(
        [
            ("landing/x.json", "x.json", "data_blocks", '{"duns": "1", "businessEntityType": {"dnbCode": "12"}}'),
            ("landing/y.json", "y.json", "data_blocks", '{"duns": 2, "businessEntityType": {"dnbCode": "junk"}}\n{"duns": "3"}'),
            ("landing/z.json", "z.json", "data_blocks", '[{"duns": "4"}, {"duns": '),
        ],
        "path string, file_name string, feed string, content string",
    )
    docs = lf.explode_documents(files).select("file_name", "position", "duns", "malformed", lf.parse_feed_documents("data_blocks").alias("raw_data"))
    got = {(r.file_name, r.position): (r.duns, r.malformed, r.raw_data.businessEntityType.dnbCode if r.raw_data.businessEntityType else None, r.raw_data._corrupt_record) for r in docs.collect()}
    assert got[("x.json", 0)] == ("1", False, 12, None)
    assert got[("y.json", 0)] == ("2", False, None, None)
    assert got[("y.json", 1)] == ("3", False, None, None)
    assert got[("z.json", 0)][:2] == (None, True)
    assert got[("z.json", 0)][3].startswith('[{"duns": "4"}')


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.name)
def test_document_parsing_reads_a_document_once(spark, feed):
    """Not once per field, which takes many times as long for documents with many fields."""
    docs = spark.range(1).selectExpr("parse_json('{}') AS doc", "id > 0 AS malformed", "'' AS content")
    plan = docs.select(lf.parse_feed_documents(feed.name))._jdf.queryExecution().analyzed().toString()
    assert plan.count(f"StructField({feed.key_path},StringType") == 1


def test_flatten_reads_only_mapped_leaves(spark, data_root):
    from ledgerlake.plans import warehouse

    plan = warehouse.company_data(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    scan = warehouse.company_data(spark, os.path.join(data_root, "sf0.001"))
    text = scan._sc._jvm.PythonSQLUtils.explainString(scan._jdf.queryExecution(), "formatted")
    read_schema = [line for line in text.split("\n") if line.startswith("ReadSchema") and "raw_data" in line][0]
    assert "industryCodes" not in read_schema and "stockExchanges" not in read_schema
    assert "IsNotNull(raw_data.duns)" in text


def test_union_documents_by_field_name(spark):
    from ledgerlake.operators.schema import union_documents

    old = T.StructType(
        [
            T.StructField("duns", T.StringType()),
            T.StructField("businessEntityType", T.StructType([T.StructField("dnbCode", T.StringType())])),
        ]
    )
    new = T.StructType(
        [
            T.StructField("duns", T.StringType()),
            T.StructField("tradeStyleNames", T.ArrayType(T.StringType())),
            T.StructField("businessEntityType", T.StructType([T.StructField("dnbCode", T.LongType())])),
        ]
    )
    a = _raw(spark, [("1", ("12",)), ("2", ("junk",))], old)
    b = _raw(spark, [("3", ["t"], (7,))], new)
    merged = union_documents([a, b], base=COMPANY.schema)
    rows = {r.raw_data.duns: r.raw_data for r in merged.collect()}
    assert rows["1"].businessEntityType.dnbCode == 12
    assert rows["2"].businessEntityType.dnbCode is None
    assert rows["3"].businessEntityType.dnbCode == 7
    assert rows["1"].tradeStyleNames is None and rows["3"].tradeStyleNames == ["t"]
    assert merged.schema["raw_data"].dataType["businessEntityType"].dataType["dnbCode"].dataType == T.LongType()


def test_join_per_key_splits_hot_keys(spark):
    from ledgerlake.operators.skew import join_per_key

    # made-up rows: key "h" holds most rows
    rows = spark.createDataFrame([("h", i) for i in range(50)] + [("c", 1), ("d", 2)], "k string, v int")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = sorted((r.k, r.v, r.n) for r in join_per_key(rows, per_key, "k", "n", hot_rows=10).collect())
    want = sorted((r.k, r.v, r.n) for r in rows.join(per_key, "k").collect())
    assert got == want


def test_group_snapshot_with_no_named_members(spark, tmp_path):
    from ledgerlake.plans import groups

    # made-up member rows: group G lists A and B on day 1; its day-2 snapshot names nobody
    schema = "ref_date date, load_timestamp timestamp, global_duns string, duns string"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    members = spark.createDataFrame(
        [(d1, TS, "G", "A"), (d1, TS, "G", "B"), (d2, TS, "G", None), (d1, TS, "H", "A")], schema
    )
    snapshots, member_sets = groups.latest_snapshots(members, per_date=True)
    assert sorted((r.global_duns, r.ref_date) for r in snapshots.collect()) == [("G", d1), ("G", d2), ("H", d1)]
    assert sorted(r.duns for r in member_sets.where("global_duns = 'G'").collect()) == ["A", "B"]
