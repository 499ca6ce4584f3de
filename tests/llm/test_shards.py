import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import shards
from ledgerlake.session import new_run_dir


def test_largest_groups_go_to_the_least_loaded_shard():
    assert shards.least_loaded([3, 7, 2, 5, 4], 2) == [0, 0, 1, 1, 1]
    assert shards.least_loaded([], 3) == []


@pytest.mark.parametrize("bundles", [2, 1024])
def test_groups_stay_together_in_near_equal_shards(spark, monkeypatch, bundles):
    monkeypatch.setattr(shards, "BUNDLES", bundles)
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(900)]), rng.randrange(1, 50), "x") for _ in range(5000)] + [(7, 9, "x")] * 1500
    docs = spark.createDataFrame(rows, "grp long, size long, shard string").repartition(7)
    got = shards.balance_shards(spark, docs, F.col("grp"), F.col("size"), 5).collect()
    assert sorted((r.grp or -1, r["size"]) for r in got) == sorted((g or -1, s) for g, s, _ in rows)
    of_group, loads, slots = {}, [0] * 5, [[] for _ in range(5)]
    for r in got:
        assert of_group.setdefault(r.grp, r.shard) == r.shard
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(loads) - min(loads) <= sum(loads) / (5 * bundles) * (3 if bundles == 2 else 30)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "grp long, size long")
    assert shards.balance_shards(spark, empty, F.col("grp"), F.col("size")).columns == ["grp", "size", "shard", "slot"]
    assert shards.balance_shards(spark, empty, F.col("grp"), F.col("size")).count() == 0
    same = spark.createDataFrame([(1, None)] * 9, "grp long, size long")
    got = shards.balance_shards(spark, same, F.col("grp"), F.col("size"), 4).collect()
    assert {r.shard for r in got} == {0} and sorted(r.slot for r in got) == list(range(9))


def test_written_shards_hold_their_rows_in_order(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sharded = shards.balance_shards(spark, docs, F.col("text"), F.length("text"), 3)
    path = new_run_dir(spark, "shards")
    shards.write_shards(sharded, path)
    back = spark.read.parquet(path)
    assert sorted(os.path.basename(p) for p in {os.path.dirname(f) for f in back.inputFiles()}) == ["shard=0", "shard=1", "shard=2"]
    assert back.select(*docs.columns).exceptAll(docs).count() == 0 and back.count() == docs.count()


def test_documents_are_dealt_by_bytes(spark, sf_mid):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    got = shards.document_shards(spark, sf_mid).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(t) + 1 for i, t in texts.items()}
    of_text, loads = {}, [0] * 16
    for r in got:
        assert of_text.setdefault(texts[r.doc_id], r.shard) == r.shard
        loads[r.shard] += r["size"]
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 16 + 1000
