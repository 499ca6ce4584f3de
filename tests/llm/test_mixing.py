from collections import Counter

import pytest

from ledgerlake.llm.mixing import mix_sources


def mixed_blocks(spark, weights, slots):
    """The sources of the first ``slots`` slots, with blocks of one row."""
    rows = [(i, f"s{i}", int(w / sum(weights) * slots) + 3) for i, w in enumerate(weights)]
    docs = spark.createDataFrame(rows, "i long, source string, n long").selectExpr("explode(sequence(1, n)) as doc_id", "source")
    table = spark.createDataFrame([(f"s{i}", float(w)) for i, w in enumerate(weights)], "source string, weight double")
    found = mix_sources(docs, table, block_rows=1).where(f"mix_slot < {slots}").collect()
    assert [r.mix_slot for r in found] == list(range(slots))
    return [int(r.source[1:]) for r in found]


@pytest.mark.parametrize("shares", [[1], [1, 1], [3, 5, 2], [50, 30, 15, 4, 1], [7, 7, 7, 1, 1, 1, 1]])
def test_each_source_stays_within_one_block_of_its_share(spark, shares):
    seen = Counter()
    for t, i in enumerate(mixed_blocks(spark, shares, sum(shares)), 1):
        seen[i] += 1
        assert all(abs(seen[i] - t * n / sum(shares)) < 1 for i, n in enumerate(shares))
    assert [seen[i] for i in range(len(shares))] == shares


@pytest.mark.parametrize("weights", [[0.6986, 0.3, 0.0014], [1000, *[0.3 + i % 7 / 5 for i in range(1500)]]])
def test_exact_weights_hold_over_a_long_mix(spark, weights):
    slots, seen = 30_000, Counter()
    for t, i in enumerate(mixed_blocks(spark, weights, slots), 1):
        seen[i] += 1
        assert abs(seen[i] - t * weights[i] / sum(weights)) < 2
    assert all(abs(seen[i] - slots * w / sum(weights)) < 2 for i, w in enumerate(weights))


def test_all_rows_are_placed_once_and_follow_the_weights(spark):
    rows = [(i, "big" if i % 3 else "small", i) for i in range(3000)] + [(None, None, 0), (7, None, 1), (7, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, block_rows=10, cycle_slots=100).collect()
    assert sorted((str(r.doc_id), str(r.source)) for r in mixed) == sorted((str(i), str(s)) for i, s, _ in rows)
    places = [(r.mix_slot, r.mix_offset) for r in mixed]
    assert places == sorted(places) and len(set(places)) == len(places)
    first = Counter(r.source for r in mixed[:800])
    assert abs(first["small"] - 600) <= 20 and abs(first["big"] - 200) <= 20
    assert mix_sources(docs.limit(0)).count() == 0
