import math
import random

import pytest

from ledgerlake.llm import toxicity


def plain_segments(scores):
    """The best segment (shortest of equals), then the same to its left and right."""
    best = None
    for a in range(len(scores)):
        for b in range(a + 1, len(scores) + 1):
            total = math.fsum(scores[a:b])
            if total > 1e-9 and (best is None or total > best[0] + 1e-9 or (abs(total - best[0]) <= 1e-9 and b - a < best[2] - best[1])):
                best = (total, a, b)
    if best is None:
        return []
    _, a, b = best
    return plain_segments(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in plain_segments(scores[b:])]


def test_maximal_segments_equal_recursive_definition():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 30)
        hits = [(i, rng.uniform(0.1, 3)) for i in range(n) if rng.random() < 0.3]
        drift = rng.uniform(0.1, 1.5)
        scores = [dict(hits).get(i, -drift) for i in range(n)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(hits, drift)] == plain_segments(scores)


def test_chances_never_fall():
    got = toxicity.rising_chances([5, 0, 3, 9, 0], [100, 50, 10, 1, 0])
    assert got == sorted(got) and len(got) == 5 and got[-1] > 0.5


def test_held_out_toxic_documents_score_high(spark):
    # Made-up labelled texts: toxic ones hold two of five invented insults among common words.
    rng = random.Random(2)
    insults, common = [f"insult{i}" for i in range(5)], [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(800):
        words, toxic = [rng.choice(common) for _ in range(rng.choice([5, 60, 900]))], i % 5 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults).title() + ",")
        rows.append((i, " ".join(words), 9.0))
        labels.append((i, int(toxic)))
    rows += [(900, None, None), (901, "", None), (902, "!!", None), (None, "word1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(spark, docs, marks)
    assert kept.schema == docs.schema
    stay = {r.doc_id for r in kept.collect()}
    assert {900, 901, 902, None} <= stay
    right = sum((i in stay) != bool(t) for i, t in labels)
    assert right >= 0.98 * len(labels)


@pytest.mark.parametrize("toxic", [None, 0])
def test_without_both_classes_nothing_is_toxic(spark, toxic):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, toxic)], "doc_id long, toxic int")
    assert toxicity.without_toxic(spark, docs, marks).count() == 2


def test_scores_tell_held_out_documents_apart(spark, sf_mid):
    rows = toxicity.toxicity_scores(spark, sf_mid)
    marks = spark.read.parquet(f"{sf_mid}/labels.parquet")
    found = rows.where("held_out").join(marks, "doc_id").select("score", "toxic").collect()
    good, bad = ([r.score for r in found if r.toxic == t] for t in (0, 1))
    auc = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert rows.count() == 1000 and auc > 0.8
