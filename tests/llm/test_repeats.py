import hashlib
import random
from collections import Counter

import pytest

from ledgerlake.llm import repeats


def plain_removal(texts, length):
    """Counts every string of ``length`` bytes of every text."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)


def test_cover_gives_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("entries", [500_000, 500])
def test_removal_equals_counting_all_strings(spark, monkeypatch, entries):
    monkeypatch.setattr(repeats, "BUCKET_ENTRIES", entries)
    rng = random.Random(entries)
    fresh = lambda n: "".join(rng.choice("abé d") for _ in range(n))
    passages = [fresh(n) for n in (150, 250, 330, 399, 400, 401, 700, 1500)]
    texts = [None, "", "x", fresh(400), "a" * 399, "b" * 400, "c" * 401, "ab" * 500, passages[6], passages[6], passages[3], passages[3], passages[3]]
    for _ in range(60):
        texts.append("".join(fresh(rng.randrange(300)) + rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randrange(1, 4))))
    texts += rng.sample(texts[20:], 8)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == dict(enumerate(plain_removal(texts, repeats.LENGTH)))


def test_repeated_rows_and_an_empty_table(spark):
    long = "".join(random.Random(1).choice("abcdef") for _ in range(900))
    docs = spark.createDataFrame([(1, long), (1, long), (None, None), (2, long[:500] + "!")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(spark, docs).collect())
    assert got == [("1", 900, b""), ("1", 900, b""), ("2", 500, b"!"), ("None", 0, b"")]
    assert repeats.remove_repeats(spark, docs.limit(0)).count() == 0


def test_stored_documents_equal_counting_all_strings(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    want = dict(zip(texts, plain_removal(texts.values(), 400)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeated_passages(spark, sf_small).collect()}
    assert got == {i: (size, gone, spans, hashlib.sha256(kept).hexdigest()) for i, (size, gone, spans, kept) in want.items()}
    assert sum(gone for _, gone, _, _ in want.values()) > 0
