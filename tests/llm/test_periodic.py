import hashlib
import random
import time

import pytest

from ledgerlake.llm import periodic


def plain_runs(words):
    """Every stretch with its smallest period, found by trying all periods and stretches."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            length = i - start + lag
            if length >= max(12, 2 * lag):
                found.setdefault((start - lag, length), lag)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "x " + "a b " * 6 + "y", ("a " * 7 + "b ") * 9 + "a a a"]
    texts += [("a b a b a " * 4).strip(), "À à\x0bÀ\x0cà " * 5, "a b c d e f " * 2, "a b c d e " * 2]
    for letters in ("ab", "abc", "abcdefgh"):
        for size in (5, 13, 40, 150):
            texts += [" ".join(rng.choice(letters) for _ in range(size)) for _ in range(6)]
    for _ in range(30):
        words = [str(rng.randrange(50)) for _ in range(80)]
        for _ in range(3):
            at, period = rng.randrange(60), rng.randrange(1, 15)
            words[at:at] = words[at : at + period] * rng.randrange(2, 8) + words[at : at + rng.randrange(period)]
        texts.append("\n".join(words))
    return texts


@pytest.mark.parametrize("together", [1, 300, 10**9])
def test_runs_equal_trying_every_period(spark, monkeypatch, together):
    monkeypatch.setattr(periodic, "TOGETHER_WORDS", together)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts[-3:]])], "doc_id long, text string, runs string")
    got = periodic.with_runs(docs).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        words = ([*texts, *texts[-3:]][r.doc_id] or "").split()
        want = plain_runs(words)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), want, plain_collapse(words, want))
    assert any(len(r.runs) > 2 for r in got)


def test_report_names_the_longest_run(spark):
    rows = [(1, "x " + "a b " * 6 + "y y " + "c " * 12), (2, "a b"), (None, None)]
    got = {r.doc_id: r for r in periodic.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1] == (1, 2, 1, 12, 2, 6000, digest("1,12,2\n15,12,1\n"), digest("x a b y y c"))
    assert got[2] == (2, 0, None, None, None, None, digest(""), digest("a b"))
    assert got[None] == (None, 0, None, None, None, None, digest(""), digest(""))
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_word_said_very_often_takes_seconds():
    start = time.time()
    words = ["a"] * 300_000 + ["b"] + ["a"] * 300_000 + ["b"] + ["a"] * 300_000
    (runs,) = periodic._search([words])
    assert [300_001, 2] == [runs[:, 2].max(), (runs[:, 2] == 1).sum() - 1]
    assert time.time() - start < 60
