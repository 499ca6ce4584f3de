import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import collocations


def plain_report(rows, least, longest, reported):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, *words[i : i + size]] += 1
    found = defaultdict(list)
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    hidden = set()
    for (lang, *words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and a >= counts[lang, *words[i:j]]:
                    hidden.add((lang, *words[i:j]))
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in hidden:
            n = totals[lang]
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r, n))
    return {
        (lang, rank, p.decode(), -a, l, r, n, -s)
        for lang, best in found.items()
        for rank, (s, a, p, l, r, n) in enumerate(sorted(best)[:reported], 1)
    }


@pytest.mark.parametrize("chunk, tile, section", [(2_000_000, 1024, 1 << 22), (500, 4, 30)])
def test_report_equals_counting_every_phrase(spark, monkeypatch, chunk, tile, section):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "SECTION_BYTES", section)
    rng = random.Random(2)
    words = ["a", "B", "b", "É", "é", "dd", "e\x00", "f-g", "'h", *(f"w{i}" for i in range(40))]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["new york city hall", "New York", "a a a a a a a", "ha ha", "|", "end. of", "x\ty"]
    rows = [(None, None), ("en", ""), ("en", " . "), ("de", "a")]
    for i in range(400):
        text = rng.choices(words, weights, k=rng.randrange(60)) + rng.choices(fixed, k=6)
        rng.shuffle(text)
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice("     \t\t.,\n\r!") for w in text)))
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, *rows[-5:]]], "lang string, text string, phrase int").repartition(3)
    got = collocations.find_collocations(spark, docs, F.col("lang"), F.col("text"), least=12, longest=5, reported=20).collect()
    assert {tuple(r) for r in got} == plain_report([*rows, *rows[-5:]], 12, 5, 20)
    assert len(got) == 60 and {len(r.phrase.split(" ")) for r in got} >= {2, 3, 4}


def test_products_beyond_64_bits(spark, monkeypatch):
    counts = {1: [("x", 3 * 10**12), ("y", 2 * 10**12), ("z", 10**13)], 2: [("x y", 10**12 + 7)]}

    def given(docs, shortest, longest, bitmap):
        rows = [("en", p, a) for p, a in counts.get(shortest, [])]
        return spark.createDataFrame(rows, "lang string, phrase string, a long")

    monkeypatch.setattr(collocations, "phrase_counts", given)
    docs = spark.createDataFrame([("en", "")], "lang string, text string")
    (row,) = collocations.find_collocations(spark, docs, F.col("lang"), F.col("text")).collect()
    assert row.score == 1000 * (10**12 + 7) * 15 * 10**12 // (6 * 10**24)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.find_collocations(spark, docs, F.col("lang"), F.col("text")).count() == 0


def test_dense_and_sparse_tiles_number_the_same_pairs(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 8)
    rng = np.random.default_rng(0)
    left, right = rng.geometric(0.1, 3000), rng.geometric(0.2, 3000)
    number, lefts, rights, counts = collocations.count_pairs(left, right)
    assert (lefts[number] == left).all() and (rights[number] == right).all()
    assert len(set(zip(lefts, rights))) == len(lefts) and (np.bincount(number) == counts).all()
