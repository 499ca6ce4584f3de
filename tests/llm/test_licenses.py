import random
from collections import Counter

from ledgerlake.llm.licenses import TEMPLATES, Scanner, find_licenses
from ledgerlake.llm.words import words_of


def plain_best(text, template):
    """The best coefficient over all passages of the text."""
    words, own = words_of(text.encode()), words_of(template.encode())
    pairs, own = list(zip(words, words[1:])), Counter(zip(own, own[1:]))
    best = 0.0
    for a in range(len(pairs)):
        for b in range(a + 1, len(pairs) + 1):
            best = max(best, 2 * (Counter(pairs[a:b]) & own).total() / (own.total() + b - a))
    return best


def test_best_passage_equals_comparing_all_passages():
    rng = random.Random(4)
    for _ in range(150):
        template = " ".join(rng.choice("a b c d e f".split()) for _ in range(rng.randrange(3, 12)))
        words = template.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("abcxyz")
        text = " ".join([*rng.choices("abcdefxyz", k=9), *words, *rng.choices("abcdefxyz", k=9)])
        best = plain_best(text, template)
        found = Scanner([("T", template)], 0.8).passages(text.encode())
        assert max((d for *_, d in found), default=0.0) == (best if best >= 0.8 else 0.0)


def test_templates_are_told_apart(spark):
    rows = [(i, f"Some words before.\n{text.upper()}\n\nOf the and in the after", "x") for i, (_, text) in enumerate(TEMPLATES)]
    rows += [(990, None, None), (991, "", None), (992, "the license of the software is under the table", None), (993, rows[0][1] * 400 + rows[2][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = {r.doc_id: {p.license for p in r.licenses} for r in find_licenses(docs).collect()}
    assert [got[i] for i in range(len(TEMPLATES))] == [{name} for name, _ in TEMPLATES]
    assert got[990] == got[991] == got[992] == set() and got[993] == {"MIT", "Apache-2.0"}
    assert find_licenses(docs.limit(0)).count() == 0


def test_near_variants_get_their_own_name():
    scanner = Scanner(TEMPLATES, 0.8)
    names = lambda text: {name for _, _, name, _ in scanner.passages(text.encode())}
    notice = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for title, version, name in [("General Public License", "2", "GPL-2.0"), ("Affero General Public License", "3", "AGPL-3.0"), ("Lesser General Public License", "2.1", "LGPL-2.1")]:
        assert names(notice.format(title, version)) == {name}
    for title, name in [("ShareAlike", "SA"), ("NonCommercial", "NC"), ("NoDerivatives", "ND")]:
        assert names(f"This work is licensed under a Creative Commons Attribution-{title} 4.0 International License.") == {f"CC-BY-{name}-4.0"}
