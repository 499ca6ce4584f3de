import random
import re
import tracemalloc

import pytest

from ledgerlake.llm.decontaminate import find_benchmark_passages, search_tables, without_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window=10):
    """Every window of every item at every place of the text."""
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(window, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for b in range(len(words) - size + 1):
                if words[b : b + size] == own[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block_bytes", [10**7, 400])
def test_hits_equal_plain_search(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["of", "The", "é", "a1", "ÀB", "x"]
    say = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 25]))) for i in range(24)] + [(30, None), (31, "..."), (None, say(12)), (3, say(11))]
    texts = [None, "", "?!", "of", items[0][1], *[say(rng.randrange(200)) for _ in range(30)]]
    texts += [say(8) + " " + rng.choice(items[:24])[1].upper().replace("É", "é").replace("À", "À") + "\n" + say(9) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_passages(spark, docs, benchmark, block_bytes=block_bytes).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.hit_spans), r["items"]) for r in rows}
    assert got == {i: plain_search(t, items) for i, t in enumerate(texts)}


def test_only_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, "so " + passage, "k"), (2, passage[:40], "k"), (None, None, None)], "doc_id long, text string, items string"
    )
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_benchmark_passages(spark, docs, benchmark)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {2, None}
    assert without_benchmark_passages(spark, docs, benchmark.limit(0)).count() == 3


def test_search_tables_stay_small():
    rng = random.Random(2)
    items = [(str(i), " ".join(f"{rng.randrange(10**5):05}" for _ in range(400)).encode()) for i in range(200)]
    tracemalloc.start()
    tables = search_tables(items, 10)
    size, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    given = sum(len(text) for _, text in items)
    assert len(tables) == 1 and size < 10 * given and peak < 15 * given


def test_long_windows_and_words_that_begin_alike():
    words = [f"w{i}" for i in range(700)]
    tables = search_tables([("a", " ".join(words).encode())], 600)
    for text, hits in ((words[50:660], 11), (words[50:649] + ["w6490"], 0), (["x"] * 900 + words[:600], 1)):
        spans, items = [], set()
        tables[0].search([w.encode() for w in text], spans, items)
        assert len(spans) == hits and items == ({"a"} if hits else set())
