import random

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import simhash
from ledgerlake.operators.components import connected_components
from ledgerlake.session import new_run_dir


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, max_bits=3):
    """Smallest id reachable over links of all pairs, by repeated relaxation."""
    comp = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and comp[b] < comp[a]:
                    comp[a], changed = comp[b], True
    return comp


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(0, 160, 4):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 5, 60, 200]))]
        for k in range(4):
            copy = list(base)
            if k and len(copy) > 50:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[i + k] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " \t\n ", 203: "ÀB c", 204: "Àb C", 205: "àb c"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.simhash_components(spark, docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: f for i, (f, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == plain_components(prints)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_close_pairs_equal_all_pairs(max_bits):
    rng = np.random.default_rng(max_bits)
    sizes = [2, 70, 3, 130]
    groups = []
    for n in sizes:
        flips = np.zeros(n, np.uint64)
        for _ in range(4):
            flips ^= np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
        groups.append(rng.integers(0, 2**63, dtype=np.uint64) ^ np.where(rng.random(n) < 0.5, flips, flips & np.uint64(0xFF)))
    values, starts = np.concatenate(groups), np.cumsum([0, *sizes[:-1]])
    got = set(zip(*map(np.ndarray.tolist, simhash.close_pairs(values, starts, max_bits))))
    want = {
        (a + i, a + j)
        for a, g in zip(starts.tolist(), groups)
        for i, x in enumerate(g.tolist())
        for j, y in enumerate(g.tolist())
        if i != j and (x ^ y).bit_count() <= max_bits
    }
    assert got == want


def test_large_bucket_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] ^ (1 << bit))
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(chain)], "id long, fingerprint long")
    links = simhash.fingerprint_links(nodes, max_bits=1)
    got = connected_components(spark, nodes, links, new_run_dir(spark, "test")).collect()
    assert {r.component for r in got} == {0} and len(got) == 61


def test_one_document_of_each_component_stays(spark):
    rows = [(3, "a b c d", "s"), (1, "a b c d", "t"), (1, "a b c d", "t"), (7, "something else entirely here", "s"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_one_per_component(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 9]
    assert simhash.keep_one_per_component(spark, docs.limit(0)).count() == 0


def test_an_id_with_two_texts_links_by_text_only(spark):
    one, two = " ".join(f"a{i}" for i in range(300)), " ".join(f"b{i}" for i in range(300))
    near = two.replace("b150", "c")
    assert (simhash.text_fingerprint(two.encode()) ^ simhash.text_fingerprint(near.encode())).bit_count() <= 3
    rows = [(5, one), (5, two), (2, near), (8, one), (None, near), (None, "no id at all here"), (None, "no id at all here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.simhash_components(spark, docs).collect()}
    assert got == {(i, simhash.text_fingerprint(t.encode())): {one: 5, two: 2, near: 2}.get(t) for i, t in rows}
    kept = simhash.keep_one_per_component(spark, docs).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, "no id at all here"), (2, near), (5, one)]
