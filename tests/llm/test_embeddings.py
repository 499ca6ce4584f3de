import math

import numpy as np

from ledgerlake.llm import embeddings


def plain_links(rows, min_cosine=0.98):
    """All pairs by exact cosine; component ids by repeated relaxation."""
    good = lambda v, label: label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: len(a) == len(b) and math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)
    near = {i: [] for i, *_ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i != j and good(v, a) and good(w, b) and a == b and cosine(v, w) >= min_cosine:
                near[i].append(j)
    comp = {i: i for i in near}
    for _ in near:
        comp = {i: min([comp[i], *(comp[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), comp[i], comp[i] == i) for i in near}


def made_up_vectors(width):
    rng = np.random.default_rng(width)
    rows = []
    for group in range(12):
        base = rng.normal(size=width)
        for k in range(9):
            noise = rng.normal(size=width) * (0.0 if k < 3 else 0.13)
            rows.append((len(rows), ((base + noise) * (1 + k % 2)).tolist(), group % 2))
    odd = [None, [0.0] * width, [math.nan] * width, [None] * width, [math.inf] * width, [], rows[0][1], rows[0][1][:-1] + [None]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)]
    return rows + [(600, rows[0][1], None), (601, rows[0][1], 7), (602, [1e-300] * width, 0), (603, [1e300] * width, 0)]


def check(spark):
    for width in (24, 64):
        rows = made_up_vectors(width)
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(spark, table).collect()}
        assert got == plain_links(rows)


def test_links_equal_all_pairs(spark):
    check(spark)


def test_split_buckets_count_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 4)
    check(spark)


def test_most_close_pairs_share_a_bucket():
    rng = np.random.default_rng(0)
    a = embeddings.unit_rows(rng.normal(size=(2000, 64)))
    across = rng.normal(size=a.shape)
    across = embeddings.unit_rows(across - (across * a).sum(axis=1, keepdims=True) * a)
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * across
    keys = [embeddings.bucket_keys([v.tobytes() for v in x]) for x in (a, b)]
    assert np.mean([bool(set(x) & set(y)) for x, y in zip(*keys)]) > 0.998


def test_repeated_ids_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (None, None, 0)], "vec_id long, embedding array<float>, label int")
    got = embeddings.near_duplicate_vectors(spark, table).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in got) == [("1", 2, 1), ("1", 2, 1), ("None", 0, None), ("None", 2, 1)]
    assert embeddings.near_duplicate_vectors(spark, table.limit(0)).count() == 0
