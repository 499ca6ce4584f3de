"""Near-duplicate embeddings of the same label, found by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms, and the
nearest axis (the largest component and its sign) is its hash; two such turns make
the key of one table. Each vector also enters the buckets of its next-nearest axes
(multiprobe), so few tables find nearly all close pairs. Pairs that meet in a bucket
are verified by their exact cosine, and verified pairs form components.

The number of links is counted afterwards inside each component, where every pair
meets exactly once. Equal vectors are one node with a count, and large buckets and
components are split over tasks, so no pair list is ever written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import component_stars
from ..session import new_run_dir
from ..sources.tables import read_table
from .batches import add_columns, map_cells, smallest_linked, split_cells, stored

MIN_COSINE = 0.98
TABLES = 8
#: Next-nearest axes tried for either half of a key.
PROBES = 2
CELL_ROWS = 2048
SEED = 11


def usable(vector: list[float] | None) -> bytes | None:
    """``vector`` as packed doubles; None if it is null, zero or has null or non-finite components."""
    if not vector or any(x is None for x in vector):
        return None
    v = np.array(vector, np.float64)
    return (v + 0.0).tobytes() if np.isfinite(v).all() and v.any() else None


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, by their largest component first, so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(units: np.ndarray, turn: int, count: int) -> np.ndarray:
    """For each row the ``count`` nearest signed axes after random turn number ``turn``, nearest first."""
    width = max(2, 1 << (units.shape[1] - 1).bit_length())
    signs = np.random.default_rng([SEED, turn, width]).choice([-1.0, 1.0], (3, width))
    x = np.zeros((len(units), width))
    x[:, : units.shape[1]] = units
    for s in signs:
        x = hadamard(x * s)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :count]
    return axes * 2 + (np.take_along_axis(x, axes, 1) < 0)


def bucket_keys(vectors: list[bytes], tables: int = TABLES, probes: int = PROBES) -> list[list[int]]:
    """Keys of all buckets each packed vector enters: its own and the probed ones of every table."""
    keys: list[list[int]] = [[] for _ in vectors]
    by_width: dict[int, list[int]] = {}
    for i, v in enumerate(vectors):
        by_width.setdefault(len(v), []).append(i)
    for rows in by_width.values():
        units = unit_rows(np.stack([np.frombuffer(vectors[i]) for i in rows]))
        for table in range(tables):
            first, second = (nearest_axes(units, 2 * table + k, probes + 1) for k in (0, 1))
            chosen = [(0, 0), *((0, p) for p in range(1, second.shape[1])), *((p, 0) for p in range(1, first.shape[1]))]
            found = np.stack([(table << 48) + (first[:, a] << 24) + second[:, b] for a, b in chosen], axis=1)
            for i, own in zip(rows, found.tolist()):
                keys[i] += own
    return keys


def _close(cells: pa.Table, start: int, end: int, min_cosine: float) -> np.ndarray:
    """Boolean matrix of the rows ``start..end`` with equal label and width and a cosine of at least ``min_cosine``."""
    packed = cells.column("vector").slice(start, end - start).to_pylist()
    labels = cells.column("label").slice(start, end - start).to_numpy(zero_copy_only=False)
    widths = np.array([len(p) for p in packed])
    close = np.zeros((len(packed), len(packed)), bool)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        units = unit_rows(np.stack([np.frombuffer(packed[i]) for i in rows]))
        close[np.ix_(rows, rows)] = units @ units.T >= min_cosine
    return close & (labels[:, None] == labels[None, :])


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    A row whose label is null, or whose vector is null, zero or holds null or
    non-finite components, links with nothing. Rows that repeat an id are linked
    like any others and each get a row; a row without an id can't stand for its
    component, and is its own (null) one if it links with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("_v"))
    packed = add_columns(rows, [F.col("_v")], [T.StructField("vector", T.BinaryType())], lambda vs: [list(map(usable, vs))], drop=("_v",))
    packed = packed.withColumn("vector", F.when(F.col("label").isNotNull(), F.col("vector")))
    packed = stored(spark, packed, "vectors")
    classes = packed.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    # Ids may repeat or be null, so each class gets a number of its own.
    classes = stored(spark, classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    keyed = add_columns(
        classes.select("node", "label", "vector"),
        [F.col("vector")],
        [T.StructField("keys", T.ArrayType(T.LongType()))],
        lambda vs: [bucket_keys(vs, tables, probes)] if vs else [[]],
    )
    buckets = keyed.select("node", "label", "vector", F.explode("keys").alias("key"))
    edge = T.StructType().add("src", "long").add("dst", "long")

    def link(cells: pa.Table, starts: np.ndarray) -> pa.RecordBatch | None:
        nodes = cells.column("node").to_numpy()
        to = nodes.copy()
        for start, end in zip(starts, np.append(starts[1:], cells.num_rows)):
            left, right = np.nonzero(np.triu(_close(cells, start, end, min_cosine), 1))
            if len(left):
                to[start:end] = nodes[start:end][smallest_linked(end - start, left, right)]
        linked = to != nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(to[linked])], names=["src", "dst"])

    cells = split_cells(buckets, ["label", "key"], "node", CELL_ROWS)
    stars = component_stars(spark, map_cells(cells, ["label", "key"], link, edge), new_run_dir(spark, "vector-components"))
    members = stored(spark, stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct()), "vector-members")
    grouped = classes.join(members.select(F.col("id").alias("node"), "component"), "node")

    def count(cells: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        copies = cells.column("copies").to_numpy()
        second = cells.column("_second").to_numpy(zero_copy_only=False)
        split = (cells.column("_lo").to_numpy() < cells.column("_hi").to_numpy())
        links = np.zeros(cells.num_rows, np.int64)
        for start, end in zip(starts, np.append(starts[1:], cells.num_rows)):
            close = _close(cells, start, end, min_cosine)
            np.fill_diagonal(close, False)
            if split[start]:
                close &= second[start:end, None] != second[None, start:end]
            links[start:end] = close @ copies[start:end]
        return pa.RecordBatch.from_arrays([cells.column("node").combine_chunks(), pa.array(links)], names=["node", "links"])

    cells = split_cells(grouped.select("component", "node", "label", "vector", "copies"), ["component"], "node", CELL_ROWS)
    counted = map_cells(cells, ["component"], count, T.StructType().add("node", "long").add("links", "long"))
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))

    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    found = grouped.select("node", "component").join(smallest, "component").join(links, "node").select("node", "smallest", "links")
    known = classes.join(found, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
    )
    linked = packed.where("vector is not null").join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = packed.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates with its label, and its component."""
    return near_duplicate_vectors(spark, read_table(spark, tables_dir, "embeddings"))
