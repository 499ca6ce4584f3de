"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit distance.

A fingerprint has a bit set where over half of the text's shingle hashes have
it. Two fingerprints within ``max_bits`` differing bits are linked, and linked
texts form a component.

Candidates come from cutting the 64 bits into ``blocks`` runs: fingerprints
that differ in at most ``max_bits`` bits agree on at least ``blocks - max_bits``
runs, so each choice of that many runs is one table of buckets, and no link can be
missed. Inside a bucket the comparison is bit-sliced: the bits are stored as
planes, one 64-bit word holding one bit of 64 fingerprints, and the distances of
64 fingerprints are counted at once by carry-save bitwise counters. A word
whose 64 distances all exceed the radius is dropped from the rest of the count.

Equal fingerprints are one node, so exact copies never meet each other, and
buckets of any size are split over tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import component_stars
from ..session import new_run_dir
from ..sources.tables import read_table
from .batches import add_columns, map_cells, smallest_linked, split_cells, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CELL_ROWS = 2048


def text_fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of UTF-8 ``text``; 0 for null or a text without words.

    A-Z is lower-cased; words are runs between ASCII white space; a text of fewer
    words than ``shingle`` has its whole word sequence as the only shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    first = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, ends[size - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (signed long) in place of ``text_col``."""
    field = T.StructField("fingerprint", T.LongType(), False)
    fingerprints = lambda texts: [[text_fingerprint(t, shingle) for t in texts]]
    return add_columns(docs, [F.col(text_col).cast("binary")], [field], fingerprints, drop=(text_col,))


def close_pairs(values: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs ``(i, j)`` of one group, ``i != j``, whose values differ in at most ``max_bits`` bits.

    ``values`` holds the groups one after another, each starting at ``starts``.
    """
    n = len(values)
    size = np.diff(np.append(starts, n))
    words = (size + 63) // 64
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(starts)), size)
    slot = first_word[group] * 64 + np.arange(n) - starts[group]

    # One element per row and word of its group.
    row = np.repeat(np.arange(n), words[group])
    word = np.arange(len(row)) - np.repeat(np.cumsum(words[group]) - words[group], words[group]) + first_word[group[row]]
    lanes = np.zeros(int(words.sum()) * 64, np.uint8)
    lanes[slot] = 1
    over = ~np.packbits(lanes, bitorder="little").view("<u8")[word]
    counters = [np.zeros(len(row), np.uint64) for _ in range(max_bits.bit_length())]
    limit = [max_bits >> k & 1 for k in range(len(counters))]
    for bit in range(64):
        own = (values >> np.uint64(bit)).astype(np.uint8) & 1
        lanes[slot] = own
        plane = np.packbits(lanes, bitorder="little").view("<u8")
        carry = plane[word] ^ (np.uint64(0) - own[row].astype(np.uint64))
        # A lane already at max_bits that differs once more is over the radius.
        at_limit = carry
        for counter, one in zip(counters, limit):
            at_limit = at_limit & (counter if one else ~counter)
        over |= at_limit
        carry = carry & ~over
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        if bit % 8 == 7:
            alive = over != np.uint64(0xFFFFFFFFFFFFFFFF)
            row, word, over = row[alive], word[alive], over[alive]
            counters = [c[alive] for c in counters]
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    element, lane = np.nonzero(near)
    row_of_slot = np.zeros(len(lanes), np.int64)
    row_of_slot[slot] = np.arange(n)
    left, right = row[element], row_of_slot[word[element] * 64 + lane]
    return left[left != right], right[left != right]


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """``src, dst``: links that join all of ``nodes`` (``id, fingerprint``) within ``max_bits`` bits.

    In each bucket every node links to the smallest id it reaches there, not to
    all its neighbours; the components are the same.
    """
    blocks = blocks or max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [signed(sum(chosen)) for chosen in combinations(masks, blocks - max_bits)]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(k)).alias("key")) for i, k in enumerate(keys)])
    buckets = nodes.select("id", "fingerprint", F.explode(tables).alias("b")).select("id", "fingerprint", "b.table", "b.key")

    def compare(cells: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids = cells.column("id").to_numpy()
        left, right = close_pairs(cells.column("fingerprint").to_numpy().view("<u8"), starts, max_bits)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        to = ids[order][smallest_linked(len(ids), rank[left], rank[right])][rank]
        linked = to != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(to[linked])], names=["src", "dst"])

    cells = split_cells(buckets, ["table", "key"], "id", CELL_ROWS)
    return map_cells(cells, ["table", "key"], compare, T.StructType().add("src", "long").add("dst", "long"))


def _component_rows(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``id, text_hash, fingerprint`` of every row, and its component's row to keep as ``first`` (``no_id, id, text_hash``)."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("_text"))
    prints = stored(spark, with_fingerprint(rows, "_text", shingle), "fingerprints")
    # Rows without an id come last, so they stand for a component only when none of its rows has one.
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    nodes = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    # One id can have several texts, so each fingerprint gets a number of its own.
    nodes = stored(spark, nodes.withColumn("node", F.monotonically_increasing_id()), "fingerprint-nodes")
    links = fingerprint_links(nodes.select(F.col("node").alias("id"), "fingerprint"), max_bits)
    stars = component_stars(spark, links, new_run_dir(spark, "simhash-components"))
    grouped = nodes.join(stars.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(grouped.select("fingerprint", "component").join(first, "component").drop("component"), "fingerprint", "left")


def simhash_components(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links, the row's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Rows that repeat an id each get a row and are linked by their own texts only.
    Rows without an id are linked too; a component of such rows alone has a null id.
    """
    found = _component_rows(spark, docs, id_col, text_col, shingle, max_bits)
    return found.select(F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"))


def keep_one_per_component(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` without near-duplicates: of each component one row stays, the one with the smallest id.

    Rows are told apart by id and text, so an id with several texts keeps each
    text that has no near-duplicate elsewhere.
    """
    found = _component_rows(spark, docs, id_col, text_col, shingle, max_bits)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    extra = found.where(~stays).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    kept = docs.withColumn("_same", F.xxhash64(text_col))
    kept = kept.join(extra, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_same") == F.col("_hash")), "left_anti")
    return kept.dropDuplicates([id_col, "_same"]).drop("_same")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate component."""
    found = simhash_components(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
