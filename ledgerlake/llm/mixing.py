"""Mixing sources to target weights by nested Pfair schedules.

Each source's documents are cut into blocks. Two sources share the slots of the mix by
Pfair windows: with weight ``w``, block ``k`` is due at slot ``(k + 1/2) / w``, rounded so
that the two never claim the same slot. More sources are paired like the leaves of a
Huffman tree: the two lightest share the slots of one joint source, and so on up to the
whole mix. Rounding errors shrink on the way down the tree, so at any point of the mix
each source is less than two blocks away from its exact target share, however long the
mix is.

Each document computes its own slot from its number within its source and the source's
path in the tree. That number comes from counts of small hash buckets; no source is
ever sorted or numbered in one task.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table

#: A source without a weight gets one slot in this many.
CYCLE_SLOTS = 1000
#: Weights are whole numbers of this fraction of the mix, fine enough for 10^12 blocks.
UNITS = 1 << 40
BLOCK_ROWS = 16
#: Default weights are the sources' sizes to this power, which lifts small sources.
SIZE_POWER = 0.5
#: Hash buckets in which the documents of a source are numbered.
BUCKETS = 4096

PATH = T.ArrayType(T.StructType().add("total", "decimal(14,0)").add("share", "decimal(14,0)").add("first", "integer"))


def source_weights(sizes: DataFrame, weights: DataFrame | None) -> DataFrame:
    """``source, weight`` of each source in ``sizes`` (``source, size``); null without a positive weight."""
    if weights is None:
        return sizes.select("source", F.pow("size", F.lit(SIZE_POWER)).alias("weight"))
    named = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").cast("double").alias("weight"))
    weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left")
    return weighted.select("source", F.when(F.col("weight") > 0, F.col("weight")).alias("weight"))


def tree_paths(weights: list[float | None], cycle_slots: int = CYCLE_SLOTS) -> list[list[tuple[int, int, int]]]:
    """For each source the steps from its leaf to the root: ``(total, share, first)``.

    ``total`` is the weight of a pair, ``share`` that of the side the source is on, and
    ``first`` is 1 for the side that takes a slot both could claim.
    """
    total = sum(w or 0.0 for w in weights) or 1.0
    heap = [(max(1, round((w / total if w else 1 / cycle_slots) * UNITS)), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, tuple[int, int, int]]] = {}
    node = len(weights)
    while len(heap) > 1:
        (light, a), (heavy, b) = heapq.heappop(heap), heapq.heappop(heap)
        above[a], above[b] = (node, (light + heavy, light, 0)), (node, (light + heavy, heavy, 1))
        heapq.heappush(heap, (light + heavy, node))
        node += 1
    paths = []
    for i in range(len(weights)):
        path = []
        while i in above:
            i, step = above[i]
            path.append(step)
        paths.append(path)
    return paths


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
    cycle_slots: int = CYCLE_SLOTS,
) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_offset``, in that order: the mixed corpus.

    ``weights`` (``source, weight``) gives the targets; without it they follow the sources'
    sizes. A source without a weight still gets one slot in ``cycle_slots``, and a null source is a
    source of its own. Every row is placed once: when a source has run out, its later slots stay
    empty and the others go on in their proportions. Within a source the order is that of a
    hash of the id; rows that repeat an id follow each other in any order.
    """
    keyed = docs.select(
        *[c for c in docs.columns if c not in ("mix_slot", "mix_offset")],
        F.col(source_col).alias("_source"),
        F.xxhash64(id_col).alias("_hash"),
    ).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    counts = keyed.groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(F.col("_source").alias("source")).agg(F.sum("n").alias("size"))
    found = source_weights(sizes, weights).orderBy("source").collect()
    steps = [[(Decimal(t), Decimal(w), first) for t, w, first in path] for path in tree_paths([r.weight for r in found], cycle_slots)]
    schema = T.StructType([T.StructField("_t", docs.schema[source_col].dataType), T.StructField("_path", PATH)])
    paths = docs.sparkSession.createDataFrame([(r.source, path) for r, path in zip(found, steps)], schema)

    # At most BUCKETS rows a source, however large it is.
    earlier = F.sum("n").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("n")
    starts = counts.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), earlier.alias("_start"))
    same = F.col("_source").eqNullSafe(F.col("_s"))
    numbered = keyed.withColumn("_own", F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_hash", id_col)) - 1)
    number = F.col("_start") + F.col("_own")
    numbered = numbered.join(starts, same & (F.col("_bucket") == F.col("_b"))).withColumn("_block", F.floor(number / block_rows))

    def slot_above(block, step):
        """The slot that a block of one side of a pair takes among the pair's slots."""
        half = (block * 2 + 1).cast("decimal(20,0)") * step["total"] - step["first"]
        return F.call_function("div", half, step["share"] * 2)

    placed = numbered.join(F.broadcast(paths), F.col("_source").eqNullSafe(F.col("_t")))
    slot = F.aggregate("_path", F.col("_block").cast("long"), slot_above)
    kept = [c for c in docs.columns if c not in ("mix_slot", "mix_offset")]
    return placed.select(*kept, slot.alias("mix_slot"), (number % block_rows).alias("mix_offset")).orderBy("mix_slot", "mix_offset")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in mixed order, with their slot and place in it."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
