"""Shards of near-equal size that keep groups of rows together.

Longest-processing-time scheduling: the groups, largest first, go one by one to the
shard with the least in it, which a heap finds. Only groups of more than a fixed share of all
data are scheduled by themselves; all others are first bundled by a hash, so that the
schedule has a bounded number of entries however many groups there are. Shards then differ by
about one bundle at most, unless a single group is larger than a whole shard should be.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import stored

#: Bundles per shard; also a group of more than one such part of all data is scheduled by itself.
BUNDLES = 1024


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: in descending order, each goes to the least loaded shard, the lowest of equals."""
    heap = [(0, shard) for shard in range(shards)]
    heapify(heap)
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        chosen[i] = shard
        heapreplace(heap, (load + sizes[i], shard))
    return chosen


def balance_shards(spark: SparkSession, docs: DataFrame, group: Column, size: Column, shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Rows of equal ``group`` share a shard; a null group is a group like any other. ``size`` is a
    row's size, a null counts as 0. Every row gets a place, repeated rows included. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.xxhash64(group).alias("grp"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(spark, rows, "shard-rows")

    groups = rows.groupBy("grp").agg(F.sum("size").alias("size"))
    parts = shards * BUNDLES
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("grp", F.lit(parts))
    # At most ``parts`` groups can each hold more than one of ``parts`` equal parts.
    entries = groups.groupBy(F.when(F.col("size") > total // parts, F.col("grp")).alias("grp"), bundle.alias("bundle"))
    entries = entries.agg(F.sum("size").alias("size")).orderBy("grp", "bundle").collect()
    chosen = list(zip(entries, least_loaded([e.size for e in entries], shards)))
    own = spark.createDataFrame([(e.grp, s) for e, s in chosen if e.grp is not None], "grp long, _own int")
    bundled = spark.createDataFrame([(e.bundle, s) for e, s in chosen if e.grp is None], "_bundle long, _shared int")
    rows = rows.join(F.broadcast(own), "grp", "left").join(F.broadcast(bundled), bundle == F.col("_bundle"), "left")
    rows = rows.select("row", "place", F.coalesce("_own", "_shared").alias("shard"))

    # Numbered per shard and part of the stored rows, so that no task holds a whole shard.
    rows = rows.withColumn("part", F.shiftright("place", 33))
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return rows.withColumn("within", within).join(first, ["shard", "part"]).select("row.*", "shard", (F.col("first") + F.col("within")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the rows of :func:`balance_shards` as one folder ``shard=<n>`` per shard, in the order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes; equal texts share a shard.

    Documents are grouped by their text's checksum, so different texts that happen to share
    one also stay together. A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    found = balance_shards(spark, docs, F.col("text_crc32"), F.col("size"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
