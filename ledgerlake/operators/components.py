"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: every node's larger neighbours
are linked to its smallest neighbour, then its smaller neighbours are. The
edge list never grows, chains shorten by a constant factor each round, and the
result is a star per component whose centre is the smallest id. The loop ends
when a round changes nothing; there is no limit on rounds.

A hub's edges are joined with that hub's minimum by an inner join whose large
partitions Spark can split, and minima and distinct edges are aggregated
before they shuffle. Each round's edges are written to Parquet in a shared
folder and read back, which cuts the lineage: a lost executor recomputes one
round, not the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _linked_to_minimum(neighbours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``u, v, m`` with ``m`` the smallest of ``u`` and its neighbours ``v``; and ``u, m`` alone."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return neighbours.join(smallest, "u"), smallest


def _content(edges: DataFrame) -> tuple[int, int | None]:
    """Count and order-free hash of a set of edges; equal sets give equal values."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def component_stars(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``id, component`` for every node that has an edge and is not its component's smallest id."""
    edges = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    before, round_no = None, 0
    while True:
        path = os.path.join(work_dir, f"round={round_no}")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = _content(edges)
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before, round_no = now, round_no + 1

        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, _ = _linked_to_minimum(both_ways)
        large = large.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small, centres = _linked_to_minimum(large)
        edges = (
            small.where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(centres.select("u", F.col("m").alias("v")))
            .distinct()
        )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``id, component`` for every node, ``component`` being the smallest id in its component.

    ``nodes`` has one column ``id`` (isolated nodes allowed); ``edges`` has
    ``src`` and ``dst``. Null ids are ignored.
    """
    stars = component_stars(spark, edges, work_dir)
    ends = stars.select("id").unionByName(stars.select(F.col("component").alias("id")))
    ids = nodes.select("id").unionByName(ends).where(F.col("id").isNotNull()).distinct()
    return ids.join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
