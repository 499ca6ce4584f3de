"""Arrow batches in and out of the Python parts of the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import new_run_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Used where several later steps read a costly result, and to cut lineage: a
    lost executor rereads files instead of repeating the work.
    """
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Frees the disks of finished steps before a step that needs much room.

    Spark deletes their shuffle files only when the driver happens to collect garbage.
    """
    spark.sparkContext._jvm.System.gc()


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for b in batches:
        for start in range(0, b.num_rows, rows):
            yield b.slice(start, rows)


def add_columns(
    df: DataFrame, inputs: list[Column], fields: list[T.StructField], compute: Callable, drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with ``fields`` added, computed from the ``inputs`` of one Arrow batch at a time.

    ``compute`` takes one list of Python values per input and returns one list
    or array per field. Columns named in ``drop`` or like a new field do not return
    from Python. Select the needed columns first: the rest of ``df`` travels along.
    """
    gone = {name.lower() for name in drop} | {f.name.lower() for f in fields}
    keep = [f for f in df.schema.fields if f.name.lower() not in gone]
    n_keep = len(keep)
    names = [f.name for f in keep + fields]
    types = list(to_arrow_schema(T.StructType(fields)).types)
    sent = df.select(*[df[f"`{f.name}`"] for f in keep], *[c.alias(f"_input{i}") for i, c in enumerate(inputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            found = compute(*[b.column(i).to_pylist() for i in range(n_keep, b.num_columns)])
            added = [pa.array(x, t) for x, t in zip(found, types)]
            yield pa.RecordBatch.from_arrays([b.column(i) for i in range(n_keep)] + added, names=names)

    return sent.mapInArrow(run, T.StructType(keep + fields))


def split_cells(rows: DataFrame, keys: list[str], salt: str, cell_rows: int) -> DataFrame:
    """Deals each bucket of ``rows`` into cells, so that any two rows of a bucket share exactly one cell to meet in.

    A bucket (equal ``keys``) of up to ``cell_rows`` rows is one cell. A larger
    one is split into parts by a hash of ``salt``, and every pair of parts becomes
    a cell ``(_lo, _hi)``; ``_second`` marks the rows of the higher part there. Buckets
    of a single row have no pairs and are left out. Comparing rows of different
    parts in cells with ``_lo < _hi``, and all rows where ``_lo = _hi``, meets every
    pair once, while no task has to hold a whole bucket.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / F.lit(cell_rows)).cast("int")
    dealt = (
        rows.join(sizes, keys)
        .withColumn("_parts", parts)
        .withColumn("_own", F.pmod(F.xxhash64(salt), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    )
    return dealt.select(
        *rows.columns,
        F.least("_own", "_other").alias("_lo"),
        F.greatest("_own", "_other").alias("_hi"),
        (F.col("_own") > F.col("_other")).alias("_second"),
    )


def map_cells(cells: DataFrame, keys: list[str], compute: Callable, schema: T.StructType, tile_rows: int = 4096) -> DataFrame:
    """Applies ``compute`` to tiles of whole cells made by :func:`split_cells`.

    ``compute(table, starts)`` gets a pyarrow table whose rows are sorted by cell,
    and the row number at which each cell starts; it returns a record batch of
    ``schema`` or None. Small cells share a tile, which spares a call per cell.
    """
    by = [*keys, "_lo", "_hi"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def tiles(table: pa.Table, last: bool):
            n = table.num_rows
            change = np.zeros(n, bool)
            change[:1] = True
            for c in by:
                column = table.column(c).combine_chunks()
                change[1:] |= ~np.asarray(pc.equal(column[1:], column[:-1]).fill_null(True)) if n > 1 else False
            starts = np.append(np.flatnonzero(change), n)
            end = len(starts) - 1 if last else len(starts) - 2
            i = 0
            while i < end:
                j = max(i + 1, int(np.searchsorted(starts, starts[i] + tile_rows, "right")) - 1)
                j = min(j, end)
                done = compute(table.slice(starts[i], starts[j] - starts[i]), starts[i:j] - starts[i])
                if done is not None and done.num_rows:
                    yield done
                i = j
            held[:] = [] if last else [table.slice(starts[end])]

        for b in batches:
            held.append(pa.Table.from_batches([b]))
            if sum(t.num_rows for t in held) >= tile_rows:
                yield from tiles(pa.concat_tables(held), False)
        if sum(t.num_rows for t in held):
            yield from tiles(pa.concat_tables(held), True)

    return cells.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows ``0..n-1`` linked by ``left[i] - right[i]``, the smallest row reachable from each."""
    label = np.arange(n)
    while True:
        best = label.copy()
        np.minimum.at(best, left, label[right])
        np.minimum.at(best, right, label[left])
        best = best[best]
        if np.array_equal(best, label):
            return label
        label = best
