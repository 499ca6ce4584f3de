"""Flatten nested documents into warehouse tables by a column mapping.

A table without an array is a single projection (one row per document). A
table with an array explodes it: one row per element, where element paths
resolve against the element and other paths repeat the parent's value. A null
or empty array gives no rows; a null element gives one row of null element
columns. Parent columns are projected before the explode so nested-schema
pruning reads only the mapped leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import array_element_type, resolve, resolve_or_null
from ..specs import TableSpec

ROOT = "raw_data"
LINEAGE = ("ref_date", "load_id", "load_timestamp")


def _element_column(elem_type, path: str, dtype):
    if path == "":
        return F.col("_e") if elem_type is not None else F.lit(None).cast(dtype)
    return resolve_or_null(F.col("_e"), elem_type, path, dtype)


def flatten(df: DataFrame, table: TableSpec, keep: tuple[str, ...] = LINEAGE, root: str = ROOT) -> DataFrame:
    """Rows of ``table`` from documents in column ``root``, prefixed by ``keep`` columns."""
    root_type = df.schema[root].dataType
    if table.explode is None:
        cols = [resolve_or_null(F.col(root), root_type, c.path, c.dtype).alias(c.alias) for c in table.columns]
        return df.select(*keep, *cols)

    elem_type = array_element_type(root_type, table.explode)
    array_col = resolve(F.col(root), root_type, table.explode) if elem_type is not None else None
    parents = {
        f"_p{i}": resolve_or_null(F.col(root), root_type, c.path, c.dtype)
        for i, c in enumerate(table.columns)
        if not c.on_element
    }
    if array_col is None:
        # Absent array: no child rows, but the table keeps its schema.
        base = df.select(*keep, *[v.alias(k) for k, v in parents.items()], F.lit(None).alias("_e")).where(F.lit(False))
    else:
        base = df.select(*keep, *[v.alias(k) for k, v in parents.items()], F.explode(array_col).alias("_e"))
    cols = []
    for i, c in enumerate(table.columns):
        if c.on_element:
            cols.append(_element_column(elem_type, c.element_path, c.dtype).alias(c.alias))
        else:
            cols.append(F.col(f"_p{i}").alias(c.alias))
    return base.select(*keep, *cols)


def element_count(df: DataFrame, array_path: str, root: str = ROOT):
    """Size of the array at ``array_path`` (null elements count); 0 when null or absent."""
    root_type = df.schema[root].dataType
    if array_element_type(root_type, array_path) is None:
        return F.lit(0).cast("bigint")
    arr = resolve(F.col(root), root_type, array_path)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")
