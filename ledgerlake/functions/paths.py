"""Resolve dotted document paths against a nested Spark schema.

Documents drift: a field may be missing from one batch's schema, or a parent
inferred as a string because it was null everywhere. A path is therefore
resolved segment by segment against the actual ``StructType``; a segment that
is not found, or whose parent is not a struct, makes the path absent, and an
absent path yields a typed null instead of an analysis error. Names match
case-insensitively, as Spark's resolver does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_of(struct: T.DataType, name: str) -> T.StructField | None:
    """The field of ``struct`` called ``name`` (exact match first, then case-insensitive)."""
    if not isinstance(struct, T.StructType):
        return None
    for f in struct.fields:
        if f.name == name:
            return f
    lowered = [f for f in struct.fields if f.name.lower() == name.lower()]
    return lowered[0] if len(lowered) == 1 else None


def path_type(root_type: T.DataType, path: str) -> T.DataType | None:
    """Data type at ``path`` under ``root_type``, or None when the path is absent."""
    current = root_type
    for segment in path.split("."):
        f = field_of(current, segment)
        if f is None:
            return None
        current = f.dataType
    return current


def resolve(root: Column, root_type: T.DataType, path: str) -> Column | None:
    """Column for ``path`` under ``root``; None when the schema lacks the path.

    A null parent gives a null leaf, which is what struct field access does.
    """
    current, current_type = root, root_type
    for segment in path.split("."):
        f = field_of(current_type, segment)
        if f is None:
            return None
        current, current_type = current.getField(f.name), f.dataType
    return current


def resolve_or_null(root: Column, root_type: T.DataType, path: str, dtype: T.DataType | None) -> Column:
    """Like :func:`resolve`, but an absent path becomes a null of ``dtype``.

    When the found type differs from ``dtype`` the value is converted with
    ``try_cast``, so drifted text such as ``"12"`` becomes 12 and junk becomes null.
    """
    found = resolve(root, root_type, path)
    if found is None:
        return F.lit(None).cast(dtype or T.StringType())
    if dtype is None or path_type(root_type, path) == dtype:
        return found
    if isinstance(dtype, T.StringType) and isinstance(path_type(root_type, path), (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(found)
    return found.try_cast(dtype)


def array_element_type(root_type: T.DataType, path: str) -> T.DataType | None:
    """Element type of the array at ``path``; None when absent or not an array."""
    t = path_type(root_type, path)
    return t.elementType if isinstance(t, T.ArrayType) else None
