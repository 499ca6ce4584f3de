"""Unite nested document schemas by field name.

Loads of one feed drift: a later load adds a field, an earlier one lacks it,
a producer sends a number as text. ``merge_types`` builds one nested type
holding every field of every load (the first type wins a leaf conflict, so
pass the feed spec's schema first), and ``conform`` rewrites a column of one
load into that type: absent fields become nulls, differing leaves are
converted with ``try_cast``, structs and arrays are rebuilt field by field
(arrays with ``transform``). All of it is built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.paths import field_of


def merge_types(first: T.DataType, second: T.DataType) -> T.DataType:
    """Union of two nested types by field name; ``first`` wins conflicting leaves."""
    if isinstance(first, T.StructType) and isinstance(second, T.StructType):
        fields = []
        for f in first.fields:
            other = field_of(second, f.name)
            fields.append(T.StructField(f.name, f.dataType if other is None else merge_types(f.dataType, other.dataType), True))
        for f in second.fields:
            if field_of(first, f.name) is None:
                fields.append(T.StructField(f.name, f.dataType, True))
        return T.StructType(fields)
    if isinstance(first, T.ArrayType) and isinstance(second, T.ArrayType):
        return T.ArrayType(merge_types(first.elementType, second.elementType), True)
    return first


def agree(first: T.DataType, second: T.DataType) -> bool:
    """Whether the two nested types give every field that both have the same type."""
    if isinstance(first, T.StructType) and isinstance(second, T.StructType):
        shared = [(f, field_of(second, f.name)) for f in first.fields]
        return all(other is None or agree(f.dataType, other.dataType) for f, other in shared)
    if isinstance(first, T.ArrayType) and isinstance(second, T.ArrayType):
        return agree(first.elementType, second.elementType)
    return first == second


def conform(c: Column, actual: T.DataType, target: T.DataType) -> Column:
    """``c`` (of type ``actual``) rewritten into ``target``."""
    if actual == target:
        return c
    if isinstance(target, T.StructType):
        if not isinstance(actual, T.StructType):
            return F.lit(None).cast(target)
        fields = []
        for f in target.fields:
            af = field_of(actual, f.name)
            value = F.lit(None).cast(f.dataType) if af is None else conform(c.getField(af.name), af.dataType, f.dataType)
            fields.append(value.alias(f.name))
        return F.when(c.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(c, lambda e: conform(e, actual.elementType, target.elementType))
    if isinstance(actual, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c) if isinstance(target, T.StringType) else F.lit(None).cast(target)
    if isinstance(actual, T.StringType) and isinstance(target, T.LongType):
        c = digits_only(c)
    return c.try_cast(target)


def digits_only(text: Column) -> Column:
    """``text`` if it is made up of ASCII digits; else null."""
    return F.when(text.rlike("^[0-9]+\\z"), text)


def union_documents(frames: list[DataFrame], column: str = "raw_data", base: T.DataType | None = None) -> DataFrame:
    """Union frames by column name, uniting their ``column`` document schemas.

    ``base`` (typically the feed spec's schema) is merged first, so its leaf
    types win. Other columns are matched by name; a missing one is null.
    """
    target = reduce(merge_types, [f.schema[column].dataType for f in frames], base) if base is not None else reduce(
        merge_types, [f.schema[column].dataType for f in frames]
    )
    shaped = [f.withColumn(column, conform(F.col(column), f.schema[column].dataType, target)) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), shaped)
