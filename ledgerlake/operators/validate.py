"""Required-field validation and the valid / quarantine split.

A document is valid when every required dotted path is non-null. Paths are
resolved against the nested schema (a null parent makes the leaf null); a path
absent from the schema is looked up in the whole document's text where rows carry
it, and fails every other row; empty strings pass. The ``valid``
predicate is a plain conjunction of ``IS NOT NULL`` terms so Catalyst can push
it into the Parquet scan; ``missing_fields`` names the failing paths in rule order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.paths import path_type, resolve

ROOT = "raw_data"
#: Column with the document's full JSON text.
WHOLE = "document"


def missing_terms(df: DataFrame, required: tuple[str, ...] | list[str], root: str = ROOT) -> list[tuple[str, Column]]:
    """``(path, is_missing)`` per required path, in rule order."""
    root_type = df.schema[root].dataType
    terms = []
    for p in required:
        if path_type(root_type, p) is not None and _crosses_array(root_type, p):
            raise ValueError(f"required path {p!r} runs through an array")
        c = resolve(F.col(root), root_type, p)
        if c is None and WHOLE in df.columns:
            c = F.try_variant_get(F.try_parse_json(WHOLE), f"$.{p}", "string")
        terms.append((p, F.lit(True) if c is None else c.isNull()))
    return terms


def _crosses_array(root_type: T.DataType, path: str) -> bool:
    parts = path.split(".")
    return any(isinstance(path_type(root_type, ".".join(parts[:i])), T.ArrayType) for i in range(1, len(parts)))


def valid_predicate(df: DataFrame, required, root: str = ROOT) -> Column:
    terms = missing_terms(df, required, root)
    if not terms:
        return F.lit(True)
    return ~reduce(or_, [m for _, m in terms])


def missing_fields(df: DataFrame, required, root: str = ROOT) -> Column:
    terms = missing_terms(df, required, root)
    if not terms:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(m, F.lit(p)) for p, m in terms]), lambda x: x.isNotNull())


def with_required_check(df: DataFrame, required, root: str = ROOT) -> DataFrame:
    """Adds ``valid BOOLEAN`` and ``missing_fields ARRAY<STRING>``."""
    return df.withColumns(
        {"valid": valid_predicate(df, required, root), "missing_fields": missing_fields(df, required, root)}
    )


def split_valid(df: DataFrame, required, root: str = ROOT) -> tuple[DataFrame, DataFrame]:
    """Disjoint valid and invalid parts that together cover ``df``."""
    ok = valid_predicate(df, required, root)
    return df.where(ok), df.where(~ok)


def quarantine_reason(feed_label: str) -> Column:
    """``Missing fields in <label> for date <yyyymmdd>`` for the row's ``ref_date``."""
    return F.concat(F.lit(f"Missing fields in {feed_label} for date "), F.date_format("ref_date", "yyyyMMdd"))
