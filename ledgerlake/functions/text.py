"""Unicode name keys for matching company names.

Spark has no built-in Unicode normalization (NFKC) or full case folding
(``lower`` maps ``ß`` to itself, case folding maps it to ``ss``), so these two
small helpers run as vectorized pandas UDFs: Arrow batches in, one string
operation per value, Arrow batches out. Everything around them stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so the UDFs work
# on executors where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_value(name: str | None) -> str | None:
    """NFKC form, case folded, trimmed, inner white space runs collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def folded_value(name: str | None) -> str | None:
    """Trimmed of white space and case folded."""
    if name is None:
        return None
    return name.strip().casefold()


def skeleton_value(name: str | None) -> str | None:
    """Letters and digits only, accents removed, case folded: a loose key for near-identical names."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", unicodedata.normalize("NFKC", name).casefold())
    kept = "".join(ch for ch in decomposed if ch.isalnum() and not unicodedata.combining(ch))
    return kept or None


@F.pandas_udf(StringType())
def _name_key(s: pd.Series) -> pd.Series:
    return s.map(name_key_value, na_action="ignore")


@F.pandas_udf(StringType())
def _folded(s: pd.Series) -> pd.Series:
    return s.map(folded_value, na_action="ignore")


@F.pandas_udf(StringType())
def _skeleton(s: pd.Series) -> pd.Series:
    return s.map(skeleton_value, na_action="ignore")


def name_key(c: Column) -> Column:
    return _name_key(c)


def folded(c: Column) -> Column:
    return _folded(c)


def skeleton(c: Column) -> Column:
    return _skeleton(c)
