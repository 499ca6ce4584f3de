"""Marts that are kept up to date by what changed, instead of being built anew.

Each version of a kept mart is stored with the list of landed files it was made from. A refresh
compares that list with the files that count now: files that landed since, and files
that were replaced. Only the keys found in those files are computed again, from all of
their rows; the rows of all other keys are taken over as they are. Late files and replaced ones
therefore give the same table as building it anew, and a refresh without changes does nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.lake import Lake, union_all
from ..specs import FeedSpec
from .jobs import committed_raw

FILE = ["feed", "ref_date", "load_id", "file_name"]


@dataclass(frozen=True)
class KeptMart:
    """A mart with one or more rows per ``key``.

    ``facts`` turns raw rows of each of ``feeds`` into tables with a column ``key``; ``merge`` turns those
    tables into the mart's rows. A key's mart rows may depend on nothing but its facts.
    """

    name: str
    key: str
    feeds: tuple[FeedSpec, ...]
    facts: Callable[..., list[DataFrame]]
    merge: Callable[..., DataFrame]


def counting_files(lake: Lake, mart: KeptMart) -> DataFrame:
    """The landed files whose rows count: ``feed, ref_date, load_id, file_name``."""
    parts = [committed_raw(lake, f, FILE[1:]).distinct().select(F.lit(f.name).alias("feed"), *FILE[1:]) for f in mart.feeds]
    return union_all(parts)


def refresh(lake: Lake, mart: KeptMart, files: DataFrame | None = None) -> DataFrame:
    """Brings ``mart`` up to date with ``files`` (default: all that count) and publishes it.

    Returns the keys that were computed again.
    """
    files = lake.fix(counting_files(lake, mart) if files is None else files.select(*FILE), "files")

    def facts(chosen: DataFrame) -> list[DataFrame]:
        rows = [lake.raw(f.name).join(chosen.where(F.col("feed") == f.name), FILE[1:], "left_semi") for f in mart.feeds]
        return mart.facts(*rows)

    known = lake.last_published(f"{mart.name}_files")
    before = lake.last_published(mart.name)
    gone = None if known is None else known.join(files, FILE, "left_anti")
    # A compaction leaves out replaced files, so their keys can no longer be told.
    lost = gone is not None and any(lake.compactions(f.name) for f in mart.feeds) and not gone.isEmpty()
    if known is None or before is None or lost:
        keys = union_all([t.select(mart.key) for t in facts(files)]).distinct()
        lake.publish(mart.name, mart.merge(*facts(files)))
    else:
        changed = lake.fix(files.join(known, FILE, "left_anti").unionByName(gone), "changed-files")
        if changed.isEmpty():
            return before.select(mart.key).limit(0)
        # A key without any row left is not computed again, and so leaves the mart.
        keys = lake.fix(union_all([t.select(mart.key) for t in facts(changed)]).distinct(), "changed-keys")
        touched = [t.join(keys, mart.key, "left_semi") for t in facts(files)]
        lake.publish(mart.name, before.join(keys, mart.key, "left_anti").unionByName(mart.merge(*touched)))
    # Stored last: after a stop before this, the next refresh computes the same keys once more.
    lake.publish(f"{mart.name}_files", files)
    return keys


def differences(keys: DataFrame, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """How the rows of ``keys`` differ between two versions of a mart with one row per ``key``.

    Rows of ``after`` with ``change`` (``added``, ``updated`` or ``removed``) and ``changed_columns``.
    A row that is missing counts as null in all columns.
    """
    columns = sorted(c for c in after.columns if c != key)
    old = before.join(keys, key, "left_semi").select(key, F.struct(*columns).alias("old"))
    new = after.join(keys, key, "left_semi").select(key, F.struct(*columns).alias("new"))
    both = old.join(new, key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("updated")
    found = both.select(key, change.alias("change"), F.array_compact(F.array(*differs)).alias("changed_columns"), "new.*")
    return found.where((F.col("change") != "updated") | (F.size("changed_columns") > 0))
