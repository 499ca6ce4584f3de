"""As-of lookup of dates: the last known date before, or the first after, each asked one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_dates(asked: DataFrame, known: DataFrame, key: str, earlier: bool) -> DataFrame:
    """``key, ref_date, found``: for each asked date the nearest known one not after it (or not before it).

    Both sides have ``key`` and ``ref_date``. They are reduced to one row per key
    and date first, so a key never has more rows than there are dates.
    """
    both = asked.select(key, "ref_date", F.lit(True).alias("asked"), F.lit(None).cast("date").alias("known")).unionByName(
        known.select(key, "ref_date", F.lit(False).alias("asked"), F.col("ref_date").alias("known"))
    )
    dates = both.where(F.col(key).isNotNull()).groupBy(key, "ref_date").agg(F.bool_or("asked").alias("asked"), F.max("known").alias("known"))
    window = Window.partitionBy(key).orderBy("ref_date")
    if earlier:
        found = F.max("known").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        found = F.min("known").over(window.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return dates.withColumn("found", found).where("asked").select(key, "ref_date", "found")
