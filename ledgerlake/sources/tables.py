"""Readers for the stored tables: landing listing, raw zones and the run ledger.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder given by
the caller. Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.schema import agree, merge_types, union_documents
from ..specs import FEEDS_BY_NAME, RAW_TABLE

log = logging.getLogger(__name__)

#: Files whose schemas the driver reads at once, where they disagree.
SCHEMA_READERS = 16

LANDING_FILES = "landing_files"
RUN_LEDGER = "run_ledger"
WAREHOUSE_FILES = "warehouse_files"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_FILES)


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_LEDGER)


def warehouse_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WAREHOUSE_FILES)


def raw_table(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_documents(spark, table_path(tables_dir, RAW_TABLE[feed]), FEEDS_BY_NAME[feed].schema)


def read_documents(spark: SparkSession, path: str, spec: T.StructType) -> DataFrame:
    """The raw rows at ``path`` as one table, also where document fields came, went or changed their type between files.

    Files whose schemas fit together are read together. Where a field has several types, those of
    ``spec`` count, and every file's values are converted to them.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except Exception as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
    log.info("files of %s disagree on field types; reading them by schema", path)
    files = spark.read.schema("file_name string").parquet(path).inputFiles()
    reader = lambda: spark.read.option("basePath", path)
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        schemas = list(pool.map(lambda file: reader().parquet(file).schema, files))
    groups: list[tuple[T.StructType, list[str]]] = []
    for schema, file in zip(schemas, files):
        for i, (known, members) in enumerate(groups):
            if agree(known, schema):
                groups[i] = merge_types(known, schema), [*members, file]
                break
        else:
            groups.append((schema, [file]))
    return union_documents([reader().schema(schema).parquet(*members) for schema, members in groups], base=spec)
