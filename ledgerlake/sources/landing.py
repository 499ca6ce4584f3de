"""The landing folder as a table: listing, file-name parsing and document parsing.

A landing listing has one row per folder entry: ``path`` (folder-relative),
``file_name``, ``modified_at``, ``size_bytes`` and the text ``content``. The
same columns come from Spark's ``binaryFile`` source over a real folder
(``path``, ``modificationTime``, ``length``, ``content``), see
:func:`listing_from_folder`, so the landing job runs on either.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsondocs import is_json_number, json_type, with_documents
from ..operators.schema import digits_only
from ..specs import FEEDS, FEEDS_BY_NAME

LANDING_PREFIX = "landing/"
SUFFIX = ".json"


def listed(listing: DataFrame, prefix: str = LANDING_PREFIX) -> Column:
    """Top-level ``*.json`` entries (case-sensitive suffix); sub-folders and other suffixes are not listed."""
    return (F.col("path") == F.concat(F.lit(prefix), F.col("file_name"))) & F.col("file_name").endswith(SUFFIX)


def manifest(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """The files the landing job considers, with size and modification time."""
    return listing.where(listed(listing, prefix)).select("path", "file_name", "size_bytes", "modified_at")


def _name_pattern() -> str:
    feeds = "|".join(f.name for f in FEEDS)
    # <company>_<feed>_<8 digits>[_anything].json; the greedy company group takes the last match.
    return rf"^(.+)_({feeds})_([0-9]{{8}})(_.*)?\.json$"


NAME_PATTERN = _name_pattern()


def parse_names(files: DataFrame) -> DataFrame:
    """Adds ``company_name``, ``feed``, ``ref_date`` and ``skip_reason`` parsed from ``file_name``.

    A name that fits the pattern but whose eight digits are no real calendar
    date keeps company and feed, with a null date and reason ``bad_date``;
    anything else is ``bad_name``.
    """
    fits = F.col("file_name").rlike(NAME_PATTERN)
    company = F.regexp_extract("file_name", NAME_PATTERN, 1)
    feed = F.regexp_extract("file_name", NAME_PATTERN, 2)
    digits = F.regexp_extract("file_name", NAME_PATTERN, 3)
    date = F.try_to_date(digits, "yyyyMMdd")
    real = date.isNotNull() & (F.date_format(date, "yyyyMMdd") == digits)
    return files.withColumns(
        {
            "company_name": F.when(fits, company),
            "feed": F.when(fits, feed),
            "ref_date": F.when(fits & real, date),
            "skip_reason": F.when(~fits, F.lit("bad_name")).when(~real, F.lit("bad_date")),
        }
    )


def well_formed(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Listed files with a usable name: listing columns plus company, feed and date."""
    return parse_names(listing.where(listed(listing, prefix))).where(F.col("skip_reason").isNull()).drop("skip_reason")


def explode_documents(files: DataFrame) -> DataFrame:
    """One row per document of each file (``content`` column), numbered from 0 in file order.

    Adds ``position``, ``doc`` (the document as VARIANT, null when malformed),
    ``malformed`` and ``duns`` (the feed's key path as text). Malformed or empty
    content gives one row with ``malformed`` true.
    """
    docs = with_documents(files)
    exploded = docs.select(
        *files.columns,
        F.col("_docs").isNull().alias("malformed"),
        F.posexplode(F.coalesce(F.col("_docs"), F.array(F.lit(None).cast("variant")))).alias("position", "doc"),
    )
    key = F.lit(None).cast("string")
    for f in FEEDS:
        key = F.when(F.col("feed") == f.name, F.try_variant_get("doc", f"$.{f.key_path}", "string")).otherwise(key)
    return exploded.withColumns({"position": F.col("position").cast("int"), "duns": key})


def spread(files: DataFrame) -> DataFrame:
    """Spread a listing over the cluster when its scan yields fewer tasks than cores.

    A listing is small in rows but each row carries a whole file, and a single
    Parquet row group would otherwise parse every file in one task. The
    round-robin shuffle moves file bodies once; a listing already split into
    enough partitions is left alone. Call it on a plain listing scan: counting
    the partitions of a plan with exchanges would run those stages.
    """
    spark = files.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def document_fields(doc: Column) -> Column:
    """Top-level keys of a JSON object document, sorted by code point; empty for a non-object."""
    keys = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
    return F.coalesce(F.array_sort(keys), F.array().cast("array<string>"))


#: Text of landing files that one task parses.
PARSED_BYTES = 8 << 20


def in_parts(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """``rows`` from files of ``size`` bytes in all, dealt (``by`` columns) to so many tasks that larger listings make none larger."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // PARSED_BYTES)), *by)


#: Small files that one task reads from a folder.
FILES_PER_TASK = 256
#: Larger files are not read whole.
WHOLE_FILE_BYTES = 256 << 20


def listing_from_folder(spark: SparkSession, folder: str, whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """A landing listing of a real folder and its sub-folders, empty files included.

    Files of more than ``whole_bytes`` have a null ``content``; they are read in parts when they land.

    Paths are relative to the parent of ``folder``, so they read ``landing/<name>`` like the
    stored listing. Spark's readers skip empty files but list them; those have no
    ``modified_at``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    uris = files.inputFiles()
    # Spark reads few small files per task, and every task reports to its driver.
    files = files.coalesce(max(spark.sparkContext.defaultParallelism, len(uris) // FILES_PER_TASK))
    small = F.col("length") <= whole_bytes
    # The reader skips the content of files that a filter on their length leaves out.
    rows = _as_listing(files.where(small).unionByName(files.where(~small).drop("content"), allowMissingColumns=True), folder)
    listed = [(unquote(urlsplit(uri).path)[len(_parent(folder)) + 1 :],) for uri in uris]
    empty = spark.createDataFrame(listed, "path string").join(rows.select("path"), "path", "left_anti")
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    empty = empty.select("path", name, F.lit(None).cast("timestamp").alias("modified_at"), F.lit(0).cast("long").alias("size_bytes"), F.lit("").alias("content"))
    return rows.unionByName(empty)


def stream_from_folder(spark: SparkSession, folder: str, max_files: int | None = None, whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """The files that arrive in a real folder and its sub-folders, as a stream with the columns of a landing listing.

    Spark's checkpoint of the query knows which files were consumed. Files of more than ``whole_bytes`` and empty
    ones do not come through; :func:`listing_from_folder` has them.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    # A batch that is run again after a stop may name files that it moved before.
    reader = reader.option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _as_listing(reader.load(folder).where(F.col("length") <= whole_bytes), folder)


def _parent(folder: str) -> str:
    """Path of the folder that holds ``folder``, without its file system."""
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    return urlsplit(parent).path if "://" in parent else parent.removeprefix("file:")


def _as_listing(files: DataFrame, folder: str) -> DataFrame:
    """Rows of Spark's file reader as those of a landing listing, with paths relative to the parent of ``folder``."""
    plain = F.regexp_replace("path", r"^[a-z0-9]+:(//[^/]*)?", "")
    path = F.substring(plain, len(_parent(folder)) + 2, 1 << 30)
    return files.select(
        path.alias("path"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def parse_feed_documents(feed_name: str) -> Column:
    """The document struct of ``feed_name`` parsed from the ``doc`` column with the feed's schema.

    Text fields take numbers as their digits. Number fields take whole numbers, and text made
    up of digits; anything else becomes null without losing the rest of the document, and so does a
    nested part of another shape. Malformed documents keep their text in ``_corrupt_record`` when
    the schema has that field.
    """
    spec = FEEDS_BY_NAME[feed_name]
    names = spec.schema.fieldNames()
    typed = lambda doc: F.struct(
        *[(F.lit(None).cast("string") if n == "_corrupt_record" else _typed(doc.getField(n), spec.schema[n].dataType)).alias(n) for n in names]
    )
    loose = F.try_variant_get(F.col("doc"), "$", _loose(spec.schema).simpleString())
    # As the element of an array the document is read once, and not again for each field.
    ok = F.get(F.transform(F.array(loose), typed), F.lit(0))
    bad = F.struct(
        *[(F.col("content") if n == "_corrupt_record" else F.lit(None).cast(spec.schema[n].dataType)).alias(n) for n in names]
    )
    return F.when(F.col("malformed"), bad).otherwise(ok)


def _loose(t: T.DataType) -> T.DataType:
    """``t`` with leaves that take any value: numbers as VARIANT, all others as text."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_loose(t.elementType), True)
    return T.VariantType() if isinstance(t, T.LongType) else T.StringType()


def _typed(value: Column, target: T.DataType) -> Column:
    """``value``, of the loose form of ``target``, with its leaves converted."""
    if isinstance(target, T.StructType):
        fields = [_typed(value.getField(f.name), f.dataType).alias(f.name) for f in target.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(target, T.ArrayType):
        return F.transform(value, lambda e: _typed(e, target.elementType))
    if isinstance(target, T.LongType):
        number = F.try_variant_get(value, "$", "decimal(38,9)")
        whole = F.when(number == F.floor(number), number)
        text = digits_only(F.try_variant_get(value, "$", "string"))
        return F.when(json_type(value) == "STRING", text.try_cast("bigint")).when(is_json_number(value), whole.try_cast("bigint"))
    return value.try_cast(target)
