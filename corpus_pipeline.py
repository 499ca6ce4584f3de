"""From raw documents to a mixed training corpus, in five stages.

Each stage takes the documents that the one before it kept, as a DataFrame with the
columns of the ``documents`` table, and writes its result to the cluster's shared
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.batches import stored
from ledgerlake.llm.decontaminate import without_benchmark_passages
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.secrets import without_live_secrets
from ledgerlake.llm.simhash import keep_one_per_component
from ledgerlake.llm.toxicity import without_toxic
from ledgerlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return without_toxic(spark, docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component stays."""
    return keep_one_per_component(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return without_benchmark_passages(spark, docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Live-looking credentials are replaced in the text; every document stays."""
    return without_live_secrets(spark, docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds the sources' target weights throughout."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs.orderBy("mix_slot", "mix_offset")
