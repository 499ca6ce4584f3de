"""Every operator runs on executors that lack the package."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config(
    "spark.checkpoint.dir", sys.argv[3]).getOrCreate()

def importable(_):
    try:
        import ledgerlake
        return [1]
    except ImportError:
        return [0]

assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [0]
import corpus_pipeline
from ledgerlake.llm import collocations, decontaminate, embeddings, licenses, mixing, pages, periodic, repeats, secrets, shards, simhash, toxicity, urls
for job in (collocations.document_collocations, decontaminate.contaminated_documents, embeddings.near_duplicate_embeddings, licenses.document_licenses,
            mixing.mixed_documents, pages.page_texts, repeats.repeated_passages, secrets.document_secrets, shards.document_shards,
            simhash.near_duplicate_documents, toxicity.toxicity_scores, urls.page_verdicts, corpus_pipeline.run):
    job(spark, sys.argv[2]).collect()
periodic.run_report(spark.read.parquet(sys.argv[2] + "/documents.parquet")).collect()
print("all ran")
"""


def test_executors_without_the_package(sf_small):
    repository = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    away = tempfile.mkdtemp(prefix="ledgerlake-away-")
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, repository, sf_small, f"{away}/checkpoints"]
    done = subprocess.run(command, cwd=away, env=environment, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-3000:]
