import corpus_pipeline
from ledgerlake.llm.decontaminate import find_benchmark_passages
from ledgerlake.llm.simhash import simhash_components


def test_each_stage_takes_effect(spark, sf_small):
    before = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.columns == [*before.columns, "mix_slot", "mix_offset"]
    rows = mixed.collect()
    assert 0.5 * before.count() < len(rows) == len({r.doc_id for r in rows}) < before.count()
    assert all(r.n_chars == len(r.text) for r in rows)
    places = [(r.mix_slot, r.mix_offset) for r in rows]
    assert places == sorted(places)
    found = find_benchmark_passages(spark, mixed.select("doc_id", "text"), spark.read.parquet(f"{sf_small}/benchmark.parquet"))
    assert found.where("size(items) > 0").count() == 0
    assert simhash_components(spark, mixed).where("component_id != doc_id").count() <= 1  # redaction can bring two texts closer


def test_stages_keep_columns_and_take_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).schema.names == docs.schema.names
    assert corpus_pipeline.mix_by_source(spark, docs, sf_small).count() == 0
