import os

import corpus_pipeline


def test_the_pipeline_keeps_good_civil_and_distinct_documents(spark, data_dir):
    small = os.path.join(os.path.dirname(data_dir), "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
