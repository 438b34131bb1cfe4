"""The whole pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_clean_documents_and_the_last_packs_them(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, tiny), f"test-{name}")
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.select("doc_id").distinct().count() == docs.count() < before
