from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in tokens} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
