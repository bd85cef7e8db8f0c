from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadtally.llm import quality


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    scored = quality.document_quality(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in held_out]) > 0.95


def test_labels_of_held_out_documents_do_not_matter(spark, documents):
    df = documents([f"some plain words {i}" if i % 2 else "XX ## " * i for i in range(40)])
    measured = df.select("doc_id", quality.statistics("text").alias("statistics"))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    flipped = labels.withColumn("quality", F.when(quality.is_held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (quality.learned_model(measured, table) for table in (labels, flipped))
    assert np.allclose(a.means, b.means) and np.allclose(a.constants, b.constants)


def test_scores_equal_densities_worked_out_directly(documents):
    texts = [f"Plain words, {i} of them. " * (i % 7 + 1) if i % 3 else f"BUY {i}!! ## now now\n" * (i % 5 + 1) for i in range(60)]
    df = documents(texts).select(quality.statistics("text").alias("statistics"), F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    x, good = np.array([quality.text_statistics(t) for t in texts]), np.arange(60) % 3 > 0
    spreads = [np.cov(x[good == k].T, bias=True) for k in (0, 1)]
    pooled = (spreads[0] * (~good).sum() + spreads[1] * good.sum()) / 60
    logs = []
    for k, spread in enumerate(spreads):
        spread = (1 - quality.POOLED_WEIGHT) * spread + quality.POOLED_WEIGHT * pooled
        off = ~np.eye(len(spread), dtype=bool)
        spread[off] *= 1 - quality.DIAGONAL_WEIGHT
        spread += quality.LEAST_DEVIATION**2 * np.eye(len(spread))
        from_mean = x - x[good == k].mean(axis=0)
        distance = np.einsum("ni,ij,nj->n", from_mean, np.linalg.inv(spread), from_mean)
        logs.append(np.log((good == k).mean()) - np.linalg.slogdet(spread)[1] / 2 - distance / 2)
    want = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    got = [r[0] for r in df.select(quality.quality_score(quality.fit(df), F.col("statistics"))).collect()]
    assert np.allclose(got, want, atol=1e-6)


def test_odd_texts_and_missing_labels_have_a_score(spark, documents):
    df = documents([None, "", " ", "a" * 100_000, "ok " * 50_000, "ok"])
    for labels in ([], [(5, 1), (4, None)]):
        model = quality.learned_model(
            df.select("doc_id", quality.statistics("text").alias("statistics")), spark.createDataFrame(labels, "doc_id long, quality int")
        )
        scores = [r[0] for r in df.select(quality.quality_score(model, quality.statistics("text"))).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)


def test_empty_table(spark, documents):
    assert quality.drop_low_quality(documents([]), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
