from __future__ import annotations

import numpy as np
import pytest

from roadtally.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries):
    usable = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = {}
    for q in queries:
        if q in usable:
            scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:10]]
    return out


@pytest.mark.parametrize("block, group, steps", [(32, 6, 1000), (32, 1 << 14, 2), (4096, 1 << 14, 1000)])
def test_equals_brute_force(spark, monkeypatch, block, group, steps):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "GROUP", group)
    monkeypatch.setattr(topk, "LENGTH_STEPS", steps)
    monkeypatch.setattr(topk, "STEP", 8)
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=24) * rng.exponential()).astype("f4").tolist(), "x") for i in range(150)]
    rows += [(200 + i, rows[3][1], "x") for i in range(30)]
    rows += [(300, None, None), (301, [float("nan")] * 24, None), (302, [None] + [1.0] * 23, None), (303, [float("inf")] * 24, None), (304, [], None), (305, [1.0] * 5, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in topk.top_products(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_force(rows, range(0, 310, 10))


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], None), (1, [0.5, 0.5], None)], SCHEMA)
    assert [tuple(r) for r in topk.top_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 512 * 1024 + 512 * 2048)]
    assert topk.top_products(df.limit(0), df.limit(0)).count() == 0


def test_short_vectors_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    # One direction, ever shorter: the best matches of each query are the longest vectors.
    rows = [(i, [float(200 - i)] * 4, None) for i in range(160)]
    df = spark.createDataFrame(rows, SCHEMA)
    met = []
    search = topk._search_pairs
    monkeypatch.setattr(topk, "_search_pairs", lambda pairs, *rest: met.append(pairs.select("lane").distinct().count()) or search(pairs, *rest))
    got = topk.top_products(df, df.where("vec_id = 100")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(10))
    assert met[0] <= 2


def test_repeated_queries_and_rows_without_an_id(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(1, 30)] + [(None, [99.0, 99.0], "x")], SCHEMA)
    asked = df.where("vec_id = 5 OR vec_id IS NULL")
    got = topk.top_products(df, asked.unionByName(asked)).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(5, k + 1, 29 - k) for k in range(10)]
    assert topk.top_products(df.limit(0), asked).count() == 0
    assert topk.top_products(df, df.limit(0)).count() == 0


def test_vectors_do_not_pass_through_the_driver(spark, monkeypatch, capsys):
    # Equal vectors take little room in files, which must not make Spark broadcast them.
    monkeypatch.setattr(topk, "BLOCK", 16)
    df = spark.createDataFrame([(i, [1.0, 2.0, 3.0], None) for i in range(100)], SCHEMA)
    search = topk._search_pairs
    monkeypatch.setattr(topk, "_search_pairs", lambda pairs, *rest: pairs.explain() or search(pairs, *rest))
    got = topk.top_products(df, df.where("vec_id = 50")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(10))
    assert "BroadcastHashJoin" not in capsys.readouterr().out
