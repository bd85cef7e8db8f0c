from __future__ import annotations

import random

import pytest

from roadtally.llm import benchmark
from roadtally.llm.benchmark import contaminated_documents, drop_contaminated, find_passages

ITEM = "One two, three four five six seven eight nine ten ELEVEN"


@pytest.mark.parametrize("few", [0, benchmark.BROADCAST_WINDOWS])
def test_equals_brute_force(spark, documents, monkeypatch, few):
    monkeypatch.setattr(benchmark, "BROADCAST_WINDOWS", few)
    rng = random.Random(1)
    draw = lambda n: [rng.choice("ab") for _ in range(n)]
    items = [draw(n) for n in (12, 11, 10, 5, 3, 0)]
    texts = [draw(rng.randint(0, 60)) for _ in range(50)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, r.length) for r in find_passages(documents([" - ".join(t).upper() for t in texts]), table).collect()}
    want = set()
    for item, w in enumerate(items):
        for window in {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
            for doc, t in enumerate(texts):
                want |= {(doc, item, i, len(window)) for i in range(len(t) - len(window) + 1) if tuple(t[i : i + len(window)]) == window}
    assert got == want


def test_only_documents_with_passages_go(spark, documents):
    table = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    texts = ["x " + ITEM.upper().replace(" ", "\n"), ITEM.replace("five", "5"), None, "", "È" + ITEM, "ten words"]
    assert sorted(r.doc_id for r in drop_contaminated(documents(texts), table).collect()) == [1, 2, 3, 5]


def test_documents_without_an_id_are_reported(spark, documents, tmp_path):
    documents([f"x {ITEM}", "ten words", ITEM, None], [None, None, 1, 2]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == {(None, 12, 11, 1, True), (None, 2, 0, 0, False), (1, 11, 11, 1, True), (2, 0, 0, 0, False)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(documents(["a b c"]), none).count() == 1
    assert drop_contaminated(documents([]), none).count() == 0
