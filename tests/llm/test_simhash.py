from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from roadtally.llm.components import connected_components
from roadtally.llm.simhash import close_fingerprints, fingerprint, keep_one_per_group, near_duplicates, table_masks


def smallest_reachable(nodes, links):
    part = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_some_table_drops_any_two_bits():
    masks = [m & (2**64 - 1) for m in table_masks()]
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in combinations(range(64), 2))


def test_hash_is_that_of_the_sql_function(spark):
    text = "One two\tTHREE é"
    one = spark.createDataFrame([("one two three",), ("two three é",)], "t string").select(F.xxhash64("t")).collect()
    assert fingerprint("one two three") == one[0][0]
    # A bit needs more than half of the votes, so of two shingles both must have it.
    assert fingerprint(text) == one[0][0] & one[1][0]


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    prints = {c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in centres for _ in range(15)} | {0, -1, -(2**63)}
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    want = smallest_reachable(prints, close)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_groups_of_documents(documents):
    words = " ".join(f"word{i}" for i in range(300))
    df = documents([None, words, "", words.upper(), "another text of its own", " \n", words])
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4, 5: 0, 6: 1}
    assert sorted(r.doc_id for r in keep_one_per_group(df).collect()) == [0, 1, 4]


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(None, "one text"), (None, "quite another piece of text"), (5, "a third text here"), (5, "and now the fourth one"), (5, "a third text here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in keep_one_per_group(df).collect()) == sorted({text for _, text in rows})


def test_other_columns_stay(documents):
    df = documents(["a text", "another text here"]).selectExpr("*", "doc_id + 1 AS key", "'x' AS _key", "1 AS document")
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(kept.collect()) == sorted(df.collect())


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
