from __future__ import annotations

import zlib
from math import isqrt
from struct import pack

import pytest
import xxhash
from pyspark.sql import functions as F

from roadtally.llm.common import with_row_numbers
from roadtally.llm.sharding import ROUNDS, assign_shards, document_shards, shuffled_place


def walked(number, n, seed):
    """Place of a row number, one network pass after another until it falls inside."""
    a = isqrt(n - 1) + 1
    b = -(-n // a)
    while True:
        x, y = divmod(number, b)
        for r in range(ROUNDS):
            mixed = xxhash.xxh64_intdigest(pack("<q", y), xxhash.xxh64_intdigest(pack("<i", seed + r), 42))
            mixed -= (mixed >> 63) << 64
            x, y = y, (x + mixed) % (b if r % 2 else a)
        number = x * b + y
        if number < n:
            return number


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_places_are_a_permutation(spark, n):
    places = spark.range(n).select(shuffled_place(F.col("id"), n, seed=5)).collect()
    assert sorted(p[0] for p in places) == list(range(n))
    if n > 90:
        assert [p[0] for p in places] != list(range(n))


def test_shards_are_even_gapless_and_reproducible(spark, documents):
    df = documents(["a", None, "", "é", "a", "a"] * 5, [3] * 10 + list(range(20)))
    first, second = (sorted(map(tuple, assign_shards(d, ["doc_id", "text"], 4).collect()), key=str) for d in (df, df.repartition(7)))
    assert first == second
    slots = {s: sorted(r[-1] for r in first if r[-2] == s) for s in range(4)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_row_numbers_follow_the_order(spark):
    df = spark.range(500, numPartitions=5).select((F.lit(499) - F.col("id")).alias("v"))
    assert all(r.v == r.row_number for r in with_row_numbers(df, ["v"]).collect())


def test_empty_table(documents):
    assert assign_shards(documents([]), ["doc_id"], 3).count() == 0


def test_every_document_has_a_place(spark, sf0001):
    rows = document_shards(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


@pytest.mark.parametrize("n", [1, 5, 90, 91])
def test_places_equal_a_plain_walk(spark, n):
    places = spark.range(n).select("id", shuffled_place(F.col("id"), n, seed=3)).collect()
    assert {r[0]: r[1] for r in places} == {i: walked(i, n, 3) for i in range(n)}


def test_document_shards_equal_a_plain_computation(spark, sf0001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    places = {doc_id: walked(i, len(texts), 0) for i, doc_id in enumerate(sorted(texts))}
    want = {(i, len(t) + 1, zlib.crc32(t), "rows", places[i] % 8, places[i] // 8, None) for i, t in texts.items()}
    assert {tuple(r) for r in document_shards(spark, sf0001).collect()} == want
