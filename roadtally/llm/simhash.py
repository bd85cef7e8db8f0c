"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  To find all fingerprints at most ``r`` bits apart, each bit
gets a nonzero vector of r + 1 bits, and there is a table for each nonzero
vector v: it keeps the bits whose vector has an odd product with v.  For any r
differing bits some v is orthogonal to all their vectors, so that table drops
exactly such bits, and the pair is sure to collide there.

Colliding fingerprints are then linked exactly and without comparing pairs:
two of them are at most two bits apart when changing at most one bit in each
gives the same value, and at most 65 fingerprints can meet in a value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadtally.llm.common import read_table, stored
from roadtally.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
# Linked fingerprints differ in so many bits at most.
RADIUS = 2
# Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None) -> int:
    """Signed 64-bit SimHash of a whole text; zero if it has no words."""
    words = (text or "").encode().lower().split()
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint).astype("int64")


def table_masks(radius: int = RADIUS) -> list[int]:
    """For each table the bits that it keeps, as a signed 64-bit number."""
    vectors = (1 << (radius + 1)) - 1
    masks = [sum(1 << bit for bit in range(64) if (bit % vectors + 1 & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values of ``prints`` at most two bits apart."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(table_masks())])
    keyed = prints.select("fingerprint", F.explode(tables).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    candidates = keyed.join(shared.select("bucket"), "bucket", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    near = candidates.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("meeting"))
    met = near.groupBy("meeting").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a != b").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each row's doc_id, ``fingerprint`` (long) and ``component_id``: the smallest doc_id reachable over links.

    Documents without words all have fingerprint zero and are linked like any others.
    """
    marked = stored(documents.select("doc_id", fingerprints("text").alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = connected_components(close_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, ...) with one row of each near-duplicate group: that of the smallest doc_id.

    Rows of equal or no doc_id but other texts are documents of their own.
    Between those of one group the text's hash decides.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"))
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    keyed = documents.select(key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
